"""Exact ranks and percentiles within groups of any size, such as a sector or the whole market.

A window or a ``percentile`` aggregate processes each group in a single task, so that approach is
used only when a count shows that all groups are small. Otherwise each group is split into buckets
by value range, and each bucket is sorted independently. A row's position in its group is its
position in the bucket plus the row count of the preceding buckets, so only the bucket sizes need
to be processed in a single task.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import interpolate, percentile_of_sorted
from tickloom.operators.skew import (
    has_large_group,
    get_max_splits,
    compute_quantile_boundaries,
    with_range_index,
)
from tickloom.scratch import materialize


@dataclass(frozen=True)
class SortOrder:
    """A numeric column and its sort direction, e.g. ``SortOrder("price", F.desc_nulls_first)``."""

    column: str
    direction: Callable[[str], Column]


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    sort_orders: Mapping[str, SortOrder],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a rank column per entry of ``sort_orders``, like ``rank()`` partitioned by ``keys``.

    Ties share a rank and leave gaps in the ranking. Null keys also form groups.
    ``spread_by`` names columns that distinguish tied rows and are used to salt large ties.
    The input is scanned multiple times.
    """
    if not has_large_group(df, keys):
        group_window = Window.partitionBy(*keys)
        ranks = {
            n: F.rank().over(group_window.orderBy(o.direction(o.column)))
            for n, o in sort_orders.items()
        }
        return df.withColumns(
            {name: rank.cast("bigint") for name, rank in ranks.items()}
        )

    all_boundaries = compute_quantile_boundaries(
        df, [order.column for order in sort_orders.values()]
    )
    ranked_df = df
    for (name, order), boundaries in zip(sort_orders.items(), all_boundaries):
        value_col = order.column
        # The salted buckets of a tie are peers in this ordering, so they all get the same offset.
        bucket_window = Window.partitionBy("_cell.group").orderBy(
            order.direction("_least")
        )
        running_count = F.sum("_size").over(
            bucket_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        peer_count = F.sum("_size").over(bucket_window.rangeBetween(0, 0))
        sizes_df = _count_bucket_rows(
            _with_range_bucket(df, keys, value_col, boundaries, spread_by), value_col
        )
        offsets_df = sizes_df.select(
            "_cell", (running_count - peer_count).alias("_ahead")
        )
        rank_in_bucket = F.rank().over(
            Window.partitionBy("_cell").orderBy(order.direction(value_col))
        )
        ranked_df = (
            _with_range_bucket(ranked_df, keys, value_col, boundaries, spread_by)
            .join(offsets_df, "_cell")
            .withColumn(name, F.col("_ahead") + rank_in_bucket)
            .drop("_cell", "_ahead")
        )
    return ranked_df


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    spread_by: Sequence[str],
) -> DataFrame:
    """Compute per-group percentiles of a decimal or integer column.

    Percentiles are interpolated at position ``1 + p(n - 1)``. Returns the keys, ``values`` (the
    non-null count) and one exact decimal column per entry of ``percentiles``. Groups with only
    nulls are omitted. Only buckets containing a required position are sorted. The input is scanned
    multiple times.
    """
    df = df.filter(F.col(value_col).isNotNull())
    if not has_large_group(df, keys):
        grouped_df = df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(value_col)).alias("_sorted")
        )
        return grouped_df.select(
            *keys,
            F.size("_sorted").cast("bigint").alias("values"),
            *(
                percentile_of_sorted("_sorted", p).alias(name)
                for name, p in percentiles.items()
            ),
        )

    def build_position_exprs(percent: int) -> list[str]:
        return [
            f"({percent} * (`values` - 1) + {round_up}) div 100" for round_up in (0, 99)
        ]

    def interpolate_percentile(percent: int) -> Column:
        lower, upper = (
            F.max(F.when(F.expr(f"_place = {position}"), F.col(value_col)))
            for position in build_position_exprs(percent)
        )
        return interpolate(lower, upper, F.expr(f"{percent} * (`values` - 1) % 100"))

    positions = [
        position
        for percent in percentiles.values()
        for position in build_position_exprs(percent)
    ]
    (boundaries,) = compute_quantile_boundaries(df, [value_col])
    bucketed_df = _with_range_bucket(df, keys, value_col, boundaries, spread_by).select(
        "_cell", value_col
    )
    group_window = Window.partitionBy("_cell.group")
    running_window = group_window.orderBy("_least", "_cell.salt").rowsBetween(
        Window.unboundedPreceding, 0
    )
    required_buckets_df = materialize(
        _count_bucket_rows(bucketed_df, value_col)
        .withColumn("_ahead", F.sum("_size").over(running_window) - F.col("_size"))
        .withColumn("values", F.sum("_size").over(group_window))
        .filter(
            " OR ".join(
                f"{position} BETWEEN _ahead AND _ahead + _size - 1"
                for position in positions
            )
        )
        .select("_cell", "_ahead", "values")
    )
    position_in_bucket = F.row_number().over(
        Window.partitionBy("_cell").orderBy(value_col)
    )
    return (
        bucketed_df.join(required_buckets_df, "_cell")
        .select(
            "_cell.group.*",
            "values",
            value_col,
            (F.col("_ahead") + position_in_bucket - 1).alias("_place"),
        )
        .filter(f"_place IN ({', '.join(positions)})")
        .groupBy(*keys, "values")
        .agg(
            *(
                interpolate_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def _with_range_bucket(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    boundaries: list[float],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the bucket ID ``_cell``, salting nulls and any value that fills a whole range.

    The ID is a struct because structs compare equal in joins even when their fields are null.
    """
    frequent_values = [
        boundary for boundary, count in Counter(boundaries).items() if count > 1
    ]
    is_large_tie = F.col(value_col).isNull() | F.col(value_col).cast("double").isin(
        frequent_values
    )
    salt = F.pmod(F.hash(*spread_by), F.lit(get_max_splits(df.sparkSession)))
    bucket = F.struct(
        F.struct(*keys).alias("group"),
        F.col("_range").alias("range"),
        F.when(is_large_tie, F.col(value_col)).alias("tie"),
        F.when(is_large_tie, salt).alias("salt"),
    )
    return (
        with_range_index(df, value_col, boundaries, "_range")
        .withColumn("_cell", bucket)
        .drop("_range")
    )


def _count_bucket_rows(bucketed_df: DataFrame, value_col: str) -> DataFrame:
    return bucketed_df.groupBy("_cell").agg(
        F.count("*").alias("_size"), F.min(value_col).alias("_least")
    )
