"""Window functions over a key's full history that avoid processing a skewed key in one task.

A skewed key's history is split into segments, each segment is padded with copies of the rows just
before it, and a regular window then runs per segment. For bars a segment is one day: timestamps
are whole seconds and unique per stock, so it has at most 86,400 rows regardless of trading volume.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_SECONDS, to_clock_seconds
from tickloom.operators.skew import (
    SkewEstimator,
    fan_out,
    compute_quantile_boundaries,
    with_range_index,
)

# Adds columns computed over the given ordered window. It may set its own window frame.
WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]

_SEGMENT_COLUMN = "_segment"
_IS_OVERLAP_COLUMN = "_is_lent"


def apply_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    segment: Column | None,
    preceding: int,
    compute: WindowTransform,
    sort: bool = False,
) -> DataFrame:
    """Add window columns that look back at most ``preceding`` rows within each key.

    Args:
        df: The input. It is scanned twice if ``segment`` is given.
        keys: The columns that identify a series.
        order: The ordering column, unique within a series.
        segment: An expression that is non-decreasing in ``order``, or null for all rows of a
            series that does not need splitting. Pass None if no series needs splitting.
        preceding: The maximum number of preceding rows that the window functions read.
        compute: The transform that adds the window columns.
        sort: Whether to sort the output by ``keys`` and ``order``, reusing the window's shuffle.
    """
    partition_cols = list(keys) if segment is None else [*keys, _SEGMENT_COLUMN]
    padded_df = df.withColumn(_IS_OVERLAP_COLUMN, F.lit(False))
    if segment is not None:
        padded_df = padded_df.withColumn(_SEGMENT_COLUMN, segment)
        padded_df = padded_df.unionByName(
            _build_overlap_rows(padded_df, keys, order, preceding)
        )
    if sort:
        padded_df = padded_df.repartitionByRange(*partition_cols)
    result_df = compute(
        padded_df, Window.partitionBy(*partition_cols).orderBy(order)
    ).filter(~F.col(_IS_OVERLAP_COLUMN))
    if sort:
        result_df = result_df.orderBy(*partition_cols, order)
    return result_df.drop(_SEGMENT_COLUMN, _IS_OVERLAP_COLUMN)


def get_skew_segment(
    bars_df: DataFrame, measure: SkewEstimator = fan_out
) -> Column | None:
    """Return the segment for :func:`apply_trailing_window`: the bar date, if a stock is skewed."""
    num_splits = measure(bars_df, ["stock_sk"])
    return (
        None if num_splits is None else F.when(num_splits > 1, F.to_date("price_time"))
    )


def apply_trailing_time_window(
    bars_df: DataFrame, seconds: int, compute: WindowTransform
) -> DataFrame:
    """Add window columns that look back at most ``seconds`` of wall-clock time for each stock.

    The window passed to ``compute`` is ordered by whole seconds, so it supports a range frame.
    """
    days_sql = (
        f"sequence(_second div {DAY_SECONDS}, (_second + {seconds}) div {DAY_SECONDS})"
    )
    padded_df = bars_df.withColumn(
        "_second", to_clock_seconds("price_time")
    ).withColumn(_SEGMENT_COLUMN, F.explode(F.expr(days_sql)))
    return (
        compute(
            padded_df,
            Window.partitionBy("stock_sk", _SEGMENT_COLUMN).orderBy("_second"),
        )
        .filter(f"{_SEGMENT_COLUMN} = _second div {DAY_SECONDS}")
        .drop("_second", _SEGMENT_COLUMN)
    )


def with_previous_values(
    df: DataFrame, keys: Sequence[str], order: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's values, or null on a key's first row.

    ``order`` must be numeric, such as an ingestion sequence number, because skewed keys are split
    at its quantiles. The input is scanned multiple times.
    """

    def add_previous(padded_df: DataFrame, window: WindowSpec) -> DataFrame:
        return padded_df.withColumn(
            "previous", F.lag(F.struct(*value_cols)).over(window)
        )

    segment, num_splits = None, fan_out(df, keys)
    if num_splits is not None:
        (boundaries,) = compute_quantile_boundaries(df.filter(num_splits > 1), [order])
        df = with_range_index(df, order, boundaries, "_range")
        segment = F.when(num_splits > 1, F.col("_range"))
    return apply_trailing_window(df, keys, order, segment, 1, add_previous).drop(
        "_range"
    )


def _build_overlap_rows(
    df: DataFrame, keys: Sequence[str], order: str, preceding: int
) -> DataFrame:
    """Copy the last rows of each segment into the later segments whose windows include them."""
    reverse_row_number = F.row_number().over(
        Window.partitionBy(*keys, _SEGMENT_COLUMN).orderBy(F.desc(order))
    )
    # Several later segments may need the same row if they each contain only a few rows.
    following_window = (
        Window.partitionBy(*keys).orderBy(order).rowsBetween(1, preceding)
    )
    return (
        df.filter(F.col(_SEGMENT_COLUMN).isNotNull())
        .withColumn("_from_end", reverse_row_number)
        .filter(F.col("_from_end") <= preceding)
        .withColumn("_reached", F.collect_set(_SEGMENT_COLUMN).over(following_window))
        .withColumn(
            _SEGMENT_COLUMN,
            F.explode(F.array_remove("_reached", F.col(_SEGMENT_COLUMN))),
        )
        .withColumn(_IS_OVERLAP_COLUMN, F.lit(True))
        .drop("_from_end", "_reached")
    )
