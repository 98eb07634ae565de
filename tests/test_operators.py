"""Tests that compare the skew-handling operators with their built-in Spark equivalents."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    at,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)
from tickloom.operators.graph import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import assign_surrogate_keys, get_latest_per_key, upsert
from tickloom.operators.ranking import SortOrder, compute_exact_percentiles, with_ranks
from tickloom.operators.series import (
    get_skew_segment,
    apply_trailing_window,
    apply_trailing_time_window,
    with_previous_values,
)

NO_AQE_CONF = LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where most rows share one key and half the values are equal."""
    rng = Random(0)
    rows = [
        (
            row_id,
            rng.choice(["hot"] * 12 + ["a", "b", None]),
            rng.choice(
                [5, 5, 5, None, rng.randrange(-50, 50), rng.randrange(10_000) / 8]
            ),
        )
        for row_id in range(3_000)
    ]
    return create_df(
        spark, "id bigint, key string, value decimal(18,6)", [*rows, (-1, "void", None)]
    )


def largest_task_share(rows) -> float:
    partition_sizes = Counter(
        collect_tuples(rows.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, lopsided, either_size, how):
    lookup = create_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    joined = lookup_join(lopsided, lookup, ["key"], ["id"], how)
    assert_same_rows(joined, lopsided.join(lookup, "key", how).toArrow())


def test_lookup_join_broadcasts_small_lookup_and_otherwise_distributes_hot_key(
    spark, lopsided
):
    lookup = create_df(spark, "key string, label int", [("hot", 1)])
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(lopsided, lookup, ["key"], ["id"])
    )
    with settings(spark, NO_AQE_CONF):
        joined = lookup_join(lopsided, lookup, ["key"], ["id"])
        assert "Broadcast" not in get_physical_plan(joined)
        assert largest_task_share(joined) < 0.4


def test_ranks_match_builtin_rank(lopsided, either_size):
    sort_orders = {
        "down": SortOrder("value", F.desc_nulls_first),
        "up": SortOrder("value", F.asc_nulls_last),
    }
    window = Window.partitionBy("key")
    expected = {
        name: F.rank().over(window.orderBy(order.direction("value"))).cast("long")
        for name, order in sort_orders.items()
    }
    ranked = with_ranks(lopsided, ["key"], sort_orders, ["id"])
    assert_same_rows(ranked, lopsided.withColumns(expected).toArrow())


def test_ranks_distribute_hot_key_and_tied_values_across_partitions(spark, lopsided):
    with settings(spark, NO_AQE_CONF):
        ranked = with_ranks(
            lopsided, ["key"], {"rank": SortOrder("value", F.asc)}, ["id"]
        )
        assert largest_task_share(ranked) < 0.3


def test_percentiles_match_builtin_percentile(lopsided, either_size):
    percentiles = {f"p{percent}": percent for percent in (0, 5, 50, 95, 100)}
    expected = (
        lopsided.dropna(subset="value")
        .groupBy("key")
        .agg(
            F.count("*").alias("values"),
            *(
                F.percentile("value", p / 100).alias(name)
                for name, p in percentiles.items()
            ),
        )
    )
    actual = compute_exact_percentiles(lopsided, ["key"], "value", percentiles, ["id"])
    as_doubles = actual.withColumns(
        {name: F.col(name).cast("double") for name in percentiles}
    )
    assert_same_rows(as_doubles, expected.toArrow())


def test_previous_values_match_builtin_lag(lopsided, either_size):
    lagged = F.lag(F.struct("value")).over(Window.partitionBy("key").orderBy("id"))
    select_exprs = ["id", "previous IS NULL AS is_first", "previous.value"]
    assert_same_rows(
        with_previous_values(lopsided, ["key"], "id", ["value"]).selectExpr(
            select_exprs
        ),
        lopsided.withColumn("previous", lagged).selectExpr(select_exprs).toArrow(),
    )


@pytest.fixture
def uneven_bars(spark):
    """Return irregularly spaced bars: dense bursts separated by days with at most one bar."""
    rng = Random(0)
    rows = []
    for key in (1, 2):
        price_time = at("2024-01-07 23:00")
        for i in range(400):
            price_time += timedelta(
                seconds=rng.choice([1, 300, 300, 3_600, 86_400, 1_000_000])
            )
            rows.append((key, price_time, rng.choice([i, None])))
    return create_df(
        spark, "stock_sk bigint, price_time timestamp_ntz, value bigint", rows
    )


def add_total_of_13(rows, window):
    return rows.withColumn("total", F.sum("value").over(window.rowsBetween(-12, 0)))


def compute_13_bar_rolling_totals(bars, sort=False):
    segment = get_skew_segment(bars)
    return apply_trailing_window(
        bars, ["stock_sk"], "price_time", segment, 12, add_total_of_13, sort
    )


def test_row_windows_span_segment_boundaries(uneven_bars, either_size):
    expected = add_total_of_13(
        uneven_bars, Window.partitionBy("stock_sk").orderBy("price_time")
    )
    assert collect_tuples(
        compute_13_bar_rolling_totals(uneven_bars, sort=True)
    ) == sorted(collect_tuples(expected))


@pytest.mark.parametrize("seconds", [3_600, 2_000_000])
def test_time_windows_span_segment_boundaries(uneven_bars, seconds):
    def add_total(rows, window):
        return rows.withColumn(
            "total", F.sum("value").over(window.rangeBetween(-seconds, 0))
        )

    elapsed_seconds = F.expr("bigint(price_time - TIMESTAMP_NTZ '2024-01-01')")
    expected = add_total(
        uneven_bars, Window.partitionBy("stock_sk").orderBy(elapsed_seconds)
    )
    assert_same_rows(
        apply_trailing_time_window(uneven_bars, seconds, add_total), expected.toArrow()
    )


def test_trailing_window_distributes_single_stock_across_partitions(spark, uneven_bars):
    with settings(spark, NO_AQE_CONF):
        assert (
            largest_task_share(
                compute_13_bar_rolling_totals(uneven_bars.filter("stock_sk = 1"))
            )
            < 0.3
        )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark, "key int, seq int, value int", [(1, 1, 10), (1, 2, None), (1, None, 30)]
    )
    assert collect_tuples(get_latest_per_key(df, ["key"], ["seq"], "versions")) == [
        (1, 2, None, 3)
    ]


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(500)
    used_keys = create_df(spark, "sk bigint", [(41,), (None,)])
    keyed_rows = sorted(
        collect_tuples(assign_surrogate_keys(df, ["id"], "sk", used_keys))
    )
    assert sorted(key for _, key in keyed_rows) == list(range(42, 542))
    repartitioned_df = assign_surrogate_keys(df.repartition(3), ["id"], "sk", used_keys)
    assert sorted(collect_tuples(repartitioned_df)) == keyed_rows


def test_surrogate_keys_skip_reserved_keys_and_raise_on_overflow(spark):
    def generate_keys(stored, reserved=None):
        used_key_dfs = [
            keys and create_df(spark, "sk bigint", zip(keys))
            for keys in (stored, reserved)
        ]
        keyed_df = assign_surrogate_keys(spark.range(3), ["id"], "sk", *used_key_dfs)
        return sorted(key for _, key in collect_tuples(keyed_df))

    assert generate_keys([10], reserved=[3, 12, 14, 20, 2**63 - 1]) == [17, 18, 19]
    assert generate_keys([2, 2**63 - 1]) == [4, 5, 6]
    assert generate_keys([2**63 - 4], reserved=[1])[-1] == 2**63 - 1
    with pytest.raises(OverflowError):
        generate_keys([2**63 - 3], reserved=[1])


def test_upsert_overwrites_with_null_preserves_other_columns_and_adds_new_columns(
    spark, either_size
):
    target = create_df(
        spark,
        "sk bigint, key string, a int, born int",
        [(1, "x", 1, 1), (2, "y", 2, 1), (3, None, 3, 1)],
    )
    changes = create_df(
        spark, "key string, a int, b int, born int", [("x", None, 7, 2), ("z", 9, 8, 2)]
    )
    assert sorted(
        collect_tuples(upsert(target, changes, ["key"], ["a", "b"], "sk"))
    ) == [
        (1, "x", None, 1, 7),
        (2, "y", 2, 1, None),
        (3, None, 3, 1, None),
        (4, "z", 9, 2, 8),
    ]


def test_connected_components_handle_long_chains_and_large_stars(spark, either_size):
    chain = Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (-3, 8),
    ]

    roots = dict(
        collect_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
    )

    star_roots = dict.fromkeys([*range(501, 600), 999], 500)
    assert roots == dict.fromkeys(range(101, 140), 100) | star_roots | {8: -3}
