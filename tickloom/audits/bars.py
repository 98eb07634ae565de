"""Data quality, completeness and freshness audits for stored price bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.feeds.prices import get_company_symbols
from tickloom.functions.bars import last_positive, split_ratio
from tickloom.functions.clock import (
    BAR_SECONDS,
    HOUR_SECONDS,
    period_number,
    period_start,
)
from tickloom.functions.numbers import price_ratio
from tickloom.functions.text import normalize_symbol
from tickloom.scratch import materialize
from tickloom.sources.landing import WATCHLIST, read_feed
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, BAR_PRICES, COMPANIES, DAY_KEY, PRICES

# Maps each check name to its SQL failure condition. ``least`` and ``greatest`` skip nulls.
BAR_QUALITY_CHECKS = {
    "missing_price": " OR ".join(f"{price} IS NULL" for price in BAR_PRICES),
    "non_positive_price": f"least({', '.join(BAR_PRICES)}) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": """low_price <= high_price AND (least(open_price, close_price) < low_price
                        OR greatest(open_price, close_price) > high_price)""",
    "bad_volume": "volume IS NULL OR volume < 0",
}


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored bar and failed check for missing or invalid prices or volume."""
    failures = F.array(
        *(F.when(F.expr(cond), name) for name, cond in BAR_QUALITY_CHECKS.items())
    )
    return (
        read_table(spark, data_dir, PRICES)
        .select(*BAR_KEY, F.explode(failures).alias("fault"))
        .dropna(subset="fault")
    )


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps in each stock's five-minute bars that need to be backfilled."""
    daily_slots_df = (
        read_table(spark, data_dir, PRICES)
        .withColumn("slot", period_number("price_time", BAR_SECONDS))
        .groupBy(*DAY_KEY)
        .agg(
            F.sort_array(F.collect_set("slot")).alias("slot")
        )  # At most 288 slots per day.
        .withColumn("next_slot", F.expr("slice(slot, 2, size(slot))"))
    )
    return (
        daily_slots_df.select("stock_sk", F.inline(F.arrays_zip("slot", "next_slot")))
        .filter("next_slot > slot + 1")
        .select(
            "stock_sk",
            period_start(F.col("slot") + 1, BAR_SECONDS).alias("gap_start"),
            period_start("next_slot", BAR_SECONDS).alias("gap_end"),
            F.expr("next_slot - slot - 1").alias("missing_bars"),
        )
    )


def split_record_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 1.4
) -> DataFrame:
    """Validate recorded stock splits against price moves and flag likely unrecorded splits.

    Returns one row per recorded split and one per day with a suspected unrecorded split. Each
    split is compared with the daily closes on either side of it, where a daily close is the day's
    last positive close price. ``implied_ratio`` is the earlier close divided by the later one, and
    ``expected_ratio`` is the product of all split ratios between them.

    ``finding`` is ``confirmed`` if the implied ratio is within a factor of ``tolerance`` of the
    expected ratio and closer to it than to 1, ``mismatch`` if not, and ``unchecked`` if either
    close is missing. A move beyond the tolerance with no recorded split is ``unrecorded``.
    """
    # There are only two rows per stock and date, so these window partitions stay small.
    stock_window = Window.partitionBy("stock_sk").orderBy(
        "price_date", "is_after_close"
    )
    preceding_window = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    interval_window = Window.partitionBy("stock_sk", "closes_before")
    ratio = F.expr(
        "aggregate(splits, 1d, (product, split) -> product * split.recorded_ratio)"
    )
    implied = F.col("implied_ratio")
    expected = F.col("expected_ratio")
    exceeds_tolerance = (implied > expected * tolerance) | (
        expected > implied * tolerance
    )
    is_closer_to_expected = (expected == 1) | (
        (implied * implied - expected) * (expected - 1) > 0
    )
    is_close_without_splits = F.isnotnull("close") & ~F.col("has_splits")
    finding = (
        F.when(
            F.isnull("split_time"),
            F.when(is_close_without_splits & exceeds_tolerance, "unrecorded"),
        )
        .when(implied.isNull(), "unchecked")
        .when(~exceeds_tolerance & is_closer_to_expected, "confirmed")
        .otherwise("mismatch")
    )
    ratios = {
        "expected_ratio": F.product(ratio).over(interval_window),
        "implied_ratio": price_ratio(
            "close_before", F.max("close").over(interval_window)
        ),
    }
    return (
        _aggregate_splits_around_closes(read_table(spark, data_dir, PRICES))
        .withColumn("closes_before", F.count("close").over(preceding_window))
        .withColumn(
            "close_before", F.last("close", ignorenulls=True).over(preceding_window)
        )
        .withColumns(
            ratios | {"has_splits": F.max(F.size("splits") > 0).over(interval_window)}
        )
        .select("*", F.inline_outer("splits"))
        .select(
            *DAY_KEY, "split_time", "recorded_ratio", *ratios, finding.alias("finding")
        )
        .dropna(subset="finding")
    )


def _aggregate_splits_around_closes(bars_df: DataFrame) -> DataFrame:
    """Aggregate bars into two rows per stock and day, distinguished by ``is_after_close``.

    One row holds the daily ``close`` and the ``splits`` at or before it. The other holds the
    remaining splits and a null ``close``.
    """
    split = F.struct(
        F.col("price_time").alias("split_time"), split_ratio().alias("recorded_ratio")
    )
    daily_df = bars_df.groupBy(*DAY_KEY).agg(
        last_positive("close_price").alias("close"),
        F.expr("max(if(close_price > 0, price_time, NULL))").alias("close_time"),
        F.collect_list(F.when(split_ratio().isNotNull(), split)).alias("splits"),
    )
    return daily_df.withColumn(
        "is_after_close", F.explode(F.lit([False, True]))
    ).selectExpr(
        *DAY_KEY,
        "is_after_close",
        "if(is_after_close, NULL, close) AS close",
        "filter(splits, s -> coalesce(s.split_time > close_time, true) = is_after_close) AS splits",
    )


def watchlist_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hours each watchlist symbol lags the latest bar across all companies.

    A symbol whose status is not ``current`` has no baseline in the hourly-return report.
    """
    stock_stats_df = (
        read_table(spark, data_dir, PRICES)
        .groupBy("stock_sk")
        .agg(F.count("*").alias("bars"), F.max("price_time").alias("last_price_time"))
    )
    symbols_df = materialize(
        get_company_symbols(read_table(spark, data_dir, COMPANIES))
        .join(stock_stats_df, "stock_sk", "left")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("companies"),
            F.sum("bars").alias("bars"),
            F.max("last_price_time").alias("last_price_time"),
        )
        .withColumn("last_hour", period_number("last_price_time", HOUR_SECONDS))
    )
    status = (
        F.when(F.col("companies") == 0, "unknown")
        .when(F.col("bars") == 0, "no_bars")
        .when(F.col("hours_behind") == 0, "current")
        .otherwise("stale")
    )
    return (
        read_feed(spark, data_dir, WATCHLIST)
        .select(normalize_symbol("stock_symbol").alias("symbol"))
        .distinct()
        .join(symbols_df, "symbol", "left")
        .fillna(0, ["companies", "bars"])
        .withColumn(
            "hours_behind",
            symbols_df.agg(F.max("last_hour")).scalar() - F.col("last_hour"),
        )
        .withColumn("status", status)
        .drop("last_hour")
    )
