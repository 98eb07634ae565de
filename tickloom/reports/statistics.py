"""Materialized hourly statistics of the open price, with full and incremental refresh.

The statistics are a snapshot: loads don't update them until a refresh is requested.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_SECONDS, format_timestamp, truncate_to_hour
from tickloom.functions.numbers import percentile_of_sorted, price_ratio
from tickloom.plans.prices import load_bars
from tickloom.scratch import materialize
from tickloom.sources.landing import LONG_PRICES, read_feed
from tickloom.sources.tables import Table, TableSpec
from tickloom.sources.warehouse import TRIAL_RUN_TIME, Warehouse

PERCENTILE_BANDS = {"open_price_p5": 5, "open_price_p95": 95}
BAND_TYPE = "decimal(20,8)"
HOUR_KEY = ["stock_sk", "price_hour"]
HOURLY_STATS = TableSpec(
    "mv_price_intraday_stats",
    "stock_sk bigint, stock_symbol string, company_name string, price_hour string, bars bigint, "
    "opens bigint, open_sum decimal(28,6), avg_open double, "
    + ", ".join(f"{band} {BAND_TYPE}" for band in PERCENTILE_BANDS),
    # Partition by month: a month of hourly rows is about the size of two days of bars.
    partition_by="price_month",
    partition_from="trunc(to_date(price_hour), 'month')",
    sort_by=("price_hour", "stock_sk"),
)
# Columns shown in reports. The table itself stores sums and decimals so that ties compare exactly.
DISPLAY_COLUMNS = (
    "stock_symbol",
    "company_name",
    "price_hour",
    "avg_open",
    *(f"double({band}) AS {band}" for band in PERCENTILE_BANDS),
)


def aggregate_stock_hours(bars: DataFrame) -> DataFrame:
    """Compute counts and the sum, mean and exact percentiles of the open per stock and clock hour.

    Null opens are ignored. A group has at most 3,600 bars, so its opens are safe to collect into
    an array; Spark prunes that array from the plan if the percentiles aren't used.
    """
    hourly = bars.groupBy(
        "stock_sk", truncate_to_hour("price_time").alias("price_hour")
    ).agg(
        F.count("*").alias("bars"),
        F.count("open_price").alias("opens"),
        F.sum("open_price").alias("open_sum"),
        F.sort_array(F.collect_list("open_price")).alias("sorted_opens"),
    )
    bands = {
        n: percentile_of_sorted("sorted_opens", p).cast(BAND_TYPE)
        for n, p in PERCENTILE_BANDS.items()
    }
    mean = price_ratio("open_sum", "opens")
    return hourly.withColumns({"avg_open": mean, **bands}).drop("sorted_opens")


def build_company_hourly_stats(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the statistics table's rows, aggregating the bars before joining to companies."""
    hourly = aggregate_stock_hours(bars).withColumn(
        "price_hour", format_timestamp("price_hour")
    )
    return companies.select("stock_sk", "stock_symbol", "company_name").join(
        hourly, "stock_sk"
    )


def refresh_stats(warehouse: Warehouse) -> Table:
    """Recompute all statistics. Readers see the previous snapshot until the refresh completes."""
    stats = warehouse.table(HOURLY_STATS)
    stats.write(
        build_company_hourly_stats(warehouse.prices.read(), warehouse.companies.read())
    )
    return stats


def refresh_hours(
    stats: Table, bars: Table, companies: DataFrame, changed_bars: DataFrame
) -> None:
    """Recompute each company-hour that contains a changed bar, using all of its stored bars.

    Unaffected partitions are neither read nor written. The refresh is idempotent.
    """
    hour = truncate_to_hour("price_time").alias("price_hour")
    affected_hours = materialize(changed_bars.select("stock_sk", hour).distinct())
    dates = bars.dates_of(affected_hours.withColumnRenamed("price_hour", "price_time"))
    affected_bars = (
        bars.read(dates).select("*", hour).join(affected_hours, HOUR_KEY, "left_semi")
    )
    stats.publish(
        stats.stage_upsert(
            build_company_hourly_stats(affected_bars, companies), HOUR_KEY
        )
    )


def refresh_since(warehouse: Warehouse, since: datetime) -> None:
    """Recompute only the company-hours that contain a bar written at or after ``since``.

    Equivalent to a full refresh if the last refresh ran no earlier than ``since`` and no company
    has changed. Falls back to a full refresh if the statistics table doesn't exist yet.
    """
    stats = warehouse.table(HOURLY_STATS)
    if not stats.exists():
        refresh_stats(warehouse)
        return
    changed_bars = warehouse.prices.read().filter(F.col("inserted_at") >= since)
    refresh_hours(stats, warehouse.prices, warehouse.companies.read(), changed_bars)


def hourly_price_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store each company's hourly mean, 5th and 95th percentile of the open."""
    stats = refresh_stats(Warehouse(spark, output_dir, seed_dir=data_dir))
    return stats.read().selectExpr(*DISPLAY_COLUMNS)


def refresh_materialized_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Build the statistics, load the price feed, refresh, and report what the refresh changed.

    ``stale_avg_open`` is the value readers saw between the load and the refresh; ``is_new`` flags
    the hours that the refresh added.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    stats = refresh_stats(warehouse)
    load_bars(warehouse, [read_feed(spark, data_dir, LONG_PRICES)], run_time)
    stale = stats.read().selectExpr(
        *HOUR_KEY, "avg_open AS stale_avg_open", "bars AS stale_bars"
    )
    refresh_stats(warehouse)
    return (
        stats.read()
        .join(stale, HOUR_KEY, "left")
        .selectExpr(*DISPLAY_COLUMNS, "stale_avg_open", "stale_bars IS NULL AS is_new")
    )


def refresh_stats_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the statistics without the latest load, then refresh them incrementally.

    The latest load consists of all bars written on the most recent UTC date. ``action`` records
    what the refresh did with each row: ``insert``, ``update`` or ``keep``.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    stats = warehouse.table(HOURLY_STATS)
    bars = warehouse.prices.read()
    companies = warehouse.companies.read()
    max_inserted_at = bars.agg(F.unix_seconds(F.max("inserted_at"))).first()[0] or 0
    load_start = datetime.fromtimestamp(
        max_inserted_at - max_inserted_at % DAY_SECONDS, timezone.utc
    )

    stats.write(
        build_company_hourly_stats(
            bars.filter(F.col("inserted_at") < load_start), companies
        )
    )
    previous_counts = stats.read().selectExpr(*HOUR_KEY, "bars AS old_bars")
    refresh_since(warehouse, load_start)

    action = """CASE WHEN old_bars IS NULL THEN 'insert'
                     WHEN old_bars = bars THEN 'keep' ELSE 'update' END AS action"""
    return (
        stats.read()
        .join(previous_counts, HOUR_KEY, "left")
        .selectExpr(*DISPLAY_COLUMNS, action)
    )
