"""Streaming versions of the reports. Each retains only the bars that can still affect its result."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import subtract_hours, truncate_to_hour
from tickloom.functions.numbers import PRICE_TYPE, price_ratio
from tickloom.operators.merge import get_latest_per_key
from tickloom.plans.prices import stage_bar_merge
from tickloom.reports.latest_hour import TRAILING_HOURS, rank_top_performers
from tickloom.reports.moving_average import WINDOW_BARS
from tickloom.reports.statistics import (
    HOURLY_STATS,
    DISPLAY_COLUMNS,
    build_company_hourly_stats,
    refresh_hours,
)
from tickloom.sources.landing import LONG_PRICES
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import BAR_KEY, PRICES, Warehouse
from tickloom.streaming.runner import STATE_FILE_ROWS, STREAM_SEQ, run_stream
from tickloom.streaming.upserts import prepare_stream_bars

_OPENS_SCHEMA = f"stock_sk bigint, price_time timestamp_ntz, open_price {PRICE_TYPE}, {STREAM_SEQ} bigint"

ALL_OPENS = replace(
    PRICES, name="live_opens", schema=_OPENS_SCHEMA, file_rows=STATE_FILE_ROWS
)
# Partition by day rather than by month, since every batch scans the partitions it updates.
LIVE_STATS = replace(
    HOURLY_STATS,
    name="live_hourly_stats",
    partition_by="price_date",
    partition_from="to_date(price_hour)",
    file_rows=STATE_FILE_ROWS,
)
WINDOW_OPENS = TableSpec(
    "live_window_opens", _OPENS_SCHEMA, sort_by=BAR_KEY, file_rows=STATE_FILE_ROWS
)
LIVE_AVERAGES = TableSpec(
    "live_moving_averages",
    f"stock_sk bigint, stock_symbol string, price_time timestamp_ntz, open_price {PRICE_TYPE}, "
    "bars bigint, mvg_avg_1hr double",
    file_rows=STATE_FILE_ROWS,
)
RECENT_OPENS = TableSpec("live_recent_opens", _OPENS_SCHEMA)
LIVE_RANKING = TableSpec(
    "live_top_performers",
    "stock_symbol string, company_name string, price_hour string, avg_open double, "
    "open_price_p5 double, rank_highest_avg bigint, rank_lowest_p5 bigint",
)


def update_hourly_stats(warehouse: Warehouse, landed: DataFrame) -> None:
    """Merge a batch's open prices, then recompute statistics for the affected companies and hours."""
    state_table = warehouse.table(ALL_OPENS)
    batch_opens = _extract_batch_opens(warehouse, landed)
    state_table.publish(
        stage_bar_merge(state_table, batch_opens, [STREAM_SEQ], STREAM_SEQ)
    )
    refresh_hours(
        warehouse.table(LIVE_STATS),
        state_table,
        warehouse.companies.read(),
        batch_opens,
    )


def update_moving_averages(warehouse: Warehouse, landed: DataFrame) -> None:
    """Merge a batch into each company's latest 13 bars and upsert the affected moving averages."""
    state_table = warehouse.table(WINDOW_OPENS)
    averages_table = warehouse.table(LIVE_AVERAGES)
    batch_opens = _extract_batch_opens(warehouse, landed)
    affected_keys = batch_opens.select("stock_sk").distinct()
    existing_opens = state_table.read().join(affected_keys, "stock_sk", "left_semi")
    # Spark applies the row_number limit before the shuffle, so a stock's bars are not all shuffled.
    recency_rank = F.row_number().over(
        Window.partitionBy("stock_sk").orderBy(F.desc("price_time"))
    )
    merged_opens = get_latest_per_key(
        existing_opens.unionByName(batch_opens), BAR_KEY, [STREAM_SEQ]
    )
    window_opens = (
        merged_opens.withColumn("age", recency_rank)
        .filter(F.col("age") <= WINDOW_BARS)
        .drop("age")
    )
    state_table.publish(state_table.stage_upsert(window_opens, ["stock_sk"]))

    averages = (
        state_table.read()
        .join(affected_keys, "stock_sk", "left_semi")
        .groupBy("stock_sk")
        .agg(
            F.max("price_time").alias("price_time"),
            F.max_by("open_price", "price_time").alias("open_price"),
            F.count("*").alias("bars"),
            price_ratio(F.sum("open_price"), F.count("open_price")).alias(
                "mvg_avg_1hr"
            ),
        )
    )
    symbols = warehouse.companies.read().select("stock_sk", "stock_symbol")
    averages_table.publish(
        averages_table.stage_upsert(symbols.join(averages, "stock_sk"), ["stock_sk"])
    )


def update_ranking(warehouse: Warehouse, landed: DataFrame) -> None:
    """Merge a batch into the trailing three hours of bars and publish the updated ranking.

    The latest hour never decreases, so bars older than the window can be safely evicted.
    """
    state_table = warehouse.table(RECENT_OPENS)
    combined_opens = state_table.read().unionByName(
        _extract_batch_opens(warehouse, landed)
    )
    window_start = combined_opens.agg(
        subtract_hours(truncate_to_hour(F.max("price_time")), TRAILING_HOURS - 1)
    )
    recent_opens = combined_opens.filter(F.col("price_time") >= window_start.scalar())
    state_table.write(get_latest_per_key(recent_opens, BAR_KEY, [STREAM_SEQ]))
    ranking = rank_top_performers(
        build_company_hourly_stats(state_table.read(), warehouse.companies.read())
    )
    warehouse.table(LIVE_RANKING).write(ranking)


def stream_hourly_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update the stored hourly statistics from the price stream and return them."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    run_stream(
        "hourly_stats",
        data_dir,
        LONG_PRICES,
        warehouse,
        update_hourly_stats,
        trigger_interval,
    )
    return warehouse.table(LIVE_STATS).read().selectExpr(*DISPLAY_COLUMNS, "bars")


def stream_moving_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain and return a table of each company's latest open price and 13-bar moving average."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    run_stream(
        "moving_averages",
        data_dir,
        LONG_PRICES,
        warehouse,
        update_moving_averages,
        trigger_interval,
    )
    return warehouse.table(LIVE_AVERAGES).read().drop("stock_sk")


def stream_top_performers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Update the trailing three-hour ranking from the price stream and return it."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    run_stream(
        "top_performers",
        data_dir,
        LONG_PRICES,
        warehouse,
        update_ranking,
        trigger_interval,
    )
    return warehouse.table(LIVE_RANKING).read()


def _extract_batch_opens(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    return prepare_stream_bars(warehouse, landed).select(
        *BAR_KEY, "open_price", STREAM_SEQ
    )
