"""Scheduled job that loads landed data and publishes the reports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.companies import load_profiles
from tickloom.plans.prices import load_bars
from tickloom.reports.latest_hour import (
    compute_hourly_returns,
    read_recent_stats,
    rank_top_performers,
)
from tickloom.reports.moving_average import compute_moving_averages
from tickloom.reports.statistics import HOURLY_STATS, refresh_stats
from tickloom.session import run_concurrently
from tickloom.sources.landing import (
    LONG_PRICES,
    PROFILES,
    validate_feed_files,
    read_feed,
)
from tickloom.sources.warehouse import TRIAL_RUN_TIME, Warehouse


def publish_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the three reports from the current tables and return them keyed by table name."""
    stats = warehouse.table(HOURLY_STATS)
    bars = warehouse.prices.read()
    companies = warehouse.companies.read()
    report_builders = {
        "report_moving_average": lambda: compute_moving_averages(bars, companies),
        "report_hourly_return": lambda: compute_hourly_returns(stats.read()),
        "report_top_performers": lambda: rank_top_performers(read_recent_stats(stats)),
    }

    def publish(name: str) -> DataFrame:
        return warehouse.save(name, report_builders[name]())

    published = run_concurrently(
        warehouse.spark, *(partial(publish, name) for name in report_builders)
    )
    return dict(zip(report_builders, published))


def load_refresh_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Upsert companies and bars, refresh the statistics and publish the three reports.

    Returns the published top performers report joined with the published hourly returns.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    profiles = read_feed(spark, data_dir, PROFILES)
    bars = read_feed(spark, data_dir, LONG_PRICES)
    validate_feed_files(bars)
    load_profiles(warehouse, profiles, run_time)
    load_bars(warehouse, [bars], run_time)
    refresh_stats(warehouse)
    reports = publish_reports(warehouse)

    join_keys = ["stock_symbol", "price_hour"]
    ranking = reports["report_top_performers"]
    returns = reports["report_hourly_return"].select(*join_keys, "hourly_return")
    return ranking.join(returns, join_keys).select(*ranking.columns, "hourly_return")
