"""Reports computed relative to the latest hour in the materialized statistics.

The latest hour is derived from the data, not the system clock, and is the same for all companies.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import format_timestamp, parse_hour, subtract_hours
from tickloom.functions.numbers import exact_mean, mean_percent_difference
from tickloom.operators.ranking import SortOrder, with_ranks
from tickloom.reports.statistics import (
    HOUR_KEY,
    HOURLY_STATS,
    DISPLAY_COLUMNS,
    refresh_stats,
)
from tickloom.sources.tables import Table
from tickloom.sources.warehouse import Warehouse, find_published_table

TRAILING_HOURS = 3

_HOURS_IN_SHORTEST_MONTH = 28 * 24


def get_latest_hour(stats: DataFrame, hours_before: int = 0) -> Column:
    """Return the max ``price_hour`` minus ``hours_before`` as a scalar subquery, evaluated once."""
    hour = subtract_hours(parse_hour(F.max("price_hour")), hours_before)
    return stats.agg(format_timestamp(hour)).scalar()


def filter_trailing_hours(stats: DataFrame, hours: int = TRAILING_HOURS) -> DataFrame:
    """Filter to the trailing clock hours, counting hours without data, and add ``first_hour``."""
    with_first_hour = stats.withColumn("first_hour", get_latest_hour(stats, hours - 1))
    return with_first_hour.filter("price_hour >= first_hour")


def read_recent_stats(stats: Table, hours: int = TRAILING_HOURS) -> DataFrame:
    """Read only the monthly statistics partitions that can contain the trailing hours."""
    num_months = math.ceil((hours - 1) / _HOURS_IN_SHORTEST_MONTH) + 1
    return stats.read(stats.dates()[-num_months:])


def with_performance_ranks(stats: DataFrame, partition_col: str) -> DataFrame:
    """Rank company-hours per ``partition_col`` by highest mean open and by lowest 5th percentile.

    Nulls sort above any price, so an hour without opens ranks first by mean and last by percentile.
    """
    sort_orders = {
        "rank_highest_avg": SortOrder("exact_mean", F.desc_nulls_first),
        "rank_lowest_p5": SortOrder("open_price_p5", F.asc_nulls_last),
    }
    with_mean = stats.withColumn("exact_mean", exact_mean("open_sum", "opens"))
    return with_ranks(with_mean, [partition_col], sort_orders, spread_by=HOUR_KEY).drop(
        "exact_mean"
    )


def rank_top_performers(stats: DataFrame, hours: int = TRAILING_HOURS) -> DataFrame:
    """Rank all company-hours in the trailing window together by price level, sorted by rank."""
    ranked = with_performance_ranks(filter_trailing_hours(stats, hours), "first_hour")
    rank_cols = ("rank_highest_avg", "rank_lowest_p5")
    return (
        ranked.selectExpr(*DISPLAY_COLUMNS, *rank_cols)
        .drop("open_price_p95")
        .orderBy(*rank_cols)
    )


def compute_hourly_returns(stats: DataFrame) -> DataFrame:
    """Compute the percent difference of each hour's mean open from the company's latest-hour mean.

    This is not an hour-over-hour change: a stock that has since risen shows a negative value. The
    result is null for all rows of a company whose latest-hour mean is missing or zero.
    """
    baselines = stats.filter(F.col("price_hour") == get_latest_hour(stats)).selectExpr(
        "stock_sk",
        "avg_open AS latest_avg_open",
        "open_sum AS base_sum",
        "opens AS base_opens",
    )
    percent_diff = mean_percent_difference(
        "open_sum", "opens", "base_sum", "base_opens"
    )
    return (
        stats.join(baselines, "stock_sk", "left")
        .withColumn("hourly_return", percent_diff)
        .selectExpr(*DISPLAY_COLUMNS, "latest_avg_open", "hourly_return")
        .orderBy("price_hour", F.desc_nulls_first("hourly_return"))
    )


def hourly_return_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each company-hour's percent difference from the latest hour, using stored stats."""
    return compute_hourly_returns(
        _get_or_build_stats(spark, data_dir, output_dir).read()
    )


def top_performers_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report both ranks for each company-hour in the last three hours, using stored stats."""
    return rank_top_performers(
        read_recent_stats(_get_or_build_stats(spark, data_dir, output_dir))
    )


def _get_or_build_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Table:
    """Return the stats in ``output_dir`` or ``data_dir``, even if stale; build them if missing."""
    existing_stats = find_published_table(spark, HOURLY_STATS, output_dir, data_dir)
    return existing_stats or refresh_stats(Warehouse(spark, output_dir, data_dir))
