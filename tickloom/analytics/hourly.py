"""Hourly price analytics: returns, historical rankings and percentile band breakouts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import subtract_hours, truncate_to_hour
from tickloom.functions.numbers import mean_percent_difference
from tickloom.operators.joins import lookup_join
from tickloom.reports.latest_hour import TRAILING_HOURS, with_performance_ranks
from tickloom.reports.statistics import HOUR_KEY, aggregate_stock_hours
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import COMPANIES, PRICES


def hour_over_hour_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in each company's mean open from its previous traded hour."""
    # One row per clock hour, so window partition size is bounded regardless of the bar count.
    stock_window = Window.partitionBy("stock_sk").orderBy("price_hour")
    lag_columns = {
        "previous_hour": "price_hour",
        "base_sum": "open_sum",
        "base_opens": "opens",
    }
    return_pct = mean_percent_difference("open_sum", "opens", "base_sum", "base_opens")
    return (
        _get_traded_hour_stats(spark, data_dir)
        .withColumns(
            {
                name: F.lag(column).over(stock_window)
                for name, column in lag_columns.items()
            }
        )
        .withColumn("return_pct", return_pct)
        .select("stock_symbol", "price_hour", "avg_open", "previous_hour", "return_pct")
    )


def top_performers_every_hour(
    spark: SparkSession, data_dir: str, top: int = 10, hours: int = TRAILING_HOURS
) -> DataFrame:
    """Rank the trailing ``hours`` as of each past hour, keeping the top rows by either rank."""
    hourly_stats = materialize(
        _get_traded_hour_stats(spark, data_dir).drop("bars", "open_price_p95")
    )
    window_ends = F.array(
        *(subtract_hours("price_hour", -offset) for offset in range(hours))
    )
    as_of_hours = materialize(
        hourly_stats.selectExpr("price_hour AS as_of_hour").distinct()
    )
    windowed = lookup_join(
        hourly_stats.withColumn("as_of_hour", F.explode(window_ends)),
        as_of_hours,
        ["as_of_hour"],
        HOUR_KEY,
    )
    return (
        with_performance_ranks(windowed, "as_of_hour")
        .filter(F.least("rank_highest_avg", "rank_lowest_p5") <= top)
        .selectExpr(
            "as_of_hour",
            "stock_symbol",
            "price_hour",
            "avg_open",
            "double(open_price_p5) AS open_price_p5",
            "rank_highest_avg",
            "rank_lowest_p5",
        )
    )


def percentile_band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a stock has an open price outside the previous hour's p5-p95 band."""
    bars = read_table(spark, data_dir, PRICES).filter("open_price IS NOT NULL")
    bands = aggregate_stock_hours(bars).select(
        "stock_sk",
        subtract_hours("price_hour", -1).alias("price_hour"),
        F.col("open_price_p5").alias("band_low"),
        F.col("open_price_p95").alias("band_high"),
    )
    return (
        bars.withColumn("price_hour", truncate_to_hour("price_time"))
        .join(bands, HOUR_KEY)
        .filter("open_price NOT BETWEEN band_low AND band_high")
        .groupBy(HOUR_KEY)
        .agg(
            F.min("band_low").cast("double").alias("band_low"),
            F.min("band_high").cast("double").alias("band_high"),
            F.expr("count_if(open_price > band_high)").alias("bars_above"),
            F.expr("count_if(open_price < band_low)").alias("bars_below"),
            F.min("price_time").alias("first_breakout"),
        )
    )


def _get_traded_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly statistics per company, using only bars with a non-null open price."""
    bars = read_table(spark, data_dir, PRICES).filter("open_price IS NOT NULL")
    symbols = read_table(spark, data_dir, COMPANIES).select("stock_sk", "stock_symbol")
    return aggregate_stock_hours(bars).join(symbols, "stock_sk")
