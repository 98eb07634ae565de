"""Risk metrics: volatility, drawdown and market beta. Prices are not adjusted for splits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR_SECONDS, period_number
from tickloom.functions.numbers import log_return, price_ratio
from tickloom.operators.joins import lookup_join
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import DAY_KEY, PRICES


def compute_hourly_log_returns(bars: DataFrame) -> DataFrame:
    """Compute log returns per stock and ``hour`` index from each hour's last positive close.

    An hour is omitted unless both it and the preceding hour have a positive close.
    """
    # One row per clock hour, so window partition size is bounded regardless of the bar count.
    stock_window = Window.partitionBy("stock_sk").orderBy("hour")
    return (
        bars.filter("close_price > 0")
        .groupBy("stock_sk", period_number("price_time", HOUR_SECONDS).alias("hour"))
        .agg(F.max_by("close_price", "price_time").alias("close"))
        .withColumns(
            {f"previous_{c}": F.lag(c).over(stock_window) for c in ("hour", "close")}
        )
        .filter("previous_hour = hour - 1")
        .select(
            "stock_sk",
            "hour",
            log_return("close", "previous_close").alias("log_return"),
        )
    )


def stock_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's bar-to-bar volatility, maximum drawdown and total return.

    Bars are first aggregated per stock and day. Cross-day values are then derived from the daily
    aggregates: the overnight return and the running peak at the start of each day.
    """
    day_window = Window.partitionBy(*DAY_KEY).orderBy("price_time")
    bar_return = log_return("close_price", F.lag("close_price").over(day_window))
    daily_stats = (
        read_table(spark, data_dir, PRICES)
        .filter("close_price > 0")
        .withColumns(
            {"step": bar_return, "peak": F.max("close_price").over(day_window)}
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("closes"),
            F.min_by("close_price", "price_time").alias("first_close"),
            F.max_by("close_price", "price_time").alias("last_close"),
            F.min("close_price").alias("lowest"),
            F.max("close_price").alias("highest"),
            F.min(price_ratio("close_price", "peak")).alias("share_of_peak"),
            F.zeroifnull(F.avg("step")).alias("mean_step"),
            F.zeroifnull(F.var_pop("step")).alias("step_variance"),
        )
    )

    stock_window = Window.partitionBy("stock_sk").orderBy("price_date")
    prior_days = stock_window.rowsBetween(Window.unboundedPreceding, -1)
    all_days = stock_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    growth = price_ratio(
        F.last("last_close").over(all_days), F.first("first_close").over(all_days)
    )
    cross_day_stats = daily_stats.withColumns(
        {
            "entry_step": log_return(
                "first_close", F.lag("last_close").over(stock_window)
            ),
            "share_of_old_peak": price_ratio(
                "lowest", F.max("highest").over(prior_days)
            ),
            "growth": growth,
            "steps": F.sum("closes").over(all_days) - 1,
        }
    ).withColumn("overall_mean", F.try_divide(F.log("growth"), "steps"))
    squared_deviations = """(closes - 1) * (step_variance + pow(mean_step - overall_mean, 2))
        + coalesce(pow(entry_step - overall_mean, 2), 0)"""
    variance = f"sum({squared_deviations}) / if(max(steps) >= 2, max(steps) - 1, NULL)"
    return cross_day_stats.groupBy("stock_sk").agg(
        F.sum("closes").alias("closes"),
        F.sqrt(F.expr(variance)).alias("volatility"),
        (1 - F.min(F.least("share_of_peak", "share_of_old_peak"))).alias(
            "max_drawdown"
        ),
        (F.max("growth") - 1).alias("total_return"),
    )


def market_beta(spark: SparkSession, data_dir: str, min_hours: int = 3) -> DataFrame:
    """Compute each stock's beta and correlation against the equal-weighted hourly market return."""
    returns = materialize(
        compute_hourly_log_returns(read_table(spark, data_dir, PRICES))
    )
    market = materialize(
        returns.groupBy("hour").agg(F.avg("log_return").alias("market_return"))
    )
    return (
        lookup_join(returns, market, ["hour"], ["stock_sk"])
        .groupBy("stock_sk")
        .agg(
            F.count("*").alias("hours"),
            F.covar_samp("log_return", "market_return").alias("covariance"),
            F.var_samp("market_return").alias("market_variance"),
            F.var_samp("log_return").alias("own_variance"),
            F.expr("min(market_return) < max(market_return)").alias("market_moves"),
            F.expr("min(log_return) < max(log_return)").alias("stock_moves"),
        )
        .filter(F.col("hours") >= min_hours)
        .selectExpr(
            "stock_sk",
            "hours",
            "if(market_moves, if(stock_moves, covariance / market_variance, 0), NULL) AS beta",
            """if(market_moves AND stock_moves,
                  covariance / sqrt(market_variance * own_variance), NULL) AS correlation""",
        )
    )
