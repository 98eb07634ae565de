"""Forecasting models that hold out the latest date for testing and train on all earlier dates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.bars import last_positive
from tickloom.functions.clock import (
    BAR_SECONDS,
    DAY_SECONDS,
    period_number,
    truncate_to_hour,
)
from tickloom.functions.numbers import clamp, price_ratio
from tickloom.models.regression import fit_linear
from tickloom.operators.joins import lookup_join
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, DAY_KEY, PRICES

# Hourly log returns beyond this are bad ticks or splits, and are treated as outliers in training.
_MAX_NORMAL_MOVE = 0.05
# Maximum log deviation of a forecast from its baseline, which keeps predictions finite.
_MAX_CORRECTION = 20.0
# Pseudo-counts that shrink effects with few observations towards zero.
_SLOT_PRIOR_BARS = 10
_DAY_PRIOR_BARS = 3


def forecast_next_hour_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's mean open price for each hour it traded on the latest date.

    The target is the log return of the mean open between consecutive traded hours. The features are
    the previous hour's last close and last open relative to its mean, and the lagged return.
    """
    # With one row per hour, the calendar bounds the partition size regardless of the bar count.
    stock_window = Window.partitionBy("stock_sk").orderBy("price_hour")
    previous_mean = F.lag("avg_open").over(stock_window)

    def log_ratio(price: Column) -> Column:
        return F.zeroifnull(F.log(price.cast("double") / previous_mean))

    hourly_df = materialize(
        read_table(spark, data_dir, PRICES)
        .groupBy("stock_sk", truncate_to_hour("price_time").alias("price_hour"))
        .agg(
            F.expr("sum(open_price) FILTER (WHERE open_price > 0)").alias("open_sum"),
            F.expr("count_if(open_price > 0)").alias("opens"),
            last_positive("open_price").alias("open"),
            last_positive("close_price").alias("close"),
        )
        .filter("opens > 0")
        .withColumn("avg_open", price_ratio("open_sum", "opens"))
        .select(
            "stock_sk",
            "price_hour",
            "avg_open",
            previous_mean.alias("previous_avg_open"),
            log_ratio(F.col("avg_open")).alias("move"),
            log_ratio(F.lag("close").over(stock_window)).alias("close_gap"),
            clamp(log_ratio(F.lag("open").over(stock_window)), _MAX_NORMAL_MOVE).alias(
                "open_gap"
            ),
            clamp(
                log_ratio(F.lag("avg_open", 2).over(stock_window)), _MAX_NORMAL_MOVE
            ).alias("reversal"),
        )
    )
    is_test = _is_latest_date(hourly_df, F.to_date("price_hour"))
    examples_df = hourly_df.filter("previous_avg_open IS NOT NULL")
    is_inlier = F.expr("least(abs(move), abs(move - close_gap))") < _MAX_NORMAL_MOVE
    feature_cols = ["close_gap", "open_gap", "reversal"]
    predicted_move = fit_linear(
        examples_df.filter(~is_test & is_inlier), feature_cols, "move"
    )
    predicted_open = F.col("previous_avg_open") * F.exp(
        clamp(predicted_move, _MAX_CORRECTION)
    )
    return examples_df.filter(is_test).select(
        "stock_sk",
        "price_hour",
        "avg_open",
        "previous_avg_open",
        predicted_open.alias("predicted_avg_open"),
    )


def forecast_bar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the volume of each bar on the latest date.

    Log volume is modelled as the stock's baseline, plus market-wide intraday seasonality, plus a
    learned weighting of the residuals of the stock's earlier bars on the same day.
    """
    slots_per_day = DAY_SECONDS // BAR_SECONDS
    bars_df = read_table(spark, data_dir, PRICES).filter("volume > 0")
    is_test = _is_latest_date(bars_df, F.col("price_date"))
    baselines_df = materialize(
        bars_df.filter(~is_test)
        .groupBy("stock_sk")
        .agg(F.avg(F.log("volume")).alias("level"))
    )
    centered_df = lookup_join(
        bars_df, baselines_df, ["stock_sk"], ["price_time"]
    ).withColumns(
        {
            "excess": F.log("volume") - F.col("level"),
            "slot": period_number("price_time", BAR_SECONDS) % slots_per_day,
        }
    )
    seasonality_df = materialize(
        centered_df.filter(~is_test)
        .groupBy("slot")
        .agg((F.sum("excess") / (F.count("*") + _SLOT_PRIOR_BARS)).alias("time_of_day"))
    )

    day_window = Window.partitionBy(*DAY_KEY).orderBy("price_time")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    residual = F.col("excess") - F.col("time_of_day")
    mean_residual = F.sum(residual).over(preceding_window) / (
        F.count("*").over(preceding_window) + _DAY_PRIOR_BARS
    )
    feature_cols = ["time_of_day", "day_so_far", "last_bar"]
    examples_df = (
        centered_df.join(
            F.broadcast(seasonality_df), "slot", "left"
        )  # At most 288 slots to broadcast.
        .fillna(0.0, "time_of_day")
        .withColumns(
            {"day_so_far": mean_residual, "last_bar": F.lag(residual).over(day_window)}
        )
        .fillna(0.0, feature_cols)
    )
    predicted_excess = fit_linear(examples_df.filter(~is_test), feature_cols, "excess")
    return examples_df.filter(is_test).select(
        *BAR_KEY,
        "volume",
        F.exp("level").alias("baseline_volume"),
        F.exp(F.col("level") + clamp(predicted_excess, _MAX_CORRECTION)).alias(
            "predicted_volume"
        ),
    )


def _is_latest_date(df: DataFrame, date_col: Column) -> Column:
    return date_col == F.lit(df.agg(F.max(date_col)).first()[0])
