"""Price bar transformations: daily aggregation, fixed-interval resampling and split adjustment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.bars import split_ratio, total_volume
from tickloom.functions.clock import BAR_SECONDS, to_clock_seconds, period_start
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import BAR_KEY, DAY_KEY, PRICES


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each stock's bars into daily OHLCV, dividends and volume-weighted average price.

    All price and volume aggregates ignore nulls. A total volume that overflows 64 bits is null.
    """
    vwap_weight = F.expr(
        "if(close_price IS NOT NULL AND volume > 0, double(volume), NULL)"
    )

    def time_if_not_null(price_column: str) -> Column:
        return F.when(F.isnotnull(price_column), F.col("price_time"))

    return (
        read_table(spark, data_dir, PRICES)
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open_price", time_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", time_if_not_null("close_price")).alias(
                "close_price"
            ),
            total_volume().alias("volume"),
            F.sum("dividends").alias("dividends"),
            (F.sum(F.col("close_price") * vwap_weight) / F.sum(vwap_weight)).alias(
                "vwap"
            ),
        )
    )


def fill_bar_grid(
    spark: SparkSession, data_dir: str, step_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Forward-fill each stock's open price onto a regular time grid (five minutes by default).

    The grid spans each day's first to last non-null open. Each bar is exploded into the grid
    points up to the next bar, which avoids a join against a separate grid table.
    """
    next_bar_second = F.lead("second").over(
        Window.partitionBy(*DAY_KEY).orderBy("second")
    )
    return (
        read_table(spark, data_dir, PRICES)
        .filter("open_price IS NOT NULL")
        .withColumn("second", to_clock_seconds("price_time"))
        .withColumn("held_until", F.coalesce(next_bar_second - 1, "second"))
        .withColumn(
            "first_mark", F.expr(f"(second + {step_seconds - 1}) div {step_seconds}")
        )
        .withColumn("last_mark", F.expr(f"held_until div {step_seconds}"))
        .filter("first_mark <= last_mark")
        .withColumn("mark", F.explode(F.sequence("first_mark", "last_mark")))
        .select(
            "stock_sk",
            period_start("mark", step_seconds).alias("grid_time"),
            "open_price",
            F.col("price_time").alias("source_time"),
        )
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each bar's prices and volume by the product of its stock's subsequent split ratios.

    The adjustment factor is constant within a day unless that day has a split, so only bars on
    split days need to be sorted.
    """

    def subsequent_product(ratio: Column, *keys: str, order: str) -> Column:
        descending_window = Window.partitionBy(*keys).orderBy(F.desc(order))
        product = F.product(ratio).over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(product, F.lit(1.0))

    bars = read_table(spark, data_dir, PRICES)
    affected_days = materialize(
        bars.groupBy(*DAY_KEY)
        .agg(F.product(split_ratio()).alias("day_ratio"))
        .withColumn(
            "split_factor",
            subsequent_product(F.col("day_ratio"), "stock_sk", order="price_date"),
        )
        .filter("day_ratio IS NOT NULL OR split_factor != 1")
    )
    with_daily_factor = bars.join(affected_days, list(DAY_KEY), "left").withColumn(
        "split_factor", F.coalesce("split_factor", F.lit(1.0))
    )
    split_day_bars = with_daily_factor.filter("day_ratio IS NOT NULL").withColumn(
        "split_factor",
        F.col("split_factor")
        * subsequent_product(split_ratio(), *DAY_KEY, order="price_time"),
    )
    return split_day_bars.unionByName(
        with_daily_factor.filter("day_ratio IS NULL")
    ).selectExpr(
        *BAR_KEY,
        "split_factor",
        "try_divide(double(open_price), split_factor) AS adj_open",
        "try_divide(double(close_price), split_factor) AS adj_close",
        "volume * split_factor AS adj_volume",
    )
