"""Open price distributions: sigma-clipped means and approximate percentile bands."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import PRICE_TYPE, price_ratio
from tickloom.operators.joins import lookup_join
from tickloom.reports.statistics import PERCENTILE_BANDS
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import COMPANIES, DAY_KEY, PRICES, Warehouse

CLIP_STDDEVS = 3

# Rank error is about 0.1% for ``percentile_approx`` and 0.4% for the KLL sketch.
_PERCENTILE_ACCURACY = 1_000
_SKETCH_SIZE = 800

_MICROS_PER_UNIT = 1_000_000
_CLIPPED_FIELDS = {
    "kept": "bigint",
    "removed": "bigint",
    "rounds": "bigint",
    "avg_open": "double",
    "min_open": "bigint",
    "max_open": "bigint",
}


def clipped_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily mean open price after sigma clipping.

    Prices more than three standard deviations from the mean are removed iteratively until no
    outliers remain; ``rounds`` counts the iterations that removed at least one. Native aggregates
    rule out outliers for most days, so only the remaining days go through the pandas UDF. All
    iterations for a day (at most 86,400 prices) run in a single task.
    """

    @F.pandas_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _CLIPPED_FIELDS.items())
    )
    def sigma_clip_udf(daily_prices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_sigma_clip_day, daily_prices), columns=list(_CLIPPED_FIELDS)
        )

    opens = _read_open_prices(spark, data_dir)
    daily_stats = materialize(compute_daily_stats(opens))
    days_to_clip = daily_stats.where("is_doubtful").select(*DAY_KEY)
    price_micros = (F.col("open_price") * _MICROS_PER_UNIT).cast("bigint")
    clipped = (
        opens.join(days_to_clip, list(DAY_KEY), "left_semi")
        .groupBy(*DAY_KEY)
        .agg(sigma_clip_udf(F.collect_list(price_micros)).alias("clipped"))
        .select(*DAY_KEY, "clipped.*")
        .withColumns(
            {
                n: F.expr(f"cast({n} * 0.000001 AS {PRICE_TYPE})")
                for n in ("min_open", "max_open")
            }
        )
    )
    return clipped.unionByName(
        daily_stats.where("NOT is_doubtful").select(clipped.columns)
    )


def compute_daily_stats(opens: DataFrame) -> DataFrame:
    """Compute unclipped daily statistics; ``is_doubtful`` flags days that may have outliers."""
    # Skip clipping only if the largest deviation is below the limit by more than rounding error.
    max_deviation = F.expr("greatest(max_open - avg_open, avg_open - min_open)")
    tolerance = F.expr("greatest(abs(min_open), abs(max_open)) * 1e-9")
    limit = F.col("deviation") * CLIP_STDDEVS - tolerance
    stats = opens.groupBy(*DAY_KEY).agg(
        F.count("*").alias("kept"),
        *(F.lit(0).cast("bigint").alias(name) for name in ("removed", "rounds")),
        price_ratio(F.sum("open_price"), F.count("*")).alias("avg_open"),
        F.min("open_price").alias("min_open"),
        F.max("open_price").alias("max_open"),
        F.stddev_samp("open_price").alias("deviation"),
    )
    return stats.withColumn(
        "is_doubtful", F.expr("min_open < max_open") & (max_deviation >= limit)
    )


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's all-time p5, p50 and p95 open price, within 0.1% rank error."""
    percentiles = (5, 50, 95)
    bands = F.percentile_approx(
        F.col("open_price").cast("double"),
        [p / 100 for p in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        _read_open_prices(spark, data_dir)
        .groupBy("stock_sk")
        .agg(F.count("*").alias("opens"), bands.alias("bands"))
        .join(read_table(spark, data_dir, COMPANIES), "stock_sk")
        .selectExpr(
            "stock_symbol",
            "opens",
            *(f"bands[{i}] AS open_price_p{p}" for i, p in enumerate(percentiles)),
        )
    )


def build_daily_sector_sketches(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Build a count and a mergeable, bounded-size KLL sketch of opens per sector and date."""
    sectors = companies.select("stock_sk", "sector")
    sketch = F.kll_sketch_agg_double(F.col("open_price").cast("double"), _SKETCH_SIZE)
    return (
        lookup_join(
            bars.where("open_price IS NOT NULL"), sectors, ["stock_sk"], ["price_time"]
        )
        .groupBy("sector", "price_date")
        .agg(F.count("*").alias("opens"), sketch.alias("sketch"))
    )


def compute_weekly_bands(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into percentile bands per sector and week (starting on Monday)."""
    bands = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100))
        for name, percentile in PERCENTILE_BANDS.items()
    }
    return (
        sketches.groupBy("sector", F.trunc("price_date", "week").alias("week_start"))
        .agg(
            F.sum("opens").alias("opens"),
            F.count("*").alias("days"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(bands)
        .drop("sketch")
    )


def approx_weekly_sector_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a sketch per sector and date, then compute weekly bands from the saved sketches."""
    sketches = build_daily_sector_sketches(
        read_table(spark, data_dir, PRICES), read_table(spark, data_dir, COMPANIES)
    )
    return compute_weekly_bands(
        Warehouse(spark, output_dir).save("sector_open_sketches", sketches)
    )


def _read_open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRICES).where("open_price IS NOT NULL")


def _sigma_clip_day(millionths: np.ndarray) -> tuple:
    """Sigma-clip both tails of one day's prices, using integers for exact boundary checks."""
    prices, iterations = np.sort(millionths), 0
    while True:
        count, min_price = len(prices), int(prices[0])
        offsets = prices - min_price
        if int(offsets[-1]) ** 2 * count >= 2**63:
            offsets = offsets.astype(object)
        total = int(offsets.sum())
        sum_squares = int(offsets @ offsets)
        # The limit is the maximum allowed distance from the mean, scaled by the count.
        scaled_variance = count * (count * sum_squares - total * total)
        limit = math.isqrt(CLIP_STDDEVS**2 * scaled_variance // max(count - 1, 1))
        lower = min_price - (limit - total) // count
        upper = min_price + (total + limit) // count
        inliers = prices[
            np.searchsorted(prices, lower) : np.searchsorted(prices, upper, "right")
        ]
        if len(inliers) == count:
            mean = (min_price * count + total) / (count * _MICROS_PER_UNIT)
            return (
                count,
                len(millionths) - count,
                iterations,
                mean,
                prices[0],
                prices[-1],
            )
        prices, iterations = inliers, iterations + 1
