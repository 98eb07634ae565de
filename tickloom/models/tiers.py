"""K-means clustering of stocks into tiers by price level, volume and trading frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import DAY_KEY, PRICES

FEATURES = ("price", "volume", "activity")

# Features are log-scale averages. A standard deviation below this is floating-point summation error.
_ROUNDING_TOLERANCE = 1e-11


def cluster_stocks(
    spark: SparkSession, data_dir: str, tiers: int = 5, seed: int = 1
) -> DataFrame:
    """Return each stock's k-means cluster and its z-scores of log price, volume and bars per day."""
    stock_stats_df = materialize(
        read_table(spark, data_dir, PRICES)
        .filter("open_price > 0 AND volume > 0")
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("bars"),
            F.sum(F.log("open_price")).alias("log_prices"),
            F.sum(F.log("volume")).alias("log_volumes"),
        )
        .groupBy("stock_sk")
        .agg(
            F.expr("sum(log_prices) / sum(bars)").alias("price"),
            F.expr("sum(log_volumes) / sum(bars)").alias("volume"),
            F.log(F.avg("bars")).alias("activity"),
        )
    )
    means, stddevs = stock_stats_df.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if (stddev or 0) > _ROUNDING_TOLERANCE
    }
    scaled_df = stock_stats_df.select(
        "stock_sk",
        *(z_scores.get(name, F.lit(0.0)).alias(f"z_{name}") for name in FEATURES),
    )
    if not z_scores:
        return scaled_df.withColumn("cluster", F.lit(0))
    features_df = scaled_df.withColumn(
        "features", array_to_vector(F.array(scaled_df.columns[1:]))
    )
    model = KMeans(
        k=tiers, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
