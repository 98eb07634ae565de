"""Latent factor model of hourly stock returns, fitted by sparse matrix factorization."""

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.risk import compute_hourly_log_returns
from tickloom.functions.clock import HOUR_SECONDS, period_start
from tickloom.models.regression import build_normal_equations
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import assign_surrogate_keys
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import PRICES

# ALS holds a block in memory and shuffles data between all pairs of blocks.
_RETURNS_PER_BLOCK = 20_000_000


def return_factor_model(
    spark: SparkSession, data_dir: str, factor_count: int = 3, iterations: int = 8
) -> DataFrame:
    """Fit a factor model and add the loadings, factors and fitted value to each hourly return.

    Alternating least squares (ALS) learns the stock loadings from the observed returns. Each hour's
    factors are then refitted against those loadings in double precision, without regularization.
    """
    factor_ids = range(1, factor_count + 1)
    loading_cols, factor_cols = (
        [f"{prefix}_{n}" for n in factor_ids] for prefix in ("loading", "factor")
    )
    returns_df = materialize(
        compute_hourly_log_returns(read_table(spark, data_dir, PRICES))
    )
    loadings_df = _fit_loadings(returns_df, factor_count, iterations).toDF(
        "stock_sk", *loading_cols
    )
    with_loadings_df = returns_df.join(loadings_df, "stock_sk")
    factors_df = materialize(
        with_loadings_df.groupBy("hour")
        .agg(*build_normal_equations(loading_cols, "log_return"))
        .withColumn(
            "solution",
            F.pandas_udf(_solve_normal_equations, "array<double>")("gram", "moments"),
        )
        .selectExpr(
            "hour", *(f"solution[{n}] AS {name}" for n, name in enumerate(factor_cols))
        )
    )
    fitted_sql = " + ".join(
        f"{loading} * {factor}" for loading, factor in zip(loading_cols, factor_cols)
    )
    return lookup_join(with_loadings_df, factors_df, ["hour"], ["stock_sk"]).select(
        "stock_sk",
        period_start("hour", HOUR_SECONDS).alias("price_hour"),
        "log_return",
        *loading_cols,
        *factor_cols,
        F.expr(fitted_sql).alias("fitted_return"),
    )


def _fit_loadings(
    returns_df: DataFrame, factor_count: int, iterations: int
) -> DataFrame:
    """Fit ALS and return ``stock_sk`` with one loading column per factor."""
    stocks_df = returns_df.select("stock_sk").distinct()
    row_count, rms_return = returns_df.selectExpr(
        "count(*)", "sqrt(avg(pow(log_return, 2)))"
    ).first()
    if not rms_return:
        return stocks_df.selectExpr(
            "stock_sk", *(f"0d AS none_{n}" for n in range(factor_count))
        )
    # ALS requires 32-bit ids, and its regularization assumes values of roughly unit scale.
    stock_ids_df = materialize(assign_surrogate_keys(stocks_df, ["stock_sk"], "id"))
    ratings_df = returns_df.join(stock_ids_df, "stock_sk").select(
        F.col("id").cast("int").alias("user"),
        F.col("hour").cast("int").alias("item"),
        (F.col("log_return") / rms_return).alias("rating"),
    )
    als = ALS(rank=factor_count, maxIter=iterations, regParam=0.01, seed=1)
    parallelism = returns_df.sparkSession.sparkContext.defaultParallelism
    model = als.setNumBlocks(max(parallelism, row_count // _RETURNS_PER_BLOCK)).fit(
        ratings_df
    )
    loading_exprs = (
        f"double(features[{n}]) AS loading_{n}" for n in range(factor_count)
    )
    return materialize(
        model.userFactors.join(stock_ids_df, "id").selectExpr(
            "stock_sk", *loading_exprs
        )
    )


def _solve_normal_equations(gram: pd.Series, moments: pd.Series) -> pd.Series:
    """Solve a batch of normal equations. Hours with too few stocks get the minimum-norm solution."""
    rhs = np.stack(moments)[:, :, np.newaxis]
    lhs = np.stack(gram).reshape(len(rhs), rhs.shape[1], -1)
    return pd.Series(
        list((np.linalg.pinv(lhs, rcond=1e-12, hermitian=True) @ rhs)[:, :, 0])
    )
