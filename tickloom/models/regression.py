"""Ordinary least squares regression: daily trend lines per stock, and global linear models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY_SECONDS, HOUR_SECONDS, to_clock_seconds
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import DAY_KEY, PRICES

_SINGULARITY_TOLERANCE = 1e-9


def build_normal_equations(
    feature_cols: Sequence[str], target_col: str
) -> list[Column]:
    """Build the normal equation aggregates: ``gram`` (X'X, flattened) and ``moments`` (X'y)."""
    gram_sql = ", ".join(
        f"sum({left} * {right})" for left in feature_cols for right in feature_cols
    )
    moments_sql = ", ".join(
        f"sum({feature} * {target_col})" for feature in feature_cols
    )
    return [
        F.expr(f"array({gram_sql})").alias("gram"),
        F.expr(f"array({moments_sql})").alias("moments"),
    ]


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> Column:
    """Regress ``target_col`` on non-null features in one pass and return the prediction expression.

    The model has no intercept. Uninformative features get zero weight, and with no training data
    the prediction is zero.
    """
    gram, moments = train_df.agg(
        *build_normal_equations(feature_cols, target_col)
    ).first()
    if moments[0] is None:
        return F.lit(0.0)
    weights = np.linalg.lstsq(
        np.reshape(gram, (len(feature_cols), -1)), moments, rcond=1e-12
    )[0]
    # Round away floating-point noise from task summation order, so reruns give the same model.
    return sum(
        F.col(name) * weight
        for name, weight in zip(feature_cols, weights.round(6).tolist())
    )


def fit_price_trends(
    spark: SparkSession, data_dir: str, min_opens: int = 3
) -> DataFrame:
    """Regress positive open prices on hours since the first such open, per stock and day."""
    hour_of_day = to_clock_seconds("price_time") % DAY_SECONDS / HOUR_SECONDS
    return (
        read_table(spark, data_dir, PRICES)
        .filter("open_price > 0")
        .select(
            *DAY_KEY,
            hour_of_day.alias("x"),
            F.col("open_price").cast("double").alias("y"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("opens"),
            F.expr("min(y) = max(y)").alias("is_flat"),
            F.expr("if(min(y) = max(y), min(y), avg(y))").alias("mean_open"),
            F.expr("avg(x) - min(x)").alias("mean_hours"),
            F.expr("try_divide(covar_pop(x, y), var_pop(x))").alias("gradient"),
            F.expr(
                "try_divide(pow(covar_pop(x, y), 2), var_pop(x) * var_pop(y))"
            ).alias("fit"),
        )
        .filter(F.col("opens") >= min_opens)
        .selectExpr(
            *DAY_KEY,
            "opens",
            f"if(abs(gradient) <= {_SINGULARITY_TOLERANCE}, 0, gradient) AS slope",
            "mean_open - gradient * mean_hours AS intercept",
            f"if(is_flat, NULL, if(fit <= {_SINGULARITY_TOLERANCE}, 0, least(fit, 1))) AS r_squared",
        )
    )
