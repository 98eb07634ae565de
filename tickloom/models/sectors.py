"""Sector classification of companies from cash flow features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import as_column, constant_array
from tickloom.operators.ranking import SortOrder, with_ranks
from tickloom.operators.reshape import collect_pivot_labels
from tickloom.scratch import materialize
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import CASHFLOW, COMPANIES, get_metric_columns

TEST_SPLIT_MODULUS = 5


def build_cashflow_profiles(cashflow_df: DataFrame) -> DataFrame:
    """Build a scale-invariant cash flow feature array, ``profile``, for each stock.

    Each metric contributes the ratio of its mean to mean absolute operating cash flow, squashed
    with tanh, and a missing-value indicator that is set if the company never reports the metric.
    """
    means = [
        F.avg(as_column(metric).cast("double"))
        for metric in get_metric_columns(cashflow_df)
    ]
    ratios_sql = "transform(means, mean -> coalesce(tanh(try_divide(mean, scale)), 0d))"
    missing_flags_sql = "transform(means, mean -> double(mean IS NULL))"
    return (
        cashflow_df.groupBy("stock_sk")
        .agg(
            F.array(*means).alias("means"),
            F.expr("avg(abs(double(operating_cash_flow)))").alias("scale"),
        )
        .selectExpr("stock_sk", f"concat({ratios_sql}, {missing_flags_sql}) AS profile")
    )


def predict_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for every company with cash flow data, by multinomial logistic regression.

    Every fifth labelled company, in key order, is held out with ``role`` set to ``test``.
    """
    companies_df = materialize(
        read_table(spark, data_dir, COMPANIES)
        .selectExpr("stock_sk", "sector", "sector IS NOT NULL AS is_labelled")
        .join(
            build_cashflow_profiles(read_table(spark, data_dir, CASHFLOW)), "stock_sk"
        )
    )
    role = (
        F.when(~F.col("is_labelled"), "unlabelled")
        .when(F.col("number") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    rank_specs = {"number": SortOrder("stock_sk", F.asc)}
    ranked_df = with_ranks(companies_df, ["is_labelled"], rank_specs, ["stock_sk"])
    examples_df = materialize(ranked_df.withColumn("role", role)).withColumn(
        "features", array_to_vector("profile")
    )
    train_df = examples_df.filter("role = 'train'")
    sectors = collect_pivot_labels(train_df, "sector")
    labels = constant_array(sectors, "string")
    if len(sectors) > 1:
        classifier = LogisticRegression(family="multinomial", regParam=0.02, tol=1e-4)
        model = classifier.fit(
            train_df.withColumn("label", F.array_position(labels, F.col("sector")) - 1)
        )
        predictions_df = model.transform(examples_df)
    else:
        predictions_df = examples_df.withColumn("prediction", F.lit(0))
    predicted_sector = F.get(labels, F.col("prediction").cast("int"))
    return predictions_df.select(
        "stock_sk", "sector", "role", predicted_sector.alias("predicted_sector")
    )
