"""Load the provider's raw JSON responses into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.responses import read_profile_responses, read_statement_responses
from tickloom.plans.cashflow import load_line_items
from tickloom.plans.companies import load_profiles
from tickloom.session import run_concurrently
from tickloom.sources.warehouse import (
    COMPANY_ATTRIBUTES,
    TRIAL_RUN_TIME,
    Warehouse,
    unpivot_metrics,
)


def load_raw_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Upsert raw profile responses, then raw statement lines, and return totals per company.

    Malformed lines are quarantined. Each statement line is a separate partial update: it sets
    only the metrics it contains and leaves the quarter's other metrics unchanged.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    profiles, line_items = run_concurrently(
        spark,
        lambda: read_profile_responses(spark, data_dir, warehouse),
        lambda: read_statement_responses(spark, data_dir, warehouse),
    )
    load_profiles(warehouse, profiles, run_time)
    load_line_items(warehouse, line_items, run_time)

    fact = warehouse.cashflow.read()
    quarter_counts = fact.groupBy("stock_sk").agg(F.count("*").alias("quarters"))
    amount_count = F.count("amount").alias("filled_cells")
    amount_sum = F.sum("amount").alias("amount_sum")
    return (
        warehouse.companies.read()
        .join(quarter_counts, "stock_sk", "left")
        .join(
            unpivot_metrics(fact).groupBy("stock_sk").agg(amount_count, amount_sum),
            "stock_sk",
            "left",
        )
        .fillna(0, ["quarters", "filled_cells"])
        .select(
            "stock_symbol",
            *COMPANY_ATTRIBUTES,
            "quarters",
            "filled_cells",
            "amount_sum"
        )
    )
