"""Loading company profiles into the company dimension."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.profiles import clean_profiles
from tickloom.operators.merge import get_latest_per_key, upsert
from tickloom.sources.landing import PROFILES, read_feed
from tickloom.sources.warehouse import COMPANY_ATTRIBUTES, TRIAL_RUN_TIME, Warehouse


def get_latest_profiles(profiles_df: DataFrame) -> DataFrame:
    """Clean the landed profiles and return the latest one for each symbol."""
    return get_latest_per_key(
        clean_profiles(profiles_df), ["stock_symbol"], ["ingest_seq"]
    )


def merge_companies(
    warehouse: Warehouse,
    changes_df: DataFrame,
    run_time: datetime,
    lineage_columns: Sequence[str] = (),
) -> None:
    """Upsert cleaned profiles, one per symbol, into the company dimension.

    An existing symbol keeps its surrogate key and has all attributes overwritten, even with null.
    A new symbol gets a key that no table uses, so it cannot match orphaned fact rows.
    ``lineage_columns`` names additional columns of ``changes_df`` to store.
    """
    source_df = changes_df.select(
        "stock_symbol",
        *COMPANY_ATTRIBUTES,
        F.lit(run_time).alias("inserted_at"),
        *lineage_columns
    )
    merged_df = upsert(
        warehouse.companies.read(),
        source_df,
        keys=["stock_symbol"],
        update=[*COMPANY_ATTRIBUTES, "inserted_at", *lineage_columns],
        surrogate_key="stock_sk",
        reserved_keys=warehouse.reserved_stock_keys().read(),
    )
    warehouse.companies.write(merged_df)


def load_profiles(
    warehouse: Warehouse, profiles_df: DataFrame, run_time: datetime
) -> None:
    """Upsert the latest landed profile for each symbol into the company dimension."""
    merge_companies(warehouse, get_latest_profiles(profiles_df), run_time)


def upsert_company(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Upsert the landed profiles into the company dimension and return the updated table."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    load_profiles(warehouse, read_feed(spark, data_dir, PROFILES), run_time)
    return warehouse.companies.read()
