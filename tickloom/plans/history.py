"""SCD Type 2 history for the company dimension, which itself stores only the latest profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.profiles import clean_profiles
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import get_latest_per_key
from tickloom.operators.series import with_previous_values
from tickloom.scratch import materialize
from tickloom.sources.landing import PROFILE_ARCHIVE, read_feed
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import COMPANY_ATTRIBUTES, Warehouse

COMPANY_HISTORY = TableSpec("dim_company_history")

_FETCH_MICROS = (
    "bigint(cast(fetched_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(20,6)) * 1000000)"
)


def build_validity_periods(archive_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return one row for each period during which a symbol's attributes were unchanged."""
    keys = ["stock_symbol"]
    profiles_df = clean_profiles(archive_df, "fetched_at")
    snapshots_df = get_latest_per_key(
        profiles_df, [*keys, "fetched_at"], ["ingest_seq"]
    )
    snapshots_df = materialize(snapshots_df.withColumn("moment", F.expr(_FETCH_MICROS)))
    period_starts_df = materialize(
        with_previous_values(snapshots_df, keys, "moment", COMPANY_ATTRIBUTES)
        .filter(~F.col("previous").eqNullSafe(F.struct(*COMPANY_ATTRIBUTES)))
        .selectExpr(
            *keys, "fetched_at AS valid_from", "-moment AS age", *COMPANY_ATTRIBUTES
        )
    )
    # Ordering by age reverses time, so the lag acts as a lead and returns the next period's start.
    periods_df = with_previous_values(period_starts_df, keys, "age", ["valid_from"])
    stock_keys_df = companies_df.groupBy(keys).agg(F.min("stock_sk").alias("stock_sk"))
    return lookup_join(
        periods_df, stock_keys_df, keys, ["valid_from"], "left"
    ).selectExpr(
        *keys,
        "valid_from",
        "previous.valid_from AS valid_to",
        "stock_sk",
        *COMPANY_ATTRIBUTES
    )


def company_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the validity periods of each company's profile versions.

    A period starts whenever an archived snapshot differs from the previously fetched one.
    ``valid_to`` is the start of the next period (exclusive), or null for the current period. Among
    snapshots with the same fetch time, the last ingested is used. The dimension is not modified.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    archive_df = read_feed(spark, data_dir, PROFILE_ARCHIVE)
    history_table = warehouse.table(COMPANY_HISTORY)
    history_table.write(build_validity_periods(archive_df, warehouse.companies.read()))
    return history_table.read()
