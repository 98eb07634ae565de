"""Exactly-once archiving of the raw price stream."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.prices import has_bar_key
from tickloom.operators.reshape import union_by_exact_name
from tickloom.sources.landing import LONG_PRICES
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import run_stream

ARCHIVE = TableSpec(
    "price_archive",
    LONG_PRICES.schema,
    partition_by="fetch_date",
    partition_from="to_date(fetched_at)",
    sort_by=("ingest_seq",),
)
QUARANTINE = replace(ARCHIVE, name="quarantine_price_stream")


def archive_batch(warehouse: Warehouse, landed: DataFrame) -> None:
    """Append a micro-batch's new records to the archive, quarantining those without a bar key.

    Duplicates share the original's fetch time, so deduplication only scans the batch's partitions.
    """
    dates = warehouse.table(ARCHIVE).dates_of(landed)
    for spec, condition in ((ARCHIVE, has_bar_key()), (QUARANTINE, ~has_bar_key())):
        table = warehouse.table(spec)
        deduplicated_df = landed.filter(condition).dropDuplicates(["ingest_seq"])
        table.append(deduplicated_df.join(table.read(dates), "ingest_seq", "left_anti"))


def stream_archive_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Archive the price stream by fetch date and return a summary per destination and date."""
    warehouse = Warehouse(spark, output_dir)
    run_stream("archive", data_dir, LONG_PRICES, warehouse, archive_batch, interval)
    combined_df = union_by_exact_name(
        warehouse.table(ARCHIVE).read().withColumn("destination", F.lit("archive")),
        warehouse.table(QUARANTINE)
        .read()
        .withColumn("destination", F.lit("quarantine")),
    )
    return combined_df.groupBy("destination", "fetch_date").agg(
        F.count("*").alias("deliveries"),
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.count_distinct("ticker").alias("tickers"),
    )
