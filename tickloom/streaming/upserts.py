"""Streaming upserts from the feeds into the warehouse, tolerant of out-of-order rows."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.feeds.prices import resolve_bars
from tickloom.feeds.statements import metric_lines, statement_cells
from tickloom.functions.numbers import AMOUNT_TYPE, storable_amount
from tickloom.functions.text import normalize_text
from tickloom.operators.merge import get_latest_per_key
from tickloom.plans.cashflow import with_stock_key
from tickloom.plans.companies import get_latest_profiles, merge_companies
from tickloom.plans.prices import stage_bar_merge
from tickloom.sources.landing import LONG_PRICES, PROFILES, STATEMENTS
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import (
    BAR_KEY,
    BAR_MEASURES,
    COMPANY_ATTRIBUTES,
    QUARTER_KEY,
    Warehouse,
)
from tickloom.streaming.runner import STATE_FILE_ROWS, STREAM_SEQ, run_stream

# Use long rather than wide format, so new line items need no schema change while the stream runs.
CASHFLOW_CELLS = TableSpec(
    "live_cashflow_cells",
    f"stock_sk bigint, fiscal_date date, metric string, amount {AMOUNT_TYPE}, ingest_seq bigint",
    partition_by="quarter_start",
    partition_from="trunc(fiscal_date, 'quarter')",
    sort_by=QUARTER_KEY,
    file_rows=STATE_FILE_ROWS,
)
_CELL_COLUMNS = (*QUARTER_KEY, "metric", "amount", "ingest_seq")


def prepare_stream_bars(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Conform a batch of raw bars to the price fact schema, with a ``stream_seq`` column."""
    bars = resolve_bars(landed, warehouse.companies.read())
    return bars.withColumnRenamed("ingest_seq", STREAM_SEQ)


def merge_price_batch(warehouse: Warehouse, landed: DataFrame) -> None:
    """Upsert bars into the price fact table, skipping any with a newer version already stored."""
    now = F.lit(datetime.now(timezone.utc))
    bars = prepare_stream_bars(warehouse, landed).withColumn("inserted_at", now)
    warehouse.prices.publish(
        stage_bar_merge(warehouse.prices, bars, [STREAM_SEQ], STREAM_SEQ)
    )


def merge_profile_batch(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Upsert profiles into the company dimension, skipping symbols with a newer profile stored."""
    changes = get_latest_profiles(profiles).withColumnRenamed("ingest_seq", STREAM_SEQ)
    companies = warehouse.companies.read()
    if STREAM_SEQ in companies.columns:
        applied_seqs = companies.select(
            "stock_symbol", F.col(STREAM_SEQ).alias("applied_seq")
        )
        changes = changes.join(applied_seqs, "stock_symbol", "left").filter(
            f"applied_seq IS NULL OR applied_seq < {STREAM_SEQ}"
        )
    merge_companies(warehouse, changes, datetime.now(timezone.utc), [STREAM_SEQ])


def merge_statement_batch(warehouse: Warehouse, statements: DataFrame) -> None:
    """Merge statement lines, keeping only the cells of the latest statement per company and quarter.

    Cells with a null amount are also stored, to record that their statement supersedes older ones.
    """
    table = warehouse.table(CASHFLOW_CELLS)
    lines = metric_lines(statements).withColumn(
        "stock_symbol", normalize_text("stock_symbol")
    )
    keyed_lines = with_stock_key(lines, warehouse.companies.read(), ["ingest_seq"])
    batch_cells = statement_cells(keyed_lines).withColumn(
        "amount", storable_amount("amount")
    )
    affected_keys = batch_cells.select(*QUARTER_KEY).distinct()
    existing_cells = table.read(table.dates_of(batch_cells)).join(
        affected_keys, list(QUARTER_KEY), "left_semi"
    )
    combined_cells = existing_cells.select(*_CELL_COLUMNS).union(
        batch_cells.select(*_CELL_COLUMNS)
    )
    # After deduplication each quarter has one row per metric, so the window partitions are small.
    latest_seq = F.max("ingest_seq").over(Window.partitionBy(*QUARTER_KEY))
    merged_cells = (
        get_latest_per_key(
            combined_cells, [*QUARTER_KEY, "metric"], ["ingest_seq", "amount"]
        )
        .withColumn("winning_seq", latest_seq)
        .filter("ingest_seq = winning_seq")
    )
    table.publish(table.stage_upsert(merged_cells.select(*_CELL_COLUMNS), QUARTER_KEY))


def stream_upsert_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the price feed into the intraday fact table and return the updated table."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    run_stream("prices", data_dir, LONG_PRICES, warehouse, merge_price_batch, every)
    return warehouse.prices.read().select(*BAR_KEY, *BAR_MEASURES)


def stream_upsert_company(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream profiles into the company dimension and return the updated table."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    run_stream("companies", data_dir, PROFILES, warehouse, merge_profile_batch, every)
    return warehouse.companies.read().select(
        "stock_sk", "stock_symbol", *COMPANY_ATTRIBUTES
    )


def stream_upsert_cashflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream statement lines into the cash flow table and return the current non-null amounts."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    run_stream(
        "cashflow", data_dir, STATEMENTS, warehouse, merge_statement_batch, every
    )
    return (
        warehouse.table(CASHFLOW_CELLS)
        .read()
        .dropna(subset="amount")
        .select(*_CELL_COLUMNS)
    )
