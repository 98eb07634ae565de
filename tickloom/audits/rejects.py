"""Quarantine landed rows that the merges would otherwise drop silently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.prices import get_company_symbols
from tickloom.functions.text import (
    is_blank,
    to_metric_name,
    normalize_symbol,
    parse_iso_date,
    normalize_text,
)
from tickloom.operators.joins import lookup_join
from tickloom.sources.landing import LONG_PRICES, STATEMENTS, read_feed
from tickloom.sources.tables import TableSpec, read_table
from tickloom.sources.warehouse import CASHFLOW_RESERVED_COLUMNS, COMPANIES, Warehouse

PRICE_QUARANTINE = TableSpec(
    "quarantine_prices", f"{LONG_PRICES.schema}, reason string"
)


def find_rejected_bars(landed_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return the rows the price merge skips, with all columns and the first matching ``reason``."""
    reason = (
        F.when(is_blank("ticker"), "no_ticker")
        .when(F.isnull("datetime"), "no_time")
        .when(F.isnull("is_known"), "unknown_ticker")
    )
    keyed_df = landed_df.withColumn("symbol", normalize_symbol("ticker"))
    return (
        _with_is_known(keyed_df, get_company_symbols(companies_df))
        .select(*landed_df.columns, reason.alias("reason"))
        .dropna(subset="reason")
        .dropDuplicates(["ingest_seq"])
    )


def find_rejected_statement_lines(
    statements_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Return the statement lines that cannot be fully loaded.

    Each row keeps all its columns and adds the first matching ``reason`` and a ``bad_dates`` count.
    """
    date_labels = F.map_keys("amounts")
    bad_date_count = F.array_size(
        F.filter(date_labels, lambda label: parse_iso_date(label).isNull())
    )
    reason = (
        F.when(F.isnull("symbol"), "no_symbol")
        .when(F.coalesce(F.array_size(date_labels), F.lit(0)) == 0, "empty")
        .when(F.isnull("is_known"), "unknown_symbol")
        .when(
            to_metric_name("line_item").isin(*CASHFLOW_RESERVED_COLUMNS),
            "reserved_name",
        )
        .when(F.col("bad_dates") > 0, "bad_date")
    )
    keyed_df = statements_df.withColumn("symbol", normalize_text("stock_symbol"))
    return (
        _with_is_known(keyed_df, companies_df.selectExpr("stock_symbol AS symbol"))
        .withColumn("bad_dates", F.coalesce(bad_date_count, F.lit(0)).cast("bigint"))
        .select(*statements_df.columns, reason.alias("reason"), "bad_dates")
        .dropna(subset="reason")
        .dropDuplicates(["ingest_seq", "line_item"])
    )


def price_load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return landed bars with no ticker, no timestamp or no matching company."""
    rejected_df = find_rejected_bars(
        read_feed(spark, data_dir, LONG_PRICES), read_table(spark, data_dir, COMPANIES)
    )
    quarantined_df = Warehouse(spark, output_dir).save(
        PRICE_QUARANTINE.name, rejected_df
    )
    return quarantined_df.select("ingest_seq", "ticker", "datetime", "reason")


def cashflow_load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return statement lines that the merge would fully or partially drop."""
    rejected_df = find_rejected_statement_lines(
        read_feed(spark, data_dir, STATEMENTS), read_table(spark, data_dir, COMPANIES)
    )
    quarantined_df = Warehouse(spark, output_dir).save(
        "quarantine_statements", rejected_df
    )
    return quarantined_df.select(
        "ingest_seq", "line_item", "stock_symbol", "reason", "bad_dates"
    )


def _with_is_known(landed_df: DataFrame, known_symbols_df: DataFrame) -> DataFrame:
    lookup_df = (
        known_symbols_df.select("symbol").distinct().withColumn("is_known", F.lit(True))
    )
    return lookup_join(landed_df, lookup_df, ["symbol"], ["ingest_seq"], "left")
