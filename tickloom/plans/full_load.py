"""The end-to-end load from the landing directory into the three warehouse tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.prices import melt_prices
from tickloom.feeds.watchlist import filter_by_watchlist
from tickloom.functions.columns import constant_array
from tickloom.plans.cashflow import load_statements
from tickloom.plans.companies import load_profiles
from tickloom.plans.prices import load_bars
from tickloom.session import run_concurrently
from tickloom.sources.landing import (
    LONG_PRICES,
    PROFILES,
    STATEMENTS,
    WATCHLIST,
    validate_feed_files,
    read_feed,
)
from tickloom.sources.warehouse import TRIAL_RUN_TIME, Warehouse


def run_load(
    landing_dir: str,
    warehouse: Warehouse,
    symbols: DataFrame | Sequence[str] | None,
    run_time: datetime,
    with_wide_prices: bool = True,
) -> None:
    """Load profiles first, then statements and bars, so that facts can reference new companies.

    All feeds are validated before anything is written. Each table is published atomically and each
    merge is idempotent, so an interrupted load can be completed by rerunning it.

    Args:
        landing_dir: The directory containing the feeds.
        warehouse: The tables to merge into.
        symbols: The symbols to load, as a list or a DataFrame of ``stock_symbol``. None loads all.
        run_time: The timestamp to write to ``inserted_at``.
        with_wide_prices: Whether to also load the wide price feed. The long feed takes precedence.
    """
    spark = warehouse.spark
    if symbols is not None and not isinstance(symbols, DataFrame):
        symbols = spark.tvf.explode(constant_array(symbols, "string")).toDF(
            "stock_symbol"
        )

    def filter_symbols(df: DataFrame, symbol_column: str) -> DataFrame:
        return (
            df if symbols is None else filter_by_watchlist(df, symbol_column, symbols)
        )

    profiles_df = read_feed(spark, landing_dir, PROFILES)
    statements_df = read_feed(spark, landing_dir, STATEMENTS)
    price_feeds = [melt_prices(spark, landing_dir)] if with_wide_prices else []
    price_feeds.append(read_feed(spark, landing_dir, LONG_PRICES))
    validate_feed_files(statements_df, *price_feeds)

    load_profiles(warehouse, filter_symbols(profiles_df, "stock_symbol"), run_time)
    run_concurrently(
        spark,
        lambda: load_statements(
            warehouse, filter_symbols(statements_df, "stock_symbol"), run_time
        ),
        lambda: load_bars(
            warehouse,
            [filter_symbols(feed, "ticker") for feed in price_feeds],
            run_time,
        ),
    )


def summarize_companies(warehouse: Warehouse) -> DataFrame:
    """Return each company with its row counts and control totals from both fact tables."""
    cashflow_df = warehouse.cashflow.read()
    # This column does not exist until the line item is first loaded.
    free_cash_flow = (
        "free_cash_flow" if "free_cash_flow" in cashflow_df.columns else F.lit(None)
    )
    cashflow_totals_df = cashflow_df.groupBy("stock_sk").agg(
        F.count("*").alias("quarters"),
        F.sum(free_cash_flow).cast("double").alias("free_cash_flow_sum"),
    )
    price_totals_df = (
        warehouse.prices.read()
        .groupBy("stock_sk")
        .agg(
            F.count("*").alias("bars"),
            F.sum("open_price").cast("double").alias("open_sum"),
            F.max("price_time").alias("last_price_time"),
        )
    )
    return (
        warehouse.companies.read()
        .join(cashflow_totals_df, "stock_sk", "left")
        .join(price_totals_df, "stock_sk", "left")
        .fillna(0, ["quarters", "bars"])
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Load all feeds for the watchlist into the existing tables and return totals per company."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    run_load(data_dir, warehouse, read_feed(spark, data_dir, WATCHLIST), run_time)
    return summarize_companies(warehouse).select(
        "stock_symbol",
        "company_name",
        "quarters",
        "bars",
        "free_cash_flow_sum",
        "open_sum",
        "last_price_time",
    )


def bootstrap_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Create the three tables from the landed feeds alone and return totals per company."""
    warehouse = Warehouse(spark, output_dir)
    run_load(data_dir, warehouse, None, run_time, with_wide_prices=False)
    return summarize_companies(warehouse).select(
        "stock_symbol", "stock_sk", "company_name", "quarters", "bars", "open_sum"
    )
