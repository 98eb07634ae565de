"""Loading quarterly statements into the wide cash-flow fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.statements import (
    LANDED_QUARTER_KEY,
    metric_lines,
    statement_cells,
    statement_quarters,
)
from tickloom.functions.columns import as_column, constant_array, quoted
from tickloom.functions.numbers import AMOUNT_LIMIT, storable_amount
from tickloom.functions.text import normalize_text
from tickloom.operators.cleaning import (
    coerce_datetimes,
    drop_columns,
    normalize_columns,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import UPDATE_COLUMNS_FIELD, get_latest_per_key, upsert
from tickloom.operators.reshape import (
    collect_pivot_labels,
    group_pivot_cells,
    expand_pivot_cells,
)
from tickloom.sources.landing import STATEMENTS, read_feed, read_quarter_export
from tickloom.sources.warehouse import (
    CASHFLOW_KEY_COLUMNS,
    CASHFLOW_MANAGED_COLUMNS,
    QUARTER_KEY,
    TRIAL_RUN_TIME,
    Warehouse,
    get_metric_columns,
    unpivot_metrics,
)

# Date formats accepted in quarterly exports, in addition to ISO.
EXPORT_DATE_FORMATS = ("yyyyMMdd", "MM/dd/yyyy", "dd-MMM-yyyy")


def with_stock_key(
    df: DataFrame, companies_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Look up ``stock_sk`` by exact match on ``stock_symbol``, dropping unmatched rows.

    The job fails if a row's symbol matches multiple companies, rather than picking one.
    """
    stock_keys_df = companies_df.groupBy("stock_symbol").agg(
        F.min("stock_sk").alias("stock_sk"), F.count("*").alias("matching companies")
    )
    ambiguity_error = F.raise_error(
        F.concat(F.lit("Several companies have the symbol "), "stock_symbol")
    )
    stock_key = F.when(
        as_column("matching companies") == 1, F.col("stock_sk")
    ).otherwise(ambiguity_error)
    matched_df = lookup_join(df, stock_keys_df, ["stock_symbol"], spread_by)
    return matched_df.withColumn("stock_sk", stock_key).drop("matching companies")


def load_statements(
    warehouse: Warehouse, statements_df: DataFrame, run_time: datetime
) -> None:
    """Upsert landed statement lines into the cash-flow fact table.

    The latest statement per company and quarter is used. It overwrites every metric that appears
    in this load for any symbol, with null if the statement lacks it. Other metrics are unchanged.
    """
    lines_df = metric_lines(statements_df).withColumn(
        "stock_symbol", normalize_text("stock_symbol")
    )
    latest_df = statement_quarters(lines_df, AMOUNT_LIMIT, only_latest=True)
    _merge_quarters(
        warehouse, latest_df.select(*LANDED_QUARTER_KEY, "pivoted.*"), run_time
    )


def load_line_items(
    warehouse: Warehouse, lines_df: DataFrame, run_time: datetime
) -> None:
    """Upsert standalone line items: the latest per symbol, quarter and metric sets that value."""
    lines_df = metric_lines(lines_df).withColumn(
        "stock_symbol", normalize_text("stock_symbol")
    )
    known_symbols_df = warehouse.companies.read().select("stock_symbol")
    lines_df = lookup_join(
        lines_df, known_symbols_df, ["stock_symbol"], ["ingest_seq"], "left_semi"
    )
    metrics = collect_pivot_labels(lines_df, "metric")
    cells_df = get_latest_per_key(
        statement_cells(lines_df), [*LANDED_QUARTER_KEY, "metric"], ["ingest_seq"]
    )
    quarters_df = group_pivot_cells(
        cells_df, LANDED_QUARTER_KEY, "metric", metrics, "amount"
    )
    update_columns = F.transform(
        "cells.slot", lambda slot: constant_array(metrics, "string")[slot - 1]
    )
    wide_df = expand_pivot_cells(
        quarters_df.withColumn(UPDATE_COLUMNS_FIELD, update_columns), metrics
    )
    changes_df = wide_df.select(*LANDED_QUARTER_KEY, UPDATE_COLUMNS_FIELD, "pivoted.*")
    _merge_quarters(warehouse, changes_df, run_time)


def merge_quarter_table(
    warehouse: Warehouse,
    quarters_df: DataFrame,
    run_time: datetime,
    order_by: str = "ingest_seq",
    date_formats: Sequence[str] = EXPORT_DATE_FORMATS,
) -> None:
    """Upsert quarterly data that already has a column per line item, such as a vendor export.

    Column names are case-insensitive and may contain spaces, and ``fiscal_date`` may be a string.
    Incoming key and audit columns are ignored. The latest row by ``order_by`` is used for each
    symbol and quarter. Rows with an invalid date or unknown symbol are written to the
    ``quarantine_quarters`` table, with their original values in the ``landed`` struct.

    Raises:
        ValueError: If two columns have the same name after normalizing case and spaces.
    """
    normalized_df = normalize_columns(quarters_df)
    # Pack the row into a struct so that line items cannot collide with the columns added here.
    keyed_df = normalized_df.select(*LANDED_QUARTER_KEY, F.struct("*").alias("landed"))
    keyed_df = coerce_datetimes(
        keyed_df, ["fiscal_date"], date_formats, must_parse=False
    ).withColumns(
        {
            "stock_symbol": normalize_text("stock_symbol"),
            "fiscal_date": F.to_date("fiscal_date"),
        }
    )
    known_symbols_df = (
        warehouse.companies.read()
        .selectExpr("stock_symbol", "true AS is_known")
        .distinct()
    )
    reject_reason = F.when(F.isnull("fiscal_date"), "bad_date")
    reject_reason = reject_reason.when(F.isnull("is_known"), "unknown_symbol")
    joined_df = lookup_join(
        keyed_df, known_symbols_df, ["stock_symbol"], ["landed"], "left"
    )
    rejected_df = joined_df.select("landed", reject_reason.alias("reason")).dropna(
        subset="reason"
    )
    warehouse.save("quarantine_quarters", rejected_df.distinct())

    valid_df = joined_df.filter(reject_reason.isNull())
    latest_df = get_latest_per_key(
        valid_df, LANDED_QUARTER_KEY, [F.col("landed")[order_by]]
    )
    metrics_df = drop_columns(
        normalized_df, [order_by, *CASHFLOW_KEY_COLUMNS, *CASHFLOW_MANAGED_COLUMNS]
    )
    amount_columns = (F.col("landed")[name].alias(name) for name in metrics_df.columns)
    _merge_quarters(
        warehouse, latest_df.select(*LANDED_QUARTER_KEY, *amount_columns), run_time
    )


def load_quarter_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Upsert an external quarterly export into the cash-flow fact table and return the table."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    merge_quarter_table(warehouse, read_quarter_export(spark, data_dir), run_time)
    fact_df = warehouse.cashflow.read()
    metrics = map(quoted, get_metric_columns(fact_df))
    return fact_df.select(
        "cash_flow_sk", *CASHFLOW_KEY_COLUMNS, *metrics, "inserted_at"
    )


def upsert_cashflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Upsert landed statements into the fact table and return one row per quarter and metric."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    load_statements(warehouse, read_feed(spark, data_dir, STATEMENTS), run_time)
    return unpivot_metrics(warehouse.cashflow.read())


def _merge_quarters(
    warehouse: Warehouse, quarters_df: DataFrame, run_time: datetime
) -> None:
    """Upsert one row per symbol and date. Updates preserve the key, symbol and ``inserted_at``."""
    metrics = get_metric_columns(quarters_df.drop(UPDATE_COLUMNS_FIELD))
    changes_df = with_stock_key(
        quarters_df, warehouse.companies.read(), ["fiscal_date"]
    ).select(
        *QUARTER_KEY,
        "stock_symbol",
        *(storable_amount(metric).alias(metric) for metric in metrics),
        F.lit(run_time).alias("inserted_at"),
        *{UPDATE_COLUMNS_FIELD}.intersection(quarters_df.columns),
    )
    target_df = normalize_columns(warehouse.cashflow.read())
    warehouse.cashflow.write(
        upsert(target_df, changes_df, QUARTER_KEY, metrics, "cash_flow_sk")
    )
