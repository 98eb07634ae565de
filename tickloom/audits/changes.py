"""Previews of the values a load would overwrite, since the tables keep no change history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.prices import resolve_bars
from tickloom.feeds.profiles import clean_profiles
from tickloom.feeds.statements import metric_lines, statement_cells
from tickloom.functions.numbers import AMOUNT_LIMIT, finite_or_null, storable_amount
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import get_latest_per_key
from tickloom.operators.series import with_previous_values
from tickloom.scratch import materialize
from tickloom.sources.landing import LONG_PRICES, PROFILES, STATEMENTS, read_feed
from tickloom.sources.tables import Table, read_table
from tickloom.sources.warehouse import (
    BAR_KEY,
    BAR_MEASURES,
    CASHFLOW,
    COMPANIES,
    COMPANY_ATTRIBUTES,
    PRICES,
    unpivot_metrics,
)


def price_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the price merge, counting inserted, changed and unchanged bars per stock and day.

    ``blanked`` counts the changed bars in which a stored measure would be overwritten with null.
    """
    bars_df = resolve_bars(
        read_feed(spark, data_dir, LONG_PRICES), read_table(spark, data_dir, COMPANIES)
    )
    fact_table = Table(spark, data_dir, PRICES, seed_dir=data_dir)
    measures = F.struct(*BAR_MEASURES)
    stored_df = fact_table.read(fact_table.dates_of(bars_df)).select(
        *BAR_KEY, measures.alias("old")
    )
    latest_df = get_latest_per_key(bars_df, BAR_KEY, ["ingest_seq"]).select(
        *BAR_KEY, measures.alias("new")
    )
    becomes_null = " OR ".join(
        f"(old.{m} IS NOT NULL AND new.{m} IS NULL)" for m in BAR_MEASURES
    )
    outcomes = {
        "inserted": "old IS NULL",
        "unchanged": "old = new",
        "changed": "old != new",
        "blanked": becomes_null,
    }
    return (
        latest_df.join(stored_df, list(BAR_KEY), "left")
        .groupBy("stock_sk", F.to_date("price_time").alias("price_date"))
        .agg(*(F.count_if(F.expr(cond)).alias(name) for name, cond in outcomes.items()))
    )


def company_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per attribute change from applying landed profiles in ingestion order."""
    landed_df = clean_profiles(read_feed(spark, data_dir, PROFILES))
    profiles_df = with_previous_values(
        materialize(landed_df.distinct()),
        ["stock_symbol"],
        "ingest_seq",
        COMPANY_ATTRIBUTES,
    )
    stored_df = read_table(spark, data_dir, COMPANIES).select(
        "stock_symbol", F.struct(*COMPANY_ATTRIBUTES).alias("stored")
    )

    def build_change_struct(name: str) -> Column:
        fields = f"'{name}' AS attribute, old.{name} AS old_value, {name} AS new_value"
        return F.expr(f"struct({fields})")

    return (
        lookup_join(profiles_df, stored_df, ["stock_symbol"], ["ingest_seq"], "left")
        .withColumn("old", F.coalesce("previous", "stored"))
        .select(
            "ingest_seq",
            "stock_symbol",
            F.inline(F.array(*map(build_change_struct, COMPANY_ATTRIBUTES))),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def cashflow_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cash-flow amounts that differ from the latest landed statement values."""
    quarter_key = ["stock_symbol", "fiscal_date"]
    lines_df = metric_lines(read_feed(spark, data_dir, STATEMENTS)).select(
        "ingest_seq", F.lower("stock_symbol").alias("stock_symbol"), "metric", "amounts"
    )
    cells_df = statement_cells(lines_df).filter(
        finite_or_null("amount", AMOUNT_LIMIT).isNotNull()
    )
    landed_df = get_latest_per_key(
        cells_df, [*quarter_key, "metric"], ["ingest_seq", "amount"]
    ).select(
        *quarter_key,
        "metric",
        storable_amount("amount").alias("landed_amount"),
        "ingest_seq",
    )
    latest_df = get_latest_per_key(
        read_table(spark, data_dir, CASHFLOW), quarter_key, ["cash_flow_sk"]
    )
    stored_df = unpivot_metrics(latest_df).selectExpr(
        *quarter_key, "metric", "amount AS stored_amount"
    )
    return stored_df.join(landed_df, [*quarter_key, "metric"]).filter(
        "stored_amount != landed_amount"
    )
