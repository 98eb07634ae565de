"""Key integrity, accounting identity and completeness checks for the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.feeds.prices import get_company_symbols
from tickloom.operators.joins import lookup_join
from tickloom.operators.reshape import union_by_exact_name
from tickloom.sources.tables import read_table
from tickloom.sources.warehouse import CASHFLOW, COMPANIES, PRICES, QUARTER_KEY

# Maps each reported total to the line items that must sum to it. Outflows are negative.
CASHFLOW_IDENTITIES = {
    "free_cash_flow": ("operating_cash_flow", "capital_expenditure"),
    "changes_in_cash": (
        "operating_cash_flow",
        "investing_cash_flow",
        "financing_cash_flow",
    ),
    "end_cash_position": ("beginning_cash_position", "changes_in_cash"),
}


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed rows for each uniqueness and referential integrity check.

    Fact tables are pre-aggregated to counts per key before any join.
    """
    companies_df = read_table(spark, data_dir, COMPANIES)
    cashflow_df = read_table(spark, data_dir, CASHFLOW)
    company_keys_df = companies_df.selectExpr(
        "stock_sk", "stock_symbol AS known_symbol"
    )
    bar_counts_df = read_table(spark, data_dir, PRICES).groupBy("stock_sk").count()
    quarter_counts_df = cashflow_df.groupBy("stock_sk", "stock_symbol").count()
    is_company = "int(known_symbol IS NOT NULL)"
    return union_by_exact_name(
        _summarize_checks(
            get_company_symbols(companies_df).groupBy("symbol").count(),
            company_twin=("count", "count > 1"),
        ),
        _summarize_checks(
            company_keys_df.join(bar_counts_df, "stock_sk", "full"),
            company_without_bars=(is_company, "count IS NULL"),
            price_orphan=("count", "known_symbol IS NULL"),
        ),
        _summarize_checks(
            company_keys_df.join(
                cashflow_df.groupBy("stock_sk").count(), "stock_sk", "left"
            ),
            company_without_cashflow=(is_company, "count IS NULL"),
        ),
        _summarize_checks(
            lookup_join(
                quarter_counts_df,
                company_keys_df,
                ["stock_sk"],
                ["stock_symbol"],
                "left",
            ),
            cashflow_orphan=("count", "known_symbol IS NULL"),
            cashflow_symbol_mismatch=("count", "known_symbol != stock_symbol"),
        ),
        _summarize_checks(
            cashflow_df.groupBy("stock_symbol", "fiscal_date").count(),
            cashflow_repeated_quarter=("count", "count > 1"),
        ),
    )


def cashflow_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cash-flow totals that differ from the sum of their components.

    An identity is skipped if its total or any component is null.
    """
    identities = [
        F.struct(
            F.lit(total).alias("metric"),
            F.col(total).alias("reported"),
            F.expr(" + ".join(components)).cast("decimal(26,2)").alias("expected"),
        )
        for total, components in CASHFLOW_IDENTITIES.items()
    ]
    return (
        read_table(spark, data_dir, CASHFLOW)
        .select(
            "cash_flow_sk",
            "stock_symbol",
            "fiscal_date",
            F.inline(F.array(*identities)),
        )
        .filter("reported != expected")
        .select(
            "cash_flow_sk",
            "metric",
            "stock_symbol",
            "fiscal_date",
            "reported",
            "expected",
        )
    )


def missing_fiscal_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each stock's cash-flow history, which make its trailing-year sums null.

    Intervals are measured in calendar months and rounded to quarters, so a one-month shift in a
    company's fiscal year is not reported as a gap.
    """
    # There is only one row per stock and fiscal date, so window partitions stay small.
    stock_window = Window.partitionBy("stock_sk").orderBy("fiscal_date")
    months = F.months_between(
        F.trunc("next_date", "month"), F.trunc("fiscal_date", "month")
    )
    return (
        read_table(spark, data_dir, CASHFLOW)
        .select(*QUARTER_KEY)
        .dropna()
        .distinct()
        .withColumn("next_date", F.lead("fiscal_date").over(stock_window))
        .withColumn("missing_quarters", F.round(months / 3).cast("bigint") - 1)
        .filter("missing_quarters > 0")
    )


def _summarize_checks(counts_df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check with its ``checked`` and ``failed`` row counts.

    Each check is a pair of SQL expressions: a group's row count and its failure condition.
    """
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.expr(f"coalesce(sum({row_count}), 0)").alias("checked"),
            F.expr(f"coalesce(sum({row_count}) FILTER (WHERE {fail_cond}), 0)").alias(
                "failed"
            ),
        )
        for name, (row_count, fail_cond) in checks.items()
    ]
    return counts_df.agg(F.array(*results).alias("results")).select(F.inline("results"))
