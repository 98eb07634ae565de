"""One-off repairs and migrations of warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.prices import get_company_symbols
from tickloom.functions.bars import total_volume
from tickloom.functions.columns import quoted
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import get_latest_per_key
from tickloom.scratch import materialize
from tickloom.sources.tables import Table, read_table
from tickloom.sources.warehouse import BAR_KEY, PRICES, QUARTER_KEY, Warehouse


class ReconciliationError(RuntimeError):
    """Raised when the control totals of the written data don't match the source."""


def compute_control_totals(bars: DataFrame) -> DataFrame:
    """Compute per-date control totals for reconciling two copies of the price fact table."""
    return bars.groupBy("price_date").agg(
        F.count("*").alias("bars"),
        F.count_distinct("stock_sk").alias("stocks"),
        F.min("price_time").alias("first_time"),
        F.max("price_time").alias("last_time"),
        F.count_if(F.isnull("open_price")).alias("null_opens"),
        F.sum("open_price").alias("open_sum"),
        total_volume().alias("volume"),
    )


def copy_and_reconcile(source: DataFrame, target: Table) -> DataFrame:
    """Overwrite the target with the source bars and return the control totals of the copy.

    Raises:
        ReconciliationError: If the totals differ for any date. The target is left unchanged.
    """
    staged = target.stage(source)
    target_totals = materialize(compute_control_totals(target.read_snapshot(staged)))
    all_totals = target_totals.unionByName(compute_control_totals(source))
    if (
        mismatch := all_totals.groupBy(all_totals.columns)
        .count()
        .filter("count != 2")
        .first()
    ):
        raise ReconciliationError(
            f"The copy differs from its source on {mismatch.price_date}"
        )
    target.publish(staged)
    return target_totals


def partition_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the price history partitioned by date and return its reconciled control totals."""
    return copy_and_reconcile(
        read_table(spark, data_dir, PRICES), Warehouse(spark, output_dir).prices
    )


def repair_cashflow_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing company keys in the cash-flow fact table by symbol, then deduplicate.

    Keeps the most recently written row per company and quarter. Returns each remaining row with
    its ``status`` and the number of its duplicates that were ``removed``.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    fact = warehouse.cashflow.read()
    key_lookup = warehouse.companies.read().selectExpr(
        "stock_symbol", "stock_sk AS found_sk"
    )
    row_struct = F.struct(*map(quoted, fact.columns)).alias("row")
    nested = fact.select("cash_flow_sk", "stock_symbol", *QUARTER_KEY, row_struct)
    status = (
        F.when(F.isnotnull("stock_sk"), "intact")
        .when(F.isnotnull("found_sk"), "repaired")
        .otherwise("unresolved")
    )
    rekeyed = lookup_join(
        nested, key_lookup, ["stock_symbol"], ["cash_flow_sk"], "left"
    ).select(
        F.coalesce("stock_sk", "found_sk").alias("stock_sk"),
        "fiscal_date",
        # Give each unresolved row a unique grouping key so it is never dropped as a duplicate.
        F.when(status == "unresolved", F.col("cash_flow_sk")).alias("unresolved_sk"),
        "cash_flow_sk",
        status.alias("status"),
        "row",
    )
    deduplicated = materialize(
        get_latest_per_key(
            rekeyed, [*QUARTER_KEY, "unresolved_sk"], ["cash_flow_sk"], "copies"
        )
    ).withColumn("row", F.col("row").withField("stock_sk", F.col("stock_sk")))
    warehouse.cashflow.write(deduplicated.select("row.*"))
    return deduplicated.selectExpr(
        "cash_flow_sk",
        "stock_sk",
        "row.stock_symbol",
        "fiscal_date",
        "row.free_cash_flow",
        "status",
        "copies - 1 AS removed",
    )


def resolve_surviving_keys(companies: DataFrame) -> DataFrame:
    """Map each company to the lowest surrogate key for its symbol, ignoring case and padding."""
    symbols = get_company_symbols(companies)
    groups = symbols.groupBy("symbol").agg(
        F.min("stock_sk").alias("surviving_sk"), F.count("*").alias("group_size")
    )
    return lookup_join(symbols, groups, ["symbol"], ["stock_sk"]).drop("symbol")


def merge_twin_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge companies whose symbols differ only in case or padding into the oldest record.

    When their bars collide, the most recently written one is kept. Returns every bar with its
    original key, ``source_sk``, and the number of ``copies`` merged into it. The dimension is
    written last, so a retry after a partial run finds the same duplicates. Cash-flow rows keep
    their keys; retired keys are never reused, and ``company_key_map`` maps them to surviving keys.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    companies = warehouse.companies.read()
    fact = warehouse.prices.read()
    key_map = warehouse.save("company_key_map", resolve_surviving_keys(companies))
    duplicates = key_map.filter("group_size > 1").select("stock_sk", "surviving_sk")

    def filter_unaffected_bars(bars: DataFrame) -> DataFrame:
        return lookup_join(bars, duplicates, ["stock_sk"], ["price_time"], "left_anti")

    # Only the duplicate companies' bars are shuffled, and only their date partitions are rewritten.
    rekeyed = lookup_join(
        fact, duplicates, ["stock_sk"], ["price_time"]
    ).withColumnsRenamed({"stock_sk": "source_sk", "surviving_sk": "stock_sk"})
    lowest_key_tiebreaker = F.bitwise_not("source_sk")
    merged = materialize(
        get_latest_per_key(
            rekeyed, BAR_KEY, ["inserted_at", lowest_key_tiebreaker], "copies"
        )
    )
    dates = warehouse.prices.dates_of(merged)
    rewritten = filter_unaffected_bars(warehouse.prices.read(dates)).unionByName(
        merged.select(fact.columns)
    )
    warehouse.prices.write(rewritten, dates)
    retired = duplicates.filter("stock_sk != surviving_sk")
    warehouse.reserved_stock_keys().append(retired.select("stock_sk"))
    warehouse.companies.write(companies.join(retired, "stock_sk", "left_anti"))

    unaffected = filter_unaffected_bars(warehouse.prices.read()).selectExpr(
        *BAR_KEY, "stock_sk AS source_sk", "open_price", "1L AS copies"
    )
    return unaffected.unionByName(merged.select(unaffected.columns))
