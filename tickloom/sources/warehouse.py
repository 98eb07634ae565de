"""Warehouse star schema: a company dimension, a price fact table and a cash-flow fact table."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import constant_array, quoted
from tickloom.functions.numbers import AMOUNT_TYPE, PRICE_TYPE
from tickloom.scratch import new_scratch_path
from tickloom.sources import files
from tickloom.sources.tables import Table, TableSpec

# Default ``inserted_at`` value for loads that are given no run time. It is fixed so that dry runs
# can be compared row by row; the CLI passes the actual time.
TRIAL_RUN_TIME = datetime(2024, 3, 16, tzinfo=timezone.utc)

COMPANY_ATTRIBUTES = (
    "company_name",
    "address1",
    "city",
    "state",
    "zip",
    "country",
    "phone",
    "website",
    "industry",
    "sector",
)
COMPANIES = TableSpec(
    "dim_company",
    "stock_sk bigint, stock_symbol string, "
    + "".join(f"{attribute} string, " for attribute in COMPANY_ATTRIBUTES)
    + "inserted_at timestamp",
)
RESERVED_STOCK_KEYS = TableSpec("reserved_stock_keys", "stock_sk bigint")

BAR_KEY = ("stock_sk", "price_time")
DAY_KEY = ("stock_sk", "price_date")
BAR_PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_MEASURES = (*BAR_PRICES, "volume", "dividends", "stock_splits")
PRICES = TableSpec(
    "fact_price_intraday",
    "stock_sk bigint, price_time timestamp_ntz, "
    + "".join(f"{price} {PRICE_TYPE}, " for price in BAR_PRICES)
    + f"volume bigint, dividends {PRICE_TYPE}, stock_splits {PRICE_TYPE}, inserted_at timestamp",
    partition_by="price_date",
    partition_from="to_date(price_time)",
    sort_by=BAR_KEY,
    rebalance=True,
)

# All other cash-flow columns are metrics, added by schema evolution as new line items arrive.
CASHFLOW_KEY_COLUMNS = ("stock_sk", "stock_symbol", "fiscal_date")
CASHFLOW_MANAGED_COLUMNS = ("cash_flow_sk", "inserted_at")
CASHFLOW_RESERVED_COLUMNS = (*CASHFLOW_KEY_COLUMNS, *CASHFLOW_MANAGED_COLUMNS)
QUARTER_KEY = ("stock_sk", "fiscal_date")
CASHFLOW = TableSpec(
    "fact_cashflow_quarterly",
    "cash_flow_sk bigint, stock_sk bigint, stock_symbol string, fiscal_date date, "
    "inserted_at timestamp",
    open_ended=True,
)


def get_metric_columns(cashflow_df: DataFrame) -> list[str]:
    """Return the line-item column names of the cash-flow fact table."""
    return [
        name
        for name in cashflow_df.columns
        if name.lower() not in CASHFLOW_RESERVED_COLUMNS
    ]


def unpivot_metrics(cashflow_df: DataFrame) -> DataFrame:
    """Unpivot the cash-flow fact to one row per quarter and ``metric``, keeping null amounts."""
    metrics = get_metric_columns(cashflow_df)
    amounts = F.map_from_arrays(
        constant_array(metrics, "string"),
        F.array(*map(quoted, metrics)).cast(f"array<{AMOUNT_TYPE}>"),
    )
    exploded_amounts = F.explode(amounts).alias("metric", "amount")
    return cashflow_df.select(
        "cash_flow_sk", *CASHFLOW_KEY_COLUMNS, exploded_amounts, "inserted_at"
    )


class Warehouse:
    """The collection of tables under one root directory.

    Args:
        spark: The session used for reads and writes.
        root: The output directory. Defaults to a new directory under ``spark.checkpoint.dir``,
            which makes any job a dry run.
        seed_dir: Existing star-schema tables to start from. Each is copied on its first write, and
            the originals are never modified. If omitted, the warehouse starts empty.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, seed_dir: str | None = None
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self.companies = Table(spark, self.root, COMPANIES, seed_dir)
        self.prices = Table(spark, self.root, PRICES, seed_dir)
        self.cashflow = Table(spark, self.root, CASHFLOW, seed_dir)

    def table(self, spec: TableSpec) -> Table:
        """Return an auxiliary table outside the star schema, such as statistics or stream state."""
        return Table(self.spark, self.root, spec)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table, such as a report or quarantine, and read it back."""
        table = self.table(TableSpec(name))
        table.write(df)
        return table.read()

    def reserved_stock_keys(self) -> Table:
        """Return the table of orphaned fact keys, which must never be assigned to a company.

        Loads never create orphaned keys, so the facts are scanned once and the result is stored.
        """
        reserved_table = self.table(RESERVED_STOCK_KEYS)
        if not reserved_table.exists():
            fact_tables = (
                table for table in (self.prices, self.cashflow) if table.exists()
            )
            key_dfs = (
                table.read().select("stock_sk")
                for table in (reserved_table, *fact_tables)
            )
            fact_keys_df = reduce(DataFrame.union, key_dfs).dropna().distinct()
            reserved_table.write(
                fact_keys_df.join(self.companies.read(), "stock_sk", "left_anti")
            )
        return reserved_table

    def superseded_paths(self) -> list[str]:
        """Return the directories and files no longer referenced by any table under the root."""
        tables = (
            self.table(TableSpec(name))
            for name in files.list_names(self.spark, self.root)
        )
        return [path for table in tables for path in table.superseded_paths()]


def find_published_table(
    spark: SparkSession, spec: TableSpec, *roots: str | None
) -> Table | None:
    """Return the table from the first root where it has been published, or ``None``."""
    tables = (Table(spark, root, spec) for root in roots if root)
    return next((table for table in tables if table.exists()), None)
