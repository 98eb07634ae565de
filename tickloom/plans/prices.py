"""Load price bars into the intraday fact table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.prices import melt_prices, resolve_bars
from tickloom.functions.clock import round_to_second, to_local_time
from tickloom.functions.columns import quoted
from tickloom.operators.cleaning import nan_to_null
from tickloom.operators.merge import get_latest_per_key
from tickloom.operators.reshape import melt_wide, union_by_exact_name
from tickloom.scratch import materialize
from tickloom.sources.landing import LONG_PRICES, read_feed
from tickloom.sources.tables import Snapshot, Table, TableSpec
from tickloom.sources.warehouse import BAR_KEY, BAR_MEASURES, TRIAL_RUN_TIME, Warehouse

PRICE_HISTORY = TableSpec(
    "price_history",
    partition_by="price_date",
    partition_from="to_date(price_time)",
    sort_by=("ticker", "price_time"),
    rebalance=True,
)


def stage_bar_merge(
    table: Table,
    bars: DataFrame,
    order_by: Sequence[str],
    version_col: str | None = None,
) -> Snapshot:
    """Stage an upsert of the bars into the table, rewriting only the affected files.

    Args:
        table: The target bar table, partitioned by date.
        bars: Incoming rows in the table's schema. May contain duplicate keys.
        order_by: Ordering columns for deduplication. The latest row per key is kept in full.
        version_col: A column stored with the bars that stops late-arriving, older bars from
            overwriting newer ones. If omitted, incoming bars always overwrite stored ones. The
            other ``order_by`` columns are not stored.
    """
    updates = get_latest_per_key(bars, BAR_KEY, order_by).drop(
        *(set(order_by) - {version_col})
    )
    if version_col and version_col in table.read(dates=[]).columns:
        min_version, dates = bars.agg(
            F.min(version_col),
            F.collect_set(F.expr(f"string({table.spec.partition_from})")),
        ).first()
        # For an in-order feed nothing matches, so Parquet statistics let Spark skip the data.
        newer_bars = table.read(dates).filter(F.col(version_col) > F.lit(min_version))
        updates = (
            updates.join(
                newer_bars.selectExpr(*BAR_KEY, f"{version_col} AS stored"),
                list(BAR_KEY),
                "left",
            )
            .filter(f"stored IS NULL OR stored <= {version_col}")
            .drop("stored")
        )
    return table.stage_upsert(updates, BAR_KEY)


def load_bars(
    warehouse: Warehouse, feeds: Sequence[DataFrame], run_time: datetime
) -> None:
    """Upsert landed bar feeds into the fact table in one merge. Later feeds take precedence."""
    indexed_feeds = (
        feed.withColumn("feed_number", F.lit(i)) for i, feed in enumerate(feeds)
    )
    bars = resolve_bars(
        union_by_exact_name(*indexed_feeds),
        warehouse.companies.read(),
        "feed_number",
        F.lit(run_time).alias("inserted_at"),
    )
    staged = stage_bar_merge(warehouse.prices, bars, ["feed_number", "ingest_seq"])
    warehouse.prices.publish(staged)


def store_price_history(
    warehouse: Warehouse, wide_df: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Overwrite ``price_history`` with the bars of a wide feed, with all its metrics; return it.

    A timezone-aware ``datetime`` is converted to local time in ``timezone``; a naive one is
    unchanged. The latest bar with any non-null value is kept in full per ticker and second, even
    when a DST fall-back maps two instants to the same local time. Tickers need not match a
    company, and values are not rounded.
    """
    if dict(wide_df.dtypes)["datetime"] == "timestamp":
        wide_df = wide_df.withColumn("datetime", to_local_time("datetime", timezone))
    dated_df = PRICE_HISTORY.with_partition(
        wide_df.withColumn("price_time", round_to_second("datetime"))
    )
    bars = nan_to_null(melt_wide(dated_df, ["price_time", "price_date", "ingest_seq"]))
    latest_bars = get_latest_per_key(bars, ["ticker", "price_time"], ["ingest_seq"])
    history = warehouse.table(PRICE_HISTORY)
    history.write(latest_bars)
    return history.read().select(*map(quoted, latest_bars.columns))


def upsert_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Upsert the long price feed into the intraday fact table and return the updated table."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    load_bars(warehouse, [read_feed(spark, data_dir, LONG_PRICES)], run_time)
    return warehouse.prices.read().select(*BAR_KEY, *BAR_MEASURES, "inserted_at")


def load_wide_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = TRIAL_RUN_TIME,
) -> DataFrame:
    """Upsert the wide price feed into the intraday fact table and return the upserted bars.

    ``action`` is ``update`` for an existing bar and ``insert`` for a new one.
    """
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    landed = melt_prices(spark, data_dir)
    keys = materialize(
        resolve_bars(landed, warehouse.companies.read()).select(*BAR_KEY).distinct()
    )
    dates = warehouse.prices.dates_of(keys)
    existing_keys = warehouse.prices.read(dates).select(
        *BAR_KEY, F.lit("update").alias("action")
    )
    load_bars(warehouse, [landed], run_time)
    return (
        warehouse.prices.read(dates)
        .filter(F.col("inserted_at") == run_time)
        .join(keys, list(BAR_KEY), "left_semi")
        .join(existing_keys, list(BAR_KEY), "left")
        .select(
            *BAR_KEY,
            *BAR_MEASURES,
            F.coalesce("action", F.lit("insert")).alias("action"),
        )
    )
