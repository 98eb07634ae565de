"""Read, reshape, key and deduplicate landed price bars."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.watchlist import filter_by_watchlist
from tickloom.functions.clock import round_to_second
from tickloom.functions.numbers import storable_price, storable_volume
from tickloom.functions.text import is_blank, normalize_symbol
from tickloom.operators.cleaning import nan_to_null
from tickloom.operators.joins import lookup_join
from tickloom.operators.merge import get_latest_per_key
from tickloom.operators.reshape import melt_wide, build_metric_matrix
from tickloom.sources.landing import (
    BAR_METRICS,
    LONG_PRICES,
    WATCHLIST,
    list_landed_days,
    read_feed,
    read_wide_prices,
)
from tickloom.sources.warehouse import BAR_KEY, Warehouse

# Natural key of a landed bar, used before it is joined to the company dimension.
LANDED_BAR_KEY = ("symbol", "price_time")


def has_bar_key() -> Column:
    """Return a predicate that is true for landed rows with both a ticker and a timestamp."""
    return ~is_blank("ticker") & F.col("datetime").isNotNull()


def with_bar_key(landed_df: DataFrame) -> DataFrame:
    """Drop rows with no ticker or timestamp and add the ``symbol`` and ``price_time`` keys."""
    return landed_df.filter(has_bar_key()).withColumns(
        {
            "symbol": normalize_symbol("ticker"),
            "price_time": round_to_second("datetime"),
        }
    )


def get_company_symbols(companies_df: DataFrame) -> DataFrame:
    """Return each company's surrogate key and normalized ``symbol``, the join key for tickers."""
    return companies_df.select(
        "stock_sk", normalize_symbol("stock_symbol").alias("symbol")
    )


def resolve_bars(
    landed_df: DataFrame, companies_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Conform landed bars to the price fact schema, keeping ``ingest_seq`` and ``extra_cols``.

    Each bar yields one row per company whose symbol matches its ticker, ignoring case and
    surrounding spaces. Unmatched bars are dropped. Repeated deliveries are not deduplicated.
    """
    symbols_df = get_company_symbols(companies_df)
    return lookup_join(
        with_bar_key(landed_df), symbols_df, ["symbol"], ["ingest_seq"]
    ).select(
        *BAR_KEY,
        *(
            storable_price(m).alias(f"{m}_price")
            for m in ("open", "high", "low", "close")
        ),
        storable_volume("volume").alias("volume"),
        *(storable_price(m).alias(m) for m in ("dividends", "stock_splits")),
        "ingest_seq",
        *extra_cols,
    )


def source_price_bars(
    spark: SparkSession, data_dir: str, day: date | None = None, zone: str | None = None
) -> DataFrame:
    """Read one day's landed bars for watchlist symbols, defaulting to the latest day with data.

    Rows are returned as landed, including duplicates and revisions, except that NaN and infinite
    measures become null and timezone-aware timestamps are converted to local time in ``zone``.
    If the feed is partitioned by date, only one partition is read; otherwise Parquet statistics
    are used to skip other days' files.
    """
    day = day or _find_latest_date(spark, data_dir, zone)
    start, end = (
        F.date_add(F.lit(day), offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    is_on_day = (F.col("datetime") >= start) & (F.col("datetime") < end)
    landed_df = read_feed(spark, data_dir, LONG_PRICES, zone=zone, day=day)
    day_df = landed_df.filter(has_bar_key() & is_on_day)
    filtered_df = filter_by_watchlist(
        day_df, "ticker", read_feed(spark, data_dir, WATCHLIST)
    )
    return nan_to_null(
        filtered_df.select("ingest_seq", "datetime", "ticker", *BAR_METRICS)
    )


def _find_latest_date(
    spark: SparkSession, data_dir: str, zone: str | None
) -> date | None:
    for partition_date in reversed(
        list_landed_days(spark, data_dir, LONG_PRICES) or [None]
    ):
        timestamps_df = read_feed(
            spark, data_dir, LONG_PRICES, ["datetime"], zone, partition_date
        )
        if day := timestamps_df.agg(F.to_date(F.max("datetime"))).first()[0]:
            return day
    return None


def melt_prices(
    spark: SparkSession, data_dir: str, zone: str | None = None
) -> DataFrame:
    """Unpivot the wide price feed to one row per poll, timestamp and ticker.

    Only the price fact's measures are kept, and rows where all of them are null are dropped. To
    keep additional metrics, use ``melt_wide`` or store the feed with ``store_price_history``.
    """
    id_cols = ["ingest_seq", "datetime"]
    bars_df = melt_wide(
        read_wide_prices(spark, data_dir, zone), id_cols, BAR_METRICS, drop_empty=False
    )
    return bars_df.select(*id_cols, "ticker", *BAR_METRICS).dropna(
        how="all", subset=BAR_METRICS
    )


def open_price_matrix(
    spark: SparkSession, data_dir: str, zone: str | None = None
) -> DataFrame:
    """Build a time-by-ticker matrix of the wide feed's opens, using each bar's latest poll."""
    wide_df = read_wide_prices(spark, data_dir, zone)
    wide_df = wide_df.withColumn("price_time", round_to_second("datetime"))
    return build_metric_matrix(wide_df, "price_time", "ingest_seq", BAR_METRICS, "open")


def deduplicate_bars(landed_df: DataFrame) -> DataFrame:
    """Return the latest record for each bar, with a count of its distinct ``deliveries``."""
    columns = [*LANDED_BAR_KEY, "ingest_seq", *BAR_METRICS]
    deliveries_df = nan_to_null(with_bar_key(landed_df).select(columns)).distinct()
    return get_latest_per_key(
        deliveries_df, LANDED_BAR_KEY, ["ingest_seq"], count_as="deliveries"
    )


def last_write_wins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the price feed deduplicated to the latest record per bar, including unknown tickers."""
    deduplicated_df = deduplicate_bars(read_feed(spark, data_dir, LONG_PRICES))
    return Warehouse(spark, output_dir).save("prices_compacted", deduplicated_df)
