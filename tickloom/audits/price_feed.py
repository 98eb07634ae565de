"""Price feed audits: latency, cross-feed reconciliation, cardinality and heavy hitters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.feeds.prices import LANDED_BAR_KEY, with_bar_key, melt_prices
from tickloom.functions.clock import truncate_to_hour
from tickloom.functions.text import is_blank, normalize_symbol
from tickloom.operators.cleaning import nan_to_null
from tickloom.operators.merge import get_latest_per_key
from tickloom.operators.ranking import compute_exact_percentiles
from tickloom.operators.series import with_previous_values
from tickloom.scratch import materialize
from tickloom.sources.landing import BAR_METRICS, LONG_PRICES, read_feed

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# Size of the frequent-items sketch. Keeps the count error under 0.1 percent of all rows.
_MAX_TRACKED_TICKERS = 10_000


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries, refetches, revised opens and exact delays in seconds per fetch hour."""
    columns = ["ingest_seq", "fetched_at", "datetime", "ticker", "open"]
    deliveries_df = materialize(
        with_bar_key(read_feed(spark, data_dir, LONG_PRICES, columns))
        .select(
            *LANDED_BAR_KEY,
            "ingest_seq",
            F.nanvl("open", F.lit(None)).alias("open"),
            truncate_to_hour("fetched_at").alias("fetch_hour"),
            F.expr("cast(fetched_at - price_time AS decimal(18,6))").alias("delay"),
        )
        .distinct()
    )
    is_revised = F.expr("previous IS NOT NULL AND previous.open IS DISTINCT FROM open")
    counts_df = (
        with_previous_values(deliveries_df, LANDED_BAR_KEY, "ingest_seq", ["open"])
        .groupBy("fetch_hour")
        .agg(
            F.count("*").alias("deliveries"),
            F.count("previous").alias("refetches"),
            F.count_if(is_revised).alias("revised_opens"),
            F.max("delay").alias("max_delay"),
        )
    )
    percentiles = {"median_delay": 50, "p95_delay": 95}
    delays_df = compute_exact_percentiles(
        deliveries_df, ["fetch_hour"], "delay", percentiles, ["ingest_seq"]
    )
    return counts_df.join(delays_df, "fetch_hour").select(
        "fetch_hour",
        "deliveries",
        "refetches",
        "revised_opens",
        *(F.col(name).cast("double") for name in (*percentiles, "max_delay")),
    )


def reconcile_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest version of each bar in the wide and long feeds, per symbol and day.

    Every bar in either feed is counted once, so an outage in one feed appears as bars found only
    in the other. The full load gives the long feed precedence over the wide feed. ``conflicting``
    counts the bars affected by that rule, and ``max_open_gap`` is the largest absolute difference
    in open price.
    """

    def get_latest_bars(landed_df: DataFrame, struct_name: str) -> DataFrame:
        bars_df = nan_to_null(with_bar_key(landed_df)).select(
            *LANDED_BAR_KEY, "ingest_seq", F.struct(*BAR_METRICS).alias(struct_name)
        )
        return get_latest_per_key(bars_df, LANDED_BAR_KEY, ["ingest_seq"]).drop(
            "ingest_seq"
        )

    wide_df = get_latest_bars(melt_prices(spark, data_dir), "wide")
    long_df = get_latest_bars(read_feed(spark, data_dir, LONG_PRICES), "long")
    outcomes = {
        "agreeing": "wide = long",
        "conflicting": "wide != long",
        "wide_only": "long IS NULL",
        "long_only": "wide IS NULL",
    }
    return (
        wide_df.join(long_df, list(LANDED_BAR_KEY), "full")
        .groupBy("symbol", F.to_date("price_time").alias("price_date"))
        .agg(
            *(F.count_if(F.expr(cond)).alias(name) for name, cond in outcomes.items()),
            F.expr("max(abs(wide.open - long.open))").alias("max_open_gap"),
        )
    )


def approx_feed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and bars per fetch date and overall (``all``) in a single pass."""

    def build_hll_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_BITS)

    daily_sketches_df = (
        with_bar_key(
            read_feed(
                spark, data_dir, LONG_PRICES, ["fetched_at", "datetime", "ticker"]
            )
        )
        .groupBy(F.to_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("landed_rows"),
            build_hll_sketch("symbol").alias("symbols"),
            build_hll_sketch(*LANDED_BAR_KEY).alias("bars"),
        )
        .withColumn("period", F.expr("explode(array(string(fetch_date), 'all'))"))
    )
    empty_feed_total_df = spark.sql("SELECT 'all' AS period, 0L AS landed_rows")
    return (
        daily_sketches_df.unionByName(empty_feed_total_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in ("symbols", "bars")
            ),
        )
    )


def approx_heavy_tickers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find tickers that account for at least ``share`` of the feed's rows, with estimated counts.

    The threshold is set 25 percent below ``share`` so that estimation error cannot exclude a
    qualifying ticker.
    """
    threshold = 0.75 * share
    top_k = F.expr(
        f"approx_top_k(symbol, {int(1 / threshold) + 1}, {_MAX_TRACKED_TICKERS})"
    )
    return (
        read_feed(spark, data_dir, LONG_PRICES, ["ticker"])
        .filter(~is_blank("ticker"))
        .select(normalize_symbol("ticker").alias("symbol"))
        .agg(top_k.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("symbol", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * threshold)
    )
