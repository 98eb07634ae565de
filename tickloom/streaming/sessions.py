"""Sessionize each ticker's bars. Gaps between sessions reveal trading halts and feed outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.feeds.prices import with_bar_key
from tickloom.functions.clock import to_clock_seconds, from_clock_seconds
from tickloom.sources.landing import LONG_PRICES
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import STATE_FILE_ROWS, run_stream

SESSION_GAP_SECONDS = 30 * 60

# One row per symbol and date, with its distinct bar times (at most 86,400) and intraday sessions.
DAILY_ACTIVITY = TableSpec(
    "live_activity",
    "symbol string, price_date date, times array<bigint>, "
    "stretches array<struct<first_time:bigint, last_time:bigint, bars:int>>",
    partition_by="price_date",
    partition_from="price_date",
    sort_by=("symbol",),
    file_rows=STATE_FILE_ROWS // 50,
)

# The start index of each session in ``times``, followed by the last session's exclusive end index.
_SESSION_BOUNDS_SQL = f"""filter(
    sequence(0, size(times)),
    i -> coalesce(get(times, i) - get(times, i - 1) > {SESSION_GAP_SECONDS}, true))"""
_DAILY_SESSIONS_SQL = """transform(
    slice(bounds, 2, size(bounds)),
    (stop, i) -> named_struct(
        'first_time', times[bounds[i]], 'last_time', times[stop - 1], 'bars', stop - bounds[i]))"""


def update_activity(warehouse: Warehouse, landed: DataFrame) -> None:
    """Merge a batch's bar times and recompute intraday sessions for the affected symbols and dates."""
    table = warehouse.table(DAILY_ACTIVITY)
    batch_times = with_bar_key(landed).select(
        "symbol",
        F.to_date("price_time").alias("price_date"),
        to_clock_seconds("price_time").alias("time"),
    )
    key_columns = ["symbol", "price_date"]
    affected_keys = batch_times.select(key_columns).distinct()
    existing_activity = table.read(table.dates_of(batch_times)).join(
        affected_keys, key_columns, "left_semi"
    )
    daily_activity = (
        existing_activity.select(*key_columns, F.explode("times").alias("time"))
        .union(batch_times)
        .groupBy(key_columns)
        .agg(F.sort_array(F.collect_set("time")).alias("times"))
        .withColumn("bounds", F.expr(_SESSION_BOUNDS_SQL))
        .withColumn("stretches", F.expr(_DAILY_SESSIONS_SQL))
    )
    table.publish(table.stage_upsert(daily_activity.drop("bounds"), key_columns))


def build_activity_sessions(daily_activity: DataFrame) -> DataFrame:
    """Build sessions from daily activity, merging intraday sessions that continue across midnight."""
    # A day has at most 48 sessions, so the window partition size is bounded by the number of days.
    symbol_window = Window.partitionBy("symbol").orderBy("first_time")
    gap_seconds = F.col("first_time") - F.lag("last_time").over(symbol_window)
    return (
        daily_activity.select("symbol", F.inline("stretches"))
        .withColumn("follows_break", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("session", F.count_if("follows_break").over(symbol_window))
        .groupBy("symbol", "session")
        .agg(
            from_clock_seconds(F.min("first_time")).alias("session_start"),
            from_clock_seconds(F.max("last_time")).alias("session_end"),
            F.sum("bars").alias("bars"),
        )
        .drop("session")
    )


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Sessionize the price stream and return the sessions. A gap of over 30 minutes ends a session."""
    warehouse = Warehouse(spark, output_dir)
    run_stream(
        "activity", data_dir, LONG_PRICES, warehouse, update_activity, trigger_interval
    )
    return build_activity_sessions(warehouse.table(DAILY_ACTIVITY).read())
