"""Run a merge on each micro-batch of a landing feed.

Corrections can arrive arbitrarily late, so these streams have no watermark. Spark's state stores
would grow without bound, so state is kept in warehouse tables instead. Each batch reads only the
affected dates and rewrites only the files it changes. Every merge is idempotent, which gives
exactly-once results when Spark replays an unfinished batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.scratch import temporary_tables
from tickloom.sources.landing import Feed, stream_feed
from tickloom.sources.warehouse import Warehouse

# Persisted copy of ``ingest_seq``, used to stop a late-arriving older row from overwriting a newer one.
STREAM_SEQ = "stream_seq"
# Replacing a row rewrites its whole file, so keep state files small to limit write amplification.
STATE_FILE_ROWS = 100_000


def run_stream(
    name: str,
    landing_dir: str,
    feed: Feed,
    warehouse: Warehouse,
    merge_batch: Callable[[Warehouse, DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Merge all feed files that the named stream has not yet processed.

    By default, return once all available files are processed. If ``trigger_interval`` is set
    (e.g. ``"1 minute"``), keep polling for new files until the query is stopped.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_tables(warehouse.spark):
            merge_batch(warehouse, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        stream_feed(warehouse.spark, landing_dir, feed)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/stream_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
