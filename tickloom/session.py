"""SparkSession setup and concurrent step execution. Jobs work with any session passed to them."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(**settings: str) -> SparkSession:
    """Get or create the SparkSession. The master and resource sizing come from ``spark-submit``."""
    defaults = {
        # Recording the Python call site of each column makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Unlike the default INT96, this writes statistics that let timestamp filters skip files.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    return (
        SparkSession.builder.appName("tickloom")
        .config(map=defaults | settings)
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that a small step doesn't leave the cluster idle.

    Waits for all steps to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
