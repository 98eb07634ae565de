"""Scratch storage that is shared by all executors and survives executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar("scratch tables")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory.

    The directory is under ``spark.checkpoint.dir``, falling back to ``spark.sql.warehouse.dir``.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/tickloom-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage.

    Unlike a cache, this survives executor loss. Downstream steps can prune columns and
    ``partition_by`` partitions, and Spark has an accurate size for broadcast join decisions.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, partitionBy=partition_by)
    _scoped_scratch_tables.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Delete the tables created by :func:`materialize` within the block on exit.

    With ``keep_last``, the last table is kept as the block's result and moves to the outer scope.
    """
    paths: list[str] = []
    outer_paths = _scoped_scratch_tables.get([])
    token = _scoped_scratch_tables.set(paths)
    try:
        yield
        if keep_last:
            outer_paths.append(paths.pop())
    finally:
        _scoped_scratch_tables.reset(token)
        for path in paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
