"""Parquet tables with atomic, snapshot-based writes.

Overwriting Parquet in place loses data if the job fails between the delete and the write. Instead,
every write goes to a new numbered snapshot directory, and a commit marker written last lists the
directories and files that make up the table::

    fact_price_intraday/snapshot-00000001/price_date=2024-03-11/...
    fact_price_intraday/snapshot-00000001/price_date=2024-03-12/...
    fact_price_intraday/snapshot-00000002/price_date=2024-03-12/...   <- new and corrected bars
    fact_price_intraday/snapshot-00000002/_published.json

Read tables with :func:`read_table`. Spark rejects a plain Parquet read of the table directory
rather than combining snapshots. Concurrent writers to a table are not supported. This module never
deletes data; see :meth:`Table.superseded_paths`.
"""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.joins import fits_broadcast
from tickloom.sources import files

MOST_WRITES_PER_DATE = 64

_SNAPSHOT_PREFIX = "snapshot-"
_COMMIT_MARKER = "_published.json"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    Attributes:
        name: The table's directory name in the warehouse.
        schema: The initial schema, as DDL, used before the first write.
        open_ended: Whether data files can contain columns that are not in ``schema``.
        partition_by: The date partition column, if any.
        partition_from: The SQL expression that derives the partition date from other columns.
        sort_by: The sort order within each partition's files.
        rebalance: Whether to rebalance by date before writing. The shuffle pays off when writes
            span many dates, since every task would otherwise write one file per date.
        file_rows: The maximum rows per file, which bounds the rewrite cost of updating one row.
            ``spark.sql.files.maxRecordsPerFile`` overrides it.
    """

    name: str
    schema: str | None = None
    open_ended: bool = False
    partition_by: str | None = None
    partition_from: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = False
    file_rows: int = 2_000_000

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column if the table is partitioned."""
        if self.partition_by is None:
            return df
        return df.withColumn(self.partition_by, F.expr(self.partition_from))


@dataclass(frozen=True)
class Snapshot:
    """A table version: its schema and the directories and individual files containing its data."""

    name: str
    schema: dict
    paths: list[str]

    @property
    def dates(self) -> list[str]:
        """The partition dates, in ascending order."""
        return sorted(set(map(_parse_partition_date, self.paths)))

    def paths_outside(self, dates: Collection[str]) -> list[str]:
        """Return the paths whose partition date is not in ``dates``."""
        return [path for path in self.paths if _parse_partition_date(path) not in dates]

    def scattered_dates(self) -> set[str]:
        """Return the partition dates fragmented across enough writes to need compaction."""
        write_counts = Counter(
            map(_parse_partition_date, set(map(_get_data_dir, self.paths)))
        )
        return {
            date
            for date, count in write_counts.items()
            if count >= MOST_WRITES_PER_DATE
        }


class Table:
    """A snapshot-versioned table under a warehouse root.

    Until the first write, reads fall back to the table of the same name in ``seed_dir``, which is
    never modified, or to an empty table if there is no seed. Dates are ``yyyy-MM-dd`` strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        seed_dir: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.seed_dir = seed_dir

    def current(self) -> Snapshot | None:
        """Return the latest published snapshot, skipping uncommitted writes."""
        for name in reversed(self._snapshot_names()):
            marker = f"{self.path}/{name}/{_COMMIT_MARKER}"
            if files.exists(self.spark, marker):
                return Snapshot(**json.loads(files.read_text(self.spark, marker)))
        return None

    def exists(self) -> bool:
        """Return whether the table has a published snapshot or seed data."""
        if self.current():
            return True
        seed_path = f"{self.seed_dir}/{self.spec.name}"
        candidate_paths = [seed_path, f"{seed_path}.parquet"] if self.seed_dir else []
        return any(files.exists(self.spark, path) for path in candidate_paths)

    def dates(self) -> list[str]:
        """Return the table's partition dates in ascending order."""
        snapshot = self.current()
        return snapshot.dates if snapshot else self.dates_of(self._initial_rows())

    def dates_of(self, df: DataFrame) -> list[str]:
        """Return the partition dates for ``df``. Distinct dates are few enough to collect."""
        dates_df = df.select(F.expr(self.spec.partition_from).alias("date")).distinct()
        return sorted(
            row[0] for row in dates_df.select(F.col("date").cast("string")).collect()
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current table, or only the given dates. Later writes don't affect the result."""
        snapshot = self.current()
        if snapshot:
            return self.read_snapshot(snapshot, dates)
        df = self._initial_rows()
        return df if dates is None else df.filter(self._is_on(dates))

    def read_snapshot(
        self, snapshot: Snapshot, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read a staged or published snapshot, pruning partitions by date before listing files."""
        schema = StructType.fromJson(snapshot.schema)
        selected = (
            path
            for path in snapshot.paths
            if dates is None or _parse_partition_date(path) in dates
        )
        paths = [f"{self.path}/{path}" for path in selected]
        if not paths:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if self.spec.partition_by is None:
            return reader.parquet(*paths)
        return reader.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        ).parquet(*paths)

    def write(self, df: DataFrame, dates: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or only the given date partitions."""
        self.publish(self.stage(df, dates))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table without rewriting existing data."""
        self.write(df, dates=[])

    def stage(self, df: DataFrame, dates: Collection[str] | None = None) -> Snapshot:
        """Write a snapshot as :meth:`write` does, but without publishing it to readers."""
        if dates is None:
            return self._write_snapshot(df)
        if base := self.current():
            staged = self._write_snapshot(df)
            return replace(staged, paths=base.paths_outside(dates) + staged.paths)
        retained_df = self._initial_rows().filter(f"NOT {self._is_on(dates)}")
        return self._write_snapshot(
            retained_df.unionByName(df, allowMissingColumns=True)
        )

    def stage_upsert(self, df: DataFrame, keys: Sequence[str]) -> Snapshot:
        """Stage a copy-on-write upsert in which ``df`` replaces existing rows with matching keys.

        The keys must determine the partition date but need not be unique. Incoming rows are written
        first to find the affected partitions and their actual size. Only files containing a matched
        key are then rewritten, so rows with new keys are simply appended. If the incoming keys are
        small enough to broadcast, the existing rows are not shuffled.
        """
        keys = list(keys)
        base = self.current()
        added = self._write_snapshot(df)
        if base is None and self.seed_dir is None:
            return added
        shared_dates = set(added.dates) & set(base.dates) if base else None
        target_df = self.read(shared_dates)
        updates_df = self.read_snapshot(added, shared_dates)
        schema = target_df.unionByName(
            updates_df, allowMissingColumns=True
        ).schema.jsonValue()
        keys_df = updates_df.select(keys)
        retained_paths = []
        skip_rebalance = False
        if base:
            compaction_dates = base.scattered_dates() & shared_dates
            matched_files = (
                self._files_holding(target_df, keys_df) if shared_dates else set()
            )
            retained_paths, stale_paths = self._set_apart(
                base, matched_files, compaction_dates
            )
            if not stale_paths:
                return Snapshot(added.name, schema, retained_paths + added.paths)
            target_df = self.read_snapshot(replace(base, paths=stale_paths))
            skip_rebalance = not compaction_dates and fits_broadcast(keys_df)
        rewritten = self._write_snapshot(
            target_df.join(keys_df, keys, "left_anti"), skip_rebalance
        )
        return Snapshot(
            rewritten.name, schema, retained_paths + added.paths + rewritten.paths
        )

    def publish(self, snapshot: Snapshot) -> None:
        """Commit a staged snapshot, making it visible to readers."""
        marker = f"{self.path}/{snapshot.name}/{_COMMIT_MARKER}"
        files.create_text_atomically(
            self.spark, marker, json.dumps(asdict(snapshot), sort_keys=True)
        )

    def superseded_paths(self) -> list[str]:
        """Return unreferenced paths, which can be deleted once readers of older snapshots finish."""
        snapshot = self.current()
        if snapshot is None:
            return []
        live_paths = set(snapshot.paths)
        live_dirs = {
            d for path in live_paths for d in (path.split("/")[0], _get_data_dir(path))
        }

        def find_unreferenced(path: str) -> list[str]:
            if path in live_dirs and path not in live_paths:
                return [
                    p for entry in self._entries(path) for p in find_unreferenced(entry)
                ]
            return [] if path in live_paths else [f"{self.path}/{path}"]

        older_snapshots = (
            name for name in self._snapshot_names() if name < snapshot.name
        )
        return [path for name in older_snapshots for path in find_unreferenced(name)]

    def _files_holding(self, target_df: DataFrame, keys: DataFrame) -> set[str]:
        """Return the data files of ``target_df`` that contain any of the keys."""
        depth = 2 if self.spec.partition_by is None else 3
        file_col = F.substring_index("_metadata.file_path", "/", -depth).alias("file")
        matched_df = target_df.select(*keys.columns, file_col).join(
            keys, keys.columns, "left_semi"
        )
        return {row.file for row in matched_df.select("file").distinct().collect()}

    def _set_apart(
        self, base: Snapshot, stale_files: set[str], stale_dates: set[str]
    ) -> tuple[list[str], list[str]]:
        """Split a snapshot's paths into those to retain and those to rewrite."""
        affected_dirs = set(map(_get_data_dir, stale_files))
        retained_paths, stale_paths = [], []
        for path in base.paths:
            for entry in self._entries(path) if path in affected_dirs else [path]:
                is_stale = (
                    entry in stale_files or _parse_partition_date(entry) in stale_dates
                )
                (stale_paths if is_stale else retained_paths).append(entry)
        return retained_paths, stale_paths

    def _initial_rows(self) -> DataFrame:
        if self.seed_dir is not None:
            return read_table(self.spark, self.seed_dir, self.spec)
        if self.spec.schema is None:
            raise FileNotFoundError(f"{self.path} has not been written yet")
        return self.spec.with_partition(_create_empty_df(self.spark, self.spec.schema))

    def _is_on(self, dates: Collection[str]) -> str:
        literals = ", ".join(f"DATE '{date}'" for date in dates)
        return f"{self.spec.partition_by} IN ({literals})" if dates else "false"

    def _write_snapshot(self, df: DataFrame, skip_rebalance: bool = False) -> Snapshot:
        """Write ``df`` to a new directory and return a snapshot containing only that data."""
        df = self.spec.with_partition(df)
        name = self._next_snapshot_name()
        partition_column = self.spec.partition_by
        schema = df.schema.jsonValue()
        if self.spec.rebalance and not skip_rebalance:
            # Rebalancing splits skewed dates across tasks and writes small dates as a single file.
            df = df.hint("rebalance", partition_column)
        if sort_columns := [
            column for column in (partition_column, *self.spec.sort_by) if column
        ]:
            df = df.sortWithinPartitions(sort_columns)
        limit = (
            int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
            or self.spec.file_rows
        )
        writer = df.write.option("maxRecordsPerFile", limit)
        writer.parquet(f"{self.path}/{name}", partitionBy=partition_column)
        return Snapshot(
            name, schema, self._entries(name) if partition_column else [name]
        )

    def _snapshot_names(self) -> list[str]:
        return files.list_names(self.spark, self.path, _SNAPSHOT_PREFIX)

    def _next_snapshot_name(self) -> str:
        versions = (
            int(name.removeprefix(_SNAPSHOT_PREFIX)) for name in self._snapshot_names()
        )
        return f"{_SNAPSHOT_PREFIX}{max(versions, default=0) + 1:08d}"

    def _entries(self, directory: str) -> list[str]:
        """List the partition directories or data files in one of the table's subdirectories."""
        names = files.list_names(self.spark, f"{self.path}/{directory}")
        return [
            f"{directory}/{name}" for name in names if not name.startswith(("_", "."))
        ]


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the latest published snapshot under ``data_dir``, falling back to ``<name>.parquet``."""
    table = Table(spark, data_dir, spec)
    snapshot = table.current()
    if snapshot:
        return table.read_snapshot(snapshot)
    if spec.open_ended or not spec.schema:
        reader = spark.read.option("mergeSchema", True)
    else:
        reader = spark.read.schema(spec.schema)
    return spec.with_partition(reader.parquet(f"{table.path}.parquet"))


def _get_data_dir(path: str) -> str:
    return path.rpartition("/")[0] if path.endswith(".parquet") else path


def _parse_partition_date(path: str) -> str:
    """Return the partition date in a path, or an empty string for an unpartitioned table."""
    return _get_data_dir(path).partition("=")[2]


def _create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    # limit(0) tells the optimizer that the DataFrame is empty, so it plans no tasks for it.
    return spark.createDataFrame([], schema).limit(0)
