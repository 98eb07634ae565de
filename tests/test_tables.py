"""Tests for table snapshot publishing and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_bar, create_df, write_rows, settings, collect_tuples
from tickloom.scratch import materialize, new_scratch_path, temporary_tables
from tickloom.sources import tables
from tickloom.sources.tables import TableSpec, read_table
from tickloom.sources.warehouse import BAR_KEY, PRICES, Warehouse

FIRST, SECOND = "2024-01-01", "2024-01-02"


def collect_sorted_opens(bars) -> list[int]:
    return sorted(int(price) for (price,) in collect_tuples(bars, "open_price"))


def create_single_bar_df(spark, day, price):
    return create_df(spark, PRICES.schema, [make_bar(1, day, price)])


@pytest.fixture
def prices(spark, output_dir):
    table = Warehouse(spark, output_dir).prices
    table.write(
        create_single_bar_df(spark, FIRST, 1).union(
            create_single_bar_df(spark, SECOND, 2)
        )
    )
    return table


def test_partition_overwrite_preserves_files_of_other_partitions(spark, prices):
    original_files = prices.read([FIRST]).inputFiles()

    prices.write(create_single_bar_df(spark, SECOND, 3), [SECOND])

    assert collect_sorted_opens(prices.read()) == [1, 3]
    assert prices.read([FIRST]).inputFiles() == original_files
    assert all(f"price_date={FIRST}" in path for path in original_files)


def test_write_overwrites_table_and_append_adds_rows(spark, prices):
    prices.write(create_single_bar_df(spark, SECOND, 3))
    prices.append(create_single_bar_df(spark, SECOND, 4))
    assert (prices.dates(), collect_sorted_opens(prices.read())) == ([SECOND], [3, 4])


def test_reads_have_snapshot_isolation(spark, prices):
    before = prices.read()
    prices.write(create_single_bar_df(spark, FIRST, 9))
    assert collect_sorted_opens(before) == [1, 2]


def test_failed_and_unpublished_writes_leave_table_unchanged(spark, prices):
    with pytest.raises(PySparkException, match="broken"):
        prices.write(
            prices.read().withColumn("volume", F.raise_error("broken").cast("bigint"))
        )
    prices.stage(create_single_bar_df(spark, FIRST, 9))
    assert collect_sorted_opens(prices.read()) == [1, 2]

    prices.write(create_single_bar_df(spark, SECOND, 3), [SECOND])
    assert collect_sorted_opens(prices.read()) == [1, 3]


def test_first_write_copies_seed_table_without_modifying_it(
    spark, data_dir, output_dir
):
    write_rows(data_dir, PRICES, [make_bar(1, FIRST, 1), make_bar(1, SECOND, 2)])

    Warehouse(spark, output_dir, data_dir).prices.write(
        create_single_bar_df(spark, SECOND, 3), [SECOND]
    )

    assert collect_sorted_opens(read_table(spark, output_dir, PRICES)) == [1, 3]
    assert collect_sorted_opens(read_table(spark, data_dir, PRICES)) == [1, 2]


def test_superseded_paths_are_listed_but_not_deleted(spark, prices, output_dir):
    warehouse = Warehouse(spark, output_dir)
    prices.write(create_single_bar_df(spark, SECOND, 3), [SECOND])
    for _ in range(2):
        warehouse.save("report", spark.range(1))

    superseded = warehouse.superseded_paths()

    assert [str(Path(path).relative_to(output_dir)) for path in superseded] == [
        f"fact_price_intraday/snapshot-00000001/price_date={SECOND}",
        "report/snapshot-00000001",
    ]
    assert all(Path(path).is_dir() for path in superseded)


def test_reading_missing_table_raises(spark, output_dir):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_table(spark, output_dir, PRICES)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, output_dir).table(TableSpec("report")).read()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with_checkpoint = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://shared/"}
    )
    without_checkpoint = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/data"}
    )
    assert new_scratch_path(with_checkpoint, "step").startswith(
        "hdfs://shared/tickloom-app/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(without_checkpoint, "step")
    context.master = "local[2]"
    assert new_scratch_path(without_checkpoint, "step").startswith(
        "file:/data/tickloom-app/step-"
    )


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    preexisting = materialize(spark.range(1))
    with temporary_tables(spark):
        with temporary_tables(spark, keep_last=True):
            intermediate = materialize(preexisting)
            result = materialize(intermediate)
        assert exists(result) and not exists(intermediate)
    assert exists(preexisting) and not exists(result)


def test_direct_parquet_read_fails_instead_of_combining_snapshots(spark, prices):
    prices.write(prices.read())
    with pytest.raises((PySparkException, Py4JJavaError)):
        spark.read.parquet(prices.path).count()


def test_upsert_rewrites_only_files_containing_updated_keys(spark, prices):
    def upsert(*bars):
        files_before = set(prices.read().inputFiles())
        prices.publish(
            prices.stage_upsert(create_df(spark, PRICES.schema, bars), BAR_KEY)
        )
        return files_before - set(prices.read().inputFiles())

    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        prices.write(
            create_df(
                spark, PRICES.schema, [make_bar(key, FIRST, key) for key in range(8)]
            )
        )
    already_superseded = set(prices.superseded_paths())

    assert upsert(make_bar(8, FIRST, 8)) == set()
    (rewritten_file,) = upsert(make_bar(3, FIRST, 30))
    assert len(upsert(make_bar(3, FIRST, 31), make_bar(7, FIRST, 70))) == 2
    assert collect_sorted_opens(prices.read()) == [0, 1, 2, 4, 5, 6, 8, 31, 70]
    superseded = set(prices.superseded_paths()) - already_superseded
    assert len(superseded) == 3 and any(map(rewritten_file.endswith, superseded))


def test_small_files_are_compacted(spark, prices, monkeypatch):
    monkeypatch.setattr(tables, "MOST_WRITES_PER_DATE", 3)
    for hour in range(3, 8):
        prices.publish(
            prices.stage_upsert(
                create_single_bar_df(spark, f"{FIRST} 0{hour}:00", hour), BAR_KEY
            )
        )
        assert len(prices.read([FIRST]).inputFiles()) <= 3
    assert collect_sorted_opens(prices.read()) == [1, 2, 3, 4, 5, 6, 7]
