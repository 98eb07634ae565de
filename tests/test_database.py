"""Tests for JDBC upserts against the embedded Derby database bundled with Spark."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.support import at, create_df, collect_tuples
from tickloom.sources.database import Database
from tickloom.sources.landing import PROFILES, STATEMENTS
from tickloom.sources.warehouse import CASHFLOW, COMPANIES, PRICES

ITEMS_SCHEMA = "id bigint, amount decimal(5,2)"


@pytest.fixture
def database(spark, tmp_path):
    return Database(
        spark, f"jdbc:derby:{tmp_path}/database;create=true", schema="market"
    )


@pytest.fixture
def items(spark, database):
    """Create a two-row table and return a function that reads its rows in sorted order."""
    df = create_df(spark, ITEMS_SCHEMA, [(-1, 1), (2, 2)])
    database.prepare_table("items", df.schema, ["id"])
    database.upsert(df, "items", ["id"])
    return lambda: sorted(collect_tuples(database.read("items", df.schema, "id")))


def test_upsert_inserts_and_updates_idempotently(spark, database, items):
    for _ in range(2):
        database.upsert(
            create_df(spark, ITEMS_SCHEMA, [(2, None), (3, 3)]), "items", ["id"]
        )
        assert items() == [(-1, 1), (2, None), (3, 3)]


def test_upsert_is_atomic_when_one_row_is_invalid(spark, database, items):
    overflow_df = create_df(
        spark, "id bigint, amount decimal(9,2)", [(2, 5), (3, 3), (4, 1_000_000)]
    )
    with pytest.raises(Py4JJavaError):
        database.upsert(overflow_df, "items", ["id"])
    assert items() == [(-1, 1), (2, 2)]


@pytest.mark.parametrize("excess", ["x", " "])
def test_long_strings_are_stored_untruncated_or_rejected(spark, database, excess):
    text = "é" * 4_000 + excess * 1_000
    df = create_df(spark, "id int, text string", [(1, text), (2, None)])
    database.prepare_table("narrow", df.schema, ["id"])
    wide_varchar_db = Database(
        spark, database.url, "market", column_types={"string": "VARCHAR(5000)"}
    )
    wide_varchar_db.prepare_table("wide", df.schema, ["id"])

    database.upsert(df, "wide", ["id"])
    with pytest.raises(ValueError, match="holds 4000 characters"):
        database.upsert(df, "narrow", ["id"])

    assert sorted(collect_tuples(database.read("wide", df.schema, "id"))) == [
        (1, text),
        (2, None),
    ]
    assert collect_tuples(database.read("narrow", df.schema, "id")) == []


def test_read_is_partitioned_by_key_range(spark, database):
    df = spark.range(80).selectExpr("id", "1 AS amount")
    database.prepare_table("items", df.schema, ["id"])
    database.upsert(df, "items", ["id"])
    partitioned_df = database.read("items", df.schema, "id").selectExpr(
        "id", "spark_partition_id()"
    )
    partition_ids = [
        partition_id for _, partition_id in sorted(collect_tuples(partitioned_df))
    ]
    assert len(partition_ids) == 80
    assert (
        partition_ids == sorted(partition_ids)
        and len(set(partition_ids)) == database.connections
    )


def test_upsert_deduplicates_rows_from_task_retries(
    spark, database, items, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, properties):
        for _ in range(2):
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database.upsert(create_df(spark, ITEMS_SCHEMA, [(2, 5), (3, 3)]), "items", ["id"])
    assert items() == [(-1, 1), (2, 5), (3, 3)]


def test_timestamp_ntz_round_trips_when_jvm_time_zone_has_dst(spark, database):
    rows = [(at("2024-03-10 02:30:07"), 1), (at("2024-03-10 03:30:07"), 2)]
    df = create_df(spark, "price_time timestamp_ntz, id int", rows)
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("America/New_York"))
    try:
        database.prepare_table("times", df.schema, ["price_time"])
        database.upsert(df, "times", ["price_time"])
        assert sorted(collect_tuples(database.read("times", df.schema, "id"))) == rows
    finally:
        time_zone_cls.setDefault(original_zone)
