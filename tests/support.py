"""Helpers for building small test inputs and comparing results."""

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.skew import MIN_SPLIT_ROWS_SETTING
from tickloom.sources import landing, warehouse
from tickloom.sources.landing import Feed
from tickloom.sources.tables import TableSpec

INPUT_TABLES = (
    landing.WATCHLIST,
    landing.LONG_PRICES,
    landing.WIDE_PRICES,
    landing.PROFILES,
    landing.STATEMENTS,
    landing.RESPONSES,
    landing.PROFILE_ARCHIVE,
    landing.QUARTER_EXPORT,
    warehouse.COMPANIES,
    warehouse.PRICES,
    warehouse.CASHFLOW,
)

STORED_AT = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Force large-data code paths on small inputs: disable broadcast joins and split every group as if skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SPLIT_ROWS_SETTING: "1",
}


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(text: str) -> datetime:
    """Parse a naive timestamp, defaulting the date to 2024-01-02 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-02 {text}")


def make_company(key: int, symbol: str, **attributes) -> dict:
    """Build a row for the company dimension table."""
    return {
        "stock_sk": key,
        "stock_symbol": symbol,
        "inserted_at": STORED_AT,
    } | attributes


def make_bar(key: int, time: str | datetime, open_price=None, **measures) -> dict:
    """Build a row for the price fact table."""
    time = at(time) if isinstance(time, str) else time
    row = {
        "stock_sk": key,
        "price_time": time,
        "open_price": open_price,
        "inserted_at": STORED_AT,
    }
    return row | measures


def make_price_feed_row(
    seq: int, ticker: str | None, time: str | None, open_price=None, **metrics
) -> dict:
    """Build a row for the long-format price feed."""
    row = {
        "ingest_seq": seq,
        "ticker": ticker,
        "datetime": time and at(time),
        "open": open_price,
    }
    return row | {"fetched_at": at("2024-03-12 16:00")} | metrics


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from a DDL schema and rows given as dicts or tuples.

    Missing columns are null, and numbers in decimal columns are converted to ``Decimal``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]

    def get_column_values(field: pa.Field) -> list:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_decimal(field.type):
            return [None if value is None else Decimal(str(value)) for value in values]
        return values

    return pa.table(
        {field.name: get_column_values(field) for field in arrow_schema},
        schema=arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows given as dicts or tuples."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_rows(
    data_dir: str,
    table: Feed | TableSpec,
    rows: Iterable[dict | tuple],
    extra_ddl: str = "",
):
    """Append rows to a feed or table as a new file. ``extra_ddl`` declares additional columns."""
    schema = f"{table.schema}, {extra_ddl}" if extra_ddl else table.schema
    append_parquet_file(data_dir, table, create_arrow_table(schema, rows))


def append_parquet_file(
    data_dir: str, table: Feed | TableSpec, arrow_table: pa.Table
) -> None:
    """Append one Parquet part file to a feed or table in ``data_dir``."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_input_table(data_dir: str, table: Feed | TableSpec) -> pa.Table:
    """Read a raw feed or table from ``data_dir`` as an Arrow table."""
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet")


def read_stored_bars(data_dir: str) -> pd.DataFrame:
    """Read the price fact table sorted by key, adding ``day`` and a float ``open`` column."""
    bars = (
        read_input_table(data_dir, warehouse.PRICES)
        .to_pandas()
        .sort_values(list(warehouse.BAR_KEY))
    )
    return bars.assign(
        day=bars.price_time.dt.normalize(), open=bars.open_price.astype(float)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row[name] for name in columns or df.columns) for row in collect_dicts(df)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a small tolerance.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema)) == list(
        map(_normalize_type_name, expected.schema)
    )
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col.cast(field.type)):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _normalize_type_name(field: pa.Field) -> str:
    is_tz_aware = pa.types.is_timestamp(field.type) and field.type.tz
    return "instant" if is_tz_aware else str(field.type)
