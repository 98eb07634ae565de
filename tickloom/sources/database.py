"""Bulk upserts into a relational database over JDBC.

Executors write to a staging table in parallel, and a single ``MERGE`` in the database applies it to
the target table. The driver only issues SQL statements and never collects the rows. The database's
JDBC jar must be on Spark's classpath.

``timestamp_ntz`` values are written as strings and read as a date plus seconds since midnight.
JDBC timestamps would be converted through the JVM time zone, which shifts times in a DST gap.
"""

import re
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tickloom.scratch import new_scratch_path

URL_SETTING = "spark.tickloom.jdbc.url"

# Standard SQL equivalents of the Spark type names that databases don't recognize.
COLUMN_TYPES = {
    "string": "VARCHAR(4000)",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_MAX_IDENTIFIER_LENGTH = 128


class Database:
    """JDBC client for one schema in a relational database.

    Args:
        spark: The session used for reads and writes.
        url: The JDBC URL.
        schema: The schema containing the tables. Defaults to the user's default schema.
        properties: Connection properties, such as ``user`` and ``password``.
        connections: The maximum number of concurrent JDBC connections from Spark tasks.
        column_types: Overrides of :data:`COLUMN_TYPES`, used when creating tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str | None = None,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        column_types: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})
        self.connections = connections
        self.column_types = COLUMN_TYPES | dict(column_types or {})

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database at ``spark.tickloom.jdbc.url``, or a new embedded one for dry runs.

        Embedded Derby is only accessible from one process, so it requires a ``local`` master.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        scratch_uri = urlparse(new_scratch_path(spark, "database"))
        is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if not is_local_mode or scratch_uri.scheme not in ("", "file"):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(spark, f"jdbc:derby:{scratch_uri.path};create=true")

    def prepare_table(
        self, table: str, table_schema: StructType, keys: Sequence[str]
    ) -> None:
        """Create the table with ``keys`` as its primary key, or add missing columns if it exists."""
        existing_columns = self._column_sizes(table)
        definitions = [
            f"{self._identifier(c.name)} {self._type_of(c)}{' NOT NULL' if c.name in keys else ''}"
            for c in table_schema
            if self._stored_name(c.name) not in existing_columns
        ]
        if existing_columns:
            for definition in definitions:
                self._execute(f"ALTER TABLE {self._qualified(table)} ADD {definition}")
            return
        definitions.append(f"PRIMARY KEY ({', '.join(map(self._identifier, keys))})")
        self._execute(
            f"CREATE TABLE {self._qualified(table)} ({', '.join(definitions)})"
        )

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Atomically insert rows with new keys and update rows with existing keys.

        ``df`` must be unique on ``keys``.

        Raises:
            ValueError: If a string exceeds its target column's size. Values are never truncated.
        """
        # Use positional staging column names so that any source column name is supported.
        staged_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        varchar_types = self._text_types(staged_df, table, df.columns)
        ntz_columns = _get_timestamp_ntz_columns(staged_df.schema)
        cast_df = staged_df.withColumns(
            {name: F.col(name).cast("string") for name in ntz_columns}
        )
        writer = cast_df.write.options(batchsize=10_000, numPartitions=self.connections)
        if ntz_columns:
            ntz_ddl = ", ".join(f"{name} VARCHAR(32)" for name in ntz_columns)
            writer = writer.option("createTableColumnTypes", ntz_ddl)
        with self._staging_table() as staging:
            writer.jdbc(self.url, staging, properties=self.properties)
            if not varchar_types and self._numbers(f"COUNT(*) FROM {staging}") == [
                df.count()
            ]:
                self._merge(staging, table, df.schema, keys)
                return
            # Spark stages strings as CLOBs, which work poorly in MERGE, and a task retried after it
            # committed writes duplicate rows. A typed, deduplicated copy fixes both.
            types = {
                field.name: self._type_of(field) for field in cast_df.schema
            } | varchar_types
            with self._staging_table() as deduplicated:
                self._copy_distinct(staging, deduplicated, types)
                self._merge(deduplicated, table, df.schema, keys)

    def read(
        self, table: str, read_schema: StructType, partition_column: str
    ) -> DataFrame:
        """Read the given columns in parallel, range-partitioned on an integer column.

        If it is the leading primary key column, each connection scans only its own key range.
        """
        select_list = [f"{self._identifier(partition_column)} AS range_key"]
        output_columns = []
        for i, field in enumerate(read_schema):
            name, expr = self._identifier(field.name), f"c{i}"
            if field.dataType == TimestampNTZType():
                hour, minute, second = (
                    f"{{fn {f}({name})}}" for f in ("HOUR", "MINUTE", "SECOND")
                )
                select_list.append(f"{hour} * 3600 + {minute} * 60 + {second} AS s{i}")
                name = f"CAST({name} AS DATE)"
                time_of_day = f"make_dt_interval(0, 0, 0, s{i})"
                expr = f"cast(date({expr}) AS timestamp_ntz) + {time_of_day}"
            select_list.append(f"{name} AS c{i}")
            output_columns.append(F.expr(expr).cast(field.dataType).alias(field.name))
        query = f"(SELECT {', '.join(select_list)} FROM {self._qualified(table)}) t"
        lower, upper = self._numbers(f"MIN(range_key), MAX(range_key) FROM {query}")
        reader = self.spark.read.option("fetchsize", 10_000)
        partitioning = {
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }
        df = reader.jdbc(
            self.url, query, "range_key", properties=self.properties, **partitioning
        )
        return df.select(output_columns)

    def _text_types(
        self, df: DataFrame, table: str, names: list[str]
    ) -> dict[str, str]:
        """Validate string lengths against the table and size a VARCHAR per staged string column."""
        strings = {
            c: name for (c, dtype), name in zip(df.dtypes, names) if dtype == "string"
        }
        if not strings:
            return {}
        max_lengths = df.selectExpr(
            [
                f"struct(max(length(encode({c}, 'UTF-16LE'))), max(octet_length({c})))"
                for c in strings
            ]
        ).first()
        sizes, types = self._column_sizes(table), {}
        for (column, name), (utf16_bytes, utf8_bytes) in zip(
            strings.items(), max_lengths
        ):
            # The database rejects oversized values, but silently truncates excess trailing spaces.
            length = (utf16_bytes or 0) // 2
            column_size = sizes.get(self._stored_name(name))
            if column_size and length > column_size:
                raise ValueError(
                    f"{table}.{name} holds {column_size} characters, not {length}"
                )
            types[column] = f"VARCHAR({utf8_bytes or 1})"
        return types

    def _merge(
        self, source: str, table: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        values = {name: f's."c{i}"' for i, name in enumerate(schema.names)}
        # Derby's CAST depends on the JVM time zone, while its TIMESTAMP() function doesn't.
        to_ts = (
            "TIMESTAMP({})"
            if self.url.startswith("jdbc:derby:")
            else "CAST({} AS TIMESTAMP)"
        )
        values |= {
            name: to_ts.format(values[name])
            for name in _get_timestamp_ntz_columns(schema)
        }
        pairs = {
            name: f"{self._identifier(name)} = {value}"
            for name, value in values.items()
        }
        self._execute(
            f"MERGE INTO {self._qualified(table)} t USING {source} s "
            f"ON ({' AND '.join(f't.{pairs[key]}' for key in keys)}) "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(pairs[n] for n in pairs if n not in keys)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(map(self._identifier, values))}) "
            f"VALUES ({', '.join(values.values())})"
        )

    def _copy_distinct(
        self, source: str, target: str, types: Mapping[str, str]
    ) -> None:
        definitions = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in types.items()
        )
        select_list = ", ".join(
            f'CAST("{name}" AS {sql_type})' for name, sql_type in types.items()
        )
        self._execute(f"CREATE TABLE {target} ({definitions})")
        self._execute(
            f"INSERT INTO {target} SELECT DISTINCT {select_list} FROM {source}"
        )

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it was created."""
        table = f"staging_{uuid.uuid4().hex[:16]}"
        try:
            yield self._qualified(table)
        finally:
            if self._column_sizes(table):
                self._execute(f"DROP TABLE {self._qualified(table)}")

    def _type_of(self, field: StructField) -> str:
        spark_type = field.dataType.simpleString()
        return self.column_types.get(spark_type, spark_type)

    def _column_sizes(self, table: str) -> dict[str, int]:
        """Return column sizes by catalog column name, or an empty dict if the table is missing."""
        with self._connection() as connection:
            schema = (
                self._stored_name(self.schema)
                if self.schema
                else connection.getSchema()
            )
            metadata = connection.getMetaData()
            result = metadata.getColumns(None, schema, self._stored_name(table), None)
            return {
                result.getString("COLUMN_NAME"): result.getInt("COLUMN_SIZE")
                for _ in iter(result.next, False)
            }

    def _numbers(self, query_body: str) -> list[int]:
        """Run ``SELECT <query_body>`` and return its single row as integers, with nulls as 0."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(f"SELECT {query_body}")
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _execute(self, statement: str) -> None:
        """Execute a statement in its own transaction."""
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    @cached_property
    def _stores_upper_case(self) -> bool:
        with self._connection() as connection:
            return connection.getMetaData().storesUpperCaseIdentifiers()

    def _stored_name(self, name: str) -> str:
        """Normalize regular identifiers to the database's case so that users need not quote them.

        Names that are empty or too long for common databases are truncated and get a CRC32 suffix.
        """
        if not 0 < len(name.encode()) <= _MAX_IDENTIFIER_LENGTH:
            prefix = name.encode()[: _MAX_IDENTIFIER_LENGTH - 9].decode(errors="ignore")
            name = f"{prefix}_{zlib.crc32(name.encode()):08x}"
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            return name
        return name.upper() if self._stores_upper_case else name.lower()

    def _identifier(self, name: str) -> str:
        """Quote the normalized name to allow reserved words and special characters."""
        return '"' + self._stored_name(name).replace('"', '""') + '"'

    def _qualified(self, table: str) -> str:
        return ".".join(self._identifier(part) for part in (self.schema, table) if part)


def _get_timestamp_ntz_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == TimestampNTZType()]
