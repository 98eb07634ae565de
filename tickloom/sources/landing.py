"""Readers for the market-data provider's raw feeds, each at ``<landing>/<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.functions.clock import to_local_time
from tickloom.functions.columns import as_column
from tickloom.operators.reshape import WIDE_SEPARATOR
from tickloom.sources import files

BAR_METRICS = ("close", "dividends", "high", "low", "open", "stock_splits", "volume")
MAX_BYTES_PER_BATCH = 64 * 2**30
# Time zone used to convert time-zone-aware feed timestamps to local time. Defaults to UTC.
ZONE_SETTING = "spark.tickloom.exchangeTimeZone"
# Directory prefix for feeds that are partitioned by bar date.
DAY_PARTITION_PREFIX = "bar_date="

# Spark reads a column missing from a file as null, so a merge would overwrite stored values with
# nulls. Using these sentinels as column defaults lets the reading task detect the missing column.
_MISSING_STRING_SENTINEL = r"'\u0000 absent column \u0000'"
_MISSING_COLUMN_SENTINELS = {
    "long": "-7046029254386353131L",
    "double": "-7.046029254386353e-301d",
    "timestamp_ntz": "TIMESTAMP_NTZ '1604-02-09 02:54:38.635313'",
    "timestamp": "TIMESTAMP_LTZ '1604-02-09 02:54:38.635313Z'",
    "string": _MISSING_STRING_SENTINEL,
    "map": f"map({_MISSING_STRING_SENTINEL}, '0')",
}


@dataclass(frozen=True)
class Feed:
    """A landing-zone input, defined by its name and DDL schema."""

    name: str
    schema: str

    def path(self, landing_dir: str) -> str:
        """Return the path of the feed's Parquet file or directory."""
        return f"{landing_dir}/{self.name}.parquet"


WATCHLIST = Feed("watchlist", "stock_symbol string")
LONG_PRICES = Feed(
    "prices_long",
    "ingest_seq bigint, fetched_at timestamp_ntz, datetime timestamp_ntz, ticker string, "
    + ", ".join(f"{metric} double" for metric in BAR_METRICS),
)
WIDE_PRICES = Feed("prices_wide", "ingest_seq bigint, datetime timestamp_ntz")
PROFILES = Feed(
    "company_profiles",
    "ingest_seq bigint, stock_symbol string, info map<string,string>",
)
STATEMENTS = Feed(
    "cashflow_statements",
    "ingest_seq bigint, stock_symbol string, line_item string, amounts map<string,double>",
)
RESPONSES = Feed("response_lines", "ingest_seq bigint, feed string, body string")
PROFILE_ARCHIVE = Feed(
    "profile_archive",
    "ingest_seq bigint, fetched_at timestamp_ntz, stock_symbol string, info map<string,string>",
)
QUARTER_EXPORT = Feed(
    "quarters_wide", "ingest_seq bigint, stock_symbol string, fiscal_date string"
)


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    columns: Sequence[str] | None = None,
    zone: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Read a feed with its declared schema. The job fails if a file lacks a required column.

    Args:
        spark: The session used for reading.
        landing_dir: The directory containing the feeds.
        feed: The feed to read.
        columns: The declared columns to select. Defaults to all.
        zone: The exchange time zone for converting time-zone-aware values; see ``ZONE_SETTING``.
        day: If the feed is partitioned by date, list and read only this day's partition.

    Raises:
        ValueError: If the schema inferred from the first file is missing a declared column.
    """
    path = feed.path(landing_dir)
    if day and (days := list_landed_days(spark, landing_dir, feed)):
        if day not in days:
            return read_feed(spark, landing_dir, feed, columns, zone, days[-1]).limit(0)
        path = f"{path}/{DAY_PARTITION_PREFIX}{day}"
    declared_fields = _build_read_fields(feed, spark.read.parquet(path).schema)
    fields = [
        field for field in declared_fields if columns is None or field.name in columns
    ]
    df = spark.read.schema(StructType(fields)).parquet(path)
    return _enforce_schema(
        df, fields, [] if files.is_file(spark, path) else fields, zone
    )


def read_wide_prices(
    spark: SparkSession, landing_dir: str, zone: str | None = None
) -> DataFrame:
    """The wide price feed: its declared columns, and every ``<metric>__<ticker>`` as a double."""
    path = WIDE_PRICES.path(landing_dir)
    schema = spark.read.option("mergeSchema", True).parquet(path).schema
    declared = _build_read_fields(WIDE_PRICES, schema)
    fields = declared + [
        StructField(n, DoubleType()) for n in schema.names if WIDE_SEPARATOR in n
    ]
    df = spark.read.schema(StructType(fields)).parquet(path)
    return _enforce_schema(
        df, fields, [] if files.is_file(spark, path) else declared, zone
    )


def read_quarter_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the external system's quarterly export, merging the schemas of all its files."""
    return spark.read.option("mergeSchema", True).parquet(
        QUARTER_EXPORT.path(landing_dir)
    )


def stream_feed(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's existing and new files, validating each as in :func:`read_feed`."""
    path = feed.path(landing_dir)
    try:
        source_schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        # A stream can start before any file arrives, unless timestamps might be time-zone-aware.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or spark.conf.get(
            ZONE_SETTING, None
        ):
            raise
        source_schema = StructType.fromDDL(feed.schema)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use braces to make the name a glob.
        path = f"{landing_dir}/{{{feed.name}.parquet}}"
    fields = _build_read_fields(feed, source_schema)
    reader = spark.readStream.schema(StructType(fields))
    reader = reader.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, recursiveFileLookup=True
    )
    return _enforce_schema(reader.parquet(path), fields, fields, None)


def validate_feed_files(*feed_dfs: DataFrame) -> None:
    """Eagerly scan multi-file feeds so that an invalid file fails the load before any write."""
    for df in feed_dfs:
        if len(df.inputFiles()) > 1:
            df.count()


def list_landed_days(spark: SparkSession, landing_dir: str, feed: Feed) -> list[date]:
    """Return a feed's partition dates in ascending order; empty if it is unpartitioned."""
    names = files.list_names(spark, feed.path(landing_dir), DAY_PARTITION_PREFIX)
    partition_values = (name.removeprefix(DAY_PARTITION_PREFIX) for name in names)
    return [
        date.fromisoformat(value) for value in partition_values if value[:1].isdigit()
    ]


def _build_read_fields(feed: Feed, source_schema: StructType) -> list[StructField]:
    """Return the declared fields with defaults from ``_MISSING_COLUMN_SENTINELS``.

    Timestamps that are time-zone-aware in the source keep that type.
    """
    schema = StructType.fromDDL(feed.schema)
    source_types = {field.name.lower(): field.dataType for field in source_schema}
    if missing := [name for name in schema.names if name not in source_types]:
        raise ValueError(f"{feed.name} lacks the columns {missing}")
    for field in schema:
        if (field.dataType, source_types[field.name]) == (
            TimestampNTZType(),
            TimestampType(),
        ):
            field.dataType = TimestampType()
        default = f"CAST({_MISSING_COLUMN_SENTINELS[field.dataType.typeName()]} AS {field.dataType.simpleString()})"
        field.metadata = {"EXISTS_DEFAULT": default}
    return schema.fields


def _enforce_schema(
    df: DataFrame,
    fields: list[StructField],
    required_fields: list[StructField],
    zone: str | None,
) -> DataFrame:
    """Select ``fields`` with timestamps in local time, failing if a file lacks a required field."""
    zone = zone or df.sparkSession.conf.get(ZONE_SETTING, "UTC")

    def build_missing_check(field: StructField) -> str:
        type_name = field.dataType.typeName()
        condition = f"{field.name} = {_MISSING_COLUMN_SENTINELS[type_name]}"
        if type_name == "map":
            condition = f"map_contains_key({field.name}, {_MISSING_STRING_SENTINEL})"
        message = f"_metadata.file_path || ' lacks the column {field.name}'"
        return f"WHEN {condition} THEN raise_error({message})"

    def normalize_column(field: StructField) -> Column:
        is_tz_aware = field.dataType == TimestampType()
        column = (
            to_local_time(field.name, zone) if is_tz_aware else as_column(field.name)
        )
        return column.alias(field.name, metadata={}) if field.metadata else column

    if required_fields:
        df = df.filter(
            f"CASE {' '.join(map(build_missing_check, required_fields))} ELSE true END"
        )
    return df.select(*map(normalize_column, fields))
