"""Schema-agnostic DataFrame cleaning transformations."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import to_local_time
from tickloom.functions.columns import as_column, quoted
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.text import normalize_text

ISO_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")


def normalize_columns(df: DataFrame, upper_case: bool = False) -> DataFrame:
    """Convert all column names to lowercase or uppercase, and replace spaces with underscores.

    Raises:
        ValueError: If normalization would produce duplicate column names.
    """
    change_case = str.upper if upper_case else str.lower
    names = [change_case(name).replace(" ", "_") for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"Several columns would be named {duplicates}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the given columns, matching names case-insensitively."""
    drop_cols = {name.lower() for name in columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in drop_cols)
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: finite_or_null(as_column(name)) for name in float_cols}
    )


def lowercase_strings(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Normalize string columns for storage: lowercase values and replace empty strings with null."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    return df.withColumns({name: normalize_text(name) for name in string_cols})


def coerce_datetimes(
    df: DataFrame,
    columns: Collection[str],
    formats: Sequence[str] = (),
    must_parse: bool = True,
) -> DataFrame:
    """Parse the given string columns as wall-clock timestamps, leaving other types unchanged.

    Column names match case-insensitively, and values are trimmed. ``ISO_FORMATS`` are always
    accepted, and ``formats`` adds Spark datetime patterns. An unparseable value fails the job; if
    ``must_parse`` is false it becomes null instead, so the caller can quarantine the row.
    """

    def parse_timestamp(name: str) -> Column:
        text = as_column(name)
        # Parse and render in UTC to preserve the wall-clock time in any session time zone.
        utc_text = F.concat(F.trim(text), F.lit(" Z"))
        patterns = (F.lit(f"{pattern} X") for pattern in (*ISO_FORMATS, *formats))
        timestamp = F.coalesce(
            *(F.try_to_timestamp(utc_text, pattern) for pattern in patterns)
        )
        # Reject signed and zero years, which the datetime patterns would otherwise accept.
        timestamp = F.when(
            ~text.rlike(r"(^ *|[-/.])[-+]|^ *0000|[-/.]0000 *$"), timestamp
        )
        if not must_parse:
            return timestamp
        parse_error = F.raise_error(
            F.concat(F.lit(f"{name} is not a date or time: "), text)
        )
        return F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))

    target_cols = {name.lower() for name in columns}
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name.lower() in target_cols
    ]
    parsed_df = df.withColumns({name: parse_timestamp(name) for name in string_cols})
    return parsed_df.withColumns(
        {name: to_local_time(name, "UTC") for name in string_cols}
    )
