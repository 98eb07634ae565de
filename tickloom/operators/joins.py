"""Joins between large, skewed fact tables and smaller dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.skew import SkewEstimator, fan_out

# Helper column names contain a space, so they cannot collide with columns derived from line items.
_SALT_COLUMN = "join salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    measure: SkewEstimator = fan_out,
) -> DataFrame:
    """Equi-join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise, hot keys are
    salted across several tasks, and only those keys' lookup rows are replicated per salt value.

    Args:
        df: The large side of the join.
        lookup_df: The lookup table. Its join keys must have the same types as those in ``df``.
        join_keys: The columns to join on.
        salt_by: Columns of ``df`` that vary within a key. Hashing them instead of using a random
            salt keeps partitioning deterministic when a failed task is retried.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        measure: Detects hot keys. Callers that already know them can override it to skip that pass.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(join_keys).distinct()
    num_salts = measure(df, join_keys)
    if num_salts is None:
        return df.join(lookup_df, join_keys, how)
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(*salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def join_latest_before(
    df: DataFrame,
    history_df: DataFrame,
    join_key: str,
    date_col: str,
    history_date_col: str,
) -> DataFrame:
    """As-of join each row to the latest history record for its key dated strictly before the row.

    ``history_df`` must be unique per key and date; rows with no earlier record get nulls.
    Records are first matched to each key's distinct dates, which the calendar bounds, and then
    equi-joined to ``df`` on key and date. Each row matches at most one record.
    """
    value_cols = [name for name in history_df.columns if name != join_key]
    records_df = history_df.select(
        join_key,
        F.date_add(history_date_col, 1).alias(date_col),
        F.struct(*value_cols).alias("entry"),
    )
    dates_df = (
        df.select(join_key, date_col).distinct().withColumn("is_wanted", F.lit(True))
    )
    forward_fill_window = (
        Window.partitionBy(join_key)
        .orderBy(date_col, F.asc_nulls_first("is_wanted"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_df = (
        dates_df.unionByName(records_df, allowMissingColumns=True)
        .withColumn(
            "entry", F.last("entry", ignorenulls=True).over(forward_fill_window)
        )
        .filter("is_wanted AND entry IS NOT NULL")
        .select(join_key, date_col, "entry.*")
    )
    return df.join(matched_df, [join_key, date_col], "left")
