"""Set-based upserts: deduplication by key, merging, and surrogate key assignment."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, constant_array, quoted
from tickloom.operators.joins import lookup_join
from tickloom.operators.reshape import union_by_exact_name
from tickloom.operators.skew import compute_bucket_sizes, get_max_splits
from tickloom.scratch import materialize

# Helper column names contain a space, so they cannot collide with line item columns.
UPDATE_COLUMNS_FIELD = "only columns"
_LATEST_ROW_COLUMN = "winning row"
_SOURCE_ROW_COLUMN = "incoming row"

_MAX_SURROGATE_KEY = 2**63 - 1


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls ordered first.

    Nulls in that row are preserved, never filled from other rows. This is an aggregate, so each
    task deduplicates its rows before the shuffle and keys with many versions cause no skew.
    If set, ``count_as`` names an additional column holding the number of input rows per key.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias(
        _LATEST_ROW_COLUMN
    )
    count_columns = [count_as] if count_as else []
    grouped_df = df.groupBy(*keys).agg(
        latest_row, *(F.count("*").alias(name) for name in count_columns)
    )
    return grouped_df.select(*keys, f"{quoted(_LATEST_ROW_COLUMN)}.*", *count_columns)


def assign_surrogate_keys(
    new_df: DataFrame,
    keys: Sequence[str],
    surrogate_key: str,
    existing_df: DataFrame | None = None,
    reserved_df: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive positive surrogate keys, starting above the existing maximum.

    Rows are numbered within hash buckets of their business key, offset by the sizes of the
    preceding buckets. The result is deterministic, so a retried task assigns the same keys.

    Args:
        new_df: The rows to assign keys to, unique by ``keys``. If empty, nothing else is scanned.
        keys: The business key columns.
        surrogate_key: The name of the surrogate key column.
        existing_df: The rows that already have a surrogate key, if any.
        reserved_df: Additional key values to skip, for a key that other tables reference. Without
            it, unused lower values are assigned when no room is left above the existing maximum.

    Raises:
        OverflowError: If the new keys do not fit in 64 bits.
    """
    bucket, bucket_sizes = compute_bucket_sizes(
        new_df, keys, get_max_splits(new_df.sparkSession)
    )
    count, offset = sum(bucket_sizes), 0
    if count and existing_df is not None:
        offset = existing_df.agg(F.greatest(F.max(surrogate_key), F.lit(0))).first()[0]
        if reserved_df is not None:
            offset = _find_free_key_offset(reserved_df, surrogate_key, offset, count)
        elif offset + count > _MAX_SURROGATE_KEY:
            offset = _find_free_key_offset(existing_df, surrogate_key, 0, count)
    if offset + count > _MAX_SURROGATE_KEY:
        raise OverflowError(
            f"There is no room for {count} more values of {surrogate_key}"
        )
    bucket_offset = constant_array(accumulate(bucket_sizes, initial=offset), "bigint")[
        bucket
    ]
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*keys))
    return new_df.withColumn(surrogate_key, bucket_offset + row_number)


def _find_free_key_offset(
    used_keys_df: DataFrame, column: str, floor: int, count: int
) -> int:
    """Return the value just before the first unused block of ``count`` keys above ``floor``."""
    used_blocks_df = used_keys_df.filter(F.col(column) > floor).selectExpr(
        f"({column} - {floor} - 1) div {count}"
    )
    if used_blocks_df.isEmpty():
        return floor
    candidates_df = used_blocks_df.select(
        F.explode(F.array(F.lit(0), F.try_add(used_blocks_df[0], F.lit(1))))
    )
    return (
        floor
        + count * candidates_df.subtract(used_blocks_df).agg(F.min("col")).first()[0]
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    surrogate_key: str,
    reserved_keys: DataFrame | None = None,
) -> DataFrame:
    """Merge ``source_df``, which must be unique by key, into ``target_df`` and return the result.

    Args:
        target_df: The table before the merge. Unmatched rows are left unchanged.
        source_df: The incoming rows. Unmatched rows are inserted with all their columns. If the
            ``UPDATE_COLUMNS_FIELD`` column is present, each row updates only the columns it lists.
        keys: The business key columns. Null keys never match.
        update: The columns to overwrite on a match, even with null. Columns missing from the
            target are added, and are null on untouched rows.
        surrogate_key: The surrogate key column, preserved on update and generated on insert.
        reserved_keys: Rows whose ``surrogate_key`` must not be assigned, besides the target's.
    """
    source_df = materialize(source_df)
    field_names = {name: f"field_{index}" for index, name in enumerate(update)}
    source_struct = F.struct(
        *(as_column(name).alias(field) for name, field in field_names.items())
    )
    if is_partial := UPDATE_COLUMNS_FIELD in source_df.columns:
        source_struct = source_struct.withField("only", as_column(UPDATE_COLUMNS_FIELD))
    updates_df = source_df.select(*keys, source_struct.alias(_SOURCE_ROW_COLUMN))
    source_df = source_df.drop(UPDATE_COLUMNS_FIELD)

    unmatched_df = lookup_join(
        source_df, target_df.select(*keys), keys, keys, "left_anti"
    )
    inserts_df = assign_surrogate_keys(
        unmatched_df, keys, surrogate_key, target_df, reserved_keys
    )
    evolved_df = union_by_exact_name(target_df, source_df.limit(0))
    joined_df = lookup_join(evolved_df, updates_df, keys, [surrogate_key], "left")
    source_row = as_column(_SOURCE_ROW_COLUMN)
    is_match = as_column(_SOURCE_ROW_COLUMN).isNotNull()

    def merge_column(name: str) -> Column:
        if name not in field_names:
            return as_column(name)
        should_update = (
            F.array_contains(source_row["only"], name) if is_partial else is_match
        )
        return (
            F.when(should_update, source_row[field_names[name]])
            .otherwise(as_column(name))
            .alias(name)
        )

    return union_by_exact_name(
        joined_df.select(*map(merge_column, evolved_df.columns)), inserts_df
    )
