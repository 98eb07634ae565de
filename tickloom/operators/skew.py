"""Data skew detection, used to split skewed keys across multiple tasks."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import constant_array

# Groups with at most this many rows are faster to process in one task than to split.
MIN_SPLIT_ROWS_SETTING = "spark.tickloom.minRowsPerPiece"
DEFAULT_MIN_SPLIT_ROWS = 50_000

# Splits are hash-partitioned, so several are needed per partition to balance the load.
_SPLITS_PER_PARTITION = 4
_BUCKETS_PER_SPLIT = 8

# A callable with the same contract as :func:`fan_out`.
SkewEstimator = Callable[[DataFrame, Sequence[str]], Column | None]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_splits(spark: SparkSession) -> int:
    """Return the number of splits for a key that accounts for all rows."""
    return get_shuffle_partitions(spark) * _SPLITS_PER_PARTITION


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the row count that a group must exceed to be split."""
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS)))


def compute_bucket_sizes(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> tuple[Column, list[int]]:
    """Return the hash bucket expression for ``keys`` and the row count of each bucket.

    This scans the key columns once, and the result size is independent of key cardinality.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    counts = dict(rows.groupBy(bucket).count().collect())
    return bucket, [counts.get(bucket_id, 0) for bucket_id in range(num_buckets)]


def fan_out(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of splits per key, or None if no key is skewed.

    A key is considered skewed if its hash bucket exceeds the target row count of one split.
    """
    spark = rows.sparkSession
    bucket, bucket_sizes = compute_bucket_sizes(
        rows, keys, get_max_splits(spark) * _BUCKETS_PER_SPLIT
    )
    rows_per_split = max(
        sum(bucket_sizes) / get_max_splits(spark), get_min_split_rows(spark)
    )
    # Keep the plan small: list only skewed buckets, by split count rounded up to a power of two.
    skewed_buckets = defaultdict(list)
    for bucket_id, size in enumerate(bucket_sizes):
        if size > rows_per_split:
            skewed_buckets[2 ** math.ceil(math.log2(size / rows_per_split))].append(
                bucket_id
            )
    if not skewed_buckets:
        return None
    cases = (
        F.when(bucket.isin(bucket_ids), num_splits)
        for num_splits, bucket_ids in skewed_buckets.items()
    )
    return F.coalesce(*cases, F.lit(1))


def has_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the row count threshold for splitting."""
    max_group_size = rows.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return (max_group_size or 0) > get_min_split_rows(rows.sparkSession)


def compute_quantile_boundaries(
    rows: DataFrame, columns: Sequence[str]
) -> list[list[float]]:
    """Compute boundaries that split each numeric column into ranges of roughly equal row count.

    A value that spans more than one range appears multiple times. The boundaries only affect load
    balancing, never results.
    """
    num_ranges = get_max_splits(rows.sparkSession)
    probabilities = constant_array(
        (step / num_ranges for step in range(1, num_ranges)), "double"
    )
    accuracy = max(4 * num_ranges, 1_000)
    row_count, *all_boundaries = rows.agg(
        F.count("*"),
        *(
            F.percentile_approx(F.col(name).cast("double"), probabilities, accuracy)
            for name in columns
        ),
    ).first()
    # If the input is small relative to the partition count, only every nth boundary is needed.
    num_tasks = max(math.ceil(row_count / get_min_split_rows(rows.sparkSession)), 1)
    stride = max(get_shuffle_partitions(rows.sparkSession) // num_tasks, 1)
    return [(boundaries or [])[stride - 1 :: stride] for boundaries in all_boundaries]


def with_range_index(
    rows: DataFrame, value_col: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Add the index of the range that contains each value, or null if the value is null."""
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=output_col, handleInvalid="keep"
    )
    return bucketizer.transform(rows).withColumn(
        output_col, F.col(output_col).cast("int")
    )
