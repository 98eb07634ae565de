"""Shared Spark helpers for reading, keying, sampling and joining documents."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.skew import get_max_splits
from tickloom.scratch import materialize, temporary_tables

DOCUMENT_KEY = ["doc", "twin"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_DOC_ID = 2**63 - 1


def read_input(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared scratch directory and clean up its shuffle files.

    This limits executor disk usage to an operator's largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to ``settle`` its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args) -> DataFrame:
        with temporary_tables(df.sparkSession, keep_last=True):
            return settle(step(df, *args))

    return wrapper


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string assigns it to ``fold``; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


class KeyedCorpus:
    """A corpus with a sortable document key, ``(doc, twin)``, that handles null or duplicate ids.

    ``doc`` is the id, with nulls sorted last. Rows with the same id and text are one document. If
    their texts differ, ``twin``, a hash of the id and text, is the tiebreaker.

    Attributes:
        rows: ``doc``, ``twin``, ``text`` and ``other``, a struct of all input columns except the
            text. Nesting them prevents name collisions with an operator's own columns.
        texts: ``doc``, ``twin`` and ``text``, deduplicated to one row per document.
    """

    def __init__(self, docs: DataFrame):
        self._columns = docs.columns
        doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias(
            "doc"
        )
        self.ids_repeat = not docs.groupBy(doc).count().filter("count > 1").isEmpty()
        # If ids are unique, a constant tiebreaker is enough and avoids extra shuffle data.
        tiebreaker = (
            F.xxhash64("doc_id", "text") if self.ids_repeat else F.lit(0).cast("bigint")
        )
        other_cols = F.struct("*").dropFields("text").alias("other")
        self.rows = docs.select(doc, tiebreaker.alias("twin"), "text", other_cols)
        texts_df = self.rows.drop("other")
        self.texts = (
            texts_df.dropDuplicates(DOCUMENT_KEY) if self.ids_repeat else texts_df
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original corpus columns from a DataFrame with ``text`` and ``other``."""
        return df.select(
            [
                (
                    F.col("text") if name.lower() == "text" else F.col("other")[name]
                ).alias(name)
                for name in self._columns
            ]
        )


def _hash_to_unit_interval(key_cols: Sequence[str]) -> Column:
    return F.xxhash64(*key_cols) / 2.0**64 + 0.5


def _sampling_threshold(sample_size: int, row_count: int) -> float:
    """Return a hash threshold expected to keep ``sample_size`` rows plus a safety margin."""
    return (1.2 * sample_size + 64) / max(row_count, 1)


def bounded_sample(
    df: DataFrame, sample_size: int, key_cols: Sequence[str]
) -> DataFrame:
    """Deterministically sample at most ``sample_size`` rows by the hash of their key."""
    candidates_df = df.filter(
        _hash_to_unit_interval(key_cols) <= _sampling_threshold(sample_size, df.count())
    )
    return candidates_df.orderBy(_hash_to_unit_interval(key_cols), *df.columns).limit(
        sample_size
    )


def bounded_sample_per_group(
    df: DataFrame,
    group_col: str,
    sample_size: int,
    key_cols: Sequence[str],
    max_groups: int,
) -> DataFrame:
    """Sample at most ``sample_size`` distinct rows per non-null group by the hash of their key.

    Rows are filtered before the shuffle, so a large group costs no more than a small one.

    Raises:
        ValueError: If ``group_col`` has more than ``max_groups`` distinct non-null values.
    """
    df = df.filter(F.col(group_col).isNotNull())
    counts = df.groupBy(group_col).count().orderBy(group_col).take(max_groups + 1)
    if len(counts) > max_groups:
        raise ValueError(f"{group_col} has more than {max_groups} values")
    if not counts:
        return df
    thresholds = F.create_map(
        [
            F.lit(x)
            for name, n in counts
            for x in (name, _sampling_threshold(sample_size, n))
        ]
    )
    candidates_df = df.filter(
        _hash_to_unit_interval(key_cols) <= thresholds[F.col(group_col)]
    )
    sorted_rows = F.sort_array(
        F.collect_set(
            F.struct(_hash_to_unit_interval(key_cols), F.struct("*").alias("row"))
        )
    )
    sampled_df = candidates_df.groupBy(group_col).agg(
        F.slice(sorted_rows, 1, sample_size).alias("chosen")
    )
    return sampled_df.select(F.inline("chosen.row"))


def skew_join_groups(
    df: DataFrame, groups_df: DataFrame, join_keys: list[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner-join rows to their group's summary, handling skewed join keys.

    ``groups_df`` has one row per value of ``join_keys``, which are 64-bit hashes, with the group's
    row count in ``size``. Summaries of groups larger than a quarter of the average partition are
    broadcast, and their rows are spread across partitions by hashing ``salt_cols``. There can be at
    most four such groups per shuffle partition.
    """
    summary = F.struct([name for name in groups_df.columns if name not in join_keys])
    total_rows, largest_group_hash = groups_df.agg(
        F.sum("size"), F.max_by(F.xxhash64(*join_keys), "size")
    ).first()
    is_skewed = F.col("size") > (total_rows or 0) // get_max_splits(df.sparkSession)
    # Always broadcast the largest group so that the query plan is the same for any input size.
    skewed_df = groups_df.filter(
        is_skewed | (F.xxhash64(*join_keys) == largest_group_hash)
    )
    flagged_df = df.join(
        F.broadcast(skewed_df.select(*join_keys, summary.alias("large"))),
        join_keys,
        "left",
    )
    summaries_df = groups_df.select(*join_keys, summary).toDF(
        *(f"group_{key}" for key in join_keys), "small"
    )
    join_conditions = [
        F.nvl2("large", F.xxhash64(*salt_cols), F.col(key)) == F.col(f"group_{key}")
        for key in join_keys
    ]
    joined_df = flagged_df.join(
        summaries_df.hint("shuffle_hash"), join_conditions, "left"
    )
    matched_df = joined_df.withColumn("group", F.coalesce("large", "small")).filter(
        "group IS NOT NULL"
    )
    return matched_df.select(*df.columns, "group.*")
