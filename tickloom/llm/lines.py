"""Exact and near-duplicate line removal based on edit distance.

Exact duplicates are reduced to their first occurrence. The distinct lines are then bucketed by
segment hash, and only lines that share a bucket are fetched and compared. Oversized buckets are
split by removing the shared segment from their lines, then segmenting and bucketing the remainder.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import batch_row_groups, map_batches, iter_rows
from tickloom.llm.corpus import (
    DOCUMENT_KEY,
    KeyedCorpus,
    skew_join_groups,
    read_input,
    settle,
    settled,
)
from tickloom.llm.edit_distance import (
    SegmentScheme,
    find_near_duplicate_indices,
    common_prefix_length,
)

MAX_EDITS = 2
MIN_LENGTH = 20
MAX_BUCKET_LINES = 2_000

_TRIM_CHARS = " \t\r\f\v"
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_LINE_KEY_SCHEMA = "doc bigint, twin bigint, line_no int"
_MAX_SPLIT_ROUNDS = 12
_MAX_GROWTH_FACTOR = 3
_BLOCK_CHARS = 2**18


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    bucket_lines: int = MAX_BUCKET_LINES,
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus.

    Lines are ordered by document id (nulls last), then by position. A line is removed if an earlier
    input line, in any document, is identical or within ``max_edits`` edits of it. Leading and
    trailing whitespace is ignored. Blank lines are kept and not counted, and null text stays null.
    Rows with the same id and text are treated as one document and get the same result.

    Args:
        docs: The corpus.
        max_edits: Maximum edit distance between near-duplicate lines.
        min_length: Shorter lines only match exactly, since a few edits can change their meaning.
        bucket_lines: Buckets with more lines than this are split further. Bounds memory per task
            and does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, the remaining ``text``, ``n_lines``, ``n_copies``
        (exact duplicates) and ``n_near`` (near duplicates).
    """
    corpus = KeyedCorpus(docs)
    deduped_df = _rebuild_texts(
        corpus.rows,
        _find_lines_to_keep(corpus.texts, max_edits, min_length, bucket_lines),
    )
    return deduped_df.select("other.doc_id", "text", "n_lines", "n_copies", "n_near")


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all input columns.

    Documents whose lines were all removed are dropped; those with no lines to begin with are kept.
    An integer ``n_chars`` column is recomputed if present.
    """
    corpus = KeyedCorpus(docs)
    deduped_df = _rebuild_texts(
        corpus.rows,
        _find_lines_to_keep(corpus.texts, max_edits, min_length, MAX_BUCKET_LINES),
    )
    result_df = corpus.restore(deduped_df.filter("n_kept > 0 OR n_lines = 0"))
    if (n_chars_type := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        return result_df.withColumn("n_chars", F.length("text").cast(n_chars_type))
    return result_df


@settled
def _find_lines_to_keep(
    texts: DataFrame, max_edits: int, min_length: int, bucket_lines: int
) -> DataFrame:
    """Return the ``kept`` line numbers and ``n_near`` for each document with a first-seen line."""
    scheme = SegmentScheme(max_edits)
    distinct_lines_df = settle(_find_first_occurrences(texts, scheme, min_length))
    entries = distinct_lines_df.select(
        *_LINE_KEY, F.posexplode("keys").alias("slot", "key")
    )
    members = settle(_with_line_text(_filter_candidate_buckets(entries, scheme), texts))
    near_duplicates_df = _near_repeats(
        _split_oversized_buckets(members, scheme, bucket_lines), max_edits, bucket_lines
    )

    flagged_df = distinct_lines_df.select(_LINE_KEY).join(
        near_duplicates_df.withColumn("is_near", F.lit(True)), _LINE_KEY, "left"
    )
    return flagged_df.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.when(F.isnull("is_near"), F.col("line_no"))).alias("kept"),
        F.count("is_near").alias("n_near"),
    )


def _find_first_occurrences(
    texts: DataFrame, scheme: SegmentScheme, min_length: int
) -> DataFrame:
    """Return the first position and segment keys of each distinct line, without shuffling text."""

    def hash_lines(batches):
        numbered_lines = (
            [(*doc_key, line_no, stripped)]
            for *doc_key, text in iter_rows(batches)
            for line_no, line in enumerate(text.split("\n"))
            if (stripped := line.strip(_TRIM_CHARS))
        )
        for *line_key_columns, lines in batch_row_groups(numbered_lines, _BLOCK_CHARS):
            digests = [xxhash.xxh3_128_digest(line.encode()) for line in lines]
            keys = scheme.keys([line for line in lines if len(line) >= min_length])
            row_offsets = np.cumsum([0, *(len(line) >= min_length for line in lines)])
            yield [
                *line_key_columns,
                digests,
                pa.ListArray.from_arrays(row_offsets * keys.shape[1], keys.ravel()),
            ]

    valid_texts_df = texts.dropna(subset="text").withColumn(
        "text", F.make_valid_utf8("text")
    )
    schema = f"{_LINE_KEY_SCHEMA}, digest binary, keys array<bigint>"
    lines_df = map_batches(valid_texts_df, hash_lines, schema)
    first_occurrence = F.min(F.struct(*_LINE_KEY, "keys")).alias("first")
    return lines_df.groupBy("digest").agg(first_occurrence).select("first.*")


@settled
def _filter_candidate_buckets(entries: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Keep entries whose key is shared and is a segment of some line, adding the bucket ``size``."""
    buckets_df = entries.groupBy("key").agg(
        F.count("*").alias("size"), F.min("slot").alias("slot")
    )
    candidate_buckets_df = buckets_df.filter(
        (F.col("size") > 1) & (F.col("slot") < scheme.segments)
    )
    return skew_join_groups(
        entries, settle(candidate_buckets_df.drop("slot")), ["key"], _LINE_KEY
    )


def _with_line_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    line_array = F.split(F.make_valid_utf8("text"), "\n")
    lines_df = texts.select(
        *DOCUMENT_KEY, F.posexplode(line_array).alias("line_no", "line")
    )
    joined_df = lines_df.join(members.hint("shuffle_hash"), _LINE_KEY)
    return joined_df.withColumn("line", F.btrim("line", F.lit(_TRIM_CHARS)))


def _split_oversized_buckets(
    members: DataFrame, scheme: SegmentScheme, bucket_lines: int
) -> DataFrame:
    """Split oversized buckets so that every near-duplicate pair still shares a bucket.

    Templated lines need several rounds to lose their fixed parts, and the number of comparisons
    can rise in the meantime. Splitting therefore continues for a bounded number of rounds, and the
    bucketing with the fewest comparisons is returned.
    """

    def estimate_comparisons(df: DataFrame) -> float:
        return df.agg(F.sum(F.col("size").cast("double"))).first()[0] or 0

    is_oversized = F.col("size") > bucket_lines
    best_df = members = members.withColumn("rest", F.col("line"))
    finished_df = members.limit(0)
    min_comparisons = estimate_comparisons(members)
    for _ in range(_MAX_SPLIT_ROUNDS):
        if (oversized_df := members.filter(is_oversized)).isEmpty():
            break
        finished_df = finished_df.unionByName(members.filter(~is_oversized))
        members = _filter_candidate_buckets(
            _resegment_lines(oversized_df, scheme), scheme
        )
        current_df = finished_df.unionByName(members)
        if (n_comparisons := estimate_comparisons(current_df)) < min_comparisons:
            best_df = current_df
            min_comparisons = n_comparisons
        elif n_comparisons > _MAX_GROWTH_FACTOR * min_comparisons:
            break
    return best_df


@settled
def _resegment_lines(members: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Build new bucket entries after stripping the substrings shared by each whole bucket.

    The shared segment is removed first, then any common prefix and suffix. Removing these from two
    near-duplicate lines leaves strings that are still near duplicates.
    """
    schema = f"{_LINE_KEY_SCHEMA}, line string, key bigint, slot int, rest string"

    def remove_shared_segment(batches):
        for batch in batches:
            remainders, slots = batch["rest"].to_pylist(), batch["slot"].to_pylist()
            starts, ends = scheme.bounds(
                np.array([len(remainder) for remainder in remainders])
            )
            rows = zip(remainders, slots, starts, ends)
            remainders = [
                remainder[: start[slot]] + remainder[end[slot] :]
                for remainder, slot, start, end in rows
            ]
            yield [*batch.columns[:-1], remainders]

    def segment_remainders(batches):
        for batch in batches:
            rows, trimmed_remainders = [], []
            for *line_fields, key, slot, remainder, extremes in iter_rows([batch]):
                shortest_length = len(remainder) - scheme.surplus[slot]
                prefix_length = common_prefix_length(*extremes[:2])
                suffix_length = min(
                    common_prefix_length(*extremes[2:]), shortest_length - prefix_length
                )
                rows.append((line_fields, key, scheme.surplus == scheme.surplus[slot]))
                trimmed_remainders.append(
                    remainder[prefix_length : len(remainder) - suffix_length]
                )
            entries = [
                (*line_fields, keys[slot], slot, trimmed, parent_key)
                for (line_fields, parent_key, slot_mask), trimmed, keys in zip(
                    rows, trimmed_remainders, scheme.keys(trimmed_remainders)
                )
                for slot in np.flatnonzero(slot_mask)
            ]
            yield list(zip(*entries))

    columns = [*_LINE_KEY, "line", "key", "slot", "rest"]
    remainders_df = settle(
        map_batches(members.select(columns), remove_shared_segment, schema)
    )
    # The common prefix of a set of strings is that of its lexicographic min and max.
    min_max_exprs = [
        agg_fn(column)
        for column in ("rest", F.reverse("rest"))
        for agg_fn in (F.min, F.max)
    ]
    buckets_df = remainders_df.groupBy("key").agg(
        F.count("*").alias("size"), F.array(min_max_exprs).alias("extremes")
    )
    with_extremes_df = skew_join_groups(
        remainders_df, settle(buckets_df), ["key"], _LINE_KEY
    ).select(*columns, "extremes")
    entries = map_batches(
        with_extremes_df, segment_remainders, f"{schema}, parent bigint"
    )
    return entries.withColumn("key", F.xxhash64("parent", "key")).drop("parent")


def _near_repeats(members: DataFrame, max_edits: int, bucket_lines: int) -> DataFrame:
    """Return the keys of lines that are near duplicates of an earlier line in a shared bucket.

    Buckets that are still oversized are hash-partitioned into blocks, and each pair of blocks is
    compared in one tile.
    """

    def verify_tiles(batches):
        duplicate_keys = set()
        for _, tile_rows in groupby(iter_rows(batches), key=lambda row: row[:2]):
            # A line appears in a bucket more than once if its neighbouring substrings are equal.
            tile_rows = list(dict.fromkeys(tile_rows))
            duplicate_indices = find_near_duplicate_indices(
                [row[-1] for row in tile_rows], max_edits
            )
            duplicate_keys.update(tile_rows[i][2:-1] for i in duplicate_indices)
            if len(duplicate_keys) > bucket_lines:
                yield list(zip(*duplicate_keys))
                duplicate_keys.clear()
        yield list(zip(*duplicate_keys))

    n_blocks = F.ceil(F.col("size") / bucket_lines)
    blocks_df = members.withColumn("block", F.pmod(F.xxhash64(*_LINE_KEY), n_blocks))
    blocks_df = blocks_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    tile_id = F.least("block", "partner") * n_blocks + F.greatest("block", "partner")
    tiles_df = blocks_df.select(
        "key", tile_id.alias("tile"), *_LINE_KEY, "line"
    ).repartition("key", "tile")
    sorted_df = tiles_df.sortWithinPartitions("key", "tile", *_LINE_KEY)
    return map_batches(sorted_df, verify_tiles, _LINE_KEY_SCHEMA).distinct()


def _rebuild_texts(df: DataFrame, kept_lines_df: DataFrame) -> DataFrame:
    """Rebuild each text from its blank and ``kept`` lines, and count the removed duplicates."""
    blank_indices = F.transform(
        "lines", lambda line, i: F.when(F.btrim(line, F.lit(_TRIM_CHARS)) == "", i)
    )
    df = df.join(kept_lines_df.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    df = df.withColumn("lines", F.split("text", "\n")).withColumns(
        {
            "blank": F.array_compact(blank_indices),
            "kept": F.coalesce("kept", F.array()),
            "n_near": F.coalesce("n_near", F.lit(0)),
        }
    )
    remaining_lines = F.transform(
        F.sort_array(F.concat("blank", "kept")), lambda i: F.col("lines")[i]
    )
    n_lines = F.coalesce(F.array_size("lines") - F.array_size("blank"), F.lit(0)).cast(
        "bigint"
    )
    return df.select(
        "other",
        F.array_join(remaining_lines, "\n").alias("text"),
        n_lines.alias("n_lines"),
        F.size("kept").alias("n_kept"),
        (n_lines - F.size("kept") - F.col("n_near")).alias("n_copies"),
        "n_near",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines removed, along with the duplicate counts."""
    return dedup_lines(read_input(spark, data_dir))
