"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is any sequence of ``min_bytes`` consecutive bytes. Its anchor is its minimizer: the
smallest hash among its long, fixed-length substrings. Equal windows have equal anchors, so sharding
by anchor never separates them. Consecutive windows with the same anchor form a fragment.

1. Only fragment hashes are shuffled. Fragments with a unique anchor have no duplicates.
2. Identical fragments are reduced to their first occurrence, so a passage is sorted only once
   however many copies it has.
3. The distinct fragments of each anchor are fetched and suffix-sorted, in blocks of bounded size.
   Adjacent suffixes that share a whole window are duplicates of the earliest among them.
4. An anchor with too many distinct fragments is split by re-fragmenting with longer anchors, up to
   the full window length.
"""

from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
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
from tickloom.llm.suffix_array import compute_lcp_array, build_suffix_array
from tickloom.llm.texts import KarpRabinHasher, concat_ranges

MIN_BYTES = 100
DEFAULT_FRAGMENTS_PER_SHARD = 8_000

# A chunk (a row of `pieces`) is a document slice, starting at byte `origin`, to split into fragments.
_CHUNK_KEY = [*DOCUMENT_KEY, "origin"]
_WINDOW_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "windows"]
_CONTENT_KEY = ["anchor", "digest"]
_WINDOWS_PER_CHUNK = 2**14
_BLOCK_BYTES = 2**17
_HIGH_32_BITS_MASK = np.uint64(2**64 - 2**32)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_fragments: int = DEFAULT_FRAGMENTS_PER_SHARD,
) -> DataFrame:
    """Remove byte spans that duplicate earlier text in the corpus.

    A UTF-8 byte is removed if it lies in a window that also occurs earlier: in a document with a
    smaller id (nulls last) or at a lower offset in the same document, even if the two overlap.
    Windows are matched against the original input and never cross documents. Null text is treated
    as empty. Rows with the same id and text are treated as one document and get the same result.
    A span may begin or end inside a multi-byte character.

    Args:
        docs: The corpus.
        min_bytes: Window length, which is also the minimum length of a removed span.
        shard_fragments: Anchors with more distinct fragments than this are split further. Bounds
            memory per task and does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the
        ``kept`` bytes.
    """
    corpus = KeyedCorpus(docs)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary").alias("data")
    pieces = _chunk_documents(corpus.texts.select(*DOCUMENT_KEY, text_bytes), min_bytes)
    spans_df = _find_repeated_spans(pieces, min_bytes, shard_fragments)
    joined_df = corpus.rows.join(spans_df.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    return _remove_spans(joined_df.select("other.doc_id", "starts", "ends", text_bytes))


def _chunk_documents(docs: DataFrame, window: int) -> DataFrame:
    """Split documents into overlapping chunks so that each window lies in exactly one chunk."""
    last_window_start = F.length("data") - window
    origins = F.when(
        last_window_start >= 0,
        F.sequence(F.lit(0), last_window_start, F.lit(_WINDOWS_PER_CHUNK)),
    )
    chunk = F.substring("data", F.col("origin") + 1, _WINDOWS_PER_CHUNK + window - 1)
    return docs.withColumn("origin", F.explode(origins)).select(
        *_CHUNK_KEY, chunk.alias("data")
    )


@settled
def _find_repeated_spans(pieces: DataFrame, window: int, shard_size: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of merged duplicate spans for each document that has any."""
    runs_df = _find_repeated_windows(
        pieces, window, max(window * 3 // 4, 1), shard_size
    )
    window_spec = Window.partitionBy(DOCUMENT_KEY).orderBy("start")
    start = F.col("start")
    end = F.col("start") + F.col("windows") + window - 1
    boundary_columns = {
        "starts": F.when(start <= F.lag(end).over(window_spec), None).otherwise(start),
        "ends": F.when(F.lead(start).over(window_spec) <= end, None).otherwise(end),
    }
    agg_exprs = (
        F.sort_array(F.collect_list(name)).alias(name) for name in boundary_columns
    )
    return runs_df.withColumns(boundary_columns).groupBy(DOCUMENT_KEY).agg(*agg_exprs)


def _find_repeated_windows(
    pieces: DataFrame, window: int, reach: int, shard_size: int
) -> DataFrame:
    """Find runs of windows that also occur earlier, using fragments of at most ``reach`` windows."""
    candidates_df = _find_candidate_fragments(pieces, window, reach)

    # Anchor and digest together form a 128-bit key, so the risk of a hash collision is negligible.
    first_occurrence = F.min(F.struct(*_WINDOW_RUN_COLUMNS, "origin")).alias("first")
    distinct_fragments_df = settle(
        candidates_df.groupBy(_CONTENT_KEY).agg(
            first_occurrence, F.count("*").alias("size")
        )
    )
    occurrences_df = skew_join_groups(
        candidates_df,
        distinct_fragments_df.filter("size > 1"),
        _CONTENT_KEY,
        _WINDOW_RUN_COLUMNS,
    )
    duplicates_df = occurrences_df.filter(
        F.struct(*_WINDOW_RUN_COLUMNS, "origin") != F.col("first")
    )
    repeated_df = settle(duplicates_df.select(_WINDOW_RUN_COLUMNS))

    shared_anchor_df = settle(
        _filter_shared_anchors(distinct_fragments_df.select("anchor", "first.*"))
    )
    shared_anchor_df = settle(_attach_fragment_bytes(shared_anchor_df, pieces, window))
    is_oversized = (F.col("size") > shard_size) & F.lit(reach > 1)
    repeated_df = repeated_df.union(
        _find_repeats_in_shards(shared_anchor_df.filter(~is_oversized), window)
    )
    oversized_df = shared_anchor_df.filter(is_oversized).select(
        *DOCUMENT_KEY, F.col("start").alias("origin"), "data"
    )
    if oversized_df.isEmpty():
        return repeated_df
    return repeated_df.union(
        _find_repeated_windows(oversized_df, window, max(reach // 8, 1), shard_size)
    )


@settled
def _find_candidate_fragments(pieces: DataFrame, window: int, reach: int) -> DataFrame:
    return _filter_shared_anchors(
        settle(_split_into_fragments(pieces, window, reach))
    ).drop("size")


def _filter_shared_anchors(fragments_df: DataFrame) -> DataFrame:
    """Keep fragments that share an anchor with another fragment, adding the group ``size``."""
    anchor_counts_df = fragments_df.groupBy("anchor").agg(F.count("*").alias("size"))
    return skew_join_groups(
        fragments_df,
        settle(anchor_counts_df.filter("size > 1")),
        ["anchor"],
        _WINDOW_RUN_COLUMNS,
    )


def _split_into_fragments(pieces: DataFrame, window: int, reach: int) -> DataFrame:
    """Split chunks into fragments and return each fragment's position, anchor and digest."""

    def hash_fragments(batches):
        for *chunk_key_columns, chunks in batch_row_groups(
            ([row] for row in iter_rows(batches)), _BLOCK_BYTES
        ):
            data = b"".join(chunks)
            bounds = np.cumsum([0, *map(len, chunks)])
            starts, window_counts, anchors = _find_anchor_runs(
                data, bounds, window, reach
            )
            chunk_indices = np.searchsorted(bounds, starts, "right") - 1
            slices = map(
                slice, starts.tolist(), (starts + window_counts + window - 1).tolist()
            )
            digests = np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(data.__getitem__, slices)), "u8"
            )
            *doc_key_columns, origins = (
                np.array(column)[chunk_indices] for column in chunk_key_columns
            )
            starts += origins - bounds[chunk_indices]
            yield [
                *doc_key_columns,
                origins,
                starts,
                window_counts,
                anchors.view("i8"),
                digests.view("i8"),
            ]

    schema = "doc long, twin long, origin int, start int, windows int, anchor long, digest long"
    return map_batches(pieces, hash_fragments, schema)


def _find_anchor_runs(data: bytes, bounds: np.ndarray, window: int, reach: int):
    """Return the start, window count and anchor of each run that lies within a single chunk."""
    hashes = KarpRabinHasher(np.frombuffer(data, np.uint8)).windows(window - reach + 1)
    # Pack the position into the low 32 bits so that the minimum hash also gives its index.
    minimizers = hashes & _HIGH_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, reach - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    start_limits = bounds[1:] - window + 1
    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    run_bounds = np.unique(np.concatenate([change_points, bounds[:-1], start_limits]))
    starts = run_bounds[:-1]
    window_counts = np.diff(run_bounds)
    in_bounds = starts < start_limits[np.searchsorted(bounds, starts, "right") - 1]
    starts = starts[in_bounds]
    return (
        starts,
        window_counts[in_bounds],
        hashes[minimizers[starts] & ~_HIGH_32_BITS_MASK],
    )


def _attach_fragment_bytes(
    fragments_df: DataFrame, pieces: DataFrame, window: int
) -> DataFrame:
    """Join each fragment to its source chunk and extract the fragment's bytes."""
    joined_df = pieces.join(fragments_df.hint("shuffle_hash"), _CHUNK_KEY)
    first_byte = F.col("start") - F.col("origin") + 1
    return joined_df.withColumn(
        "data", F.substring("data", first_byte, F.col("windows") + window - 1)
    )


def _find_repeats_in_shards(fragments_df: DataFrame, window: int) -> DataFrame:
    """Find runs of windows that also occur in an earlier fragment with the same anchor."""

    def find_duplicate_runs(batches):
        anchor_groups = (
            group for _, group in groupby(iter_rows(batches), key=lambda row: row[0])
        )
        for _, *doc_key_columns, offsets, fragment_bytes in batch_row_groups(
            anchor_groups, _BLOCK_BYTES
        ):
            data = np.frombuffer(b"".join(fragment_bytes), np.uint8)
            bounds = np.cumsum([0, *map(len, fragment_bytes)])
            window_mask = np.zeros(len(data), bool)
            window_mask[concat_ranges(bounds[:-1], np.diff(bounds) - window + 1)] = True
            suffixes = build_suffix_array(data, window)
            suffixes = suffixes[window_mask[suffixes]]
            group_starts = np.flatnonzero(
                compute_lcp_array(data, suffixes, window) < window
            )
            # An anchor's fragments are in corpus order, so the lowest offset is the first occurrence.
            window_mask[np.minimum.reduceat(suffixes, group_starts)] = False
            duplicate_positions = np.flatnonzero(window_mask)
            fragment_indices = np.searchsorted(bounds, duplicate_positions, "right") - 1
            run_start_indices = np.flatnonzero(
                np.diff(duplicate_positions + fragment_indices, prepend=-2) > 1
            )
            starts = (
                duplicate_positions
                + (np.array(offsets) - bounds[:-1])[fragment_indices]
            )[run_start_indices]
            run_doc_keys = [
                np.array(column)[fragment_indices[run_start_indices]]
                for column in doc_key_columns
            ]
            yield [
                *run_doc_keys,
                starts,
                np.diff(run_start_indices, append=len(duplicate_positions)),
            ]

    sort_columns = ["anchor", *DOCUMENT_KEY, "start"]
    shards_df = (
        fragments_df.select(*sort_columns, "data")
        .repartition("anchor")
        .sortWithinPartitions(sort_columns)
    )
    return map_batches(
        shards_df, find_duplicate_runs, "doc long, twin long, start int, windows int"
    )


def _remove_spans(df: DataFrame) -> DataFrame:
    """Remove the spans given by ``starts`` and ``ends`` from each row's ``data``."""

    def remove_row_spans(
        doc_id: int, starts: list[int] | None, ends: list[int] | None, data: bytes
    ) -> tuple:
        starts, ends = starts or [], ends or []
        kept_parts = (
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        )
        return doc_id, len(data), list(zip(starts, ends)), b"".join(kept_parts)

    def remove_spans(batches):
        return batch_row_groups(
            ([remove_row_spans(*row)] for row in iter_rows(batches)), _BLOCK_BYTES
        )

    schema = "doc_id long, n_bytes long, spans array<struct<start int, end int>>, kept binary"
    return map_batches(df, remove_spans, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and the SHA-256 of its remaining bytes."""
    return remove_repeated_spans(read_input(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
