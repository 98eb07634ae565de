"""Benchmark contamination detection using greedy string tiling.

Documents are matched to benchmark items on shared word n-grams (seeds). For each pair with enough
shared seeds, the longest common word sequences are greedily marked as non-overlapping tiles.
Coverage, the fraction of the item covered by tiles, is unaffected by reordering its parts. See
Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).

The benchmark is sent to the executors in blocks of bounded size, so seeds are never shuffled.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import TextFunction, make_text_udf
from tickloom.llm.corpus import DOCUMENT_KEY, KeyedCorpus, read_input, settle, settled
from tickloom.llm.texts import (
    CodePointBlock,
    KarpRabinHasher,
    concat_ranges,
    find_true_runs,
)

_FINDING_SCHEMA = "coverage double, n_tiles int, item_id bigint, n_items bigint"
_FILTER_BITS = 23


@dataclass(frozen=True)
class TilingRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Attributes:
        min_tile: Seed length and minimum tile length, in words. Shorter items never match.
        min_coverage: An item has leaked if tiles cover at least this fraction of its words.
        long_tile: An item has also leaked if any tile has at least this many words. This catches
            partial leaks, such as a single line of an item.
        block_chars: Maximum benchmark characters a task holds at once, to within one item. Each
            additional block costs one corpus scan but does not change the result.
    """

    min_tile: int = 5
    min_coverage: float = 0.5
    long_tile: int = 8
    block_chars: int = 8_000_000


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Return the tiles shared by two word sequences, as (item start, text start, length).

    Longer matches are marked first. Ties go to the earliest position in the item, then in the text.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles, search_length = [], 2 * len(item)
    while search_length > min_tile and item_unmarked.sum() >= min_tile:
        search_length = max(search_length // 2, min_tile)
        matches = sorted(
            _find_maximal_matches(
                item, text, item_unmarked, text_unmarked, search_length
            )
        )
        while matches:
            negated_size, item_start, text_start = heapq.heappop(matches)
            size = -negated_size
            unmarked = (
                item_unmarked[item_start : item_start + size]
                & text_unmarked[text_start : text_start + size]
            )
            if unmarked.all():
                item_unmarked[item_start : item_start + size] = text_unmarked[
                    text_start : text_start + size
                ] = False
                tiles.append((item_start, text_start, size))
                continue
            for start, end in zip(*find_true_runs(unmarked)):
                if end - start >= search_length:
                    heapq.heappush(
                        matches, (start - end, item_start + start, text_start + start)
                    )
    return tiles


def _find_maximal_matches(
    item, text, item_unmarked, text_unmarked, min_length: int
) -> Iterator[tuple]:
    """Yield unmarked matches of at least ``min_length`` words as (-size, item start, text start)."""
    item_starts_by_hash = defaultdict(list)
    for start, window_hash in zip(
        *_hash_unmarked_windows(item, item_unmarked, min_length)
    ):
        item_starts_by_hash[window_hash].append(start)
    text_starts, text_hashes = _hash_unmarked_windows(text, text_unmarked, min_length)
    is_shared = np.isin(text_hashes, np.array(list(item_starts_by_hash), np.uint64))
    match_end_by_diagonal = {}
    for text_start, window_hash in zip(text_starts[is_shared], text_hashes[is_shared]):
        for item_start in item_starts_by_hash[window_hash]:
            if text_start >= match_end_by_diagonal.get(text_start - item_start, 0):
                max_size = min(len(item) - item_start, len(text) - text_start)
                item_slice = slice(item_start, item_start + max_size)
                text_slice = slice(text_start, text_start + max_size)
                is_match = (
                    (item[item_slice] == text[text_slice])
                    & item_unmarked[item_slice]
                    & text_unmarked[text_slice]
                )
                size = int(np.append(is_match, False).argmin())
                match_end_by_diagonal[text_start - item_start] = text_start + size
                if size >= min_length:
                    yield -size, item_start, text_start


def _hash_unmarked_windows(words: np.ndarray, unmarked: np.ndarray, length: int):
    """Return the start offsets and Karp-Rabin hashes of all windows with no marked words."""
    marked_cumsum = np.cumsum(np.append(0, ~unmarked))
    starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
    return starts, KarpRabinHasher(words).of(starts, starts + length)


class _SeedIndex:
    """Inverted index from seed hashes to the benchmark items in one block."""

    def __init__(self, items: list[tuple[int, str]], rules: TilingRules):
        self._rules = rules
        self._ids = [item_id for item_id, _ in items]
        self._words, self._bounds = CodePointBlock([text for _, text in items]).words()
        lengths = np.diff(self._bounds)
        seed_counts = np.maximum(lengths - rules.min_tile + 1, 0)
        starts = concat_ranges(self._bounds[:-1], seed_counts)
        seeds = KarpRabinHasher(self._words).of(starts, starts + rules.min_tile)
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._owners = np.repeat(np.arange(len(items)), seed_counts)[order]
        self._words_needed = np.minimum(
            np.floor(lengths * rules.min_coverage), rules.long_tile
        )
        self._maybe_seed = np.zeros(2**_FILTER_BITS, bool)
        self._maybe_seed[seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def findings(self, texts: pa.Array) -> list[tuple | None]:
        """Return each text's highest-coverage leaked item and leak count, or None if clean."""
        words, bounds = CodePointBlock(texts).words()
        seeds = KarpRabinHasher(words).windows(self._rules.min_tile)
        hits = np.flatnonzero(self._maybe_seed[seeds >> np.uint64(64 - _FILTER_BITS)])
        hits = hits[self._postings(seeds[hits])[1] > 0]
        seeds_per_text = np.split(seeds[hits], np.searchsorted(hits, bounds[1:-1]))
        return [
            self._finding(words[start:end], shared_seeds) if len(shared_seeds) else None
            for start, end, shared_seeds in zip(bounds, bounds[1:], seeds_per_text)
        ]

    def _postings(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._seeds, seeds)
        return starts, np.searchsorted(self._seeds, seeds, "right") - starts

    def _finding(self, text: np.ndarray, shared_seeds: np.ndarray) -> tuple | None:
        rules, leaks = self._rules, []
        item_indices = self._owners[
            concat_ranges(*self._postings(np.unique(shared_seeds)))
        ]
        candidates, seed_counts = np.unique(item_indices, return_counts=True)
        # Every tiled word is part of a shared seed, so items with too few seeds can be pruned.
        for idx in candidates[
            seed_counts * rules.min_tile >= self._words_needed[candidates]
        ]:
            item = self._words[self._bounds[idx] : self._bounds[idx + 1]]
            tile_sizes = [
                size for _, _, size in greedy_string_tiling(item, text, rules.min_tile)
            ]
            coverage = sum(tile_sizes) / len(item)
            if tile_sizes and (
                coverage >= rules.min_coverage or tile_sizes[0] >= rules.long_tile
            ):
                leaks.append((coverage, len(tile_sizes), self._ids[idx]))
        if not leaks:
            return None
        best_match = max(
            leaks, key=lambda leak: (*leak[:2], leak[2] is not None, leak[2] or 0)
        )
        return *best_match, len(leaks)


class _BenchmarkBlocks:
    """Deduplicated benchmark items, split into blocks that are fetched and indexed one by one."""

    def __init__(self, benchmark: DataFrame, rules: TilingRules):
        items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
        self._items = items.filter("text != ''")
        self._rules = rules
        self._chars = self._items.agg(F.sum(F.length("text"))).first()[0] or 0
        self.is_one_block = self._chars <= rules.block_chars

    def finders(self) -> Iterator[TextFunction]:
        """Yield one UDF per block that returns a text's finding, or null if the text is clean."""
        max_chars = self._rules.block_chars
        block = []
        block_size = 0
        partitioned_df = self._items.distinct().repartition(
            self._chars // max_chars + 1
        )
        for item_id, text in partitioned_df.toLocalIterator():
            if block and block_size + len(text) > max_chars:
                yield make_text_udf(
                    _SeedIndex(block, self._rules).findings, _FINDING_SCHEMA
                )
                block, block_size = [], 0
            block.append((item_id, text))
            block_size += len(text)
        yield make_text_udf(_SeedIndex(block, self._rules).findings, _FINDING_SCHEMA)


@settled
def _find_contaminated_docs(texts: DataFrame, benchmark: _BenchmarkBlocks) -> DataFrame:
    """Return the ``finding`` for each contaminated document, scanning the texts once per block."""
    scans = (
        texts.select(*DOCUMENT_KEY, match_udf("text").alias("finding"))
        for match_udf in benchmark.finders()
    )
    findings_df = reduce(
        DataFrame.union, (settle(scan.dropna(subset="finding")) for scan in scans)
    )
    best_finding = F.max("finding").withField("n_items", F.sum("finding.n_items"))
    return findings_df.groupBy(DOCUMENT_KEY).agg(best_finding.alias("finding"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leaked item count (``n_items``).

    ``item_id``, ``coverage`` and ``n_tiles`` describe the leaked item with the highest coverage and
    are null for clean rows. Ties are broken by most tiles, then highest ID. Matching ignores case
    and punctuation. Null and empty texts are clean, as are all rows if the benchmark is empty.
    Duplicate items count once.

    Args:
        docs: The corpus to check.
        benchmark: Benchmark items, with an integer ``item_id`` column and a ``text`` column.
        rules: Contamination thresholds.
    """
    blocks = _BenchmarkBlocks(benchmark, rules)
    if blocks.is_one_block:
        (match_udf,) = blocks.finders()
        findings_df = docs.select("doc_id", match_udf("text").alias("finding"))
    else:
        corpus = KeyedCorpus(docs)
        findings_df = corpus.rows.join(
            _find_contaminated_docs(corpus.texts, blocks), DOCUMENT_KEY, "left"
        )
        findings_df = findings_df.select("other.doc_id", "finding")
    return findings_df.select(
        "doc_id",
        F.isnotnull("finding").alias("contaminated"),
        F.zeroifnull("finding.n_items").alias("n_items"),
        "finding.item_id",
        "finding.coverage",
        "finding.n_tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: TilingRules = TilingRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    blocks = _BenchmarkBlocks(benchmark, rules)
    if blocks.is_one_block:
        (match_udf,) = blocks.finders()
        return docs.filter(match_udf("text").isNull())
    corpus = KeyedCorpus(docs)
    return corpus.restore(
        corpus.rows.join(
            _find_contaminated_docs(corpus.texts, blocks), DOCUMENT_KEY, "left_anti"
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for contamination by items in the ``benchmark`` table."""
    return find_contamination(
        read_input(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
