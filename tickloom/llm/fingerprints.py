"""Weighted MinHash document fingerprints using consistent weighted sampling.

Each text is a set of terms weighted by term frequency. Each fingerprint slot samples one term and
one quantized level of its weight, so the probability that two texts match in a slot equals their
weighted Jaccard similarity: the sum of the minimum weights divided by the sum of the maximums.
See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.batches import iter_block_slices
from tickloom.llm.texts import (
    GOLDEN_RATIO_64,
    CodePointBlock,
    KarpRabinHasher,
    mix64,
    count_hashes_per_text,
)

_DIGITS_PER_SLOT = 8
_BLOCK_BYTES = 2**21
_TERM_BATCH_SIZE = 1_024
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def fingerprint(text: Column | str, slots: int = 64, words_per_term: int = 1) -> Column:
    """Return the fingerprint of each full text as a hex string with eight digits per slot.

    Fingerprints ignore case and punctuation and are deterministic across runs. Texts with no terms
    (null, empty, or shorter than one term) all get the same sentinel fingerprint.

    Args:
        text: The text column or its name.
        slots: Number of samples. The similarity's standard error is at most ``0.5 / sqrt(slots)``.
        words_per_term: Shingle size. Use 1 for bag-of-words, or more to account for word order.
    """
    return fingerprint_columns(text, slots=slots, words_per_term=words_per_term)[0]


def fingerprint_columns(
    *texts: Column | str, slots: int = 64, words_per_term: int = 1
) -> Column:
    """Return an array with the ``fingerprint`` of each column, e.g. several versions of a text.

    Duplicate texts and terms in nearby rows or across columns are sampled only once.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            all_texts = batch.flatten().fill_null("")
            fingerprints = []
            for block in iter_block_slices(all_texts, _BLOCK_BYTES):
                encoded = all_texts[block].dictionary_encode()
                distinct_fingerprints = _compute_fingerprints(
                    encoded.dictionary, slots, words_per_term
                )
                fingerprints += [
                    distinct_fingerprints[idx] for idx in encoded.indices.to_pylist()
                ]
            offsets = np.arange(len(batch) + 1) * num_columns
            yield pa.ListArray.from_arrays(offsets, pa.array(fingerprints, pa.string()))

    num_columns = len(texts)
    return F.arrow_udf(fingerprint_batches, "array<string>")(
        F.array(*map(F.make_valid_utf8, texts))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null."""
    slot_pattern = F.lit(f".{{{_DIGITS_PER_SLOT}}}")
    slot_arrays = [
        F.regexp_extract_all(column, slot_pattern, 0) for column in (left, right)
    ]
    matches = F.array_remove(F.zip_with(*slot_arrays, lambda x, y: x == y), False)
    return F.array_size(matches) * _DIGITS_PER_SLOT / F.length(left)


def _compute_fingerprints(
    texts: pa.Array, slots: int, words_per_term: int
) -> list[str]:
    terms, weights, bounds = count_hashes_per_text(*_hash_terms(texts, words_per_term))
    # Samples depend only on (term, weight), so deduplicate the pairs and sample each one once.
    encoded_pairs = pa.array(terms + weights.astype(np.uint64)).dictionary_encode()
    pair_ids = encoded_pairs.indices.to_numpy()
    unique_indices = np.empty(len(encoded_pairs.dictionary), np.intp)
    unique_indices[pair_ids] = np.arange(len(pair_ids))

    min_samples = np.full((len(texts), slots), 2**64 - 1, np.uint64)
    chunk_size = max(2**22 // slots, 1)
    for start in range(0, len(unique_indices), chunk_size):
        chunk_indices = unique_indices[start : start + chunk_size]
        table = _build_sample_table(terms[chunk_indices], weights[chunk_indices], slots)
        positions = np.flatnonzero(
            (pair_ids >= start) & (pair_ids < start + chunk_size)
        )
        rows_per_text = np.split(
            pair_ids[positions] - start, np.searchsorted(positions, bounds[1:-1])
        )
        for running_min, rows in zip(min_samples, rows_per_text):
            if len(rows):
                np.minimum(
                    running_min, table.take(rows, axis=0).min(axis=0), out=running_min
                )
    return [
        row.tobytes().hex() for row in (min_samples & _LOW_32_BITS_MASK).astype(">u4")
    ]


def _hash_terms(texts: pa.Array, words_per_term: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of term hashes and the offsets that delimit each text in it."""
    words, bounds = CodePointBlock(texts).words()
    remaining_words = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    starts = np.flatnonzero(remaining_words >= words_per_term)
    return KarpRabinHasher(words).of(starts, starts + words_per_term), np.searchsorted(
        starts, bounds
    )


def _build_sample_table(
    terms: np.ndarray, weights: np.ndarray, slots: int
) -> np.ndarray:
    table = np.empty((len(terms), slots), np.uint64)
    for start in range(0, len(terms), _TERM_BATCH_SIZE):
        batch = slice(start, start + _TERM_BATCH_SIZE)
        table[batch] = _compute_weighted_samples(terms[batch], weights[batch], slots)
    return table


def _compute_weighted_samples(
    terms: np.ndarray, weights: np.ndarray, slots: int
) -> np.ndarray:
    """Return a packed sample per term and slot: rank in the high 32 bits, ID in the low 32."""
    seeds = mix64(
        terms[:, None]
        + np.arange(1, slots + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    secondary_seeds = mix64(seeds)
    # The sum of two exponential variables is Gamma(2, 1).
    step = -np.log(_uniform_from_seeds(seeds, 0) * _uniform_from_seeds(seeds, 1))
    scale = -np.log(
        _uniform_from_seeds(secondary_seeds, 0)
        * _uniform_from_seeds(secondary_seeds, 1)
    )
    offset = _uniform_from_seeds(seeds, 2)
    level = np.floor(np.log(weights, dtype=np.float32)[:, None] / step + offset)
    rank = scale * np.exp(step * (offset - level - 1))
    sample_id = (secondary_seeds >> np.uint64(32)).astype(np.uint32) + level.astype(
        np.uint32
    )
    # Reinterpreting positive floats as unsigned integers preserves their sort order.
    return rank.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample_id


def _uniform_from_seeds(seeds: np.ndarray, field_index: int) -> np.ndarray:
    """Map one of each seed's three 21-bit fields to a uniform value in the open interval (0, 1)."""
    bits = (seeds >> np.uint64(21 * field_index)).astype(np.int32) & (2**21 - 1)
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2**-21)
