"""Vectorized NumPy utilities for encoding, tokenizing and hashing blocks of texts."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_WORDS_PER_BATCH = 2**13


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class KarpRabinHasher:
    """Polynomial rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64, np.uint64))
        self._inverse = np.cumprod(
            np.full(len(values) + 1, pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[1:], out=self._sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        """Return the hash of each ``values[start:end]``. Bounds may be arrays or slices."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values, ordered by start offset."""
        return self.of(slice(None, -length), slice(length, None))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class CodePointBlock:
    """A block of texts stored as one array of code points, with a newline after each text.

    Text ``i`` and its newline are at ``codes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array | list[str]):
        texts = texts if isinstance(texts, list) else texts.to_pylist()
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def translate(self, map_char: Callable[[str], int], dtype=np.uint32) -> np.ndarray:
        """Map every character to an integer, calling ``map_char`` once per distinct character."""
        codes = self.codes.astype(np.intp)
        lookup_table = np.bincount(codes)
        distinct_codes = np.flatnonzero(lookup_table)
        lookup_table[distinct_codes] = [map_char(chr(code)) for code in distinct_codes]
        return lookup_table.astype(dtype)[codes]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words, and each text's offsets into that array.

        A word is a run of letters, marks and digits in any script. Hashing is case-insensitive.
        """
        folded_codes = self.translate(lambda char: fold_code_point(char, "LMN"))
        starts, ends = find_true_runs(folded_codes != 0)
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            base_offset = starts[batch_start]
            hasher = KarpRabinHasher(folded_codes[base_offset : ends[batch][-1]])
            hashes[batch] = mix64(
                hasher.of(starts[batch] - base_offset, ends[batch] - base_offset)
            )
        return hashes, np.searchsorted(starts, self.bounds)


def fold_code_point(char: str, categories: str) -> int:
    """Return the lowercase code point if ``char`` is in the given major Unicode categories, else 0."""
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else 0


def count_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashes, their counts, and each text's offsets into those arrays."""
    sorted_hashes = hashes.copy()
    for start, end in zip(offsets, offsets[1:]):
        sorted_hashes[start:end].sort()
    is_run_start = np.ones(len(sorted_hashes) + 1, bool)
    is_run_start[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
