"""Edit-distance matching: segment-based blocking keys and exact verification of candidates.

If a string is split into ``k + 1`` segments, any ``k`` edits leave at least one intact. See Li et
al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011), and Hyyrö, "A Bit-Vector
Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
"""

from collections.abc import Iterator

import numpy as np

from tickloom.llm.texts import CodePointBlock, KarpRabinHasher, mix64

_HISTOGRAM_BINS = 64
_SMALL_GROUP_THRESHOLD = 4


class SegmentScheme:
    """Defines the substrings (slots) used as a string's index keys and probe keys.

    The first ``max_edits + 1`` slots are the string's own segments. The rest are probes, covering
    the positions where a segment of an equal-length or shorter string could occur. Segment ``i``
    only needs to be probed with at most ``i`` edits before it and ``max_edits - i`` after it.
    """

    def __init__(self, max_edits: int):
        self.segments = max_edits + 1
        index_slots = [(0, segment, 0) for segment in range(self.segments)]
        probe_slots = [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(self.segments)
            for shift in range(-segment, segment + 1)
            if (length_diff or shift)
            and abs(length_diff - shift) <= max_edits - segment
        ]
        self.surplus, self._segment, self._shift = np.array(index_slots + probe_slots).T

    def bounds(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the substring start and end offsets for each string length and slot."""
        indexed_lengths = np.maximum(lengths[:, None] - self.surplus, 0)
        start = indexed_lengths * self._segment // self.segments
        size = indexed_lengths * (self._segment + 1) // self.segments - start
        start = np.clip(start + self._shift, 0, lengths[:, None] - size)
        return start, start + size

    def keys(self, strings: list[str]) -> np.ndarray:
        """Return a hash of (substring, segment number, indexed length) for each string and slot."""
        code_points = CodePointBlock(strings)
        lengths = np.diff(code_points.bounds) - 1
        offsets = code_points.bounds[:-1, None]
        starts, ends = self.bounds(lengths)
        substring_hashes = KarpRabinHasher(code_points.codes).of(
            offsets + starts, offsets + ends
        )
        segment_ids = (lengths[:, None] - self.surplus) * self.segments + self._segment
        return (substring_hashes + mix64(segment_ids.astype(np.uint64))).view(np.int64)


def common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only a diagonal band of the distance matrix is computed, shifting down one row per column.
    Deltas between cells are stored as bit vectors, named as in Hyyrö: ``vp``/``vn`` and
    ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and ``d0`` marks zero
    diagonal deltas.
    """
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    final_diagonal_bit = 1 << (max_edits + len(left) - len(right))
    prefix_length = common_prefix_length(left, right)
    row_chars = [None] * max_edits + list(left[prefix_length:])
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    for column, char in enumerate(right[prefix_length:]):
        match_mask = 0
        for bit, row_char in enumerate(row_chars[column : column + band_width]):
            match_mask |= (row_char == char) << bit
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        distance += not d0 & final_diagonal_bit
        if distance > max_edits:
            return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vn = (d0 >> 1) & hp
        vp = (hn | ~((d0 >> 1) | hp)) & band_mask
    return True


def find_near_duplicate_indices(strings: list[str], max_edits: int) -> Iterator[int]:
    """Yield the index of each string that is within ``max_edits`` of an earlier string."""
    histograms = (
        np.array(list(map(_bigram_histogram, strings)))
        if len(strings) > _SMALL_GROUP_THRESHOLD
        else None
    )
    for i in range(1, len(strings)):
        candidates = range(i)
        if histograms is not None:
            # Prune by bigram counts: each edit removes at most two bigrams and adds at most two.
            differences = np.abs(histograms[:i] - histograms[i]).view(np.uint8)
            candidates = np.flatnonzero(
                differences.sum(axis=1, dtype=np.uint16) <= 4 * max_edits
            )
        if any(
            is_within_edit_distance(strings[j], strings[i], max_edits)
            for j in candidates
        ):
            yield i


def _bigram_histogram(string: str) -> np.ndarray:
    """Return hashed character bigram counts. Counts may overflow, which never inflates a difference."""
    codes = np.frombuffer(string.encode("utf-32-le"), np.uint32)
    bins = (codes[:-1] * 11 + codes[1:]) % _HISTOGRAM_BINS
    return np.bincount(bins, minlength=_HISTOGRAM_BINS).astype(np.int8)
