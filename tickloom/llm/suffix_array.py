"""Suffix array construction by two-stage sorting, and longest common prefix (LCP) arrays.

Only S-type suffixes (those smaller than their successor) are sorted by comparing bytes. The order
of the L-type suffixes is induced from them in one scan over the first-byte buckets. See Itoh and
Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
"""

import numpy as np

_WORD_BYTES = 8


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes that tie on those bytes are adjacent, in arbitrary order. The data is zero-padded.
    """
    if not len(data):
        return np.empty(0, np.intp)
    is_s_type = _classify_s_type_suffixes(data)
    sorted_s_suffixes = _sort_by_prefix(
        _words(data, depth), np.flatnonzero(is_s_type), depth
    )
    return _induced_sort(data, is_s_type, sorted_s_suffixes)


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth``."""
    words = _words(data, depth)
    lcp = np.zeros(len(suffix_array), np.intp)
    active_pairs = np.arange(1, len(suffix_array))
    for offset in range(0, depth, _WORD_BYTES):
        diff_bits = (
            words[suffix_array[active_pairs] + offset]
            ^ words[suffix_array[active_pairs - 1] + offset]
        )
        unmatched_bytes = np.searchsorted(
            256 ** np.arange(_WORD_BYTES, dtype="u8"), diff_bits, "right"
        )
        lcp[active_pairs] += _WORD_BYTES - unmatched_bytes
        active_pairs = active_pairs[diff_bits == 0]
    min_suffix_lengths = len(data) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    return np.minimum(lcp, np.minimum(min_suffix_lengths, depth))


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, which preserves sort order."""
    padded = np.pad(data, (0, depth + _WORD_BYTES))
    return np.ndarray(len(data) + depth, ">u8", padded, strides=(1,)).astype(np.uint64)


def _classify_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Flag positions whose next differing byte is larger. The final run of bytes is L-type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _sort_by_prefix(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their leading bytes, then refine tied groups using the following bytes."""
    tied_indices = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while len(tied_indices) and offset < depth:
        # Pack the group id and as many of the next bytes as fit into one sort key.
        num_bytes = min((64 - int(group_ids[-1]).bit_length()) // 8, _WORD_BYTES - 1)
        next_bytes = words[starts[tied_indices] + offset] >> np.uint64(
            64 - 8 * num_bytes
        )
        sort_keys = group_ids << np.uint64(8 * num_bytes) | next_bytes
        order = np.argsort(sort_keys)
        starts[tied_indices] = starts[tied_indices[order]]
        is_group_start = np.concatenate(
            [[True], np.diff(sort_keys[order]) != 0, [True]]
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_indices = tied_indices[is_tied]
        group_ids = np.cumsum(is_group_start[:-1][is_tied], dtype=np.uint64)
        offset += num_bytes
    return starts


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Build the suffix array by scanning buckets in order and enqueuing each L-type predecessor."""
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(data), np.intp)

    def enqueue(starts: np.ndarray) -> None:
        starts = starts[np.argsort(data[starts], kind="stable")]
        counts = np.bincount(data[starts], minlength=256)
        base_offsets = np.repeat(bucket_heads - np.cumsum(counts) + counts, counts)
        suffix_array[base_offsets + np.arange(len(starts))] = starts
        bucket_heads[:] += counts

    def induce_predecessors(starts: np.ndarray) -> None:
        predecessors = starts[starts > 0] - 1
        enqueue(predecessors[~is_s_type[predecessors]])

    enqueue(np.array([len(data) - 1]))
    s_type_buckets = np.split(
        sorted_s_suffixes, np.searchsorted(data[sorted_s_suffixes], range(256))
    )
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < bucket_heads[byte]:
            queued = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_predecessors(queued)
        suffix_array[cursor : bucket_ends[byte]] = s_type_buckets[byte + 1]
        induce_predecessors(s_type_buckets[byte + 1])
    return suffix_array
