"""Suffix array construction for a single shard, using the Itoh-Tanaka (1999) two-stage sort."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vaultmart.llm.arrays import counts_to_offsets, find_run_starts


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, sorted by their first `depth` bytes.

    Only S-type suffixes (smaller than their successor) are sorted directly. They fill the tail of
    their first byte's bucket. One scan over the buckets then induces the order of the L-type
    suffixes: each takes the next free slot in its bucket when the scan reaches its successor.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _is_s_type(data)
    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    suffix_array = np.empty(len(data), np.int64)

    # Reverse the input so the stable sort puts the shorter suffix first on zero-padding ties.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    prefixes = _prefix_windows(data, depth)[s_suffixes].view(f"S{depth}").ravel()
    s_suffixes = s_suffixes[np.argsort(prefixes, kind="stable")]
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )

    next_free = bucket_offsets[:-1].copy()

    def induce_l_suffixes(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        suffixes = suffixes[np.argsort(data[suffixes], kind="stable")]
        counts = np.bincount(data[suffixes], minlength=256)
        next_free[:] += counts
        suffix_array[
            np.arange(len(suffixes)) + (next_free - np.cumsum(counts))[data[suffixes]]
        ] = suffixes

    induce_l_suffixes(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor, bucket_end = bucket_offsets[byte : byte + 2]
        while cursor < bucket_end:
            filled_end = next_free[byte] if cursor < next_free[byte] else bucket_end
            induce_l_suffixes(suffix_array[cursor:filled_end])
            cursor = filled_end
    return suffix_array


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at `depth`."""
    prefixes = _prefix_windows(data, depth + 1)[suffixes]
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, depth] = True
    lcp = np.zeros(len(suffixes), np.int64)
    min_lengths = len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    lcp[1:] = np.minimum(mismatches.argmax(axis=1), min_lengths)
    return lcp


def _is_s_type(data: np.ndarray) -> np.ndarray:
    run_starts = find_run_starts(data)
    is_s_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(data)))


def _prefix_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)
