"""Suffix arrays and longest previous factors for one task's batch of short byte strings."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickledger.llm.batches import concat_ranges

_TERMINATOR = 0xFF  # This byte never occurs in valid UTF-8.
_SORT_KEY_BYTES = 1 << 24


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in lexicographic order.

    Holds each suffix's string index, offset and longest common prefix (LCP) length with the previous suffix.
    """

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray


def sort_suffixes(
    data: np.ndarray, lengths: np.ndarray, group_ids: np.ndarray, min_length: int
) -> SuffixArray:
    """Sort the suffixes of at least `min_length` bytes within each group of strings.

    `data` holds the concatenated strings, and their `group_ids` must be in ascending order. Uses an MSD radix sort in
    which each pass reads further bytes only for the suffixes that are still tied.
    """
    max_length = int(lengths.max())
    padded = np.full((len(lengths), 2 * max_length), _TERMINATOR, np.uint8)
    padded[np.arange(2 * max_length) < lengths[:, None]] = data
    suffix_counts = lengths - min_length + 1
    string_ids = np.repeat(np.arange(len(lengths)), suffix_counts)
    offsets = concat_ranges(suffix_counts)

    lcp = np.zeros(len(string_ids), np.int64)
    tied_to_previous = np.r_[False, np.diff(group_ids[string_ids]) == 0]
    depth = 0
    while depth < max_length and tied_to_previous.any():
        tied = np.flatnonzero(tied_to_previous | np.r_[tied_to_previous[1:], False])
        key_width = min(
            max_length - depth, max(4, _SORT_KEY_BYTES // len(tied)) if depth else 4
        )
        sort_keys = sliding_window_view(padded, key_width, axis=1)[
            string_ids[tied], offsets[tied] + depth
        ]
        order = _argsort_rows(np.cumsum(~tied_to_previous[tied]), sort_keys)
        string_ids[tied], offsets[tied], sort_keys = (
            string_ids[tied[order]],
            offsets[tied[order]],
            sort_keys[order],
        )

        mismatches = sort_keys[1:] != sort_keys[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        is_equal = ~mismatches[np.arange(len(mismatches)), first_mismatch]
        lcp[tied[1:]] += (
            np.where(is_equal, key_width, first_mismatch) * tied_to_previous[tied[1:]]
        )
        tied_to_previous[tied[1:]] &= is_equal
        depth += key_width
    return SuffixArray(
        string_ids, offsets, np.minimum(lcp, lengths[string_ids] - offsets)
    )


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's longest earlier match length, and whether it is the source of a later match.

    A suffix's longest earlier match is at its previous or next smaller position in suffix order (Crochemore and Ilie,
    2008). Matches shorter than `min_length` are ignored. The first occurrence of a repeated string is always one of
    these two neighbours of the second occurrence, so it is always flagged as a source.
    """
    last_index = len(positions) - 1
    previous_smaller, previous_lcp = _find_previous_smaller(positions, lcp, min_length)
    next_smaller, next_lcp = _find_previous_smaller(
        positions[::-1], np.r_[0, lcp[:0:-1]], min_length
    )
    is_source = np.zeros(len(positions), bool)
    is_source[previous_smaller[previous_lcp > 0]] = True
    is_source[last_index - next_smaller[next_lcp > 0]] = True
    return np.maximum(previous_lcp, next_lcp[::-1]), is_source


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's nearest predecessor with a smaller position, and their LCP length, by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = np.where(lcp >= min_length, lcp, 0)
    active = np.flatnonzero(match_lengths)
    while len(
        active := active[
            (match_lengths[active] > 0)
            & (positions[pointers[active]] > positions[active])
        ]
    ):
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[pointers[active]]
        )
        pointers[active] = pointers[pointers[active]]
    return pointers, match_lengths


def _argsort_rows(buckets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort `rows` by bucket and then by their bytes."""
    keys = np.hstack([buckets.astype(">u4").view(np.uint8).reshape(-1, 4), rows])
    if keys.shape[1] == 8:
        return keys.view(">u8").ravel().astype(np.uint64).argsort()
    return keys.view(f"V{keys.shape[1]}").ravel().argsort(kind="stable")
