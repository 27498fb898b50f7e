"""An enhanced suffix array over the byte strings of one task (Abouelhoda et al., 2004)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quotemill.llm.arrays import run_start_mask, run_offsets


class Repeat(NamedTuple):
    """A repeated substring of ``length`` bytes that occurs at ``suffixes[first:stop]``."""

    length: int
    first: int
    stop: int


@dataclass(frozen=True)
class SuffixIndex:
    """An index of concatenated strings, each ending in a unique sentinel that no match can cross.

    ``suffixes`` is the suffix array. ``common`` is the longest common prefix (LCP) array: the
    number of bytes each suffix shares with the previous one. ``turns`` marks Burrows-Wheeler
    transform (BWT) run boundaries, where a suffix and the previous one have different preceding
    symbols.
    """

    symbols: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    suffixes: np.ndarray
    common: np.ndarray
    turns: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> "SuffixIndex":
        """Index one or more strings. ``owners`` maps each position to the index of its string."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        string_ids = np.arange(len(strings), dtype=np.int32)
        data = np.frombuffer(b"".join(strings), np.uint8).astype(np.int32)
        symbols = np.insert(data, np.cumsum(lengths), 256 + string_ids)
        suffixes = _build_suffix_array(symbols)
        is_bwt_boundary = run_start_mask(symbols[suffixes - 1])
        lcp = _build_lcp_array(symbols, suffixes, is_bwt_boundary)
        string_id_by_position = np.repeat(string_ids, lengths + 1)
        return cls(
            symbols,
            run_offsets(lengths + 1),
            string_id_by_position,
            suffixes,
            lcp,
            is_bwt_boundary,
        )

    def spelled(self, position: int, length: int) -> bytes:
        """Return ``length`` bytes starting at ``position``. The range must lie within one string."""
        return self.symbols[position : position + length].astype(np.uint8).tobytes()

    def maximal_repeats(self, min_length: int) -> Iterator[Repeat]:
        """Yield repeats of at least ``min_length`` bytes that would lose an occurrence if extended.

        Traverses the LCP interval tree in post-order using a stack. Every interval is
        right-maximal, and is also left-maximal if it contains a BWT run boundary. Subtrees with no
        boundary, which correspond to the interior of exact copies, are skipped.
        """
        meets_min_length = self.common >= min_length
        subtree_ids = np.cumsum(~meets_min_length)
        has_boundary = np.zeros(subtree_ids[-1] + 1, bool)
        has_boundary[subtree_ids[meets_min_length & self.turns]] = True
        depths = np.append(
            np.where(meets_min_length & has_boundary[subtree_ids], self.common, 0), 0
        )
        change_indices = np.flatnonzero(np.diff(depths)) + 1
        last_boundaries = np.maximum.accumulate(
            np.where(self.turns, np.arange(len(meets_min_length)), 0)
        )

        stack = [(0, 0)]
        depth_changes = zip(
            change_indices.tolist(),
            depths[change_indices].tolist(),
            last_boundaries[change_indices - 1].tolist(),
        )
        for index, depth, last_boundary in depth_changes:
            first = index - 1
            while depth < stack[-1][0]:
                length, first = stack.pop()
                if last_boundary > first:
                    yield Repeat(length, first, index)
            if depth > stack[-1][0]:
                stack.append((depth, first))


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    bits_per_symbol = int(symbols.max()).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]
    unsorted_indices = np.arange(size)
    suffixes = unsorted_indices.copy()
    ranks = np.empty(size, np.int32)
    order = np.argsort(keys)
    while len(unsorted_indices):
        suffixes[unsorted_indices] = tied_suffixes = suffixes[unsorted_indices[order]]
        is_group_start = run_start_mask(keys[order])
        ranks[tied_suffixes] = group_starts = np.maximum.accumulate(
            unsorted_indices * is_group_start
        )
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        unsorted_indices = unsorted_indices[still_tied]
        keys = (
            group_starts[still_tied] * size
            + ranks[tied_suffixes[still_tied] + prefix_length]
        )
        order = np.argsort(keys, kind="stable")
        prefix_length = 2 * prefix_length
    return suffixes


def _build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, is_bwt_boundary: np.ndarray
) -> np.ndarray:
    """Build the LCP array, comparing bytes only at BWT run boundaries (irreducible LCP values).

    Every other match ends at the same position as the match that starts one byte earlier.
    """
    padded = np.pad(symbols, (0, len(symbols) + 8))
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[suffixes[0]] = suffixes[0]
    boundaries = np.flatnonzero(is_bwt_boundary)[1:]
    current = suffixes[boundaries]
    previous = suffixes[boundaries - 1]
    n_matched = 0
    while len(current):
        windows = sliding_window_view(padded, n_matched + 8)
        mismatches = windows[current + n_matched] != windows[previous + n_matched]
        match_ends[current] = current + n_matched + mismatches.argmax(axis=1)
        still_matching = ~mismatches.any(axis=1)
        current = current[still_matching]
        previous = previous[still_matching]
        n_matched = 2 * n_matched + 8
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes
