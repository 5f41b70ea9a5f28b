"""Run-length compressed Burrows-Wheeler transform (BWT) with run-boundary samples (Gagie, Navarro and Prezza, 2020).

Repeated substrings produce long runs in the BWT. Adjacent suffixes within a run are preceded by the same
symbol, so their common prefix is part of a match that starts one symbol earlier. Every maximal match
therefore starts at a run boundary, and only the suffix array entries at those boundaries need to be stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from exportlake.llm.arrays import RaggedArray, run_start_mask

_MAX_COMPARISON_WIDTH = 256
_SYMBOLS_PER_COMPARISON = 1 << 17


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT of n byte strings, each terminated by a unique separator.

    Symbols below n are separators, and byte b maps to symbol n + b. `first_samples` and `last_samples`
    hold the text positions of each run's first and last suffix. For every run except the first, `overlaps`
    holds the longest common prefix (LCP) length of its first suffix and the previous run's last suffix.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    overlaps: np.ndarray

    @classmethod
    def of(cls, strings: RaggedArray) -> RunLengthIndex:
        """Build an index from one or more strings. String i starts at text position `strings.offsets[i] + i`."""
        num_strings = len(strings)
        text = np.insert(
            strings.values.astype(np.int32) + num_strings,
            strings.offsets[1:],
            np.arange(num_strings),
        )
        suffix_array = _build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts = np.flatnonzero(run_start_mask(bwt))
        ends = np.append(starts[1:], len(text))
        first = suffix_array[starts]
        last = suffix_array[ends - 1]
        return cls(
            bwt[starts],
            ends - starts,
            first,
            last,
            _common_prefix_lengths(text, first[1:], last[:-1]),
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each text position.

        Computed in one pass over the text as a running maximum of the sampled matches' end positions.
        """
        positions = np.arange(self.lengths.sum())
        match_ends = positions.copy()
        for samples in (self.first_samples[1:], self.last_samples[:-1]):
            match_ends[samples] = np.maximum(
                match_ends[samples], samples + self.overlaps
            )
        return np.maximum.accumulate(match_ends) - positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalized prefix doubling, packing as many ranks as fit into each sort key."""
    size = len(text)
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = text.astype(np.uint64)
    max_rank = int(text.max())
    prefix_length = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        # Sorting keys with the position packed into their low bits is several times faster than `argsort`.
        can_pack_position = 2 * rank_bits + position_bits <= 64
        ranks_per_key = (64 - position_bits) // rank_bits if can_pack_position else 2
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        if can_pack_position:
            keys = np.sort(keys << position_bits | positions)
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys = keys >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        dense_ranks = np.cumsum(run_start_mask(keys), dtype=np.uint64) - 1
        max_rank = int(dense_ranks[-1])
        prefix_length = prefix_length * ranks_per_key
        if max_rank == size - 1:
            return order
        ranks[order] = dense_ranks


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct text positions. Matches never extend past a separator."""
    windows = sliding_window_view(
        np.pad(text, (0, _MAX_COMPARISON_WIDTH)), _MAX_COMPARISON_WIDTH
    )
    lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        width = min(
            max(_SYMBOLS_PER_COMPARISON // len(active_pairs), 4), _MAX_COMPARISON_WIDTH
        )
        mismatches = (
            windows[left[active_pairs] + offset, :width]
            != windows[right[active_pairs] + offset, :width]
        )
        first_mismatch = mismatches.argmax(axis=1)
        lengths[active_pairs] = offset + first_mismatch
        active_pairs = active_pairs[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset = offset + width
    return lengths
