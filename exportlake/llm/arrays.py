"""Flat array representations of text batches that avoid allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_UNKNOWN_CLASS = 255


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for all `i`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists of bytes, words, shingles or token IDs, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of `texts`, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))


class CharacterClassifier:
    """Map characters to small integer class IDs, calling `classify` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._of_ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        self._of_others = np.full(0x110000, _UNKNOWN_CLASS, np.uint8)

    def per_byte(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data.data).translate(self._of_ascii), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = decode_code_points(data[non_ascii])
        for code_point in np.unique(
            code_points[self._of_others[code_points] == _UNKNOWN_CLASS]
        ):
            self._of_others[code_point] = self._kind_of(chr(code_point))
        classes[non_ascii] = self._of_others[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return classes


def hash_words(texts: pa.Array, classifier: CharacterClassifier) -> RaggedArray:
    """Compute a 64-bit hash of each lowercased word, defined as a maximal run of class 1 characters."""
    data = RaggedArray.of_bytes(pc.utf8_lower(texts))
    in_word = classifier.per_byte(data.values).view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[data.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return RaggedArray(
        _hash_spans(data.values, starts, ends - starts),
        np.searchsorted(starts, data.offsets),
    )


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of `ngram_size` words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_RATIO_64
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return _mix_bits(ngram_hashes)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks. Most words fit in the first chunk."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return _mix_bits(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_spans], tail_counts) + offsets,
        np.repeat(lengths[long_spans], tail_counts) - offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_counts)[:-1]
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place, so every input bit affects every output bit."""
    values ^= values >> np.uint64(30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values
