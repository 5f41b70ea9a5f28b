"""Batch pre-tokenization, so that each distinct pre-token is encoded only once.

A tokenizer first splits text into pre-tokens such as words and numbers, then encodes each independently.
This module finds the boundaries for a whole batch at once and delegates all encoding to the `tokenizers`
library. A pre-token known to be a single word is passed directly to the model, avoiding most of the per-call
overhead. Unrecognized tokenizer configurations fall back to encoding whole texts, which is correct but slower.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from exportlake.llm.arrays import (
    CharacterClassifier,
    RaggedArray,
    counts_to_offsets,
    concat_ranges,
)
from exportlake.sizing import MIB
from exportlake.sources.files import HadoopFileSystem

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_REMEMBERED_BYTES = 4 * MIB
# Safe as a sentinel: bytes are mapped to printable characters before they reach the model.
_FALLBACK_MARKER = "\0"

# The two recognized (normalizer, pre-tokenizer) configurations, as serialized in a tokenizer's JSON file.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_BYTE_LEVEL_STEPS = (None, _BYTE_LEVEL_CONFIG | {"use_regex": True})
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL_CONFIG | {"use_regex": False},
        ],
    },
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition for `encoder_of`. Its size is proportional to the vocabulary."""
    if not path.endswith(".json"):
        raise ValueError(
            f"Expected a .json file of the tokenizers library, not {path}."
        )
    return spark.sparkContext.broadcast(
        HadoopFileSystem(spark, path).read_bytes(path).decode()
    )


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> PretokenEncoder:
    """Return the worker process's shared encoder, so that later tasks reuse its pre-token cache."""
    return PretokenEncoder(definition)


class _LazyTranslationTable(dict):
    """A `str.translate` table that calls `translate_char` once per distinct character and caches the result."""

    def __init__(self, translate_char: Callable[[str], str]):
        super().__init__()
        self._spell = translate_char

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._spell(chr(code_point)))


class PretokenEncoder:
    """An encoder that matches `tokenizers` output with `add_special_tokens=False` and no truncation or padding."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.largest_id = max(self._library.get_vocab().values())

        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        longest_first = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        match_flags = ("single_word", "lstrip", "rstrip", "normalized")
        all_literal = not any(
            token[flag] for token in added_tokens for flag in match_flags
        )
        steps = (config["normalizer"], config["pre_tokenizer"])
        self._find_cuts = None
        self._spellings = _LazyTranslationTable(lambda _: _FALLBACK_MARKER)
        if all_literal and steps == _BYTE_LEVEL_STEPS:
            self._kinds = CharacterClassifier(self._kind_of)
            self._find_cuts, self._spellings = (
                self._byte_level_cuts,
                _LazyTranslationTable(self._spell_bytes),
            )
        elif all_literal and steps == _WORD_LEVEL_STEPS:
            self._find_cuts, self._spellings = (
                _find_word_level_boundaries,
                _LazyTranslationTable(self._spell_letter),
            )
        self._added = {token["content"] for token in added_tokens}
        self._split_word = self._library.model.tokenize

        self._remembered = pa.array([], pa.large_string())
        self._remembered_ids = RaggedArray(
            np.zeros(0, np.uint32), np.zeros(1, np.int64)
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split `texts` into a flat array of pre-tokens, and return it with each text's offset into that array."""
        data = RaggedArray.of_bytes(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[data.offsets] = True
        if self._find_cuts:
            special_spans = self._special_spans(data)
            is_boundary[np.array(special_spans, np.int64).ravel()] = True
            is_boundary = self._find_cuts(data.values, is_boundary)
            for start, end in special_spans:
                is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data.values)]
        pretokens = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        )
        return pretokens, np.searchsorted(boundaries, data.offsets)

    def count_pieces(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        return np.fromiter(
            map(self._count_of, pretokens.to_numpy(zero_copy_only=False)), np.int64
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, keeping a bounded cache of encoded pre-tokens across calls."""
        pretokens, offsets = self.cut(texts)
        n_cached = len(self._remembered)
        dict_encoded = pa.concat_arrays(
            [self._remembered, pretokens]
        ).dictionary_encode()
        new_ids = list(
            map(
                self._ids_of,
                dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False),
            )
        )
        ids = np.concatenate(
            [
                self._remembered_ids.values,
                np.fromiter(chain.from_iterable(new_ids), np.uint32),
            ]
        )
        lengths = np.concatenate(
            [self._remembered_ids.lengths, np.fromiter(map(len, new_ids), np.int64)]
        )
        lookup = RaggedArray(ids, counts_to_offsets(lengths))

        # Frequent pre-tokens tend to appear early, so evict the newer half when the cache is full.
        n_retained = (
            len(lookup)
            if dict_encoded.dictionary.nbytes <= _REMEMBERED_BYTES
            else n_cached // 2
        )
        self._remembered = dict_encoded.dictionary[:n_retained]
        self._remembered_ids = RaggedArray(
            lookup.values[: lookup.offsets[n_retained]],
            lookup.offsets[: n_retained + 1],
        )

        indices = dict_encoded.indices.to_numpy()[n_cached:]
        counts = lookup.lengths[indices]
        return RaggedArray(
            lookup.values[concat_ranges(lookup.offsets[indices], counts)],
            counts_to_offsets(counts)[offsets],
        )

    def _count_of(self, pretoken: str) -> int:
        word = self._plain_word(pretoken)
        return len(
            self._split_word(word)
            if word
            else self._library.encode(pretoken, add_special_tokens=False)
        )

    def _ids_of(self, pretoken: str) -> list[int]:
        if word := self._plain_word(pretoken):
            return [token.id for token in self._split_word(word)]
        return self._library.encode(pretoken, add_special_tokens=False).ids

    def _plain_word(self, pretoken: str) -> str | None:
        """Return the model input for a pre-token, or None if it cannot be derived character by character."""
        word = pretoken.translate(self._spellings)
        is_translatable = _FALLBACK_MARKER not in word and pretoken not in self._added
        return (
            word
            if is_translatable and unicodedata.is_normalized("NFC", pretoken)
            else None
        )

    def _spell_bytes(self, character: str) -> str:
        ((word, _),) = self._library.pre_tokenizer.pre_tokenize_str(character)
        return word

    def _spell_letter(self, character: str) -> str:
        """Return the model input for a character inside a word. A pre-token's leading whitespace is dropped."""
        if character in " \n":
            return ""
        words = self._library.pre_tokenizer.pre_tokenize_str(
            self._library.normalizer.normalize_str(f"a{character}a")
        )
        return (
            words[0][0][1:-1]
            if character.isalpha() and len(words) == 1
            else _FALLBACK_MARKER
        )

    def _special_spans(self, data: RaggedArray) -> list[tuple[int, int]]:
        """Return the byte spans of special token literals, which `tokenizers` encodes as those tokens."""
        if not self._special.search(data.values):
            return []
        text_bounds = zip(data.offsets[:-1], data.offsets[1:], strict=True)
        return [
            match.span()
            for bounds in text_bounds
            for match in self._special.finditer(data.values, *bounds)
        ]

    def _kind_of(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        return next(
            (
                char_class
                for char_class, sample in samples.items()
                if len(split(sample + character)) == 1
            ),
            _SPACE,
        )

    def _byte_level_cuts(
        self, data: np.ndarray, is_hard_boundary: np.ndarray
    ) -> np.ndarray:
        """Mark the boundaries of English contractions and same-class character runs with an optional leading space."""
        char_classes = self._kinds.per_byte(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        after_space = (
            np.flatnonzero(
                is_boundary[1:-1]
                & ~is_hard_boundary[1:-1]
                & (char_classes[:-1] == _SPACE)
            )
            + 1
        )
        last_space = after_space - 1
        is_boundary[after_space[data[last_space] == ord(" ")]] = False
        while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation_byte
        is_boundary[last_space] = True

        for match in _CONTRACTION.finditer(data):
            start, end = match.span()
            if (
                is_boundary[start]
                and not is_hard_boundary[start + 1]
                and not is_hard_boundary[end - 1]
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
        return is_boundary


def _find_word_level_boundaries(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Mark boundaries unaffected by normalization: before whitespace, and between an ASCII letter and a symbol."""
    next_bytes = data[1:]
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = edges.copy()
    is_boundary[1:-1] |= (
        (next_bytes == ord(" "))
        | (next_bytes == ord("\n"))
        | after_letter & (next_bytes < ord("A"))
    )
    return is_boundary
