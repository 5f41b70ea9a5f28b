"""Detect benchmark contamination in training documents.

Questions and answers are stored in a BM25 index, which is broadcast to avoid shuffling document text.
Each passage of each document is a query. Entries that reach their score threshold become candidates,
which are then verified by measuring the passage's n-gram overlap with the question and the answer.

The index terms are word bigrams. These are selective enough to set each threshold as low as the
minimum score of a passage that would pass verification, so retrieval has no false negatives.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from exportlake.llm import columns
from exportlake.llm.arrays import (
    CharacterClassifier,
    RaggedArray,
    hash_ngrams,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
    hash_words,
)
from exportlake.llm.bm25 import Bm25Index
from exportlake.llm.workers import Batches, map_batches, rebatch_by_bytes
from exportlake.operators import joins
from exportlake.sizing import MIB
from exportlake.staging import stage

_LETTERS_AND_DIGITS = CharacterClassifier(
    lambda char: unicodedata.category(char)[0] in "LMN"
)
_WORD = r"[\p{L}\p{M}\p{N}]+"
_MIN_PASSAGE_STRIDE = 128
_BATCH_BYTES = MIB
_BYTES_PER_ITEM = 32
_LEAKS_SCHEMA = "doc_id long, row_key string, item_id long, question_overlap double, answer_overlap double, bm25 double"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a passage leaks a question or answer, ignoring case and punctuation.

    The passage must match either `long_run` consecutive words, or a `min_overlap` fraction of the words in
    runs of at least `short_run`. A question or answer shorter than `short_run` words could match by chance
    and never counts as a leak, though its overlap is reported if the item's other field leaks.
    """

    min_overlap: float = 0.7
    short_run: int = 5
    long_run: int = 13

    def __post_init__(self):
        if not (0 < self.min_overlap <= 1 and 2 <= self.short_run <= self.long_run):
            raise ValueError(
                "Expected 0 < min_overlap <= 1 and 2 <= short_run <= long_run."
            )

    def least_shared_pairs(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of bigrams a leaking passage shares with a text of each length."""
        min_words = np.ceil(self.min_overlap * lengths).astype(np.int64)
        return np.minimum(min_words - min_words // self.short_run, self.long_run - 1)

    def weigh(self, text: np.ndarray, passage: np.ndarray) -> tuple[float, bool]:
        """Return the fraction of words in `text` matched by `passage`, and whether it counts as a leak."""
        if not len(text):
            return 0.0, False
        ngram_size = min(self.short_run, len(text))
        passage_ngrams = set(hash_ngrams(passage, ngram_size).tolist())
        is_shared = np.array(
            [
                ngram in passage_ngrams
                for ngram in hash_ngrams(text, ngram_size).tolist()
            ]
        )
        matched_words = np.count_nonzero(np.convolve(is_shared, np.ones(ngram_size)))
        longest_run = (
            np.diff(np.flatnonzero(np.concatenate([[True], ~is_shared, [True]]))).max()
            - 1
        )
        meets_threshold = (
            matched_words >= self.min_overlap * len(text)
            or longest_run + ngram_size - 1 >= self.long_run
        )
        return (
            matched_words / len(text),
            ngram_size == self.short_run and meets_threshold,
        )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 * MIB,
) -> DataFrame:
    """Return one row per document and leaked item. `items` must have `item_id`, `question` and `answer`.

    The output has `doc_id`, `item_id`, and the `question_overlap`, `answer_overlap` and `bm25` score of
    the passage with the highest overlap. Each index holds about `index_bytes` of items. Larger benchmarks
    are sharded, with separate term statistics and one pass over the documents per shard. Sharding affects
    the scores but not which leaks are found.

    Null texts, questions and answers are treated as empty and never match. Long texts are not truncated.
    Null ids are preserved, and duplicate documents or items produce duplicate output rows. Other columns
    are ignored. The result is empty if either input is empty.
    """
    return _find_row_leaks(documents, items, rule, index_bytes).drop("row_key")


def flag_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 * MIB,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leaked item count `n_items` and maximum `overlap`."""
    overlap = F.max(greatest("question_overlap", "answer_overlap")).alias("overlap")
    n_items = count_distinct(struct("item_id")).alias("n_items")
    leak_stats = (
        _find_row_leaks(documents, items, rule, index_bytes)
        .groupBy("row_key")
        .agg(n_items, overlap)
    )
    joined = joins.lookup_join(
        documents.select(columns.doc_id(), columns.row_key()),
        leak_stats,
        ["row_key"],
        "left",
    )
    flagged = joined.select(
        "doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "overlap"
    )
    return flagged.fillna({"n_items": 0, "overlap": 0.0})


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 8 * MIB,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak and return the rest unchanged."""
    contaminated_keys = _find_row_leaks(documents, items, rule, index_bytes).select(
        "row_key"
    )
    return joins.anti_join(
        columns.pack_rows(documents, columns.row_key()), contaminated_keys
    ).select("row.*")


def _find_row_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    texts = documents.select(
        columns.doc_id(), columns.row_key(), columns.readable_text()
    )
    items = items.select(
        col("item_id").cast("long"), *map(columns.readable_text, ("question", "answer"))
    )
    item_text = concat_ws(" ", "question", "answer")
    aggregates = [
        F.sum(octet_length(item_text) + _BYTES_PER_ITEM),
        F.max(regexp_count(item_text, lit(_WORD))),
    ]
    total_bytes, max_item_words = (
        value or 0 for value in items.agg(*aggregates).first()
    )

    shard_leaks = []
    num_shards = total_bytes // index_bytes + 1
    for shard_id in range(num_shards):
        shard = items.filter(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard_id
        )
        benchmark = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(shard.toArrow(), rule, max_item_words)
        )
        shard_leaks.append(
            stage(
                map_batches(texts, partial(_search_batches, benchmark), _LEAKS_SCHEMA)
            )
        )
        benchmark.unpersist()
    return joins.union_all(shard_leaks)


class _BenchmarkIndex:
    """BM25 index of benchmark items. For n items, entry i is question i and entry n + i is its answer.

    Passages overlap by `max_item_words`, so a copy of any item fits entirely within one passage.
    """

    def __init__(self, items: pa.Table, rule: LeakRule, max_item_words: int):
        self.item_ids = items["item_id"].combine_chunks()
        self._rule = rule
        self._overlap = max_item_words
        self._step = max(max_item_words, _MIN_PASSAGE_STRIDE)
        texts = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("question", "answer")]
        )
        self._words = hash_words(texts, _LETTERS_AND_DIGITS)
        lengths = self._words.lengths
        bigram_counts = np.where(lengths >= rule.short_run, lengths - 1, 0)
        terms = hash_ngrams(self._words.values, 2)[
            concat_ranges(self._words.offsets[:-1], bigram_counts)
        ]
        self._index = Bm25Index(
            RaggedArray(terms, counts_to_offsets(bigram_counts)),
            rule.least_shared_pairs(lengths),
        )

    def leaks_in(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[float, float, float]]:
        """Map each leak's (text index, item index) to its best (question overlap, answer overlap, score)."""
        best, num_items = {}, len(self.item_ids)
        for text_idx, passage, entry_idx, score in self._retrieve(
            hash_words(texts, _LETTERS_AND_DIGITS)
        ):
            item_idx = entry_idx % num_items
            question_overlap, leaks_question = self._rule.weigh(
                self._words[item_idx], passage
            )
            answer_overlap, leaks_answer = self._rule.weigh(
                self._words[num_items + item_idx], passage
            )
            if leaks_question or leaks_answer:
                best[text_idx, item_idx] = max(
                    best.get((text_idx, item_idx), ()),
                    (question_overlap, answer_overlap, score),
                )
        return best

    def _retrieve(
        self, words: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray, int, float]]:
        """Yield (text index, passage words, entry index, BM25 score) for each candidate match."""
        position, term = self._index.known_terms(hash_ngrams(words.values, 2))
        text_idx = np.searchsorted(words.offsets, position, "right") - 1
        in_bounds = position + 1 < words.offsets[text_idx + 1]
        passage_idx, offset = np.divmod(position - words.offsets[text_idx], self._step)
        # Each passage is identified by the position of its first word.
        current_keys = (position - offset) << 32 | term
        previous_keys = current_keys[
            in_bounds & (passage_idx > 0) & (offset + 1 < self._overlap)
        ] - (self._step << 32)
        keys = sorted_distinct(np.concatenate([current_keys[in_bounds], previous_keys]))

        is_passage_start = run_start_mask(keys >> 32)
        starts = keys[is_passage_start] >> 32
        for query_idx, entry_idx, score in self._index.search(
            np.cumsum(is_passage_start) - 1, keys & 0xFFFFFFFF
        ):
            text_idx = np.searchsorted(words.offsets, starts[query_idx], "right") - 1
            end = min(
                starts[query_idx] + self._step + self._overlap,
                words.offsets[text_idx + 1],
            )
            yield text_idx, words.values[starts[query_idx] : end], entry_idx, score


def _search_batches(benchmark: Broadcast, texts: Batches) -> Batches:
    for batch in rebatch_by_bytes(texts, _BATCH_BYTES):
        if leaks := benchmark.value.leaks_in(batch["text"]):
            row_indices, item_indices = map(list, zip(*leaks, strict=True))
            question_overlaps, answer_overlaps, scores = map(
                list, zip(*leaks.values(), strict=True)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "row_key": batch["row_key"].take(row_indices),
                    "item_id": benchmark.value.item_ids.take(item_indices),
                    "question_overlap": question_overlaps,
                    "answer_overlap": answer_overlaps,
                    "bm25": scores,
                }
            )
