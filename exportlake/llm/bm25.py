"""A BM25 inverted index with batched search using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from exportlake.llm.arrays import (
    RaggedArray,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

_POSTINGS_PER_BLOCK = 16
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-6


class Bm25Index:
    """An index of `documents` (lists of 64-bit terms) that retrieves matches using per-document score thresholds.

    A document's threshold is the minimum score of any query covering `min_overlap` of its term
    occurrences; `min_overlap` must be at least 1. Posting weights are divided by that threshold, so a
    single bound of 1 applies to all documents. Posting keys sort by term, then by document.
    """

    def __init__(self, documents: RaggedArray, min_overlap: np.ndarray):
        lengths = documents.lengths
        parent_indices = counts_to_parent_indices(lengths)
        self._none = len(documents)
        self._stride = len(documents) + 1
        self._terms, term_ids = np.unique(documents.values, return_inverse=True)
        self._keys, posting_ids, tf = np.unique(
            term_ids * self._stride + parent_indices,
            return_inverse=True,
            return_counts=True,
        )
        term_ids, doc_ids = np.divmod(self._keys, self._stride)

        num_docs = max(np.count_nonzero(lengths), 1)
        doc_freq = np.bincount(term_ids)
        idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[doc_ids] * num_docs / max(lengths.sum(), 1)
        weights = (
            idf[term_ids] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
        )

        occurrence_weights = (weights / tf)[posting_ids]
        sorted_weights = occurrence_weights[
            np.lexsort((occurrence_weights, parent_indices))
        ]
        in_min_overlap = (
            concat_ranges(np.zeros_like(lengths), lengths) < min_overlap[parent_indices]
        )
        self.thresholds = np.bincount(
            parent_indices, sorted_weights * in_min_overlap, len(documents)
        )
        self._shares = weights / self.thresholds[doc_ids]

        block_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(doc_freq), doc_freq) % _POSTINGS_PER_BLOCK == 0
        )
        self._term_max = np.maximum.reduceat(
            self._shares, counts_to_offsets(doc_freq)[:-1]
        )
        self._block_max = np.maximum.reduceat(self._shares, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)
        self._term_last = doc_ids[counts_to_offsets(doc_freq)[1:] - 1]

        # Most query terms are not indexed; a hash prefix filter rejects most of these without a binary search.
        prefix_bits = len(self._terms).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._may_hold = np.zeros(1 << prefix_bits, bool)
        self._may_hold[self._terms >> self._shift] = True

    def known_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term IDs of the `terms` present in the index."""
        positions = np.flatnonzero(
            self._may_hold[(terms >> self._shift).view(np.int64)]
        )
        term_ids = np.searchsorted(self._terms[:-1], terms[positions])
        is_known = self._terms[term_ids] == terms[positions]
        return positions[is_known], term_ids[is_known]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return every (query ID, document index, score) whose score meets the document's threshold.

        The arguments are parallel arrays of distinct (query ID, term ID) pairs, with query IDs starting at 0.
        Each pair is a cursor on a posting list, and all queries advance in lockstep.
        """
        num_queries = int(query_ids.max(initial=-1)) + 1
        next_doc = np.zeros(num_queries, np.int64)
        results = []
        while (is_active := self._term_last[term_ids] >= next_doc[query_ids]).any():
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            doc_ids = (
                self._keys[self._seek(self._keys, term_ids, next_doc[query_ids])]
                % self._stride
            )
            order = np.argsort(query_ids * self._stride + doc_ids, kind="stable")
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            doc_ids = doc_ids[order]
            pivots = self._pivots(num_queries, query_ids, term_ids, doc_ids)

            # Only cursors at or before the pivot can contribute to its score, each at most its block maximum.
            past_pivot = doc_ids > pivots[query_ids]
            can_contribute = ~past_pivot & (
                self._term_last[term_ids] >= pivots[query_ids]
            )
            cursor_queries = query_ids[can_contribute]
            cursor_terms = term_ids[can_contribute]
            block_ids = self._seek(
                self._block_last, cursor_terms, pivots[cursor_queries]
            )
            is_candidate = (
                np.bincount(cursor_queries, self._block_max[block_ids], num_queries)
                >= _THRESHOLD_TOLERANCE_FACTOR
            )

            scores = self._scores(
                cursor_queries[is_candidate[cursor_queries]],
                cursor_terms[is_candidate[cursor_queries]],
                pivots,
            )
            hits = np.flatnonzero(scores >= _THRESHOLD_TOLERANCE_FACTOR)
            results += zip(
                hits,
                pivots[hits],
                scores[hits] * self.thresholds[pivots[hits]],
                strict=True,
            )

            # If the pivot was pruned, skip documents until one of these blocks ends or another cursor is reached.
            next_doc = np.full(num_queries, self._none)
            np.minimum.at(
                next_doc, cursor_queries, self._block_last[block_ids] % self._stride + 1
            )
            np.minimum.at(next_doc, query_ids[past_pivot], doc_ids[past_pivot])
            next_doc[is_candidate] = pivots[is_candidate] + 1
        return results

    def _seek(
        self, keys: np.ndarray, term_ids: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(keys, term_ids * self._stride + doc_ids)

    def _pivots(
        self,
        num_queries: int,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Find each query's pivot: the first document where its sorted cursors' cumulative upper bound reaches 1."""
        upper_bounds = self._term_max[term_ids]
        cumulative_bounds = np.cumsum(upper_bounds)
        query_offsets = np.maximum.accumulate(
            np.where(run_start_mask(query_ids), cumulative_bounds - upper_bounds, 0)
        )
        meets_threshold = (
            cumulative_bounds - query_offsets >= _THRESHOLD_TOLERANCE_FACTOR
        )
        pivots = np.full(num_queries, self._none)
        np.minimum.at(pivots, query_ids[meets_threshold], doc_ids[meets_threshold])
        return pivots

    def _scores(
        self, query_ids: np.ndarray, term_ids: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        posting_ids = self._seek(self._keys, term_ids, pivots[query_ids])
        is_pivot = self._keys[posting_ids] % self._stride == pivots[query_ids]
        return np.bincount(query_ids, self._shares[posting_ids] * is_pivot, len(pivots))
