import math
import re
from collections import Counter

import numpy as np
import pytest

from exportlake.llm import bm25, decontamination, queries
from exportlake.llm.arrays import (
    RaggedArray,
    counts_to_offsets,
    counts_to_parent_indices,
)
from exportlake.sizing import create_control_df
from tests.llm.corpora import (
    replace_words,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows

QUESTION = generate_text(1, 40)
ANSWER = generate_text(2, 20)
OTHER_QUESTION = generate_text(3, 12)
BENCHMARK_ITEMS = [
    *((1, QUESTION, ANSWER), (2, OTHER_QUESTION, "42")),
    *((3, "too short", None), (4, None, ""), (None, generate_text(4, 9), None)),
]


def items(spark, rows):
    return with_conflicting_columns(
        create_control_df(spark, rows, "item_id long, question string, answer string")
    )


@pytest.mark.parametrize("seed", range(3))
def test_block_max_wand_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    vocabulary = rng.integers(1 << 64, size=200, dtype=np.uint64)
    entries = [vocabulary[rng.zipf(1.3, rng.integers(0, 30)) % 150] for _ in range(300)]
    search_queries = [
        np.unique(vocabulary[rng.zipf(1.2, rng.integers(0, 80)) % 200])
        for _ in range(100)
    ]
    lengths = np.array([len(entry) for entry in entries])
    min_shared_terms = np.maximum(lengths * 4 // 5, 1)
    index = bm25.Bm25Index(
        RaggedArray(np.concatenate(entries), counts_to_offsets(lengths)),
        min_shared_terms,
    )
    positions, terms = index.known_terms(np.concatenate(search_queries))
    hits = index.search(
        counts_to_parent_indices([len(query) for query in search_queries])[positions],
        terms,
    )

    doc_freqs = Counter(term for entry in entries for term in set(entry))
    num_indexed = np.count_nonzero(lengths)
    expected = {}
    for entry_idx, entry in enumerate(entries):
        saturation = bm25.K1 * (
            1 - bm25.B + bm25.B * len(entry) * num_indexed / lengths.sum()
        )
        weights = {
            term: math.log((num_indexed + 1) / (doc_freqs[term] + 0.5))
            * term_freq
            * (bm25.K1 + 1)
            / (term_freq + saturation)
            for term, term_freq in Counter(entry).items()
        }
        for query_idx, query in enumerate(search_queries):
            score = sum(weights.get(term, 0) for term in query)
            if score and score >= index.thresholds[entry_idx] * (1 - 1e-6):
                expected[query_idx, entry_idx] = pytest.approx(score)
            else:
                assert (
                    sum(map(set(query).__contains__, entry))
                    < min_shared_terms[entry_idx]
                )
    assert len(hits) == len(expected) > 100
    assert {(query, entry): score for query, entry, score in hits} == expected


def test_example_corpus_contamination_matches_ngram_overlap(spark, corpus_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = [
        extract_ngrams(row["text"]) for row in read_rows(corpus_dir, "benchmark")
    ]
    ngrams_by_doc = {
        row["doc_id"]: extract_ngrams(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    match_counts = {
        doc_id: sum(not item.isdisjoint(ngrams) for item in benchmark_ngrams)
        for doc_id, ngrams in ngrams_by_doc.items()
    }
    assert any(match_counts.values())
    result_df = queries.benchmark_contamination(spark, corpus_dir).drop("overlap")
    assert_same_rows(
        result_df,
        [(doc_id, count > 0, count) for doc_id, count in match_counts.items()],
    )


@pytest.mark.parametrize("index_bytes", [300, 1 << 20])
def test_finds_leaks_at_any_offset_with_single_or_sharded_index(spark, index_bytes):
    words = QUESTION.split()
    rows = [
        *(
            (
                1000 + n,
                f"{generate_text(n + 10, n)} {QUESTION}? {ANSWER}. {generate_text(n + 500, 300 - n)}",
            )
            for n in range(300)
        ),
        (
            1,
            f"{generate_text(5, 60_000)}\n"
            + QUESTION.replace("a", "A").replace(" ", " — "),
        ),
        (2, replace_words(QUESTION, 7, 15, 23, 31)),
        (3, " ".join(words[10:23])),
        (4, f"{OTHER_QUESTION}: 42"),
        (None, ANSWER),
        (5, generate_text(4, 9)),
        *((6, " ".join(words[10:22])), (7, " ".join(words[22:34]))),
        *((8, " ".join(reversed(words))), (9, "too short 42")),
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, rows), items(spark, BENCHMARK_ITEMS), index_bytes=index_bytes
    )
    expected = [
        (1, 1, 1, 0),
        (2, 1, 0.9, 0),
        (3, 1, 13 / 40, 0),
        (4, 2, 1, 1),
        (None, 1, 0, 1),
        (5, None, 1, 0),
    ]
    assert_same_rows(
        leaks_df.drop("bm25"), [*expected, *((1000 + n, 1, 1, 1) for n in range(300))]
    )


def test_flags_and_drops_per_row_with_null_and_duplicate_ids(spark, large_plans):
    contaminated_rows = [(906, QUESTION), (None, ANSWER), (1, QUESTION), (1, QUESTION)]
    corpus_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    benchmark_df = items(spark, 2 * BENCHMARK_ITEMS)
    expected = [(row[0], False, 0, 0.0) for row in make_edge_case_rows()] + [
        (row[0], True, 1, 1.0) for row in contaminated_rows
    ]
    assert_same_rows(
        decontamination.flag_contaminated(corpus_df, benchmark_df), expected
    )
    assert_same_rows(
        decontamination.drop_contaminated(corpus_df, benchmark_df),
        documents(spark, make_edge_case_rows()),
    )


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    assert (
        decontamination.flag_contaminated(
            documents(spark, []), items(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, QUESTION)]), items(spark, [])
        ).count()
        == 1
    )
