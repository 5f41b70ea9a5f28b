import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exportlake.llm import queries, repeated_spans
from exportlake.llm.arrays import RaggedArray
from exportlake.llm.run_length_index import RunLengthIndex
from exportlake.staging import stage
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, read_rows


def brute_force_span_removal(rows, window: int) -> list[tuple]:
    """Return each row's ID, byte length, removed spans and remaining bytes by counting all sliding windows."""
    texts = [(row[1] or "").encode() for row in rows]
    window_hashes = [
        [hash(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    expected = []
    for row, text, doc_hashes in zip(rows, texts, window_hashes, strict=True):
        removal_mask = bytearray(len(text))
        for i in (
            i
            for i, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ):
            removal_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        expected.append((row[0], len(text), spans, remaining_bytes))
    return expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=25), min_size=1, max_size=4))
def test_run_length_index_matches_naive_suffix_array(strings):
    text = [
        symbol
        for n, string in enumerate(strings)
        for symbol in (*(len(strings) + ord(c) for c in string), n)
    ]
    suffixes = [text[i:] for i in range(len(text))]
    index = RunLengthIndex.of(RaggedArray.of_bytes(pa.array(strings)))
    suffix_array = sorted(range(len(text)), key=suffixes.__getitem__)
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[i - 1] for i in suffix_array
    ]
    assert index.last_samples.tolist() == [
        suffix_array[end - 1] for end in np.cumsum(index.lengths)
    ]
    assert index.matching_statistics().tolist() == [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other != suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]


def test_index_compresses_duplicates_beyond_packed_sort_key_limit():
    text = generate_text(1, 2000)
    index = RunLengthIndex.of(RaggedArray.of_bytes(pa.array([text] * 200)))
    assert index.lengths.sum() > 1 << 21 and len(index.symbols) < len(text) + 400
    assert index.matching_statistics()[0] == len(text.encode())


def test_example_corpus_span_removal_matches_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_span_removal(rows, 400)
    ]
    assert_same_rows(queries.repeated_span_removal(spark, corpus_dir), expected)


def test_handles_span_boundaries_and_edge_case_rows(spark, large_plans):
    letters = "".join(random.Random(1).choices("abcdefgh", k=3000))
    long_text = generate_text(908, 60_000)
    rows = [
        *make_edge_case_rows(),
        *(
            (1, f"<{letters[:400]}>"),
            (2, letters[:400]),
            (3, f"<{letters[500:899]}>"),
            (4, f"({letters[500:899]})"),
        ),
        *((5, f"ä{letters[1000:1398]}é"), (6, f"Ĥ{letters[1000:1398]}è")),
        *((7, letters[1500:1800]), (8, letters[1800:2100]), (9, letters[1500:2100])),
        *(
            (10, "z" * 400),
            (11, "y" * 401),
            (12, "ab" * 100_000 + "end"),
            (13, f"{letters[2200:2700]}-" * 2),
        ),
        *(
            (14, long_text[50_000:70_000]),
            (15, long_text[-400:]),
            (16, letters[:400] + letters[2200:2600]),
        ),
    ]
    assert_same_rows(
        repeated_spans.remove_repeated_spans(documents(spark, rows)),
        brute_force_span_removal(rows, 400),
    )


@pytest.mark.parametrize("window", [6, 48])
def test_splits_skewed_anchors_without_missing_spans(spark, window):
    rng = random.Random(window)
    phrase = generate_text(1, 30)[: window - 4]
    rows = [
        (
            n,
            phrase.join(
                "".join(rng.choices("abcde", k=rng.randint(0, 50))) for _ in "12"
            ),
        )
        for n in range(200)
    ]
    with patch.object(repeated_spans, "BYTES_PER_ANCHOR", 200):
        result_df = repeated_spans.remove_repeated_spans(
            documents(spark, rows + rows[:9]), window
        )
    assert_same_rows(result_df, brute_force_span_removal(rows + rows[:9], window))


def test_periodic_texts_match_brute_force_with_bounded_segment_bytes(spark):
    rng = random.Random(3)
    periods = ["x", "of the ", "abcabd", "=" * 30 + "|", generate_text(2, 9)]
    rows = [
        (
            n,
            f"{generate_text(n, 3)}{(periods[n % 5] * 300)[: rng.randint(30, 300)]}{generate_text(-n, n % 4)}",
        )
        for n in range(90)
    ]
    rows += [(100 + extra, (f"{extra}-" * 50)[: 48 + extra]) for extra in range(6)]
    with patch.object(repeated_spans, "BYTES_PER_ANCHOR", 200):
        result_df = repeated_spans.remove_repeated_spans(documents(spark, rows), 48)
    assert_same_rows(result_df, brute_force_span_removal(rows, 48))

    long_text_batch = pa.record_batch(
        {"owner": ["a"], "copies": [1], "text": [b"<" + b"of the " * 9000 + b">"]}
    )
    segments = pa.Table.from_batches(
        repeated_spans._generate_segments(400, 100, [long_text_batch])
    )
    assert sum(segments["length"].to_pylist()) < 2000


def test_shards_segments_without_staging_their_bytes(spark):
    rows = [
        (n, generate_text(n, 20) + generate_text(100 + n % 10, 300)) for n in range(20)
    ]
    with patch.object(repeated_spans, "stage", wraps=stage) as stage_spy:
        result_df = repeated_spans.remove_repeated_spans(documents(spark, rows))
    assert_same_rows(result_df, brute_force_span_removal(rows, 400))
    staged_dtypes = {
        dtype for call in stage_spy.call_args_list for _, dtype in call.args[0].dtypes
    }
    assert staged_dtypes and "binary" not in staged_dtypes


def test_empty_corpus_returns_no_spans(spark):
    assert repeated_spans.remove_repeated_spans(documents(spark, [])).collect() == []
