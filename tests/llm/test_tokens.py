import json
import zlib
from itertools import accumulate, chain
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from exportlake.llm import pretokens, queries, token_counts, token_files
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, read_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

# Synthetic fragments that exercise edge cases in pre-token boundaries.
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　​'.,!<|>#_1²٣aZstdméİΣß中😀̸́क़\U00031350",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        "'VE",
        "re",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|endof",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    ),
    max_size=6,
)


def encode_with_reference_tokenizer(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_pretoken_encoding_matches_reference_tokenizer(tokenizer_dir, name):
    tokenizer_json = Path(tokenizer_dir, name).read_text()
    encoder = pretokens.PretokenEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.count_pieces(
            encoder.cut(pa.array(texts, pa.string()))[0]
        ).sum() == sum(map(len, actual))

    with patch.object(pretokens, "_REMEMBERED_BYTES", 2000):
        assert_matches_reference()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_unicode_word_encoding_matches_reference_tokenizer(tokenizer_dir, name):
    letters = [
        chr(code_point) for code_point in range(0x3100) if chr(code_point).isalpha()
    ]
    texts = [
        f"{first}{second}a {second}{first}"
        for first, second in zip(letters, letters[97:] + letters[:97], strict=True)
    ]
    actual = pretokens.PretokenEncoder(Path(tokenizer_dir, name).read_text()).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual] == encode_with_reference_tokenizer(
        f"{tokenizer_dir}/{name}", texts
    )


def test_byte_level_pretokenization_matches_reference_tokenizer(tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, BYTE_LEVEL).read_text()
    encoder = pretokens.PretokenEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, database=None)
    @given(TEXTS)
    def assert_matches_reference(texts):
        texts = [text.replace("<|endoftext|>", "-") for text in texts]
        spans = [
            (text, span)
            for text in texts
            for _, span in reference.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert encoder.cut(pa.array(texts, pa.string()))[0].to_pylist() == [
            text[slice(*span)] for text, span in spans
        ]

    assert_matches_reference()


def test_unsupported_pretokenizer_falls_back_to_whole_text_encoding(tokenizer_dir):
    config = json.loads(Path(tokenizer_dir, BYTE_LEVEL).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one,two  three", "", "\nfour"]
    reference = Tokenizer.from_str(json.dumps(config))
    actual = pretokens.PretokenEncoder(json.dumps(config)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text).ids for text in texts
    ]


def test_example_corpus_token_counts_match_reference_tokenizer(
    spark, corpus_dir, tokenizer_dir
):
    rows = read_rows(corpus_dir, "documents")
    counts = map(
        len,
        encode_with_reference_tokenizer(
            f"{tokenizer_dir}/{BYTE_LEVEL}", [row["text"] for row in rows]
        ),
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 512)
        for row, n in zip(rows, counts, strict=True)
    ]
    assert_same_rows(queries.document_token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, tokenizer_dir, large_plans, broadcast_bytes
):
    path = f"{tokenizer_dir}/{BYTE_LEVEL}"
    rows = [*make_edge_case_rows(), (1, "it's <|endoftext|>over"), (2, "-" * 50_000)]
    counts = map(len, encode_with_reference_tokenizer(path, [row[1] for row in rows]))
    expected = [
        (row[0], len((row[1] or "").encode()), n)
        for row, n in zip(rows, counts, strict=True)
    ]
    assert_same_rows(
        token_counts.count_tokens(documents(spark, rows), path, broadcast_bytes),
        expected,
    )


def test_empty_corpus_returns_no_token_counts(spark, tokenizer_dir):
    assert (
        token_counts.count_tokens(
            documents(spark, []), f"{tokenizer_dir}/{BYTE_LEVEL}"
        ).collect()
        == []
    )


def test_example_corpus_token_files_match_reference_tokenizer(
    spark, corpus_dir, tokenizer_dir
):
    rows = sorted(read_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"])
    encoded_docs = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(
            f"{tokenizer_dir}/{WORD_LEVEL}", [row["text"] for row in rows]
        )
    ]
    offsets = accumulate(map(len, encoded_docs[:-1]), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, offset, ids in zip(rows, offsets, encoded_docs, strict=True)
    ]
    assert_same_rows(queries.stored_token_ids(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip_through_token_files_and_sequences(
    spark, tokenizer_dir, location, large_plans
):
    path = f"{tokenizer_dir}/{WORD_LEVEL}"
    rows = [
        *make_edge_case_rows(20_000),
        (3, "#$ has the end id"),
        *((10 + n, generate_text(n, n)) for n in range(40)),
    ]
    assert 2 in encode_with_reference_tokenizer(path, ["#$"])[0]
    manifest_df = token_files.write_token_files(
        documents(spark, rows), location, path, 2, sequence_length=16
    )

    stored_rows = sorted(
        token_files.read_documents(spark, location).collect(), key=lambda row: row.start
    )
    encoded_docs = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (row[0], [*ids, 2])
        for row, ids in zip(
            rows,
            encode_with_reference_tokenizer(path, [row[1] for row in rows]),
            strict=True,
        )
    ]
    assert_same_rows(
        [(row.doc_id, ids) for row, ids in zip(stored_rows, encoded_docs, strict=True)],
        expected,
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    dataset = token_files.TokenSequenceDataset(location)
    allocated_before = pa.total_allocated_bytes()
    views = list(dataset)
    assert pa.total_allocated_bytes() <= allocated_before
    assert manifest_df.count() > 1 and {len(array) for array in chain(*views)} == {16}
    assert [
        token for ids, mask in views for token in ids.filter(mask).to_pylist()
    ] == list(chain(*encoded_docs))


def test_write_task_is_idempotent_on_retry(tokenizer_dir, tmp_path):
    class FakeTokenizerBroadcast:
        value = Path(tokenizer_dir, WORD_LEVEL).read_text()

    batches = [
        pa.record_batch({"doc_id": [n], "text": [generate_text(n, 30)]})
        for n in range(6)
    ]

    def run_write_task():
        with patch.object(token_files.TaskContext, "get") as mock_get_context:
            mock_get_context().partitionId.return_value = 0
            list(
                token_files._write_range(
                    str(tmp_path), FakeTokenizerBroadcast, 70_000, 8, 100, iter(batches)
                )
            )
        return {file.name: file.read_bytes() for file in tmp_path.iterdir()}

    initial_files = run_write_task()
    assert len(initial_files) > 1 and run_write_task() == initial_files
    assert pa.ipc.open_stream(initial_files[min(initial_files)]).schema.field(
        "ids"
    ).type == pa.list_(pa.uint32(), 8)


def test_empty_corpus_writes_no_token_files_and_existing_output_is_rejected(
    spark, tokenizer_dir, location
):
    path = f"{tokenizer_dir}/{WORD_LEVEL}"
    assert (
        token_files.write_token_files(documents(spark, []), location, path, 2).collect()
        == []
    )
    assert token_files.read_documents(spark, location).collect() == []
    assert len(token_files.TokenSequenceDataset(location)) == 0
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, [(1, "text")]), location, path, 2
        )
