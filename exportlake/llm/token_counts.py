"""Compute exact token counts without materializing token ids.

A text's tokens are the subwords of its pre-tokens, and a corpus has far fewer distinct pre-tokens than
words. Subwords are therefore counted once per distinct pre-token, joined to the per-document pre-token
frequencies, and summed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
)

from exportlake.llm import columns
from exportlake.llm.arrays import counts_to_parent_indices
from exportlake.llm.pretokens import broadcast_tokenizer, encoder_of
from exportlake.llm.workers import Batches, map_batches, rebatch_by_bytes
from exportlake.operators import joins
from exportlake.sizing import MIB
from exportlake.staging import scratch_folder, stage

_BATCH_BYTES = 4 * MIB
_BYTES_PER_ENTRY = 12


def count_tokens(
    documents: DataFrame, tokenizer_path: str, broadcast_bytes: int = 8 * MIB
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, using the tokenizer JSON file at `tokenizer_path`.

    No special tokens are added, but a special token's literal string in a text counts as that token. The
    most frequent pre-tokens, up to `broadcast_bytes`, are broadcast and joined map-side. Only the rarer
    ones are shuffled, so the shuffle join has no hot keys. The limit does not affect the result.

    Null or empty texts have zero bytes and tokens, and long texts are never truncated. Each input row
    produces one row with its own counts, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = documents.select(
        columns.doc_id(), columns.row_key(), columns.readable_text()
    )
    with scratch_folder(spark) as scratch:
        vocabulary = stage(_count_subwords(texts, tokenizer), scratch)
        is_frequent = _frequent_pretoken_filter(vocabulary, broadcast_bytes)
        frequent = vocabulary.filter(is_frequent).select("pretoken", "pieces").toArrow()
        frequencies = map_batches(
            texts,
            partial(
                _count_document_pretokens,
                tokenizer,
                spark.sparkContext.broadcast(frequent),
            ),
            "doc_id long, row_key string, n_bytes long, frequent_tokens long,"
            " rare array<struct<pretoken: string, frequency: long>>",
        )
        frequencies = stage(frequencies, scratch)
        rare_counts = _count_rare_tokens(frequencies, vocabulary.filter(~is_frequent))
        doc_counts = joins.HotKeys(frequencies, ["row_key"]).join(
            frequencies.drop("rare"), rare_counts, "left"
        )
        n_tokens = col("frequent_tokens") + coalesce("rare_tokens", lit(0))
        return stage(doc_counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")))


def _count_subwords(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct `pretoken` with its corpus frequency (`occurrences`) and subword count (`pieces`)."""

    def count_pretokens(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            pretokens, _ = encoder_of(tokenizer.value).cut(batch["text"])
            distinct_pretokens, counts = pretokens.value_counts().flatten()
            yield pa.record_batch(
                {
                    "pretoken": distinct_pretokens.cast(pa.string()),
                    "occurrences": counts,
                }
            )

    def add_subword_counts(batches: Batches) -> Batches:
        for batch in batches:
            subword_counts = encoder_of(tokenizer.value).count_pieces(batch["pretoken"])
            yield batch.append_column("pieces", pa.array(subword_counts))

    partial_counts = map_batches(
        texts.select("text"), count_pretokens, "pretoken string, occurrences long"
    )
    pretoken_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        pretoken_counts,
        add_subword_counts,
        "pretoken string, occurrences long, pieces long",
    )


def _frequent_pretoken_filter(vocabulary: DataFrame, byte_budget: int) -> Column:
    """Return a predicate selecting the most frequent pre-tokens whose measured size fits in `byte_budget`."""
    frequency_bucket = floor(4 * log2("occurrences"))
    bucket_sizes = vocabulary.groupBy(frequency_bucket).agg(
        F.sum(octet_length("pretoken") + _BYTES_PER_ENTRY)
    )
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        byte_budget -= size
        if byte_budget < 0:
            return frequency_bucket > bucket
    return lit(True)


def _count_document_pretokens(
    tokenizer: Broadcast, frequent: Broadcast, batches: Batches
) -> Batches:
    """Yield each document's token count from frequent pre-tokens and the frequencies of its rare pre-tokens."""
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        pretokens, offsets = encoder_of(tokenizer.value).cut(batch["text"])
        encoded = pretokens.dictionary_encode()
        packed_pairs = (
            counts_to_parent_indices(np.diff(offsets)) << 32
            | encoded.indices.to_numpy()
        )
        distinct_pairs, frequencies = np.unique(packed_pairs, return_counts=True)
        doc_indices = distinct_pairs >> 32
        codes = distinct_pairs & 0xFFFFFFFF

        lookup_indices = pc.index_in(encoded.dictionary, frequent.value["pretoken"])
        subword_counts = (
            frequent.value["pieces"].take(lookup_indices).fill_null(0).to_numpy()
        )
        token_counts = np.bincount(
            doc_indices, frequencies * subword_counts[codes], len(batch)
        ).astype(np.int64)
        is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[codes]
        rare_entries = pa.StructArray.from_arrays(
            [
                encoded.dictionary.take(codes[is_rare]).cast(pa.string()),
                frequencies[is_rare],
            ],
            ["pretoken", "frequency"],
        )
        rare_offsets = np.searchsorted(doc_indices[is_rare], np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "frequent_tokens": token_counts,
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_entries),
            }
        )


def _count_rare_tokens(frequencies: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the tokens that rare pre-tokens contribute to each row.

    Duplicate rows share a `row_key`, so each key's sum is divided by its row count.
    """
    return (
        frequencies.select("row_key", posexplode("rare"))
        .select("row_key", (col("pos") == 0).alias("opens_row"), "col.*")
        .join(vocabulary, "pretoken")
        .groupBy("row_key")
        .agg(
            expr("sum(frequency * pieces) div count_if(opens_row)").alias("rare_tokens")
        )
    )
