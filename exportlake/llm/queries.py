"""Corpus operators configured with production parameters, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`. Tokenizer
files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, crc32, lit, sha2, size

from exportlake.llm import (
    decontamination,
    embedding_dedup,
    html_text,
    jaccard_join,
    repeated_spans,
    source_mix,
    token_counts,
    token_files,
    toxicity,
)
from exportlake.staging import new_work_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_LIMIT = 512
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS, MIX_BUDGET = (3, 1, 2), 1.5


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context limit."""
    tokenizer_path = _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = token_counts.count_tokens(
        load(spark, data_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def stored_token_ids(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return a per-document summary."""
    return write_and_summarize_tokens(load(spark, data_dir, "documents"), location)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.cluster_near_duplicates(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    scores = toxicity.score(
        load(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with a benchmark item."""
    items = load_benchmark_items(spark, data_dir)
    return decontamination.flag_contaminated(load(spark, data_dir, "documents"), items)


def source_allotment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    weight = source_mix.cyclic_weights(SOURCE_WEIGHTS)
    return source_mix.allocate_budgets(
        load(spark, data_dir, "documents"), weight, [MIX_BUDGET]
    ).drop("budget")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster within its label, and its link count."""
    return embedding_dedup.find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and the SHA-256 of the remaining bytes."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeated_spans.remove_repeated_spans(
        load(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_text.extract_main_text(load(spark, data_dir, "pages"))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    train_labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(load(spark, data_dir, "documents"), train_labels)


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, treating each item's text as a question with an empty answer."""
    question = col("text").alias("question")
    answer = lit("").alias("answer")
    return load(spark, data_dir, "benchmark").select("item_id", question, answer)


def write_and_summarize_tokens(
    documents: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to `location` or a new directory; read back each document's offset, length and checksum."""
    spark = documents.sparkSession
    output_dir = location or new_work_dir(spark, "tokens")
    tokenizer_path = _tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        documents, output_dir, tokenizer_path, END_OF_DOCUMENT
    )
    stored_documents = token_files.read_documents(spark, output_dir)
    return stored_documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL that defines a query's expected result. It is not written to scale."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def _is_held_out() -> Column:
    """Select a 20% holdout set by id hash. Rows with a null id have no label, so they are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
