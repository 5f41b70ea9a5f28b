"""Pipeline that turns raw documents into token files for training.

Each stage is a function of `(spark, docs, sf_dir)` that processes the full output of the previous stage.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables. All stages but the last
return rows of `docs` unchanged, including any extra columns. Null text is treated as empty, long text is not
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exportlake.llm import decontamination, jaccard_join, queries, source_mix, toxicity
from exportlake.staging import job_scope, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on the labelled documents. Each row is scored on its text only."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that matches a benchmark item, regardless of its id or how often it occurs."""
    return decontamination.drop_contaminated(
        docs, queries.load_benchmark_items(spark, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its id, to match the source weights. Null counts as a source."""
    return source_mix.mix(
        docs, source_mix.cyclic_weights(queries.SOURCE_WEIGHTS), queries.MIX_BUDGET
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write all rows to token files (duplicates included, null ids last) and return a summary of the files."""
    return queries.write_and_summarize_tokens(docs, location)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on `documents`, staging intermediate results as Parquet, and return the final result.

    Token files are written to `location`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    *transform_stages, (_, write) = STAGES
    docs = queries.load(spark, sf_dir, "documents")
    with job_scope(spark):
        for _, transform in transform_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return write(spark, docs, sf_dir, location)
