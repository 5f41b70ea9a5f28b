"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Features are binary n-gram indicators, so a single insult has the same weight in a long text as in a
short one. Scaling each feature by its toxic-to-clean log-count ratio makes regularization mostly
penalize uninformative n-grams (Wang and Manning, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from exportlake.llm import columns
from exportlake.llm.arrays import (
    RaggedArray,
    slice_by_bytes,
    decode_code_points,
    counts_to_parent_indices,
    sorted_distinct,
)
from exportlake.llm.workers import (
    Batches,
    map_batches,
    prepare_workers,
    rebatch_by_bytes,
)
from exportlake.staging import scratch_folder, stage

NGRAM_SIZES = range(4, 7)
_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 1 << 17
_EXAMPLES_SCHEMA = StructType().add("toxic", "integer").add("features", VectorUDT())


@dataclass(frozen=True)
class ToxicityModel:
    """Hash `buckets` of the selected n-grams, in ascending order, with their log-odds `weights` and the `bias`."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    max_features: int = 20_000,
    l2_penalty: float = 10.0,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Samples at most `max_training_rows` labelled ids by hash and uses their full texts. The model keeps up
    to `max_features` n-grams that are significantly associated with the label, so that noise does not
    accumulate in long texts. `l2_penalty` is the regularization strength relative to the summed loss.

    Null ids and null labels are dropped. An id with multiple labels is toxic if any label is, and each of
    its rows is a training example. Unless both classes are present, every text scores the smoothed fraction
    of toxic examples, which is below 0.5 if there are no labels at all.
    """
    sampled_labels = broadcast(_sample_with_limit(labels, max_training_rows))
    labelled_docs = documents.select(columns.doc_id(), "text").join(
        sampled_labels, "doc_id"
    )
    with scratch_folder(documents.sparkSession) as scratch:
        examples = stage(
            labelled_docs.select(columns.readable_text(), "toxic"), scratch
        )
        n_total, n_toxic = examples.agg(count("*"), count_if(col("toxic") == 1)).first()
        features = (
            _compute_log_count_ratios(examples, n_total, n_toxic, max_features, scratch)
            if 0 < n_toxic < n_total
            else []
        )
        if not features:
            return ToxicityModel(
                np.zeros(0, int),
                np.zeros(0),
                math.log((n_toxic + 0.5) / (n_total - n_toxic + 1)),
            )

        buckets, ratios = map(np.array, zip(*sorted(features), strict=True))
        # Each solver iteration is a Spark job, so coalesce to run it in a single wave of tasks.
        examples = examples.coalesce(
            documents.sparkSession.sparkContext.defaultParallelism
        )
        estimator = LogisticRegression(
            labelCol="toxic", regParam=l2_penalty / n_total, standardization=False
        )
        model = estimator.fit(
            map_batches(
                examples,
                partial(_build_scaled_features, buckets, ratios),
                _EXAMPLES_SCHEMA,
            )
        )
        return ToxicityModel(
            buckets, model.coefficients.toArray() * ratios, model.intercept
        )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the full text is toxic. Requires no shuffle.

    The score depends only on the text, which can be of any length. Null texts are treated as empty and
    scored by the model's bias. Each input row produces one output row, including duplicates and rows with
    a null id. Empty input produces empty output.
    """
    return documents.select(
        columns.doc_id(),
        _predict_probability(documents.sparkSession, model).alias("score"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose `score` is below `threshold`, unchanged."""
    return documents.where(
        _predict_probability(documents.sparkSession, model) < threshold
    )


def _sample_with_limit(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = (
        labels.select(columns.doc_id(), col("toxic").cast("int"))
        .dropna()
        .where("toxic IN (0, 1)")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampling_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / (1 << 53)
    # Pre-filter so the task that selects the lowest hashes stays small regardless of the label count.
    candidates = valid_labels.where(
        sampling_hash < (2 * limit + 100) / max(valid_labels.count(), 1)
    )
    return candidates.orderBy(sampling_hash, "doc_id").limit(limit)


def _compute_log_count_ratios(
    examples: DataFrame, n_total: int, n_toxic: int, max_features: int, scratch: str
) -> list:
    """Return the bucket and log-count ratio of the top n-grams, ranked by a likelihood-ratio test."""
    partial_counts = map_batches(
        examples, _count_ngrams, "bucket long, in_clean long, in_toxic long"
    )
    sums = (F.sum(name).alias(name) for name in ("in_clean", "in_toxic"))
    counts = stage(partial_counts.groupBy("bucket").agg(*sums), scratch)
    in_clean = col("in_clean")
    in_toxic = col("in_toxic")
    n_clean = n_total - n_toxic
    n_candidates, clean_norm, toxic_norm = counts.agg(
        count("*"), F.sum(in_clean + 1), F.sum(in_toxic + 1)
    ).first()
    if not n_candidates:
        return []

    doc_fraction = (in_clean + in_toxic) / n_total
    cells = [
        (in_toxic, n_toxic * doc_fraction),
        (in_clean, n_clean * doc_fraction),
        (n_toxic - in_toxic, n_toxic * (1 - doc_fraction)),
        (n_clean - in_clean, n_clean * (1 - doc_fraction)),
    ]
    llr = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    log_count_ratio = log((in_toxic + 1) / toxic_norm) - log(
        (in_clean + 1) / clean_norm
    )
    # Of n n-grams that are independent of the label, fewer than sqrt(n) are expected to pass this threshold.
    significant = counts.where(llr > 0.6 * math.log(n_candidates))
    return (
        significant.orderBy(llr.desc(), "bucket")
        .limit(max_features)
        .select("bucket", log_count_ratio)
        .collect()
    )


def _predict_probability(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_workers(spark)

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_mask = _bucket_mask(model.buckets)
        for texts in batches:
            log_odds = np.full(len(texts), model.bias)
            for row_slice in slice_by_bytes(texts, _BATCH_BYTES):
                doc_indices, ngram_buckets = _extract_distinct_ngrams(
                    texts[row_slice], feature_mask
                )
                weights = model.weights[np.searchsorted(model.buckets, ngram_buckets)]
                log_odds[row_slice] += np.bincount(
                    doc_indices, weights, row_slice.stop - row_slice.start
                )
            yield pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))

    return toxicity(columns.readable_text())


def _count_ngrams(examples: Batches) -> Batches:
    """Count the clean and toxic documents containing each n-gram bucket within one partition."""
    counts = np.zeros(2 * _NUM_BUCKETS, np.int32)
    for batch in rebatch_by_bytes(examples, _BATCH_BYTES):
        doc_indices, ngram_buckets = _extract_distinct_ngrams(batch["text"])
        np.add.at(
            counts,
            2 * ngram_buckets + batch["toxic"].to_numpy()[doc_indices],
            np.int32(1),
        )
    seen_buckets = np.flatnonzero(counts[::2] | counts[1::2])
    in_clean = counts[2 * seen_buckets].astype(np.int64)
    in_toxic = counts[2 * seen_buckets + 1].astype(np.int64)
    yield pa.record_batch(
        {"bucket": seen_buckets, "in_clean": in_clean, "in_toxic": in_toxic}
    )


def _build_scaled_features(
    buckets: np.ndarray, ratios: np.ndarray, examples: Batches
) -> Batches:
    """Encode each example as a sparse vector of log-count ratios for the `buckets` present in its text."""
    feature_mask = _bucket_mask(buckets)
    for batch in rebatch_by_bytes(examples, _BATCH_BYTES):
        doc_indices, ngram_buckets = _extract_distinct_ngrams(
            batch["text"], feature_mask
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        indices = np.searchsorted(buckets, ngram_buckets)
        vector_fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(buckets)),
            "indices": pa.ListArray.from_arrays(offsets, indices),
            "values": pa.ListArray.from_arrays(offsets, ratios[indices]),
        }
        vectors = (
            pa.record_batch(vector_fields)
            .to_struct_array()
            .cast(to_arrow_type(VectorUDT()))
        )
        yield pa.record_batch({"toxic": batch["toxic"], "features": vectors})


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(_NUM_BUCKETS, bool)
    mask[buckets] = True
    return mask


def _extract_distinct_ngrams(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (document index, n-gram bucket) pairs, optionally filtered by `feature_mask`.

    Texts are lowercased and padded with spaces, so the first and last words are treated like any other.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    code_points = decode_code_points(RaggedArray.of_bytes(padded).values)
    # Treat line breaks, tabs and other control characters as spaces.
    code_points = np.maximum(code_points, ord(" "))
    doc_indices = counts_to_parent_indices(pc.utf8_length(padded).to_numpy()).astype(
        np.int32
    )
    hashes, pairs = code_points * _HASH_MULTIPLIER, []
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets = hashes >> (32 - _BUCKET_BITS)
            within_doc = doc_indices[: len(hashes)] == doc_indices[size - 1 :]
            starts = np.flatnonzero(
                within_doc
                if feature_mask is None
                else within_doc & feature_mask.take(buckets)
            )
            pairs.append(
                doc_indices[starts].astype(np.int64) << _BUCKET_BITS | buckets[starts]
            )
    distinct_pairs = sorted_distinct(np.concatenate(pairs))
    return distinct_pairs >> _BUCKET_BITS, distinct_pairs & (_NUM_BUCKETS - 1)
