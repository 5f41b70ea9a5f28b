"""Predict an item's category from its name and price using naive Bayes.

The model is a DataFrame with one row per feature, so the vocabulary can scale with the catalog.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from exportlake.operators import joins
from exportlake.tables import CATEGORIES

# Pseudocount per feature, distributed according to the class priors, to limit the influence of rare features.
_SMOOTHING_PSEUDOCOUNT = 2.0
# Log odds are summed as fixed-point integers so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def assign_splits(catalog: DataFrame, is_held_out: Column) -> DataFrame:
    """Add a `role` column: `unlabelled` for items without a known category, otherwise `test` or `train`."""
    is_labelled = col("category").isin(*CATEGORIES)
    split = (
        when(is_labelled & is_held_out, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    return catalog.withColumn("role", split)


def predict(training: DataFrame, items: DataFrame) -> DataFrame:
    """Add the `predicted` category to `items`. It is null only if the training set is empty."""
    class_counts = dict(training.groupBy("category").count().take(len(CATEGORIES)))
    if not class_counts:
        return items.withColumn("predicted", lit(None).cast("string"))
    priors = {
        category: count / sum(class_counts.values())
        for category, count in class_counts.items()
    }

    def log_likelihood_ratio(category: str) -> Column:
        smoothed_count = (
            count_if(col("category") == category)
            + _SMOOTHING_PSEUDOCOUNT * priors[category]
        )
        ratio = smoothed_count / (
            (F.count("*") + _SMOOTHING_PSEUDOCOUNT) * priors[category]
        )
        return (F.log(ratio) * _FIXED_POINT_SCALE).cast("long").alias(category)

    def class_score(category: str) -> Column:
        score = coalesce(F.sum(category), lit(0)) + int(
            log(priors[category]) * _FIXED_POINT_SCALE
        )
        return struct(score.alias("log_odds"), lit(category).alias("category"))

    model = (
        training.select("category", _explode_features())
        .groupBy("feature")
        .agg(*map(log_likelihood_ratio, priors))
    )
    predictions = (
        joins.lookup_join(
            items.select("item_id", _explode_features()), model, ["feature"], "left"
        )
        .groupBy("item_id")
        .agg(array_max(array(*map(class_score, priors)))["category"].alias("predicted"))
    )
    return items.join(predictions, "item_id")


def _explode_features() -> Column:
    """Generate one row per distinct word in the name, plus one for the log2 price bucket."""
    words = regexp_extract_all(
        lower(coalesce("name", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    price_band = concat_ws(" ", lit("price band"), floor(log2("price")))
    return explode(array_append(array_distinct(words), price_band)).alias("feature")
