"""Customer segmentation and repeat purchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from exportlake.operators import sales
from exportlake.operators.entities import Entities
from exportlake.staging import stage

_RFM_METRICS = ("recency_days", "order_count", "total")


def segments(
    entities: Entities, as_of_date: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM) of their orders up to `as_of_date`.

    K-means runs on the log-transformed, standardised metrics. Segments are numbered in ascending
    order of centroid spend.
    """
    snapshot = Entities(
        entities.customers,
        entities.orders.filter(col("order_date") <= as_of_date),
        entities.lines,
    )
    recency = datediff(lit(as_of_date), "last_date").alias("recency_days")
    customers = stage(
        sales.compute_customer_totals(snapshot).select(
            "customer_id", recency, "order_count", "total"
        )
    )

    log_metrics = [log1p(greatest(col(name), lit(0))) for name in _RFM_METRICS]
    stats = customers.agg(
        *(struct(avg(metric), stddev_pop(metric)) for metric in log_metrics)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", lit(0))
    z_scores = [
        (metric - mean) / (stddev or 1.0)
        for metric, (mean, stddev) in zip(log_metrics, stats, strict=True)
    ]
    features = customers.withColumn("features", array_to_vector(array(*z_scores)))

    model = KMeans(k=num_segments, seed=seed, maxIter=300).fit(features)
    centroid_spend = [
        (centroid[-1], cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = lit([sorted(centroid_spend).index(entry) for entry in centroid_spend])
    return model.transform(features).select(
        *customers.columns, get(segment_ids, "prediction").alias("segment")
    )


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=28)
) -> DataFrame:
    """Predict the `probability` that each customer seen before `cutoff` orders again within `horizon` of it.

    A logistic regression is trained with the cutoff moved back one horizon, so its labels are known
    before `cutoff`. Later orders are only used to populate `ordered_again` for evaluation.
    """
    daily_counts = stage(
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "order_date")
        .count()
    )
    training = stage(
        _build_features_and_labels(daily_counts, cutoff - horizon, horizon)
    )
    customers = _build_features_and_labels(daily_counts, cutoff, horizon)
    num_examples, num_positives = training.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if 0 < num_positives < num_examples:
        labelled = training.withColumn("label", col("ordered_again").cast("double"))
        customers = LogisticRegression(regParam=0.01).fit(labelled).transform(customers)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    return customers.select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def _build_features_and_labels(
    daily_counts: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build each customer's `features` from orders before `cutoff`, and `ordered_again` from the next `horizon`."""
    age_days = datediff(lit(cutoff), "order_date")
    past_age_days = when(age_days > 0, age_days)
    past_orders = F.sum(when(age_days > 0, col("count")))
    feature_cols = [
        past_orders,
        F.sum(when(age_days.between(1, horizon.days), col("count")).otherwise(0)),
        F.min(past_age_days),
        F.max(past_age_days),
    ]
    return (
        daily_counts.groupBy("customer_id")
        .agg(
            past_orders.alias("past_orders"),
            bool_or(age_days.between(1 - horizon.days, 0)).alias("ordered_again"),
            array(*map(log1p, feature_cols)).alias("features"),
        )
        .filter("past_orders > 0")
        .withColumn("features", array_to_vector(col("features")))
    )
