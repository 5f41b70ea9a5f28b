"""Evaluate models on holdout data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from exportlake.learning import (
    anomalies,
    categories,
    customers,
    forecast,
    recommendations,
)
from exportlake.operators import reports
from exportlake.operators.entities import Entities
from exportlake.queries import models, get_reference_sql
from exportlake.sizing import create_control_df
from exportlake.sources.datasets import load
from tests.small_shop import line, order, make_order_table
from tests.support import assert_same_rows, read_rows, settings

EXACT_COLUMNS = {
    "predict_item_category": "item_roles",
    "forecast_daily_earnings": "held_out_earnings",
    "segment_customers": "customer_measures",
    "predict_repeat_purchase": "customer_returns",
}


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def load_entities_before(spark, data_dir, cutoff_date):
    df = load(spark, data_dir, "customer_order")
    return Entities.of_table(
        df.filter(
            (col("entity_type") != "ORDER") | (col("date_text") < str(cutoff_date))
        )
    )


def split_purchases_at_cutoff(spark, data_dir):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    purchases_df = reports.order_lines(
        Entities.of_table(load(spark, data_dir, "customer_order"))
    )
    for customer_id, item_id, day in (
        purchases_df.select("customer_id", "item_id", "order_date").dropna().collect()
    ):
        (train_items if day < models.HOLDOUT_START_DATE else holdout_items)[
            customer_id
        ].add(item_id)
    return train_items, holdout_items


@pytest.mark.parametrize("scale, least_accuracy", [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_category_predictions_meet_holdout_accuracy(
    spark, data_root, scale, least_accuracy
):
    test_rows = (
        models.predict_item_category(spark, str(data_root / scale))
        .filter("role = 'test'")
        .collect()
    )
    assert (
        np.mean([row.predicted == row.category for row in test_rows]) >= least_accuracy
    )


def test_holdout_labels_do_not_affect_predictions(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    relabelled_df = load(spark, data_dir, "item_catalog").withColumn(
        "category", expr("if(item_id RLIKE '^[0-3]', 'Books', category)")
    )
    relabelled_df.write.parquet(str(tmp_path / "item_catalog.parquet"))
    expected_df, actual_df = (
        models.predict_item_category(spark, path) for path in (data_dir, str(tmp_path))
    )
    assert_same_rows(
        actual_df.select("item_id", "predicted"),
        expected_df.select("item_id", "predicted"),
    )


def test_predictions_are_null_for_empty_training_set(spark, awkward_dir):
    items_df = load(spark, awkward_dir, "item_catalog")
    assert {
        row.predicted
        for row in categories.predict(items_df.limit(0), items_df).collect()
    } == {None}


def test_forecast_beats_mean_baseline_without_leakage(spark, large_dir):
    train_start, train_end = models.FORECAST_TRAINING_DAYS
    forecast_df = models.forecast_daily_earnings(spark, large_dir)
    train_data = load_entities_before(spark, large_dir, train_end + timedelta(days=1))
    assert_same_rows(
        forecast.forecast_earnings(train_data, train_start, train_end, 14).drop(
            "actual"
        ),
        forecast_df.drop("actual"),
    )

    mean = float(reports.daily_earnings(train_data).agg(F.sum("total")).first()[0]) / (
        (train_end - train_start).days + 1
    )
    actual, predicted = np.array(
        [(float(row.actual), row.forecast) for row in forecast_df.collect()]
    ).T
    assert np.abs(actual - predicted).mean() < np.abs(actual - mean).mean()


def test_forecast_beats_mean_baseline_on_100k_orders(spark):
    # Synthetic orders with an upward trend, weekly seasonality, two sale days and one closed day.
    train_start, train_end = models.FORECAST_TRAINING_DAYS
    rng = np.random.default_rng(0)
    offsets = np.arange(119)
    order_rates = (
        750
        * 1.004**offsets
        * np.array([1.1, 1.3, 1.2, 0.8, 0.8, 0.9, 0.9])[offsets % 7]
    )
    order_rates[[28, 31, 54]] *= [3, 2, 0]
    days = np.datetime64(train_start) + np.repeat(offsets, rng.poisson(order_rates))
    assert len(days) > 100_000
    prices = rng.lognormal(4, 1.2, len(days)) * np.where(
        rng.random(len(days)) < 0.002, 50, 1
    )
    df = spark.createDataFrame(
        pa.table(
            {"order_id": np.arange(len(days)), "order_date": days, "price": prices}
        )
    )
    lines_df = df.selectExpr(
        "order_id", "cast(price AS decimal(10,2)) AS price", "1 AS quantity"
    )

    rows = forecast.forecast_earnings(
        Entities(df.limit(0), df, lines_df), train_start, train_end, 14
    ).collect()
    actual, predicted = np.array([(float(row.actual), row.forecast) for row in rows]).T
    mean = prices[days <= np.datetime64(train_end)].sum() / 105
    assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - mean).mean()


def test_forecast_is_robust_to_sale_and_closed_day_outliers():
    days = [date(2024, 11, 1) + timedelta(days=offset) for offset in range(119)]
    baseline = {
        day: 1000 * 1.004**offset * (0.8, 0.8, 0.9, 1, 1.2, 1.4, 0)[day.weekday()]
        for offset, day in enumerate(days)
    }
    history = {day: baseline[day] for day in days[:105]} | {
        days[35]: 9000.0,
        days[102]: 7000.0,
        days[54]: 0.0,
    }
    assert forecast.extrapolate(history, days[105:]) == pytest.approx(
        [baseline[day] for day in days[105:]], rel=0.02
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_root, scale):
    result = np.array(
        [
            row[1:]
            for row in models.segment_customers(spark, str(data_root / scale)).collect()
        ],
        float,
    )
    features, segments = np.log1p(result[:, :3].clip(0)), result[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        )
        >= 0.95
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_repeat_purchase_model_meets_auc_and_calibration_without_leakage(
    spark, large_dir
):
    predictions = (
        models.predict_repeat_purchase(spark, large_dir)
        .orderBy("customer_id")
        .collect()
    )
    labels = np.array([row.ordered_again for row in predictions])
    probabilities = np.array([row.probability for row in predictions])
    assert (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2 >= 0.7
    assert abs(probabilities.mean() - labels.mean()) <= 0.1
    no_holdout_df = customers.predict_repeat_purchases(
        load_entities_before(spark, large_dir, models.HOLDOUT_START_DATE).orders,
        models.HOLDOUT_START_DATE,
    )
    assert [
        row.probability for row in no_holdout_df.orderBy("customer_id").collect()
    ] == pytest.approx(probabilities)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train_items, holdout_items = split_purchases_at_cutoff(spark, large_dir)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    catalog = sorted(
        (row["item_id"] for row in read_rows(large_dir, "item_catalog")),
        key=lambda item: (-buyer_counts[item], item),
    )
    baseline_hits = sum(
        not holdout_items[customer].isdisjoint(
            [item for item in catalog[: len(items) + 5] if item not in items][:5]
        )
        for customer, items in train_items.items()
    )
    hits = {
        row.customer_id
        for row in models.recommend_items(spark, large_dir).collect()
        if row.item_id in holdout_items[row.customer_id]
    }
    assert len(hits) >= 1.5 * baseline_hits


def test_recommendations_are_independent_of_holdout_data_and_row_order(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    train_df = reports.order_lines(
        load_entities_before(spark, data_dir, models.HOLDOUT_START_DATE)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        no_holdout_df = recommendations.recommend(
            train_df.repartition(5), load(spark, data_dir, "item_catalog")
        )
    assert_same_rows(no_holdout_df, models.recommend_items(spark, data_dir))


def test_recommendations_fall_back_to_unsold_items(spark):
    purchases_df = create_control_df(
        spark,
        [("c", "o", "delisted")],
        "customer_id string, order_id string, item_id string",
    )
    catalog_df = create_control_df(spark, zip("ba"), "item_id string")
    assert_same_rows(
        recommendations.recommend(purchases_df, catalog_df),
        [("c", 1, "a"), ("c", 2, "b")],
    )


def test_anomaly_scores_use_per_customer_baseline(spark):
    quantities = {("home", n): 1 + n % 3 for n in range(60)} | {
        ("office", n): 90 + n for n in range(30)
    }
    rows = [
        row
        for (customer_id, suffix), quantity in (
            quantities | {("home", "bulk"): 100}
        ).items()
        for row in (
            order(f"{customer_id}-{suffix}", customer_id, "2024-10-20T10:00:00.000Z"),
            line(f"{customer_id}-{suffix}", "i1", quantity),
        )
    ]
    first, second = (
        anomalies.score_order_anomalies(
            Entities.of_table(make_order_table(spark, rows))
        )
        .orderBy(desc("score"))
        .take(2)
    )
    assert first.order_id == "home-bulk" and first.main_reason in (
        "total",
        "max_quantity",
    )
    assert first.score > 3 > 1 > second.score


def test_normal_sized_order_with_unfamiliar_items_is_anomalous(spark):
    rows = [
        row
        for i in range(40)
        for row in (
            order(f"o{i}", "c1", "2024-10-20T10:00:00.000Z"),
            line(f"o{i}", "i1", 1),
        )
    ]
    modified_df = make_order_table(spark, rows).withColumn(
        "item_id", expr("if(order_id = 'o7', 'i9', item_id)")
    )
    first, second = (
        anomalies.score_order_anomalies(Entities.of_table(modified_df))
        .orderBy(desc("score"))
        .take(2)
    )
    assert (first.order_id, first.main_reason) == ("o7", "unfamiliar_items")
    assert first.score > 3 > 1 > second.score
