"""Machine learning queries. Predictive models reserve a holdout set for evaluation."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from exportlake.learning import (
    anomalies,
    categories,
    customers,
    forecast,
    recommendations,
)
from exportlake.operators import reports
from exportlake.operators.entities import Entities
from exportlake.queries.reports import SNAPSHOT_DAY
from exportlake.sources.datasets import load
from exportlake.staging import compute_and_stage

HOLDOUT_START_DATE = date(2025, 2, 1)
FORECAST_TRAINING_DAYS = (date(2024, 11, 1), date(2025, 2, 13))


def predict_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's category from its name and price. IDs starting with 0 to 3 are held out."""
    items = categories.assign_splits(
        load(spark, data_dir, "item_catalog"), col("item_id").rlike(r"\A[0-3]")
    )
    predictions = categories.predict(items.filter("role = 'train'"), items)
    return predictions.select("item_id", "category", "role", "predicted")


def forecast_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily earnings for a two-week holdout period from prior trend and weekly seasonality."""
    return forecast.forecast_earnings(
        _load_entities(spark, data_dir), *FORECAST_TRAINING_DAYS, horizon=14
    )


def segment_customers(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segments(_load_entities(spark, data_dir), day)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each existing customer's probability of a repeat purchase in the four weeks from `cutoff`."""
    return compute_and_stage(
        spark,
        lambda: customers.predict_repeat_purchases(
            _load_entities(spark, data_dir).orders, cutoff
        ),
    )


def recommend_items(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five ranked catalog items per customer, excluding items they bought before `cutoff`."""
    entities = _load_entities(spark, data_dir)
    training_entities = replace(
        entities, orders=entities.orders.filter(col("order_date") < cutoff)
    )
    catalog = load(spark, data_dir, "item_catalog")
    return compute_and_stage(
        spark,
        lambda: recommendations.recommend(
            reports.order_lines(training_entities), catalog
        ),
    )


def score_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores by comparing each order's size, quantities and total to its customer's baseline."""
    return anomalies.score_order_anomalies(_load_entities(spark, data_dir))


def _load_entities(spark: SparkSession, data_dir: str) -> Entities:
    return Entities.of_table(load(spark, data_dir, "customer_order"))
