"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter
from types import SimpleNamespace

from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, rand

from exportlake.operators import sketches
from exportlake.queries import get_reference_sql
from exportlake.tables import CUSTOMER_ORDER
from tests.support import run_duckdb_query


def dated_orders(data_dir):
    return [
        SimpleNamespace(**order)
        for order in run_duckdb_query(
            data_dir, get_reference_sql("dated_orders")
        ).to_pylist()
    ]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_hot_keys(hot_keys, exact_counts):
    total_rows = exact_counts.total()
    assert {row.pk for row in hot_keys} >= {
        key for key, count in exact_counts.items() if count >= 0.001 * total_rows
    }
    for pk, estimate, reported_total in hot_keys:
        assert reported_total == total_rows
        assert (
            abs(estimate - exact_counts[pk]) <= 0.0005 * total_rows <= exact_counts[pk]
        )


def test_sketches_estimate_distinct_composite_keys_over_export_ranges(spark):
    changelog_df = spark.range(600_000).selectExpr(
        "string(id div 100000) AS export_id",
        "string(id % 500) AS pk",
        "string(id div 500 % 500) AS sk",
    )
    sketches_df = sketches.build_key_sketches(changelog_df, CUSTOMER_ORDER)
    assert is_close(
        sketches.estimate_distinct_keys_between(sketches_df, "1", "2").first().keys,
        200_000,
    )
    assert is_close(
        sketches.estimate_distinct_keys_between(sketches_df, "0", "5").first().keys,
        250_000,
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    pk = floor(F.pow(lit(1e7), rand(seed=1))).cast("string").alias("pk")
    df = spark.range(0, 1_000_000, numPartitions=16).select(pk)
    assert_hot_keys(
        sketches.find_frequent_values(df, "pk").collect(),
        Counter(df.toArrow()["pk"].to_pylist()),
    )
