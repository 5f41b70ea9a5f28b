"""Validation and publishing of string-encoded results from completed queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exportlake.operators import results
from exportlake.plans import publishing
from exportlake.queries.workspace import place
from exportlake.sources.datasets import load
from exportlake.sources.quarantine import Quarantine


def write_json_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish each valid query result as typed JSON records, and return the fields that were written."""
    runs, rows = _load_runs_and_rows(spark, data_dir)
    published = publishing.publish_query_results(runs, rows, place(spark, location))
    return results.explode_field_values(published)


def query_result_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's field names, result size, and whether all values cast to their declared types."""
    runs, rows = _load_runs_and_rows(spark, data_dir)
    return results.get_query_statuses(runs, results.cast_result_rows(runs, rows)).drop(
        "error"
    )


def cast_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each non-empty result cell to its declared type. The value is null if the cast fails."""
    return results.explode_field_values(
        results.cast_result_rows(*_load_runs_and_rows(spark, data_dir))
    )


def parse_json_array(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Explode the results' JSON array cells into typed rows. Invalid array cells are quarantined."""
    validated_cells = results.validate_array_cells(
        *_load_runs_and_rows(spark, data_dir)
    )
    return results.explode_array_items(
        Quarantine(spark, place(spark, location)).sift_and_stage(validated_cells)
    )


def _load_runs_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "query_runs"), load(spark, data_dir, "result_rows")
