"""Publish query results and documents as JSON Lines."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from exportlake import sizing
from exportlake.functions.json_text import to_json_with_nulls
from exportlake.operators import joins, results
from exportlake.sources.stored_table import StoredTable
from exportlake.staging import stage

log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 100


def publish_query_results(
    runs: DataFrame, result_rows: DataFrame, location: str
) -> DataFrame:
    """Write the results of any number of successful queries as JSON Lines, partitioned by query.

    Each call writes to `<location>/records/delivery=<id>/query_id=<query>`. The `<location>/status` table is
    written last and holds every query's status, error and current `delivery`, so a rerun replaces a query's
    records atomically without deleting files. Queries that failed or whose results cannot be cast are not
    published; the first few are also logged. Returns the published rows with their typed cells.
    """
    delivery_id = uuid.uuid4().hex
    status_table = StoredTable(runs.sparkSession, f"{location}/status")
    typed_rows = stage(results.cast_result_rows(runs, result_rows))
    statuses = stage(
        results.get_query_statuses(runs, typed_rows).withColumn(
            "delivery", lit(delivery_id)
        )
    )
    is_successful = col("status") == results.STATUS_OK
    for query_id, error in (
        statuses.filter(~is_successful)
        .select("query_id", "error")
        .take(_MAX_LOGGED_REJECTIONS)
    ):
        log.error("Query %s was not published: %s", query_id, error)

    published = joins.lookup_join(
        typed_rows,
        statuses.filter(is_successful).select("query_id"),
        ["query_id"],
        "left_semi",
    )
    records = published.select(
        "query_id", "row_no", results.cells_to_json_record().alias("value")
    )
    sorted_records = (
        sizing.repartition_for_write(records, "query_id")
        .sortWithinPartitions("query_id", "row_no")
        .drop("row_no")
    )
    sorted_records.write.save(
        f"{location}/records/delivery={delivery_id}", "text", partitionBy="query_id"
    )

    if previous_version := status_table.current():
        statuses = statuses.unionByName(
            previous_version.read().join(statuses, "query_id", "left_anti")
        )
    status_table.replace(statuses)
    return published


def read_published_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the current records that `publish_query_results` wrote to `location`, as JSON `value` and `query_id`."""
    schema = "value string, delivery string, query_id string"
    # Spark reads an empty-string partition value back as null.
    records = (
        spark.read.schema(schema)
        .text(f"{location}/records", lineSep="\n")
        .fillna({"query_id": ""})
    )
    if not records.inputFiles():
        records = sizing.create_control_df(spark, [], schema)
    current_deliveries = (
        StoredTable(spark, f"{location}/status").read().select("query_id", "delivery")
    )
    return joins.lookup_join(
        records, current_deliveries, current_deliveries.columns, "left_semi"
    ).select("value", "query_id")


def publish_documents(documents: DataFrame, location: str) -> DataFrame:
    """Write one JSON document per row, including null fields, then read the documents back and return them."""
    lines = documents.select(to_json_with_nulls(struct("*")).alias("value"))
    table_version = StoredTable(
        documents.sparkSession, location, format="text"
    ).replace(lines)
    return documents.sparkSession.read.json(
        table_version.paths(), documents.schema, mode="FAILFAST"
    )
