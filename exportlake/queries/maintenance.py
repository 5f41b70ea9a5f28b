"""Queries that apply writes to the order and item tables and build derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from exportlake.operators import changes, joins, reports
from exportlake.operators.entities import CUSTOMER_COLUMNS, Entities
from exportlake.plans import maintenance, publishing
from exportlake.queries.workspace import place, stored
from exportlake.sources.datasets import load
from exportlake.tables import ITEM


def ingest_order_requests(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the order table after upserting each valid checkout's customer, order and lines."""
    snapshot = load(spark, data_dir, "customer_order")
    requests = load(spark, data_dir, "order_requests")
    return maintenance.ingest_requests(snapshot, requests, place(spark, location))


def apply_item_writes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the item table after applying queued puts, updates and deletes."""
    return maintenance.apply_queue(
        *_load_items_and_queue(spark, data_dir), ITEM, place(spark, location)
    )


def put_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the item table after applying queued puts, which overwrite entire items."""
    return maintenance.bulk_put(
        *_load_items_and_queue(spark, data_dir), ITEM, place(spark, location)
    )


def update_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the item table after applying queued updates as upserts, preserving descriptions."""
    return maintenance.bulk_update(
        *_load_items_and_queue(spark, data_dir), ITEM, place(spark, location)
    )


def delete_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the item table after applying queued deletes."""
    return maintenance.bulk_delete(
        *_load_items_and_queue(spark, data_dir), ITEM, place(spark, location)
    )


def cascade_customer_deletes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Remove subsequently deleted customers from the snapshot, cascading to their orders and lines."""
    snapshot = load(spark, data_dir, "customer_order")
    change_log = load(spark, data_dir, "order_changes")
    return stored(changes.purge_deleted_customers(snapshot, change_log), location)


def split_entity_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Split the single-table dataset into typed tables, and read back each row labeled with its `target` table."""
    order_table = load(spark, data_dir, "customer_order")
    tables = maintenance.split_entities(order_table, place(spark, location))
    tables["rejected"] = tables["rejected"].select("pk", "sk")
    combined = joins.union_all(
        table.withColumn("target", lit(target)) for target, table in tables.items()
    )
    order_columns = ["order_id", "order_time", "order_date"]
    line_columns = ["item_id", "item_name", "price", "quantity"]
    return combined.select(
        "pk", "sk", "target", *CUSTOMER_COLUMNS, *order_columns, *line_columns
    )


def join_order_lines_customer(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and store a fact table of all order lines with their order, customer and amount."""
    entities = Entities.of_table(load(spark, data_dir, "customer_order"))
    return stored(reports.build_order_line_facts(entities), location)


def collect_order_items(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish each order as a JSON document with its total and lines, and read the documents back."""
    documents = reports.build_order_documents(load(spark, data_dir, "customer_order"))
    return publishing.publish_documents(documents, place(spark, location))


def _load_items_and_queue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "item_catalog"), load(spark, data_dir, "item_writes")
