"""The Parquet datasets that the named queries read from a data directory.

Explicit schemas document the datasets and avoid a schema inference job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exportlake.sources.files import file_stream_reader
from exportlake.tables import (
    CUSTOMER_ORDER,
    ITEM,
    PRICE_TYPE,
    QUANTITY_TYPE,
    Attribute,
    KeyValueTable,
)


def _columns_ddl(attributes: tuple[Attribute, ...]) -> str:
    return ", ".join(f"{attribute.column} {attribute.type}" for attribute in attributes)


def _changes(table: KeyValueTable) -> str:
    image_type = f"struct<{_columns_ddl(table.attributes)}>"
    return (
        f"export_id string, {_columns_ddl(table.key)}, write_time timestamp, "
        f"new_image {image_type}, old_image {image_type}"
    )


_FULL_ITEM_SCHEMA = _columns_ddl(ITEM.declaring_all().declared)

SCHEMAS = {
    "customer_order": _columns_ddl(CUSTOMER_ORDER.declared),
    "item_catalog": _FULL_ITEM_SCHEMA,
    "order_changes": _changes(CUSTOMER_ORDER),
    "item_changes": _changes(ITEM),
    "item_snapshots": f"export_time timestamp, {_columns_ddl(ITEM.declared)}",
    "export_runs": (
        "export_id string, table_name string, export_type string, run_time timestamp, "
        "earliest_restorable timestamp"
    ),
    "order_requests": (
        "request_id bigint, request_time timestamp, order_id string, customer_id string, "
        "name string, email string, date_text string, order_items "
        f"array<struct<item_id string, item_name string, price {PRICE_TYPE}, quantity {QUANTITY_TYPE}>>"
    ),
    "item_writes": f"write_id bigint, write_time timestamp, op string, {_FULL_ITEM_SCHEMA}",
    "export_lines": "object_key string, line_no bigint, line string",
    "archive_lines": "object_key string, line_no bigint, line string",
    "archive_files": "object_key string, export_id string, line_count bigint, checksum string",
    "archive_exports": (
        "export_id string, table_name string, export_type string, export_time timestamp, "
        "window_start timestamp, finish_time timestamp"
    ),
    "bucket_events": "object_key string, event_time timestamp, export_type string",
    "query_runs": (
        "query_id string, state string, finish_time timestamp, error_message string, "
        "result_columns array<struct<name string, type string>>"
    ),
    "result_rows": "query_id string, row_no bigint, cells array<string>",
}

_BATCH_BYTES_PER_CORE = 128 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset as a file stream, in micro-batches of about one block per core."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    reader = (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
    )
    # A file stream source requires a directory or a glob. Using a glob also supports a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
