"""Individual report and export transformations, each applied to a full dataset.

They expose intermediate results on real data, which helps when tracing how a report metric was computed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from exportlake import sizing
from exportlake.functions import (
    cells,
    images,
    json_text,
    keys,
    lines,
    object_keys,
    times,
)
from exportlake.operators import (
    changes,
    entities,
    envelopes,
    export_windows,
    reports,
    results,
    writes,
)
from exportlake.operators.entities import Entities
from exportlake.operators.joins import union_all
from exportlake.queries.reports import SNAPSHOT_DAY
from exportlake.queries.workspace import place
from exportlake.sources import ion_reader
from exportlake.sources.datasets import load
from exportlake.sources.quarantine import Quarantine, accepted
from exportlake.tables import CUSTOMER, CUSTOMER_ORDER, ITEM, ORDER, ORDER_ITEM


def unwrap_envelope(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Flatten the key and new image of the order table's archived change records into columns.

    Malformed lines are logged and quarantined at `location` with their file and line number.
    """
    is_order_change_file = object_keys.is_change_file(
        col("object_key"), (CUSTOMER_ORDER.name,)
    )
    raw_lines = sizing.ensure_parallelism(
        load(spark, data_dir, "export_lines").filter(is_order_change_file)
    )
    decoded = ion_reader.decode(raw_lines, CUSTOMER_ORDER.change_shape)
    records = ion_reader.get_valid_records(
        decoded, Quarantine(spark, place(spark, location))
    )
    unwrapped = envelopes.unwrap_changes(
        records, CUSTOMER_ORDER, "object_key", "line_no"
    )
    return unwrapped.select(
        "object_key", "line_no", "pk", "sk", "write_time", "new_image.*"
    )


def customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract customers from the single-table dataset."""
    return entities.customers(_load_order_table(spark, data_dir))


def order_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract orders with a valid date from the single-table dataset, adding their UTC date."""
    return entities.orders(_load_order_table(spark, data_dir))


def order_item_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract order lines from the single-table dataset."""
    return entities.lines(_load_order_table(spark, data_dir))


def filter_order_day(
    spark: SparkSession, data_dir: str, day: date | None = SNAPSHOT_DAY
) -> DataFrame:
    """Return the orders placed on `day`."""
    return entities.orders(
        _load_order_table(spark, data_dir), day=times.report_day(day)
    )


def filter_image_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item changes that have an old or new image, with the change type inferred from the images."""
    with_image = load(spark, data_dir, "item_changes").filter(
        images.has_old() | images.has_new()
    )
    return with_image.select(
        "export_id", "item_id", "write_time", images.get_change_type().alias("kind")
    )


def filter_export_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item writes that fall within each incremental export window."""
    runs = export_windows.get_incremental_runs(
        load(spark, data_dir, "export_runs"), ITEM
    )
    windowed_writes = export_windows.assign_export_windows(
        load(spark, data_dir, "item_writes"), runs
    )
    return windowed_writes.select(
        "export_id", "write_id", "write_time", "op", "item_id"
    )


def join_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join orders to their lines, dropping empty orders and orphaned lines."""
    return reports.order_lines(Entities.of_table(_load_order_table(spark, data_dir)))


def left_join_unmatched_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item changes with no match in a left join of the change log to its own old keys.

    The join condition references only the left side, so a filter returns the same rows without a join.
    """
    return changes.get_inserted_rows(load(spark, data_dir, "item_changes"), ITEM)


def sum_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue per order date."""
    return reports.daily_earnings(Entities.of_table(_load_order_table(spark, data_dir)))


def sort_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue sorted by ascending order date."""
    return sum_by_day(spark, data_dir).orderBy("order_date")


def sum_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact total of each order that has a customer."""
    return reports.compute_order_totals(
        Entities.of_table(_load_order_table(spark, data_dir))
    )


def top_order_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive order across all dates."""
    return reports.get_most_expensive_order(sum_by_order(spark, data_dir))


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the order table."""
    df = _load_order_table(spark, data_dir)
    return df.agg(*(count(name).alias(name) for name in df.columns))


def count_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct key count of the order change log."""
    return load(spark, data_dir, "order_changes").agg(
        count_distinct("pk", "sk").alias("total_keys")
    )


def distinct_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer, order and line versions counted by log-only reports."""
    log_entities = Entities.of_log(load(spark, data_dir, "order_changes"))
    dfs_by_type = {
        CUSTOMER: log_entities.customers,
        ORDER: log_entities.orders,
        ORDER_ITEM: log_entities.lines,
    }
    return union_all(
        df.select(lit(entity_type).alias("entity_type"), "*")
        for entity_type, df in dfs_by_type.items()
    )


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date string as a timestamp, returning null for invalid values."""
    timestamp = times.parse_timestamp(col("date_text"))
    return _load_order_table(spark, data_dir).select(
        "pk", "sk", "date_text", timestamp.alias("business_time")
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC write date of each order table change."""
    write_date = times.utc_day(col("write_time")).alias("write_date")
    return load(spark, data_dir, "order_changes").select(
        "pk", "sk", "write_time", write_date
    )


def format_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the timestamp and date of each order table change as they appear in published records."""
    write_time = col("write_time")
    return load(spark, data_dir, "order_changes").select(
        "pk",
        "sk",
        times.format_instant(write_time).alias("time_text"),
        times.format_day(times.utc_day(write_time)).alias("day_text"),
    )


def report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order table export's report date, with its order counts in total and for that date."""
    new_images = load(spark, data_dir, "order_changes").select(
        "export_id", "new_image.*"
    )
    daily_counts = (
        entities.orders(new_images, "export_id")
        .groupBy("export_id", "order_date")
        .count()
    )
    report_date = times.utc_day(col("run_time")).alias("report_day")
    report_date_count = when(
        col("order_date") == col("report_day"), col("count")
    ).otherwise(0)
    return (
        daily_counts.join(
            load(spark, data_dir, "export_runs").select("export_id", report_date),
            "export_id",
        )
        .groupBy("export_id", "report_day")
        .agg(
            F.sum("count").alias("orders"),
            F.sum(report_date_count).alias("orders_of_the_day"),
        )
    )


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact amount of each order line."""
    amount = lines.line_amount().alias("amount")
    return order_item_view(spark, data_dir).select("order_id", "item_id", amount)


def line_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order line to the struct used in reports."""
    return order_item_view(spark, data_dir).select(
        "order_id", lines.line_struct().alias("line")
    )


def struct_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order line struct to a JSON object, including null fields."""
    return line_struct(spark, data_dir).withColumn(
        "line", json_text.to_json_with_nulls(col("line"))
    )


def extract_export_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table name and export ID from each archived file's object key, and count its lines."""
    key = col("object_key")
    return (
        load(spark, data_dir, "export_lines")
        .groupBy("object_key")
        .agg(
            object_keys.table_name(key).alias("table_name"),
            object_keys.export_id(key).alias("export_id"),
            count("*").alias("lines"),
        )
    )


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's stored composite key and the key derived from its entity type and IDs."""
    derived_keys = (
        keys.partition_key().alias("built_pk"),
        keys.sort_key().alias("built_sk"),
    )
    return _load_order_table(spark, data_dir).select("pk", "sk", *derived_keys)


def encode_single_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid checkout request as customer, order and line rows tagged by entity type."""
    requests = accepted(
        writes.validate_requests(load(spark, data_dir, "order_requests"))
    )
    return writes.encode_requests(requests).drop("op")


def camel_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the order table's columns to the camelCase field names used in published records."""
    return results.with_camel_case_names(_load_order_table(spark, data_dir))


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the order table with null, as in published records."""
    df = _load_order_table(spark, data_dir)
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: cells.empty_to_null(col(name)) for name in string_columns}
    )


def _load_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "customer_order")
