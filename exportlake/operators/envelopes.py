"""Conversions between flat rows and export envelopes, which use the stored attribute names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from exportlake.tables import Attribute, KeyValueTable


def item_envelope(table: KeyValueTable, columns: list[str]) -> Column:
    """Wrap a row in a snapshot `Item` struct. Columns not declared by the table keep their names."""
    return struct(
        *(col(name).alias(table.stored_name(name)) for name in columns)
    ).alias("Item")


def record_envelope(table: KeyValueTable, fields: list[str]) -> Column:
    """Wrap a change in an incremental export `Record` struct, with `fields` in each image."""
    key_columns = [
        col(attribute.column).alias(attribute.stored) for attribute in table.key
    ]

    def wrap_image(column: str) -> Column:
        values = [col(column)[name].alias(table.stored_name(name)) for name in fields]
        return when(col(column).isNotNull(), struct(*key_columns, *values))

    return struct(
        struct(unix_micros("write_time").alias("WriteTimestampMicros")).alias(
            "Metadata"
        ),
        struct(*key_columns).alias("Keys"),
        wrap_image("old_image").alias("OldImage"),
        wrap_image("new_image").alias("NewImage"),
    ).alias("Record")


def unwrap_items(
    records: DataFrame, table: KeyValueTable, *extra_columns: str | Column
) -> DataFrame:
    """Extract the rows from `Item` envelopes, with `extra_columns` first."""
    return records.select(*extra_columns, *_attribute_columns("Item", table.declared))


def unwrap_changes(
    records: DataFrame, table: KeyValueTable, *extra_columns: str | Column
) -> DataFrame:
    """Extract the changes from `Record` envelopes, with `extra_columns` first.

    Each image contains the table attributes present in its schema, or the key if there are none.
    """
    record_schema = records.schema["Record"].dataType

    def unwrap_image(name: str) -> Column:
        field_names = record_schema[name].dataType.names
        attributes = (
            tuple(field for field in table.attributes if field.stored in field_names)
            or table.key
        )
        path = f"Record.{name}"
        return when(
            col(path).isNotNull(), struct(*_attribute_columns(path, attributes))
        )

    return records.select(
        *extra_columns,
        *_attribute_columns("Record.Keys", table.key),
        _write_time(),
        unwrap_image("NewImage").alias("new_image"),
        unwrap_image("OldImage").alias("old_image"),
    )


def flatten_changes(
    records: DataFrame, table: KeyValueTable, *extra_columns: str
) -> DataFrame:
    """Flatten `Record` envelopes into rows that can be unioned across tables, with `extra_columns` first.

    Key columns are named `pk` and `sk` for every table. The other attributes come from the new image.
    """
    key_columns = [col(f"Record.Keys.{part.stored}") for part in table.key] + [
        lit(None).cast("string")
    ]
    other_attributes = tuple(
        field for field in table.declared if field.column not in ("pk", "sk")
    )
    return records.select(
        *extra_columns,
        key_columns[0].alias("pk"),
        key_columns[1].alias("sk"),
        _write_time(),
        col("Record.OldImage").isNotNull().alias("has_old"),
        col("Record.NewImage").isNotNull().alias("has_new"),
        *_attribute_columns("Record.NewImage", other_attributes),
    )


def extract_key_parts(path: str, table: KeyValueTable) -> Column:
    """Return the key fields of the struct at `path` as an array."""
    return array(*_attribute_columns(path, table.key))


def item_rejection_reason(table: KeyValueTable) -> Column:
    """Return the rejection reason for a parsed `Item`, or null if it is valid."""
    return when(exists(extract_key_parts("Item", table), isnull), "missing_key")


def change_rejection_reason(table: KeyValueTable) -> Column:
    """Return the rejection reason for a parsed `Record` missing its key or write time, or null if it is valid."""
    is_missing_key = exists(extract_key_parts("Record.Keys", table), isnull)
    is_missing_write_time = col("Record.Metadata.WriteTimestampMicros").isNull()
    return when(is_missing_key, "missing_key").when(
        is_missing_write_time, "missing_write_time"
    )


def _write_time() -> Column:
    return timestamp_micros("Record.Metadata.WriteTimestampMicros").alias("write_time")


def _attribute_columns(path: str, attributes: tuple[Attribute, ...]) -> list[Column]:
    return [col(f"{path}.{field.stored}").alias(field.column) for field in attributes]
