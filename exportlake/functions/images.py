"""Expressions over a change record: a key with its `old_image`, `new_image` and `write_time`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def has_old() -> Column:
    return col("old_image").isNotNull()


def has_new() -> Column:
    return col("new_image").isNotNull()


def is_insert() -> Column:
    return has_new() & ~has_old()


def is_update() -> Column:
    return has_new() & has_old()


def is_delete() -> Column:
    return has_old() & ~has_new()


def get_change_type() -> Column:
    """Classify a change as insert, update or delete by which images are present; null if neither is."""
    return when(is_update(), UPDATE).when(has_new(), INSERT).when(has_old(), DELETE)


def change_sort_key() -> Column:
    """Return the ordering for a key's changes. If two same-day exports contain one write, the later export wins."""
    return struct("write_time", "export_id")


def flatten_change(fields: list[str]) -> list[Column]:
    """Flatten a change into its `kind`, followed by the image fields prefixed with `old_` and `new_`."""
    old_columns = (col(f"old_image.{name}").alias(f"old_{name}") for name in fields)
    new_columns = (col(f"new_image.{name}").alias(f"new_{name}") for name in fields)
    return [get_change_type().alias("kind"), *old_columns, *new_columns]
