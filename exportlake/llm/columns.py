"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Cast the named column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def readable_text(name: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty(name)).alias(name)


def row_key() -> Column:
    """Build a key that distinguishes rows despite null or duplicate IDs. Rows with the same ID and text share it."""
    return concat_ws(":", doc_id(), F.hex(xxhash64(text_or_empty()))).alias("row_key")


def pack_rows(documents: DataFrame, *working_cols: Column) -> DataFrame:
    """Select `working_cols` and nest all input columns in a `row` struct to avoid name collisions."""
    return documents.select(*working_cols, struct("*").alias("row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row even if `body` uses it for each array element."""
    return transform(array(value), body)[0]
