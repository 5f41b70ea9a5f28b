"""Column name and cell type conversions for publishing query results as JSON."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
)

from exportlake.functions import times
from exportlake.functions.json_text import is_json_array, json_value

# Supported column types of a query result, grouped by the JSON type they map to.
TYPES_BY_JSON_TYPE = {
    "boolean": ("boolean",),
    "integer": ("tinyint", "smallint", "integer", "bigint"),
    "number": ("float", "double", "decimal"),
    "string": ("char", "varchar", "string", "date", "timestamp"),
    "array": ("array",),
}

INTEGER_PATTERN = r"\A-?\d+\z"
JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_WORD_DELIMITER = "[^A-Za-z0-9]"


def to_camel_case(name: str) -> str:
    """Convert `total_items` to `totalItems`. Capitals are not word boundaries, so `itemId` becomes `itemid`."""
    first, *rest = re.split(_WORD_DELIMITER, name)
    return first.lower() + "".join(word.capitalize() for word in rest)


def to_camel_case_column(name: Column) -> Column:
    """Apply the `to_camel_case` conversion to the values of a column."""
    words = split(name, _WORD_DELIMITER)
    cased_words = transform(
        words, lambda word, i: when(i == 0, lower(word)).otherwise(_capitalize(word))
    )
    return array_join(cased_words, "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, since consumers treat both as missing. `0` and `false` are kept."""
    return when(text != "", text)


def get_cell_json_type(declared_type: Column) -> Column:
    """Return the JSON type for a declared column type, or null if the type is unknown."""
    return coalesce(
        *(
            when(declared_type.isin(*sql_types), json_type)
            for json_type, sql_types in TYPES_BY_JSON_TYPE.items()
        )
    )


def normalize_cell_value(
    text: Column, declared_type: Column, json_type: Column
) -> Column:
    """Normalize a cell to its output format, or return null if it does not parse as its declared type."""
    iso_timestamp = regexp_replace(text, r"\A(.{10}) (.{12})\z|(?s:.+)", "$1T$2Z")
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    return (
        when(
            declared_type == "date", _null_if_invalid_timestamp(times.format_day(text))
        )
        .when(declared_type == "timestamp", _null_if_invalid_timestamp(iso_timestamp))
        .when(json_type == "string", text)
        .when(json_type == "boolean", (text == "true").cast("string"))
        .when(
            (json_type == "integer") & text.rlike(INTEGER_PATTERN),
            text.try_cast("long").cast("string"),
        )
        .when((json_type == "number") & text.rlike(JSON_NUMBER) & is_finite, text)
        .when(
            (json_type == "array") & is_json_array(text), translate(text, "\r\n", "  ")
        )
    )


def cell_to_json(value: Column, json_type: Column) -> Column:
    """Serialize a `normalize_cell_value` result as JSON. Numbers stay verbatim to avoid floating-point loss."""
    return when(json_type == "string", json_value(value)).otherwise(value)


def _capitalize(word: Column) -> Column:
    return concat(upper(word.substr(1, 1)), lower(substr(word, lit(2))))


def _null_if_invalid_timestamp(timestamp_text: Column) -> Column:
    return when(times.parse_day(timestamp_text).isNotNull(), timestamp_text)
