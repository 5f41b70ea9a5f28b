"""Expressions for building and validating JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    from_json,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    to_json,
    when,
)

# Prefix that `tag_strings` adds to string values; no other JSON value starts with it.
STRING_TAG = "s"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+")({_REST_OF_STRING})'


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct or array as JSON, keeping null fields."""
    return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def json_value(value: Column) -> Column:
    """Serialize a value of any type as JSON text. Null input returns null."""
    without_brackets = regexp_extract(
        to_json_with_nulls(array(value)), r"(?s)\[(.*)\]", 1
    )
    return when(value.isNotNull(), without_brackets)


def to_json_member(name: Column, json: Column) -> Column:
    """Return `"name":json`, or null if `json` is null. The name must not need escaping."""
    return concat(lit('"'), name, lit('":'), json)


def to_json_object(members: Column) -> Column:
    """Build a JSON object from an array of members, skipping nulls."""
    return concat(lit("{"), array_join(members, ","), lit("}"))


def is_json_array(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON array.

    The parser ignores trailing content, so the text is wrapped in an outer array with its own
    checksum as a sentinel, which must be parsed as the next element.
    """
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    trailing_elements = F.slice(from_json(wrapped, "array<string>", _STRICT), 2, 2)
    return text.rlike(r"\A[ \t\r\n]*\[") & trailing_elements.eqNullSafe(array(sentinel))


def tag_strings(json: Column) -> Column:
    """Prefix every string value in valid JSON with `STRING_TAG`, leaving field names unchanged.

    This distinguishes `"7"` from `7`, which are otherwise identical when parsed into string fields.
    """
    return regexp_replace(json, _NEXT_STRING_VALUE, f"$1{STRING_TAG}$2")
