"""Convert query results to JSON records with camelCase field names, omitting empty cells.

A typed DataFrame is converted directly. Text results, such as those from a query service, arrive as
two tables: `runs` with each query's `state` and `result_columns`, and `rows` with `cells`.
Their schemas are stored as data, so all queries are converted together without grouping rows by query.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    inline,
    json_array_length,
    lit,
    posexplode,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, TimestampType

from exportlake import sizing
from exportlake.functions import cells, json_text, times
from exportlake.operators import joins

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
STATUS_OK = "ok"

_FORMATTERS_BY_TYPE = {
    StringType: cells.empty_to_null,
    DateType: times.format_day,
    TimestampType: times.format_instant,
}


def camel_case_names(columns: list[str]) -> list[str]:
    names = [cells.to_camel_case(column) for column in columns]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Two of the columns {columns} have the same name in camel case."
        )
    return names


def disambiguate_names(columns: list[str]) -> list[str]:
    """Add a numeric suffix to each name that would collide with an earlier one in camelCase."""
    used_names: dict[str, str] = {}
    for column in columns:
        candidates = chain([column], (f"{column}_{suffix}" for suffix in count(2)))
        name = next(
            candidate
            for candidate in candidates
            if cells.to_camel_case(candidate) not in used_names
        )
        used_names[cells.to_camel_case(name)] = name
    return list(used_names.values())


def with_camel_case_names(df: DataFrame) -> DataFrame:
    return df.toDF(*camel_case_names(df.columns))


def json_record(fields: list[StructField]) -> Column:
    """Serialize the typed columns in `fields` as a JSON record, preserving nested names and nulls."""
    members = []
    for name, field in zip(
        camel_case_names([field.name for field in fields]), fields, strict=True
    ):
        value = col("`" + field.name.replace("`", "``") + "`")
        if type(field.dataType) in _FORMATTERS_BY_TYPE:
            value = _FORMATTERS_BY_TYPE[type(field.dataType)](value)
        members.append(json_text.to_json_member(lit(name), json_text.json_value(value)))
    return json_text.to_json_object(array(*members))


def cast_result_rows(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Convert the `cells` of each data row to (`field`, `kind`, `value`) structs.

    Empty cells, extra cells and cells in unnamed columns are dropped. `value` is null if the cell
    has an unknown type or fails to parse.
    """

    def cast_cell(cell: Column) -> Column:
        column = cell.columns
        value = cells.normalize_cell_value(cell.cells, column["type"], column.kind)
        return struct(
            column.field.alias("field"), column.kind.alias("kind"), value.alias("value")
        )

    non_empty_cells = F.filter(
        arrays_zip("columns", "cells"),
        lambda cell: cell.columns.field.isNotNull() & (cell.cells != ""),
    )
    rows_with_schema = _join_data_rows(
        rows, runs.select("query_id", _column_descriptors().alias("columns"))
    )
    typed_cells = coalesce(transform(non_empty_cells, cast_cell), array())
    return rows_with_schema.select("query_id", "row_no", typed_cells.alias("cells"))


def get_query_statuses(runs: DataFrame, typed_rows: DataFrame) -> DataFrame:
    """Return each query's field names, row and cell counts, `status`, and `error` if the status is not ok."""
    bad_fields = col("bad_fields")
    first_bad_cell = when(
        size(bad_fields) > 0, struct("row_no", bad_fields[0].alias("field"))
    )
    counts = (
        typed_rows.withColumn(
            "bad_fields", F.filter("cells", lambda cell: cell.value.isNull())["field"]
        )
        .groupBy("query_id")
        .agg(
            F.count("*").alias("data_rows"),
            F.sum(size("cells")).alias("filled_cells"),
            F.sum(size(bad_fields)).alias("bad_cells"),
            F.min(first_bad_cell).alias("fault"),
        )
    )
    failed = col("state") != SUCCEEDED
    names_collide = size(array_distinct("fields")) < size("fields")
    has_bad_cells = col("bad_cells") > 0
    status = (
        when(failed, "failed")
        .when(names_collide, "name_collision")
        .when(has_bad_cells, "bad_cells")
    )
    error = (
        when(failed, coalesce("error_message", "state"))
        .when(
            names_collide,
            format_string("a field name repeats in %s", array_join("fields", ", ")),
        )
        .when(
            has_bad_cells,
            format_string(
                "%s does not convert in row %d", "fault.field", "fault.row_no"
            ),
        )
    )
    fields = coalesce(array_compact(_column_descriptors()["field"]), array())
    return (
        runs.withColumn("fields", fields)
        .join(counts, "query_id", "left")
        .fillna(0)
        .withColumns({"status": status.otherwise(STATUS_OK), "error": error})
        .select(
            "query_id",
            "fields",
            "data_rows",
            "filled_cells",
            "bad_cells",
            "status",
            "error",
        )
    )


def cells_to_json_record() -> Column:
    """Serialize the `cells` of a row from `cast_result_rows` as a JSON record."""
    members = transform(
        "cells",
        lambda cell: json_text.to_json_member(
            cell.field, cells.cell_to_json(cell.value, cell.kind)
        ),
    )
    return json_text.to_json_object(members)


def explode_field_values(typed_rows: DataFrame) -> DataFrame:
    """Explode `cast_result_rows` output to one row per cell, with the value in the column for its kind.

    An array is represented by its length.
    """
    kind, value = col("kind"), col("value")
    int_value = when(kind == "integer", value.cast("long"))
    value_exprs = {
        "text_value": when(kind.isin("boolean", "string"), value),
        "int_value": int_value.when(kind == "array", json_array_length(value)),
        "number_value": when(kind == "number", value.cast("double")),
    }
    return (
        typed_rows.select("query_id", "row_no", inline("cells"))
        .withColumns(value_exprs)
        .drop("value")
    )


def validate_array_cells(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each non-empty array `cell` of successful queries, with a `reason` if it is not a JSON array."""
    positions = transform(
        "result_columns", lambda column, i: when(column["type"] == "array", i + 1)
    )
    array_columns = runs.filter(col("state") == SUCCEEDED).select(
        "query_id", explode(array_compact(positions)).alias("column_no")
    )
    reason = when(~json_text.is_json_array(col("cell")), "not_a_json_array")
    return (
        _join_data_rows(rows, array_columns)
        .select(
            "query_id",
            "row_no",
            "column_no",
            try_element_at("cells", "column_no").alias("cell"),
        )
        .filter("cell != ''")
        .withColumn("reason", reason)
    )


def explode_array_items(array_cells: DataFrame) -> DataFrame:
    """Explode the JSON arrays in `cell` to one typed row per element. Fields of the wrong type become null."""
    elements = from_json(json_text.tag_strings(col("cell")), "array<string>")
    members = from_json("element", "item_name string, quantity string, price string")
    name = col("item_name")
    quantity = col("quantity")
    passthrough_cols = [column for column in array_cells.columns if column != "cell"]
    return (
        array_cells.select(
            *passthrough_cols, posexplode(elements).alias("index", "element")
        )
        .select(*passthrough_cols, "index", inline(array(members)))
        .select(
            *passthrough_cols,
            (col("index") + 1).alias("element_no"),
            when(name.startswith(json_text.STRING_TAG), substr(name, lit(2))).alias(
                "item_name"
            ),
            when(quantity.rlike(cells.INTEGER_PATTERN), quantity.try_cast("int")).alias(
                "quantity"
            ),
            col("price").try_cast("double").alias("price"),
        )
    )


def _column_descriptors() -> Column:
    def build_descriptor(column: Column) -> Column:
        return struct(
            cells.to_camel_case_column(cells.empty_to_null(column["name"])).alias(
                "field"
            ),
            column["type"].alias("type"),
            cells.get_cell_json_type(column["type"]).alias("kind"),
        )

    return transform("result_columns", build_descriptor)


def _join_data_rows(rows: DataFrame, query_metadata: DataFrame) -> DataFrame:
    """Drop the header rows and join the data rows to `query_metadata` on `query_id`."""
    return joins.lookup_join(
        sizing.ensure_parallelism(rows.filter("row_no > 0")),
        query_metadata,
        ["query_id"],
    )
