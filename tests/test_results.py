"""Test query result conversion and publishing against a cell-by-cell Python reference implementation."""

import json
import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote

import pytest

from exportlake.functions.cells import to_camel_case
from exportlake.operators import results
from exportlake.plans.publishing import publish_query_results, read_published_records
from exportlake.sizing import MAX_CONTROL_ROWS, create_control_df
from exportlake.sources.datasets import SCHEMAS, load
from exportlake.sources.stored_table import StoredTable
from tests.support import assert_same_rows, read_rows


def refuse(text):
    raise ValueError(text)


def convert_cell(text, declared_type):
    """Convert a cell to (kind, JSON value). The value is None if conversion fails."""
    if declared_type == "boolean":
        return "boolean", text == "true"
    if declared_type in ("char", "varchar", "string"):
        return "string", text
    if declared_type in ("tinyint", "smallint", "integer", "bigint"):
        is_int64 = re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        return "integer", int(text) if is_int64 else None
    if declared_type in ("date", "timestamp"):
        timestamp_text = text + " 00:00:00.000" * (declared_type == "date")
        try:
            normalized = datetime.fromisoformat(timestamp_text).isoformat(
                " ", "milliseconds"
            )
        except ValueError:
            normalized = None
        return "string", (
            timestamp_text.replace(" ", "T") + "Z"
            if normalized == timestamp_text
            else None
        )
    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        value = None
    if declared_type == "array":
        return "array", value if isinstance(value, list) else None
    if declared_type in ("float", "double", "decimal"):
        is_number = (
            type(value) in (int, float)
            and math.isfinite(value)
            and text == text.strip()
        )
        return "number", value if is_number else None
    return None, None


def get_named_columns(run):
    return [
        (index, column)
        for index, column in enumerate(run["result_columns"] or [])
        if column and column["name"]
    ]


def data_rows(data_dir, run):
    rows = read_rows(data_dir, "result_rows")
    return {
        row["row_no"]: dict(enumerate(row["cells"] or []))
        for row in rows
        if row["query_id"] == run["query_id"] and row["row_no"] > 0
    }


def convert_query_results(data_dir):
    """Yield each query's ID, field names, status and a mapping of row number to (field, kind, value) tuples."""
    for run in read_rows(data_dir, "query_runs"):
        fields = [to_camel_case(column["name"]) for _, column in get_named_columns(run)]
        rows = {
            row_no: [
                (
                    to_camel_case(column["name"]),
                    *convert_cell(cells[index], column["type"]),
                )
                for index, column in get_named_columns(run)
                if cells.get(index)
            ]
            for row_no, cells in sorted(data_rows(data_dir, run).items())
        }
        status_checks = {
            "failed": run["state"] != "SUCCEEDED",
            "name_collision": len(set(fields)) < len(fields),
            "bad_cells": any(
                value is None for cells in rows.values() for *_, value in cells
            ),
            "ok": True,
        }
        yield run["query_id"], fields, next(
            status for status, applies in status_checks.items() if applies
        ), rows


def to_field_rows(query_id, rows):
    for row_no, cells in rows.items():
        for field, kind, value in cells:
            columns = [None, None, None]
            if value is not None:
                index, converter = {
                    "boolean": (0, json.dumps),
                    "string": (0, str),
                    "integer": (1, int),
                    "array": (1, len),
                    "number": (2, float),
                }[kind]
                columns[index] = converter(value)
            yield query_id, row_no, field, kind, *columns


@pytest.mark.parametrize(
    "name, expected",
    [
        ("total_items", "totalItems"),
        ("itemId", "itemid"),
        ("_col0", "Col0"),
        ("a__B_", "aB"),
        ("größe", "grE"),
    ],
)
def test_camel_case(name, expected):
    assert to_camel_case(name) == expected


def test_published_files_contain_one_json_object_per_row_in_order(
    spark, data_dir, location
):
    publish_query_results(
        load(spark, data_dir, "query_runs"),
        load(spark, data_dir, "result_rows"),
        location,
    )
    partition_dirs = {
        unquote(path.name): path for path in Path(location).glob("records/*/query_id=*")
    }
    for query_id, _, status, rows in convert_query_results(data_dir):
        path = partition_dirs.get(
            f"query_id={query_id or '__HIVE_DEFAULT_PARTITION__'}"
        )
        files = sorted(path.glob("part-*")) if path else []
        actual = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        expected = [
            {field: value for field, _, value in cells} for cells in rows.values()
        ]
        assert actual == (expected if status == "ok" else [])


def test_rerun_overwrites_only_records_of_rerun_queries(spark, location, caplog):
    def publish(states: dict[str, str], cell: str):
        runs = [
            (query_id, state, None, "out of time", [("n", "integer")])
            for query_id, state in states.items()
        ]
        rows = [(query_id, 1, [cell]) for query_id in states]
        input_dfs = create_control_df(
            spark, runs, SCHEMAS["query_runs"]
        ), create_control_df(spark, rows, SCHEMAS["result_rows"])
        publish_query_results(*input_dfs, location)

    publish(dict.fromkeys("abc", "SUCCEEDED"), "1")
    publish({"a": "SUCCEEDED", "b": "FAILED"}, "2")
    assert_same_rows(
        read_published_records(spark, location), [('{"n":2}', "a"), ('{"n":1}', "c")]
    )
    assert "Query b was not published: out of time" in caplog.text


def test_publishes_more_queries_than_control_row_limit(spark, location):
    num_queries = MAX_CONTROL_ROWS + 50_000
    runs_df = spark.range(num_queries).selectExpr(
        "string(id) AS query_id",
        "if(id % 2 = 0, 'SUCCEEDED', 'FAILED') AS state",
        "string(NULL) AS error_message",
        "array(named_struct('name', 'n', 'type', 'integer')) AS result_columns",
    )
    rows_df = create_control_df(
        spark,
        [(str(num_queries - i), 1, ["7"]) for i in (1, 2)],
        SCHEMAS["result_rows"],
    )
    publish_query_results(runs_df, rows_df, location)
    assert_same_rows(
        read_published_records(spark, location), [('{"n":7}', str(num_queries - 2))]
    )
    assert StoredTable(spark, f"{location}/status").read().count() == num_queries


def test_rejected_query_logs_first_error(spark, location, caplog):
    runs = [
        (
            "typo",
            "SUCCEEDED",
            None,
            None,
            [("ok", "varchar"), ("unit_count", "integer")],
        ),
        ("twice", "SUCCEEDED", None, None, [("a_b", "varchar"), ("A B", "varchar")]),
    ]
    rows = [
        ("typo", row_no, ["x", cell])
        for row_no, cell in ((9, "many"), (1, "1"), (4, "few"))
    ]
    publish_query_results(
        create_control_df(spark, runs, SCHEMAS["query_runs"]),
        create_control_df(spark, rows, SCHEMAS["result_rows"]),
        location,
    )
    assert read_published_records(spark, location).isEmpty()
    assert (
        "Query typo was not published: unitCount does not convert in row 4"
        in caplog.text
    )
    assert (
        "Query twice was not published: a field name repeats in aB, aB" in caplog.text
    )


def test_serializes_typed_row_to_json_record(spark):
    schema = (
        "total_items bigint, total decimal(31,2), order_date date, seen_at timestamp, is_open boolean, "
        "customer_name string, `a.note` string, items array<struct<item_id string, price double>>"
    )
    seen_at = datetime(2025, 3, 9, 5, 30, 0, 120999, UTC)
    row = (
        2**63 - 1,
        Decimal("59.90"),
        date(2024, 10, 20),
        seen_at,
        False,
        "",
        None,
        [("i1", None)],
    )
    typed_df = create_control_df(spark, [row], schema)
    assert typed_df.select(results.json_record(typed_df.schema.fields)).first()[0] == (
        '{"totalItems":9223372036854775807,"total":59.90,"orderDate":"2024-10-20T00:00:00.000Z",'
        '"seenAt":"2025-03-09T05:30:00.120Z","isOpen":false,"items":[{"item_id":"i1","price":null}]}'
    )


def test_rejects_colliding_field_names():
    with pytest.raises(ValueError, match="same name"):
        results.camel_case_names(["unit_price", "Unit Price"])
