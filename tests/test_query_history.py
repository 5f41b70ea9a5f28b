"""Test that QueryHistory runs arbitrary queries and stores their statement, parameters, state and ordered result."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from exportlake.plans import reporting
from exportlake.plans.query_history import QueryHistory
from tests import small_shop
from tests.support import (
    LARGE_INPUT_CONF,
    Stopped,
    assert_same_rows,
    settings,
    stopping_before_move,
)

PEN = "FROM item WHERE item_id = 'i1'"


@pytest.fixture
def history(spark, location):
    reporting.register_tables(
        small_shop.make_order_table(spark), small_shop.make_item_table(spark)
    )
    return QueryHistory(spark, location)


def test_result_order_is_preserved_across_files_and_splits(spark, history):
    expected = list(range(19_999, -1, -1))
    with settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.files.maxPartitionBytes": "10k"}
    ):
        run_no = history.run("SELECT id AS n FROM range(20000) ORDER BY n DESC")
        assert len(list(Path(history.location).glob("records/*/part-*"))) > 1
        assert [row.n for row in history.result(run_no).collect()] == expected
        assert [row.n for row in history.result(run_no).take(2)] == expected[:2]
        assert_same_rows(
            history.records(),
            [(1, row_no, f'{{"n":{n}}}') for row_no, n in enumerate(expected, 1)],
        )


@pytest.mark.parametrize(
    "statement, columns, record",
    [
        (
            f"SELECT name, upper(name) AS name {PEN}",
            ["name", "name"],
            {"name": "Pen", "name2": "PEN"},
        ),
        (
            f"SELECT name AS commit, 1 AS place {PEN}",
            ["commit", "place"],
            {"commit": "Pen", "place": 1},
        ),
        ("SELECT count(*) FROM item; -- all", ["count(1)"], {"count1": 3}),
        (
            "SELECT ';--' AS `a.b c` ;; /* done; */\n-- really;",
            ["a.b c"],
            {"aBC": ";--"},
        ),
        ("SELECT 1 -- ; /*\n + 2 AS n -- */", ["n"], {"n": 3}),
        (
            "SELECT NULL AS x, make_interval(0, 1, 0, 2) AS y",
            ["x", "y"],
            {"y": "1 months 2 days"},
        ),
    ],
)
def test_accepts_arbitrary_queries(history, statement, columns, record):
    result_df = history.result(history.run(statement))
    assert result_df.columns == columns
    assert [value for value in result_df.first() if value is not None] == list(
        record.values()
    )
    assert json.loads(history.records().first().record) == record


@pytest.mark.parametrize(
    "statement",
    ["SELECT 1; DROP VIEW item", "SELECT 1; x", "DROP VIEW item; -- SELECT 1"],
)
def test_rejects_multiple_statements_and_non_queries(spark, history, statement):
    with pytest.raises(ParseException):
        history.run(statement)
    assert spark.table("item").count() == 3
    assert_same_rows(
        history.with_records().select("statement", "state"), [(statement, "FAILED")]
    )


def test_history_is_append_only_and_failed_or_interrupted_runs_publish_no_records(
    spark, history, location
):
    price_query = "SELECT ? AS day FROM item WHERE price = ?"
    history.run_all(
        [
            (price_query, [date(2025, 1, 2), Decimal("10.50")]),
            ("SELECT raise_error(name) FROM item", []),
        ]
    )
    with stopping_before_move(1), pytest.raises(Stopped):
        history.run("SELECT 'interrupted'")
    QueryHistory(spark, location).run(price_query, [None, 0])

    assert_same_rows(
        history.with_records().select(
            "run_no", "row_no", "parameters", "state", "record"
        ),
        [
            (
                1,
                1,
                ["2025-01-02", "10.50"],
                "SUCCEEDED",
                '{"day":"2025-01-02T00:00:00.000Z"}',
            ),
            (2, 0, [], "FAILED", None),
            (3, 0, [None, "0"], "SUCCEEDED", None),
        ],
    )
    assert "USER_RAISED_EXCEPTION" in history.runs().filter("run_no = 2").first().error
    with pytest.raises(ValueError, match="Query 2 failed"):
        history.result(2)
