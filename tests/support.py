"""Comparing results, and running a query's plain SQL."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from importlib import resources
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest

from exportlake import queries, sizing
from exportlake.operators import joins
from exportlake.sources.datasets import SCHEMAS
from exportlake.sources.files import HadoopFileSystem

# Settings under which small inputs take the paths that large ones take.
LARGE_INPUT_CONF = {
    sizing.SMALL_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_CONF = LARGE_INPUT_CONF | {sizing.BROADCAST_BYTES_SETTING: "-1"}


def parametrize_queries(*names: str):
    """Marks a test that is given the `answer` of each of these named queries."""
    return pytest.mark.parametrize("query", names)


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured_work(spark):
    """Yields a counter that ends up with the rows that Spark has `read` and `shuffled` inside the block."""
    context = spark.sparkContext
    work = Counter()
    group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield work
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)

    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        each
        for job in tracker.getJobIdsForGroup(group)
        for each in tracker.getJobInfo(job).stageIds
    }
    # Spark soon forgets the stages that it skipped.
    for stage in map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)):
        work.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
    assert work["read"], "No work was seen."


def list_queries_with_sql() -> list[str]:
    folder = resources.files(queries) / "sql"
    return [
        name
        for name in queries.get_named_queries()
        if (folder / f"{name}.sql").is_file()
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_full_sampling():
    """Lets hot keys be found, and so salted, in data that is too small to sample."""
    return patch.multiple(joins, _PROBED_SHARE=1.0, _FEWEST_PROBED_ROWS=2)


class Stopped(Exception):
    """Stands for a process that was killed."""


@contextmanager
def stopping_before_move(number: int, to: str = ""):
    """Fail from the `number`th rename on whose target contains `to`. Every commit is a rename."""
    move, moves = HadoopFileSystem.move, count(1)

    def move_or_stop(files, source, target):
        if to in target and next(moves) >= number:
            raise Stopped(f"Stopped before {target}")
        move(files, source, target)

    with patch.object(HadoopFileSystem, "move", move_or_stop):
        yield


def run_duckdb_query(data_dir, sql: str):
    """The result of `sql` over the datasets in `data_dir`, as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def plain(value):
    """A hashable form of a value, with floats cut to twelve digits."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value


def to_multiset(rows) -> Counter:
    """The rows of a DataFrame or list, without their order."""
    listed = rows.toArrow().to_pylist() if hasattr(rows, "toArrow") else rows
    return Counter(map(plain, listed))


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_has_rows(actual, expected: list[dict]) -> None:
    """As `assert_same_rows`, for expected rows that leave out their null columns."""
    assert {name for row in expected for name in row} <= set(actual.columns)
    assert_same_rows(
        actual, [[row.get(name) for name in actual.columns] for row in expected]
    )


def assert_matches_sql(actual, sql: str, data_dir) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())
