"""Run ad hoc SQL and store each run's statement, outcome and result.

<location>/rows/<result id>/       the result as Parquet
<location>/records/<result id>/    the result as JSON Lines, ordered across files
<location>/runs/00000001.json      statement, parameters, state, error and result ID; written last
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    split_part,
    struct,
)
from pyspark.sql.types import StructType

from exportlake.operators import joins
from exportlake.operators.results import (
    FAILED,
    SUCCEEDED,
    json_record,
    disambiguate_names,
)
from exportlake.sources.files import HadoopFileSystem, Journal

log = logging.getLogger(__name__)

_QUERY_ERRORS = (PySparkException, Py4JJavaError)
_RUNS_SCHEMA = "run_no int, statement string, parameters array<string>, state string, error string, result string"
_FINAL_SEMICOLON = re.compile(r";(?=(?:[\s;]|--[^\n]*+|/\*.*?\*/)*\Z)", re.DOTALL)


class QueryHistory:
    """Append-only history of query runs at `location`, numbered from 1. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        fs = HadoopFileSystem(spark, location)
        self._journal = Journal(fs, f"{location}/runs")
        for directory in (self._journal.folder, f"{location}/records"):
            fs.make_folder(directory)

    def run(self, statement: str, parameters: Sequence = ()) -> int:
        """Run a query against the session's tables, publish its result, and return the run number.

        Positional `?` parameters are bound as values, never interpolated into the SQL. Statements that are
        not read-only fail with a syntax error. A failed query is recorded and its error is re-raised.
        """
        try:
            outcome = self._publish(
                _bind_query(self.spark, statement, list(parameters))
            )
        except _QUERY_ERRORS as error:
            self._record(
                statement, parameters, {"state": FAILED, "error": str(error).strip()}
            )
            raise
        return self._record(statement, parameters, outcome)

    def run_all(self, queries: Iterable[tuple[str, Sequence]]) -> None:
        """Run each statement with its parameters sequentially, logging failures and continuing."""
        for statement, parameters in queries:
            try:
                self.run(statement, parameters)
            except _QUERY_ERRORS as error:
                log.error(
                    "Query %d failed: %s",
                    self._journal.last_number(),
                    str(error).strip().splitlines()[0],
                )

    def runs(self) -> DataFrame:
        """Return each run's `run_no`, `statement`, `parameters` as strings, `state`, `error` and `result` ID."""
        return self.spark.read.json(self._journal.folder, _RUNS_SCHEMA, mode="FAILFAST")

    def result(self, run_no: int) -> DataFrame:
        """Return a run's typed result, preserving the query's column names and row order."""
        run = self._journal.read(run_no)
        if run["state"] != SUCCEEDED:
            raise ValueError(f"Query {run_no} failed: {run['error']}")
        return self._stored_rows(run).toDF(*run["columns"])

    def records(self) -> DataFrame:
        """Return every published JSON `record` with its `run_no` and 1-based `row_no`.

        Lines are numbered within each file split, so the per-run window only sums the splits' row counts.
        """
        lines = self._lines()
        row_offset = F.sum("count").over(
            Window.partitionBy("result").orderBy("split")
        ) - col("count")
        split_offsets = (
            lines.groupBy("result", "split").count().withColumn("earlier", row_offset)
        )

        row_no_in_split = row_number().over(
            Window.partitionBy("result", "split").orderBy("place")
        )
        return (
            lines.withColumn("place", monotonically_increasing_id())
            .withColumn("in_split", row_no_in_split)
            .join(
                split_offsets.join(self.runs().select("result", "run_no"), "result"),
                ["result", "split"],
            )
            .selectExpr("run_no", "earlier + in_split AS row_no", "value AS record")
        )

    def with_records(self) -> DataFrame:
        """Join `runs` to their `records`. A run with no records gets a single row with `row_no` 0."""
        runs = self.runs()
        non_empty_results = self._lines().select("result").distinct()
        empty_runs = runs.join(non_empty_results, "result", "left_anti").withColumn(
            "row_no", lit(0)
        )
        return joins.union_all(
            [joins.lookup_join(self.records(), runs, ["run_no"]), empty_runs]
        ).drop("result")

    def _publish(self, df: DataFrame) -> dict:
        """Write a result as Parquet and JSON Lines, and return the run metadata.

        Parquet columns are named by position, since a query's column names may be duplicated or invalid in a file.
        """
        positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
        # Parquet has no type for an interval of both months and days.
        interval_casts = {
            name: col(name).cast("string")
            for name, dtype in positional_df.dtypes
            if dtype == "interval"
        }
        indexed_df = positional_df.withColumns(
            interval_casts | {"place": monotonically_increasing_id()}
        )
        schema_metadata = {
            "columns": df.columns,
            "schema": indexed_df.schema.jsonValue(),
        }
        run = {"state": SUCCEEDED, "result": uuid.uuid4().hex, **schema_metadata}
        indexed_df.write.parquet(f"{self.location}/rows/{run['result']}")

        named_df = self._stored_rows(run).toDF(*disambiguate_names(df.columns))
        named_df.select(json_record(named_df.schema.fields)).write.text(
            f"{self.location}/records/{run['result']}"
        )
        return run

    def _stored_rows(self, run: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(run["schema"]))
        return (
            reader.parquet(f"{self.location}/rows/{run['result']}")
            .orderBy("place")
            .drop("place")
        )

    def _lines(self) -> DataFrame:
        lines = self.spark.read.text(
            f"{self.location}/records", lineSep="\n", recursiveFileLookup=True
        )
        result_id = split_part("_metadata.file_path", lit("/"), lit(-2))
        split_key = struct(
            length("_metadata.file_name"),
            "_metadata.file_name",
            "_metadata.file_block_start",
        )
        return lines.select(
            result_id.alias("result"), split_key.alias("split"), "value"
        )

    def _record(self, statement: str, parameters: Sequence, outcome: dict) -> int:
        run_no = self._journal.last_number() + 1
        parameter_strings = [
            None if value is None else str(value) for value in parameters
        ]
        self._journal.create(
            run_no,
            {
                "run_no": run_no,
                "statement": statement,
                "parameters": parameter_strings,
                **outcome,
            },
        )
        return run_no


def _bind_query(spark: SparkSession, statement: str, parameters: list) -> DataFrame:
    """Bind `parameters` to `statement`, wrapping it in parentheses so that only queries parse.

    Spark's parser determines which trailing semicolon, if any, terminates the statement.
    """
    try:
        return spark.sql(f"({statement}\n)", args=parameters)
    except ParseException:
        for semicolon in _FINAL_SEMICOLON.finditer(statement):
            with suppress(ParseException):
                return spark.sql(
                    f"({statement[: semicolon.start()]}\n)", args=parameters
                )
        raise
