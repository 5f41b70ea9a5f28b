"""Run the named queries required by the selected tests.

Planning dominates query time on small data, so queries run concurrently and each runs only once.
"""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

from exportlake import queries
from tests.support import get_executed_plan

MAX_CONCURRENT_QUERIES = 6
RUNNING_QUERY = "tests.query"


class QueryRuns:
    """Runs the given queries against one data directory and stores their results and plans."""

    def __init__(self, spark, data_dir, query_names):
        self._spark = spark
        self._plans = {name: [] for name in query_names}
        df_class = type(spark.range(0))
        get_writer = df_class.write.fget
        capture_plans = patch.object(
            df_class, "write", property(lambda df: get_writer(self._noted(df)))
        )
        with capture_plans, ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            self._runs = {
                name: pool.submit(self._run, name, str(data_dir))
                for name in query_names
            }

    def result(self, name):
        """Return the query result as a DataFrame, re-raising any exception from the query."""
        arrow_table, schema = self._runs[name].result()
        return self._spark.createDataFrame(arrow_table.combine_chunks(), schema)

    def plans(self, name) -> list[str]:
        """Return the physical plans of the query's result and of every DataFrame it wrote."""
        self._runs[name].result()
        return self._plans[name]

    def _run(self, name, data_dir):
        # The threads and streams that a query starts inherit this property.
        self._spark.sparkContext.setLocalProperty(RUNNING_QUERY, name)
        df = self._noted(queries.get_named_queries()[name](self._spark, data_dir))
        return df.toArrow(), df.schema

    def _noted(self, df):
        self._plans[self._spark.sparkContext.getLocalProperty(RUNNING_QUERY)].append(
            get_executed_plan(df)
        )
        return df
