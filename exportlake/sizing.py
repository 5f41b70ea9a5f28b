"""Size checks for choosing between execution strategies that produce identical results.

PySpark has no public API for the size statistics Spark derives from file listings, so `estimate_size_bytes`,
`is_small` and `get_max_split_bytes` read them from the JVM query plan. None of them triggers a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_BYTES_SETTING = "spark.exportlake.smallBytes"
BROADCAST_BYTES_SETTING = "spark.exportlake.broadcastBytes"

MIB = 1 << 20
MAX_CONTROL_ROWS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. Joins are heavily overestimated."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether each input of `df` fits in one task, so a probe query would cost more than it saves."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    threshold = _get_small_bytes_threshold(df.sparkSession)
    return all(
        int(leaves.apply(index).stats().sizeInBytes()) < threshold
        for index in range(leaves.size())
    )


def get_max_split_bytes(scan_df: DataFrame) -> int:
    """Return the size of the largest input split (a file or part of one) in a plain file scan."""
    # Spark assigns splits to partitions in descending order of size.
    return scan_df._jdf.queryExecution().toRdd().partitions()[0].files()[0].length()


def table_fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` passes Spark's auto-broadcast size check, using a slightly lower threshold."""
    return estimate_size_bytes(df) < _get_small_bytes_threshold(df.sparkSession)


def keys_fit_broadcast(keys_df: DataFrame) -> bool:
    """Return whether the keys can be broadcast. Runs a job, since keys compress too well to estimate their size."""
    row_bytes = octet_length(concat_ws("", *keys_df.columns)) + 16 * (
        len(keys_df.columns) + 1
    )
    (total_bytes,) = keys_df.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= broadcast_bytes(keys_df.sparkSession)


def broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * MIB)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Repartition an input of few blocks, round-robin or by key, before expensive work. Large inputs are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *partition_cols)
        if MIB // 2 < estimate_size_bytes(df) < cores * 32 * MIB
        else df
    )


def repartition_for_write(
    df: DataFrame, partition_col: str, regrouped: bool = False
) -> DataFrame:
    """Repartition `df` so that a write partitioned by `partition_col` produces few files per partition.

    Rebalancing splits a large output partition across several tasks. It would coalesce small data into
    a single task dominated by file creation, so small data is hash-partitioned across the cores instead.

    Set `regrouped` if the rows are next grouped by `partition_col` and further keys, so they are shuffled
    only once. For small data, the grouping reuses this partitioning. Large data is distributed by the
    grouping's own shuffle, producing one file per task and output partition.
    """
    if is_small(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df if regrouped else df.hint("rebalance", partition_col)


def collect_control_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect control rows, such as exports or days, whose count grows with time rather than data volume.

    Raises ValueError instead of truncating if there are more than `MAX_CONTROL_ROWS`.
    """
    rows = df.take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"More than {MAX_CONTROL_ROWS} {description}; process them in several runs."
        )
    return rows


def create_control_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer and that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan."""
    nullable_schema = schema.toNullable()
    return spark.createDataFrame(
        to_arrow_schema(nullable_schema).empty_table(), nullable_schema
    ).limit(0)


def _get_small_bytes_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_BYTES_SETTING, str(8 * MIB)))
