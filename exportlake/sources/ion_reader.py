"""Read exports stored as gzipped Ion text with one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when

from exportlake import sizing
from exportlake.functions import ion
from exportlake.functions.ion_syntax import BLANK_LINE
from exportlake.operators import envelopes
from exportlake.sources.export_root import ExportRoot, path_name, snapshot_export_id
from exportlake.sources.files import file_stream_reader
from exportlake.sources.quarantine import Quarantine
from exportlake.tables import KeyValueTable, RecordSchema

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_SMALL_INPUT_BYTES = 4 * sizing.MIB
_COMPRESSED_BYTES_PER_TASK = 32 * sizing.MIB


def read_lines(
    spark: SparkSession, directories: list[str], name_glob: str = "*"
) -> DataFrame:
    """Read each `line` under `directories` with its source `file`, using `rebalance_lines` if file sizes are skewed.

    Only files whose names match `name_glob` are read.
    """
    if not directories:
        return sizing.create_control_df(spark, [], "file string, line string")
    text_df = spark.read.options(**TEXT_OPTIONS, pathGlobFilter=name_glob).text(
        directories
    )
    total_bytes = sizing.estimate_size_bytes(text_df)
    cores = spark.sparkContext.defaultParallelism
    is_skewed = (
        total_bytes >= sizing.MIB
        and sizing.get_max_split_bytes(text_df) > 2 * total_bytes / cores
    )
    return (
        rebalance_lines(_select_file_and_line(text_df))
        if is_skewed
        else _select_file_and_line(text_df)
    )


def rebalance_lines(lines: DataFrame) -> DataFrame:
    """Repartition lines evenly across the cluster, unless the input is small.

    Gzip is not splittable, so one task decompresses each file. Repartitioning parallelizes the far
    more expensive decoding step.
    """
    spark = lines.sparkSession
    compressed_bytes = sizing.estimate_size_bytes(lines)
    if compressed_bytes < _SMALL_INPUT_BYTES:
        return lines
    num_partitions = min(
        compressed_bytes // _COMPRESSED_BYTES_PER_TASK,
        sizing.get_shuffle_partitions(spark),
    )
    return lines.repartition(max(num_partitions, spark.sparkContext.defaultParallelism))


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files as they arrive in `directory`."""
    reader = file_stream_reader(spark).options(
        **TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _select_file_and_line(reader.text(directory))


def read_snapshot_lines(
    root: ExportRoot, table: KeyValueTable, export_ids: list[str] | None = None
) -> DataFrame:
    """Read the lines of the given snapshots (all by default), each with its `export_id`."""
    selected_ids = root.export_ids(table) if export_ids is None else export_ids
    directories = [root.snapshot_folder(table, export_id) for export_id in selected_ids]
    lines = read_lines(root.spark, list(filter(root.files.exists, directories)))
    return lines.withColumn("export_id", snapshot_export_id(col("file")))


def read_change_lines(
    root: ExportRoot, table: KeyValueTable, export_ids: list[str] | None = None
) -> DataFrame:
    """Read lines from the change files this library wrote for the given exports, or from all change files."""
    directories = (
        []
        if export_ids == []
        else list(filter(root.files.exists, [root.change_folder(table)]))
    )
    name_glob = (
        "{" + ",".join(map(path_name, export_ids)) + "}.*" if export_ids else "*"
    )
    return read_lines(root.spark, directories, name_glob)


def decode(
    lines: DataFrame,
    record_schema: RecordSchema,
    extra_reject_reason: Column | None = None,
) -> DataFrame:
    """Add the typed envelope (`Item` or `Record`) and a rejection `reason` for malformed lines.

    `extra_reject_reason` can also reject well-formed records. Blank lines are dropped, and only rejected
    lines keep their raw text.
    """
    decoded_df = lines.filter(~col("line").rlike(BLANK_LINE)).selectExpr(
        "*", ion.decoded("line", record_schema)
    )
    if extra_reject_reason is not None:
        decoded_df = decoded_df.withColumn(
            "reason", coalesce("reason", extra_reject_reason)
        )
    return decoded_df.withColumn("line", when(col("reason").isNotNull(), col("line")))


def get_valid_records(
    decoded_df: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Return the records decoded from valid lines.

    With a `quarantine`, rejected lines are written to it and valid records are staged alongside them.
    Without one, the query fails fast on the first rejected line.
    """
    if quarantine is not None:
        return quarantine.sift_and_stage(decoded_df).drop("line")
    error_message = format_string(
        "Unreadable export line (%s) in %s: %s", "reason", "file", "line"
    )
    valid_or_raise = when(col("reason").isNull(), True).otherwise(
        raise_error(error_message)
    )
    return decoded_df.filter(valid_or_raise).drop("reason", "line")


def read_snapshot_rows(
    root: ExportRoot,
    table: KeyValueTable,
    export_id: str,
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Read one snapshot as flattened rows. Malformed lines go to `quarantine`, or fail the query without one."""
    decoded_df = decode(
        read_snapshot_lines(root, table, [export_id]), table.snapshot_shape
    )
    return envelopes.unwrap_items(
        get_valid_records(decoded_df.drop("export_id"), quarantine), table
    )


def _select_file_and_line(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )
