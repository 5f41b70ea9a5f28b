"""Inventory of an export root, built from object-created notifications and file contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    row_number,
    when,
)

from exportlake import sizing
from exportlake.functions import ion, object_keys
from exportlake.functions.ion_syntax import BLANK_LINE
from exportlake.tables import FULL_EXPORT, TABLE_NAMES, TABLES


def get_completed_exports(notifications: DataFrame) -> DataFrame:
    """Return each export that has a marker file, its earliest notification time and whether its table is `known`."""
    object_key = col("object_key")
    return (
        notifications.filter(object_keys.is_marker_file(object_key))
        .groupBy(
            "export_type",
            object_keys.table_name(object_key).alias("table_name"),
            object_keys.export_id(object_key).alias("export_id"),
        )
        .agg(F.min("event_time").alias("finish_time"), count("*").alias("notices"))
        .withColumn("known", col("table_name").isin(*TABLE_NAMES))
    )


def get_completed_snapshots(notifications: DataFrame) -> DataFrame:
    """Return the completed full exports of known tables, flagging each table's latest as `is_current`."""
    latest_first = Window.partitionBy("table_name").orderBy(
        desc("finish_time"), desc("export_id")
    )
    return (
        get_completed_exports(notifications.filter(col("export_type") == FULL_EXPORT))
        .filter("known")
        .select("table_name", "export_id", "finish_time")
        .withColumn("is_current", row_number().over(latest_first) == 1)
    )


def compute_snapshot_sizes(archive: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the size and status (current, superseded or unfinished) of each snapshot with files or a marker."""
    object_key = col("object_key")
    sizes = (
        archive.groupBy("object_key")
        .agg(count("*").alias("lines"), F.sum(octet_length("line")).alias("text_bytes"))
        .filter(object_keys.is_snapshot_file(object_key))
        .groupBy(
            object_keys.table_name(object_key).alias("table_name"),
            object_keys.export_id(object_key).alias("export_id"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("lines").alias("lines"),
            F.sum("text_bytes").alias("text_bytes"),
        )
    )
    is_current = col("is_current")
    status = (
        when(is_current, "current")
        .when(~is_current, "superseded")
        .otherwise("unfinished")
    )
    return (
        sizes.join(
            get_completed_snapshots(notifications), ["table_name", "export_id"], "full"
        )
        .fillna(0)
        .withColumn("status", status)
        .drop("is_current")
    )


def validate_lines(archive: DataFrame) -> DataFrame:
    """Return the non-blank archived lines, with a failure `reason` for those that cannot be parsed."""
    object_key = col("object_key")
    reason = lit("path")
    for table in TABLES:
        for matches_path, shape in (
            (
                object_keys.is_snapshot_file(object_key, (table.name,)),
                table.snapshot_shape,
            ),
            (object_keys.is_change_file(object_key, (table.name,)), table.change_shape),
        ):
            reason = when(matches_path, expr(ion.reason("line", shape))).otherwise(
                reason
            )
    # The explode blocks predicate pushdown, so a later filter on the reason does not validate every line twice.
    non_blank_lines = sizing.ensure_parallelism(archive).filter(
        ~col("line").rlike(BLANK_LINE)
    )
    return non_blank_lines.withColumn("reason", explode(array(reason)))


def profile_attributes(lines: DataFrame) -> DataFrame:
    """Count the attributes and Ion types in snapshot lines with `table_name` and `export_id`."""
    declared_attributes = [
        f"{table.name}/{field.stored}" for table in TABLES for field in table.declared
    ]
    attribute_window = Window.partitionBy("table_name", "attribute", "ion_type")
    return (
        lines.selectExpr(
            "table_name", "export_id", f"inline({ion.members('line', 'Item')})"
        )
        .groupBy(
            "table_name",
            "export_id",
            col("key").alias("attribute"),
            expr(ion.infer_ion_type("value")).alias("ion_type"),
        )
        .agg(count("*").alias("records"))
        .withColumn(
            "declared",
            concat_ws("/", "table_name", "attribute").isin(declared_attributes),
        )
        .withColumn("first_export_id", F.min("export_id").over(attribute_window))
    )
