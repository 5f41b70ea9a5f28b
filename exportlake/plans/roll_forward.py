"""Build a new snapshot from the previous snapshot and the change files, without re-exporting the table."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from exportlake.functions import images, ion
from exportlake.functions.ion_syntax import VERSION_MARKER
from exportlake.operators import changes, envelopes, export_windows, joins
from exportlake.plans import change_export, full_export
from exportlake.sources import ion_reader
from exportlake.sources.export_root import ExportRoot, change_export_id
from exportlake.sources.quarantine import Quarantine
from exportlake.staging import job_scope, stage
from exportlake.tables import INCREMENTAL_EXPORT, KeyValueTable, RecordSchema


def roll_forward(
    root: ExportRoot,
    table: KeyValueTable,
    base_id: str,
    until: datetime | None = None,
    allow_gaps: bool = False,
    quarantine_location: str | None = None,
) -> str:
    """Create a snapshot by merging snapshot `base_id` with the writes from its as-of time to `until` (exclusive).

    `until` defaults to the end of the latest export window. Only completed exports are read. Rows are copied
    as text, preserving every attribute and its type even if `table` does not define it. Returns the new
    export ID, or the ID of an existing snapshot built from exactly the same inputs.

    A write missed here would also be missing from every later snapshot, so gaps in window coverage raise an
    error unless `allow_gaps` is set, in which case the marker lists them. Invalid lines also raise an error
    unless `quarantine_location` is set, in which case they are quarantined there.
    """
    since = full_export.get_snapshot_time(root, table, base_id)
    markers = [
        marker
        for marker in root.markers(table)
        if marker.get("exportType") == INCREMENTAL_EXPORT
    ]
    runs = change_export.runs_from_markers(markers)
    until = until or max([since, *(run.run_time for run in runs)])
    if until < since:
        raise ValueError(f"Snapshot {base_id} is of {since}, which is after {until}.")
    gaps = [
        [start.isoformat(), end.isoformat()]
        for start, end in export_windows.find_uncovered_periods(runs, since, until)
    ]
    if gaps and not allow_gaps:
        raise ValueError(
            f"No finished export of {table.name} has the writes from {gaps[0][0]} to {gaps[0][1]}."
        )

    out_of_range_ids = {
        run.export_id
        for run in runs
        if run.run_time <= since or run.window_start >= until
    }
    export_ids = [
        marker["exportId"]
        for marker in markers
        if marker["exportId"] not in out_of_range_ids
    ]
    lineage = {"base": base_id, "changes": export_ids, "gaps": gaps}
    run_id = json.dumps([lineage, until.timestamp()])
    if existing_id := full_export.get_latest_snapshot_id(root, table, run_id):
        return existing_id

    with job_scope(root.spark):
        base_lines = _read_keyed_snapshot_lines(
            root, table, base_id, quarantine_location
        )
        change_log = _read_change_log_lines(
            root, table, export_ids, quarantine_location
        )
        is_in_period = (col("write_time") >= since) & (col("write_time") < until)
        latest_changes = stage(
            changes.latest(change_log.filter(is_in_period), table.key_columns)
        )

        unchanged_lines = joins.anti_join(
            base_lines, latest_changes.select(table.key_columns), unique=True
        )
        new_image = expr(ion.extract_struct_text("new_image", "Record", "NewImage"))
        item_line = concat(lit(f"{VERSION_MARKER} {{Item:"), new_image, lit("}"))
        merged_lines = unchanged_lines.select("text").union(
            latest_changes.filter(images.has_new()).select(item_line)
        )
        return full_export.export_lines(
            root, table, merged_lines, until, run_id, **lineage
        )


def _read_keyed_snapshot_lines(
    root: ExportRoot,
    table: KeyValueTable,
    export_id: str,
    quarantine_location: str | None,
) -> DataFrame:
    """Read the key columns and raw line `text` of each snapshot row."""
    lines = ion_reader.read_snapshot_lines(root, table, [export_id])
    quarantine = quarantine_location and Quarantine(
        root.spark, f"{quarantine_location}/snapshot"
    )
    records = _decode_records(
        lines, table.snapshot_shape, envelopes.item_rejection_reason(table), quarantine
    )
    return envelopes.unwrap_items(records, table, "text").select(
        *table.key_columns, "text"
    )


def _read_change_log_lines(
    root: ExportRoot,
    table: KeyValueTable,
    export_ids: list[str],
    quarantine_location: str | None,
) -> DataFrame:
    """Read the exports as a change log, replacing each `new_image` with the raw text of its source line."""
    new_key = envelopes.extract_key_parts("Record.NewImage", table)
    key = envelopes.extract_key_parts("Record.Keys", table)
    has_key_mismatch = col("Record.NewImage").isNotNull() & ~new_key.eqNullSafe(key)
    rejection_reason = envelopes.change_rejection_reason(table).when(
        has_key_mismatch, "different_key"
    )
    quarantine = quarantine_location and Quarantine(
        root.spark, f"{quarantine_location}/changes"
    )
    records = _decode_records(
        ion_reader.read_change_lines(root, table, export_ids),
        table.change_shape,
        rejection_reason,
        quarantine,
    )
    change_log = envelopes.unwrap_changes(
        records, table, "text", change_export_id(col("file")).alias("export_id")
    )
    return change_log.withColumn("new_image", when(images.has_new(), col("text")))


def _decode_records(
    lines: DataFrame,
    schema: RecordSchema,
    extra_rejection_reason: Column,
    quarantine: Quarantine | None,
) -> DataFrame:
    decoded = ion_reader.decode(
        lines.withColumn("text", col("line")), schema, extra_rejection_reason
    )
    return (
        quarantine.sift(stage(decoded))
        if quarantine
        else ion_reader.get_valid_records(decoded)
    )
