"""Write exports. Records are serialized in the JSON-compatible subset of Ion text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat, lit, struct, to_json

from exportlake import sizing
from exportlake.functions.ion_syntax import VERSION_MARKER
from exportlake.operators import envelopes
from exportlake.sources.export_root import ExportRoot, path_name
from exportlake.tables import FULL_EXPORT, INCREMENTAL_EXPORT, KeyValueTable

# Gzip is not splittable, so keep each file small enough for a single task to decode quickly.
LINES_PER_FILE = 500_000

_PLAN_FILE = "plan.json"


def write_text(
    lines: DataFrame, output_dir: str, by: str | list[str] | None = None
) -> None:
    """Write one text column as gzipped files to `output_dir`, which must not already exist."""
    lines.write.save(
        output_dir,
        "text",
        partitionBy=by,
        compression="gzip",
        maxRecordsPerFile=LINES_PER_FILE,
    )


def encode_item_lines(df: DataFrame, table: KeyValueTable) -> DataFrame:
    """Serialize each row, with all of its columns, as a snapshot `line`."""
    return sizing.ensure_parallelism(df).select(
        _encode_line(envelopes.item_envelope(table, df.columns))
    )


def write_snapshot(
    root: ExportRoot,
    table: KeyValueTable,
    lines: DataFrame,
    export_id: str,
    metadata: dict,
) -> None:
    """Write `lines` to a new snapshot directory, then write the completion marker."""
    write_text(lines, root.snapshot_folder(table, export_id))
    root.mark_finished(table, export_id, {"exportType": FULL_EXPORT, **metadata})


def append_changes(
    root: ExportRoot,
    table: KeyValueTable,
    export_metadata: dict[str, dict],
    get_changes: Callable[[list[str]], DataFrame],
) -> None:
    """Append incremental exports to the shared change directory, each exactly once.

    `export_metadata` maps export IDs to their marker contents. `get_changes` is called with the
    pending export IDs and must return their changes, including an `export_id` column.

    A single Spark job stages the files for all pending exports. A commit plan is then written alongside
    them, and the files are promoted before any marker is written. On recovery, an attempt with a plan is
    rolled forward and one without is ignored, so no record is duplicated or rolled back.
    """
    staging_dir = root.staging_area(table.name)
    for attempt in root.files.names_in(staging_dir):
        if root.files.exists(f"{staging_dir}/{attempt}/{_PLAN_FILE}"):
            _commit_attempt(root, table, f"{staging_dir}/{attempt}")

    finished_ids = set(root.finished_ids(table))
    pending_ids = [
        export_id for export_id in export_metadata if export_id not in finished_ids
    ]
    if not pending_ids:
        return
    attempt = root.new_staging_folder(table.name)
    write_text(
        _encode_changes_by_slot(get_changes(pending_ids), table, pending_ids),
        f"{attempt.path}/files",
        by="slot",
    )
    plan = {
        "exports": [
            [export_id, export_metadata[export_id]] for export_id in pending_ids
        ]
    }
    root.files.create_json(f"{attempt.path}/{_PLAN_FILE}", plan)
    _commit_attempt(root, table, attempt.path)
    attempt.remove()


def promote_staged_files(
    root: ExportRoot, prefixes_by_dir: dict[str, str], target_dir: str
) -> None:
    """Move staged files to a directory that readers watch, prepending each staging directory's file name prefix."""
    targets_by_source = {
        f"{staging_dir}/{name}": f"{target_dir}/{prefix}{name.replace('.txt.gz', '.ion.gz')}"
        for staging_dir, prefix in prefixes_by_dir.items()
        for name in root.files.names_in(staging_dir)
    }
    root.files.move_all(targets_by_source)


def _encode_changes_by_slot(
    changes: DataFrame, table: KeyValueTable, export_ids: list[str]
) -> DataFrame:
    """Serialize each change in the given exports as a `line`, with its export's index in `export_ids` as `slot`."""
    if len(export_ids) == 1:
        export_changes = changes.filter(col("export_id") == export_ids[0])
        changes_with_slot = sizing.ensure_parallelism(export_changes).withColumn(
            "slot", lit(0)
        )
    else:
        schema = "slot int, export_id string"
        slots_df = sizing.create_control_df(
            changes.sparkSession, enumerate(export_ids), schema
        )
        changes_with_slot = sizing.repartition_for_write(
            changes.join(broadcast(slots_df), "export_id"), "slot"
        )
    image_fields = changes.schema["new_image"].dataType.names
    return changes_with_slot.select(
        "slot", _encode_line(envelopes.record_envelope(table, image_fields))
    )


def _commit_attempt(root: ExportRoot, table: KeyValueTable, attempt_dir: str) -> None:
    """Promote the attempt's remaining staged files, then write any missing completion markers."""
    export_metadata = dict(
        root.files.read_json(f"{attempt_dir}/{_PLAN_FILE}")["exports"]
    )
    prefixes_by_dir = {
        f"{attempt_dir}/files/slot={slot}": f"{path_name(export_id)}."
        for slot, export_id in enumerate(export_metadata)
    }
    promote_staged_files(root, prefixes_by_dir, root.change_folder(table))
    for export_id, metadata in export_metadata.items():
        if not root.is_finished(table, export_id):
            root.mark_finished(
                table, export_id, {"exportType": INCREMENTAL_EXPORT, **metadata}
            )


def _encode_line(envelope: Column) -> Column:
    record_json = to_json(struct(envelope), {"ignoreNullFields": "true"})
    return concat(lit(f"{VERSION_MARKER} "), record_json).alias("line")
