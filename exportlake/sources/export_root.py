"""The root directory for a deployment's exports."""

from __future__ import annotations

import re
import time
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from exportlake import sizing
from exportlake.functions.object_keys import DATA_FOLDER, EXPORTS_FOLDER, MARKER_FILE
from exportlake.sources.files import HadoopFileSystem, ManagedFolder, file_stream_reader
from exportlake.tables import TABLES, KeyValueTable

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EMPTY_ID = "~"


class ExportRoot:
    """Paths and completion markers under `path`; `object_keys` describes the layout."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, path)
        self.path = self.files.absolute(f"{path}/").rstrip("/")

    def snapshot_folder(self, table: KeyValueTable, export_id: str) -> str:
        return f"{self._exports(table)}/{path_name(export_id)}/{DATA_FOLDER}"

    def change_folder(self, table: KeyValueTable) -> str:
        return f"{self._exports(table)}/{DATA_FOLDER}"

    def staging_area(self, purpose: str) -> str:
        """Return the path where files are staged before being moved to a directory that readers watch."""
        return f"{self.path}/staging/{purpose}"

    def new_staging_folder(self, purpose: str) -> ManagedFolder:
        return ManagedFolder(self.files, self.staging_area(purpose))

    def export_ids(self, table: KeyValueTable) -> list[str]:
        """List the IDs of all exports that have a directory, including incomplete ones."""
        names = self.files.names_in(self._exports(table))
        return [
            "" if name == _EMPTY_ID else unquote(name)
            for name in names
            if name != DATA_FOLDER
        ]

    def finished_ids(self, table: KeyValueTable) -> list[str]:
        return [
            export_id
            for export_id in self.export_ids(table)
            if self.is_finished(table, export_id)
        ]

    def is_finished(self, table: KeyValueTable, export_id: str) -> bool:
        return self.files.exists(self._marker(table, export_id))

    def mark_finished(
        self, table: KeyValueTable, export_id: str, metadata: dict
    ) -> None:
        """Write the completion marker. Call this only when all of the export's files are in place."""
        content = {"table": table.name, "exportId": export_id, **metadata}
        self.files.create_json(self._marker(table, export_id), content)

    def read_marker(self, table: KeyValueTable, export_id: str) -> dict:
        return self.files.read_json(self._marker(table, export_id))

    def markers(self, table: KeyValueTable) -> list[dict]:
        """Return the marker contents of all completed exports."""
        return [
            self.read_marker(table, export_id) for export_id in self.finished_ids(table)
        ]

    def notices(self, default_type: str) -> DataFrame:
        """Build object-created notifications from the known tables' markers, for a root that emits none.

        Markers that do not specify an export type fall back to `default_type`.
        """
        marker_paths = [
            self._marker(table, export_id)
            for table in TABLES
            for export_id in self.finished_ids(table)
        ]
        if not marker_paths:
            return _markers_to_notices(
                sizing.create_control_df(self.spark, [], _FILE_LISTING_SCHEMA),
                default_type,
            )
        return _markers_to_notices(
            self.spark.read.load(marker_paths, "binaryFile", _FILE_LISTING_SCHEMA),
            default_type,
        )

    def notice_stream(self, default_type: str) -> DataFrame:
        """Stream notifications for any table as its markers arrive. See `notices`."""
        marker_glob = f"{self.path}/*/{EXPORTS_FOLDER}/*/{MARKER_FILE}"
        return _markers_to_notices(
            file_stream_reader(self.spark).load(
                marker_glob, "binaryFile", _FILE_LISTING_SCHEMA
            ),
            default_type,
        )

    def _exports(self, table: KeyValueTable) -> str:
        return f"{self.path}/{table.name}/{EXPORTS_FOLDER}"

    def _marker(self, table: KeyValueTable, export_id: str) -> str:
        return f"{self._exports(table)}/{path_name(export_id)}/{MARKER_FILE}"


def new_export_id(suffix: str) -> str:
    """Generate an ID from epoch milliseconds and `suffix`, so IDs sort by time and retries get a fresh path."""
    return f"{time.time_ns() // 1_000_000:014d}-{suffix}"


def path_name(export_id: str) -> str:
    """Encode an export ID as a path segment. Typical IDs of letters, digits and hyphens are unchanged.

    Unsafe characters are percent-encoded so that an ID cannot escape the root, act as a glob, hide its
    files from Spark or collide with the shared change directory.
    """
    unsafe_pattern = rf"[^A-Za-z0-9_-]|\A_|\A(?={DATA_FOLDER}\Z)."
    return (
        re.sub(
            unsafe_pattern,
            lambda match: "%" + match[0].encode().hex("%").upper(),
            export_id,
        )
        or _EMPTY_ID
    )


def snapshot_export_id(file_uri: Column) -> Column:
    """Extract the export ID from a snapshot file URI."""
    return _decode_export_id(
        regexp_extract(file_uri, f".*/{EXPORTS_FOLDER}/([^/]+)/{DATA_FOLDER}/", 1)
    )


def change_export_id(file_uri: Column) -> Column:
    """Extract the export ID from a change file URI, or the file stem if this library did not write the file."""
    return _decode_export_id(
        substring_index(substring_index(file_uri, "/", -1), ".", 1)
    )


def _markers_to_notices(markers: DataFrame, default_type: str) -> DataFrame:
    declared_type = get_json_object(col("content").cast("string"), "$.exportType")
    return markers.select(
        _percent_decode(substring_index("path", "/", -4)).alias("object_key"),
        col("modificationTime").alias("event_time"),
        coalesce(declared_type, lit(default_type)).alias("export_type"),
    )


def _decode_export_id(uri_segment: Column) -> Column:
    """Reverse the URI encoding, then the encoding applied by `path_name`."""
    return when(uri_segment == _EMPTY_ID, "").otherwise(
        _percent_decode(_percent_decode(uri_segment))
    )


def _percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes in `text`. Preserves `+`, which means a space in form data but not in paths."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
