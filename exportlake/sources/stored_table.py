"""Versioned result tables with atomic commits.

An in-place overwrite deletes the old data before the new data is complete. Instead, each write
goes to a new directory and is committed by a small manifest that lists the active directories:

    <location>/commit=00000002-<random>/[<by>=<value>/]part-...
    <location>/manifests/00000002.json

An interrupted write leaves the previous version readable, and a job can read the table it overwrites.
This module never deletes data; `obsolete_folders` lists the directories that can be expired.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from exportlake import sizing
from exportlake.sources.files import HadoopFileSystem, Journal

# Spark's placeholder in directory names for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A versioned table at `location`, optionally partitioned by the column `by`.

    `then_by` adds a second partition column. `options` are passed to Spark's file writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        by: str | None = None,
        format: str = "parquet",
        then_by: str | None = None,
        options: dict[str, object] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.by = by
        self.format = format
        self._partitioning = [column for column in (by, then_by) if column]
        self._options = options or {}
        self._files = HadoopFileSystem(spark, location)
        self._manifests = Journal(self._files, f"{location}/manifests")

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if the table has never been written."""
        version_number = self._manifests.last_number()
        return (
            TableVersion(self, **self._manifests.read(version_number))
            if version_number
            else None
        )

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally limited to the partitions in `values`."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been stored at {self.location}")
        return version.read(values)

    def obsolete_folders(self) -> list[str]:
        """List the directories left by superseded versions and failed writes, excluding in-progress writes."""
        version = self.current()
        if version is None:
            return []
        active_commit_dirs = {folder.partition("/")[0] for folder in version.folders}
        return [
            f"{self.location}/{name}"
            for name in self._files.names_in(self.location)
            if _format_commit_dir(1) < name < _format_commit_dir(version.number + 1)
            and name not in active_commit_dirs
        ]

    def plus(self, df: DataFrame) -> DataFrame:
        """Union `df` with the current rows, or return it unchanged if the table does not exist yet."""
        version = self.current()
        return df if version is None else df.unionByName(version.read())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> TableVersion:
        """Overwrite the entire table with `df`."""
        return self._commit(df, batch_id, stays=lambda value, written: False)

    def append(
        self, df: DataFrame, batch_id: int | None = None, instead_of: Iterable = ()
    ) -> TableVersion:
        """Append `df` and, in the same commit, drop the existing partitions listed in `instead_of`."""
        dropped_values = _to_partition_values(instead_of)
        return self._commit(
            df, batch_id, stays=lambda value, written: value not in dropped_values
        )

    def replace_folders(
        self, df: DataFrame, values: Iterable = (), batch_id: int | None = None
    ) -> TableVersion:
        """Overwrite the partitions in `df`, plus those in `values` even if `df` has no rows for them."""
        explicit_values = _to_partition_values(values)
        return self._commit(
            df,
            batch_id,
            stays=lambda value, written: value not in explicit_values
            and value not in written,
        )

    def _commit(
        self,
        df: DataFrame,
        batch_id: int | None,
        stays: Callable[[str, set[str]], bool],
    ) -> TableVersion:
        """Commit a new version, unless this micro-batch was already committed before a restart."""
        previous = self.current()
        if previous and batch_id is not None and previous.batch_id == batch_id:
            return previous
        version_number = previous.number + 1 if previous else 1
        written_folders = self._write(
            df, f"{_format_commit_dir(version_number)}-{uuid.uuid4().hex[:8]}"
        )
        written_values = set(map(_parse_partition_value, written_folders))
        previous_folders = previous.folders if previous else []
        manifest = {
            "number": version_number,
            "batch_id": batch_id,
            "schema": df.schema.jsonValue(),
            "kept": [
                folder
                for folder in previous_folders
                if stays(_parse_partition_value(folder), written_values)
            ],
            "written": written_folders,
        }
        self._manifests.create(version_number, manifest)
        return TableVersion(self, **manifest)

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        path = f"{self.location}/{folder}"
        df.write.save(
            path, self.format, partitionBy=self._partitioning, **self._options
        )
        if self.by is None:
            return [folder]
        return [f"{folder}/{name}" for name in self._files.names_in(path)]


@dataclass(frozen=True)
class TableVersion:
    """An immutable snapshot of a stored table, made up of retained and newly written directories."""

    table: StoredTable
    number: int
    batch_id: int | None
    schema: dict
    kept: list[str]
    written: list[str]

    @property
    def folders(self) -> list[str]:
        return self.kept + self.written

    @property
    def values(self) -> list[str]:
        """The partition value of each directory, as a string."""
        return [_parse_partition_value(folder) for folder in self.folders]

    def additions(self) -> TableVersion:
        """Return a view of only the data written by this version's commit."""
        return replace(self, kept=[])

    def without_additions(self) -> TableVersion:
        """Return a view of only the data retained from the previous version."""
        return replace(self, written=[])

    def paths(self, values: Iterable | None = None) -> list[str]:
        """Return this version's directory paths, optionally limited to the partitions in `values`."""
        partition_filter = None if values is None else _to_partition_values(values)
        return [
            f"{self.table.location}/{folder}"
            for folder in self.folders
            if partition_filter is None
            or _parse_partition_value(folder) in partition_filter
        ]

    def read(self, values: Iterable | None = None) -> DataFrame:
        spark = self.table.spark
        schema = StructType.fromJson(self.schema)
        paths = self.paths(values)
        if not paths:
            return sizing.create_empty_df(spark, schema)
        # Without basePath Spark infers no partition columns, so an unpartitioned table can have a `commit` column.
        options = {"basePath": self.table.location} if self.table.by else {}
        return spark.read.load(paths, self.table.format, schema, **options).to(
            schema.toNullable()
        )


def _format_commit_dir(version_number: int) -> str:
    return f"commit={version_number:08d}"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2])


def _to_partition_values(values: Iterable) -> set[str]:
    return {
        _NULL_PARTITION_VALUE if value in (None, "") else str(value) for value in values
    }
