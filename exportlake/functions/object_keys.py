"""Expressions for parsing and classifying object keys under an export root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract

from exportlake.tables import TABLE_NAMES

# Fixed names in the export directory layout:
#   <table>/AWSDynamoDB/<export id>/data/...             data files of one snapshot
#   <table>/AWSDynamoDB/data/...                         data files of all incremental exports
#   <table>/AWSDynamoDB/<export id>/manifest-files.json  completion marker of an export
EXPORTS_FOLDER = "AWSDynamoDB"
DATA_FOLDER = "data"
MARKER_FILE = "manifest-files.json"

_TABLE_AND_EXPORT = rf"\A([^/]+)/{EXPORTS_FOLDER}/([^/]+)/"


def table_name(key: Column) -> Column:
    """Extract the table name, or return null if the key does not match the layout."""
    return nullif(regexp_extract(key, _TABLE_AND_EXPORT, 1), lit(""))


def export_id(key: Column) -> Column:
    """Extract the export directory name, or return null if the key does not match the layout."""
    return nullif(regexp_extract(key, _TABLE_AND_EXPORT, 2), lit(""))


def is_marker_file(key: Column) -> Column:
    return key.endswith(MARKER_FILE) & key.rlike(_TABLE_AND_EXPORT)


def is_snapshot_file(key: Column, tables: tuple[str, ...] = TABLE_NAMES) -> Column:
    return key.rlike(
        rf"{_export_prefix_pattern(tables)}(?!{DATA_FOLDER}/)[^/]+/{DATA_FOLDER}/"
    )


def is_change_file(key: Column, tables: tuple[str, ...] = TABLE_NAMES) -> Column:
    return key.rlike(rf"{_export_prefix_pattern(tables)}{DATA_FOLDER}/")


def _export_prefix_pattern(tables: tuple[str, ...]) -> str:
    table_pattern = "|".join(rf"\Q{table}\E" for table in tables)
    return rf"\A(?:{table_pattern})/{EXPORTS_FOLDER}/"
