"""Register exports as catalog tables for SQL queries.

Each table is a permanent view that reads and decodes the export files, so it needs no Python and
lists the directory again on every query. `<table>` contains the envelope (`Item` or `Record`) and `file`
of every valid line. `<table>_lines` also includes malformed lines, with `reason` and `line`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from exportlake.functions import ion
from exportlake.functions.ion_syntax import BLANK_LINE
from exportlake.functions.sql_text import quote_identifier, quoted
from exportlake.sources.export_root import ExportRoot
from exportlake.sources.ion_reader import TEXT_OPTIONS
from exportlake.tables import KeyValueTable, RecordSchema


class ExportCatalog:
    """The catalog database for one export root. Its default name is derived from the root's path."""

    def __init__(self, root: ExportRoot, database: str | None = None):
        self.root = root
        self.spark = root.spark
        self.database = (
            database or f"exports_{hashlib.sha256(root.path.encode()).hexdigest()[:12]}"
        )

    def name(self, table: KeyValueTable, suffix: str = "") -> str:
        """Return the table's qualified name for use in SQL."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table.sql_name + suffix)}"

    def exists(self, table: KeyValueTable) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def records(self, table: KeyValueTable) -> DataFrame:
        """Return the valid records currently visible in the table."""
        return self.spark.table(self.name(table))

    def sql_session(self) -> SparkSession:
        """Create a separate session in which analysts can query the tables by unqualified name.

        The session uses UTC, allows double-quoted identifiers and defines `parse_datetime(text, pattern)`,
        which returns a timestamp or null, so standard SQL written for these tables runs unmodified. Parsing
        is case-insensitive, so it accepts a trailing lowercase `z`, which the built-in reports do not.
        """
        session = self.spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "UTC")
        session.conf.set("spark.sql.ansi.enabled", "true")
        session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
        session.catalog.setCurrentDatabase(self.database)
        session.sql(
            "CREATE TEMPORARY FUNCTION parse_datetime(text STRING, pattern STRING) "
            "RETURNS TIMESTAMP RETURN try_to_timestamp(text, pattern)"
        )
        return session

    def replace_snapshot(self, table: KeyValueTable, export_id: str | None) -> None:
        """Point the table at a snapshot, or at no data if None. Uses ALTER VIEW so the view is never missing."""
        empty_dir = self.root.staging_area("empty")
        directory = (
            empty_dir
            if export_id is None
            else self.root.snapshot_folder(table, export_id)
        )
        query = self._decoding(directory, table.snapshot_shape)
        if self.exists(table):
            self.spark.sql(f"ALTER VIEW {self.name(table, '_lines')} AS {query}")
        else:
            self._create(table, query)

    def ensure_change_log(self, table: KeyValueTable) -> bool:
        """Register the shared change directory unless the table exists; return whether the table was created."""
        if self.exists(table):
            return False
        self._create(
            table, self._decoding(self.root.change_folder(table), table.change_shape)
        )
        return True

    def _create(self, table: KeyValueTable, query: str) -> None:
        lines_view = self.name(table, "_lines")
        location = quoted(f"{self.root.path}/database")
        database = quote_identifier(self.database)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {lines_view} AS {query}")
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name(table)} AS "
            f"SELECT * EXCEPT (reason, line) FROM {lines_view} WHERE reason IS NULL"
        )

    def _decoding(self, directory: str, record_schema: RecordSchema) -> str:
        if not self.root.files.exists(directory):
            self.root.files.make_folder(directory)
        options = ", ".join(
            f"{name} = {quoted(value)}" for name, value in TEXT_OPTIONS.items()
        )
        return f"""
            SELECT file, if(reason IS NULL, NULL, value) AS line, decoded.*
            FROM (SELECT _metadata.file_path AS file, value
                  FROM text.{quote_identifier(directory)} WITH ({options})
                  WHERE value NOT RLIKE {quoted(BLANK_LINE)})
            LATERAL VIEW {ion.decoded("value", record_schema)} decoded"""
