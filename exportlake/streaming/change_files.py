"""Streaming jobs that incrementally ingest files from a shared change directory. Each file is read once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from exportlake.operators import envelopes
from exportlake.sources import ion_reader
from exportlake.sources.export_root import ExportRoot
from exportlake.sources.quarantine import Quarantine
from exportlake.streaming.job import StreamJob
from exportlake.streaming.state import DeduplicatedLog
from exportlake.tables import KeyValueTable


class DecodedChangeFiles(StreamJob):
    """Decodes all parseable records in the change directory into `file` and `Record` columns.

    Reports scan the full change log after every export. They read this columnar copy, so the text is
    decoded only once.
    """

    def __init__(
        self, root: ExportRoot, table: KeyValueTable, location: str | None = None
    ):
        super().__init__(
            root.spark, location or f"{root.path}/decoded/{table.sql_name}_changes"
        )
        self.root = root
        self.source = table
        self.quarantine = Quarantine(root.spark, f"{self.location}/lines")

    def lines(self) -> DataFrame:
        """Return the input stream of raw lines from the change directory."""
        change_dir = self.root.change_folder(self.source)
        self.root.files.make_folder(change_dir)
        return ion_reader.stream_lines(self.spark, change_dir)

    def catch_up(self) -> DataFrame:
        """Process the files that are new since the last call and return the result."""
        return self.run(self.lines())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = ion_reader.decode(
            ion_reader.rebalance_lines(batch_df), self.source.change_shape
        )
        self.quarantine.sift_and_stage(decoded_df, batch_id)

    def result(self) -> DataFrame:
        return self.quarantine.read_staged().drop("line")


class StagedWrites(DecodedChangeFiles):
    """Loads change records into a typed table, deduplicating writes across exports."""

    def __init__(self, root: ExportRoot, table: KeyValueTable, location: str):
        super().__init__(root, table, location)
        self.writes = DeduplicatedLog(root.spark, f"{location}/writes")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = envelopes.change_rejection_reason(self.source)
        decoded_df = ion_reader.decode(
            ion_reader.rebalance_lines(batch_df),
            self.source.change_shape,
            rejection_reason,
        )
        changes_df = envelopes.flatten_changes(
            self.quarantine.sift_and_stage(decoded_df, batch_id), self.source
        )
        flagged_df = changes_df.withColumn(
            "has_new", ~col("has_new")
        ).withColumnRenamed("has_new", "deleted")
        self.writes.add(flagged_df.drop("has_old").fillna({"sk": ""}), batch_id)

    def result(self) -> DataFrame:
        return self.writes.read().drop("write_date")
