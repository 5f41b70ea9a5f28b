"""Materialize snapshots as Parquet, so they are decoded only once regardless of how many reports read them."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from exportlake.operators import envelopes
from exportlake.sources import ion_reader
from exportlake.sources.export_root import ExportRoot
from exportlake.sources.quarantine import QUARANTINED
from exportlake.sources.stored_table import StoredTable
from exportlake.tables import CUSTOMER_ORDER, ENTITY_TYPES, KeyValueTable

log = logging.getLogger(__name__)

_OTHER_SECTION = "OTHER"


class DecodedSnapshots:
    """Snapshots partitioned by `export_id`, then by `section`: one per entity and one for malformed lines."""

    def __init__(self, root: ExportRoot, table: KeyValueTable, location: str):
        self._root = root
        self._source = table
        self._table = StoredTable(
            root.spark, location, by="export_id", then_by="section"
        )

    def decode(self, export_ids: Collection[str]) -> DataFrame:
        """Decode and store the given snapshots, and return their valid rows with `export_id` for reporting.

        `entity_type` is derived from `section`, so a single-entity view benefits from partition pruning.
        Entity types that no report reads are mapped to OTHER.
        """
        lines = ion_reader.read_snapshot_lines(
            self._root, self._source, list(export_ids)
        )
        decoded_df = ion_reader.decode(lines, self._source.snapshot_shape).withColumn(
            "section", self._section()
        )
        additions = self._table.replace_folders(decoded_df, export_ids).additions()
        for path in filter(
            self._root.files.exists,
            (f"{directory}/section={QUARANTINED}" for directory in additions.paths()),
        ):
            log.warning("Unreadable lines were set aside in %s", path)

        valid_df = additions.read().filter(col("section") != QUARANTINED)
        flattened_df = envelopes.unwrap_items(
            valid_df, self._source, "export_id", "section"
        )
        if self._source == CUSTOMER_ORDER:
            flattened_df = flattened_df.withColumn("entity_type", col("section"))
        return flattened_df.drop("section")

    def quarantined(self) -> DataFrame:
        """Return the malformed lines from all decoded snapshots."""
        rejected_df = self._table.read().filter(col("section") == QUARANTINED)
        return rejected_df.select("export_id", "file", "reason", "line")

    def _section(self) -> Column:
        section = when(col("reason").isNotNull(), QUARANTINED)
        if self._source == CUSTOMER_ORDER:
            entity_type = col("Item")[CUSTOMER_ORDER.stored_name("entity_type")]
            section = section.when(entity_type.isin(*ENTITY_TYPES), entity_type)
        return section.otherwise(_OTHER_SECTION)
