"""Quarantine invalid rows. A validated DataFrame has a `reason` column that is null for valid rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from exportlake.sources.stored_table import StoredTable, TableVersion

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNull()).drop("reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNotNull())


class Quarantine:
    """A table of one job's rejected rows and their rejection reasons.

    A batch job overwrites the rows from its previous run; streaming micro-batches append.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(spark, location, by="verdict")

    def sift(self, validated_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Quarantine invalid rows and return the valid ones. Use when validation is cheap to recompute."""
        self._store(rejected(validated_df), batch_id)
        return accepted(validated_df)

    def sift_and_stage(
        self, validated_df: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Write valid and invalid rows to separate partitions in one pass, then read the valid rows back.

        Use for expensive validation such as decoding, which then runs once however often the result is used.
        """
        return (
            self._store(validated_df, batch_id)
            .read([ACCEPTED])
            .drop("verdict", "reason")
        )

    def read(self) -> DataFrame:
        """Return the rejected rows."""
        return self._table.read([QUARANTINED]).drop("verdict")

    def read_staged(self) -> DataFrame:
        """Return the valid rows staged by all batches so far."""
        return self._table.read([ACCEPTED]).drop("verdict", "reason")

    def _store(self, validated_df: DataFrame, batch_id: int | None) -> TableVersion:
        validation_status = when(col("reason").isNull(), ACCEPTED).otherwise(
            QUARANTINED
        )
        write = self._table.replace if batch_id is None else self._table.append
        additions = write(
            validated_df.withColumn("verdict", validation_status), batch_id
        ).additions()
        for path in additions.paths([QUARANTINED]):
            log.warning("Rejected rows were set aside in %s", path)
        return additions
