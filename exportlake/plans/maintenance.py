"""Jobs that modify a stored table. Each writes `table` and `quarantine` under its `location`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from exportlake.operators import entities, writes
from exportlake.session import run_concurrently
from exportlake.sources.quarantine import Quarantine, accepted
from exportlake.sources.stored_table import StoredTable
from exportlake.tables import CUSTOMER_ORDER, KeyValueTable


def ingest_requests(
    order_table: DataFrame, requests: DataFrame, location: str
) -> DataFrame:
    """Validate checkout requests and upsert their customer, order and line rows into the order table."""
    validated = writes.validate_requests(requests)
    puts = writes.encode_requests(accepted(validated))
    return _store(
        writes.replace_rows(order_table, puts, CUSTOMER_ORDER.key_columns),
        validated,
        location,
    )


def apply_queue(
    base: DataFrame, queue: DataFrame, table: KeyValueTable, location: str
) -> DataFrame:
    """Apply a queue of puts, updates and deletes in write order."""
    validated = writes.validate_writes(queue, table)
    return _store(
        writes.apply_writes(base, accepted(validated), table), validated, location
    )


def bulk_put(
    base: DataFrame, queue: DataFrame, table: KeyValueTable, location: str
) -> DataFrame:
    """Apply only the puts in a queue, recording each row's `action`."""
    validated = _validate_writes_for_op(writes.PUT, queue, table)
    return _store(
        writes.put_rows(base, accepted(validated), table.key_columns),
        validated,
        location,
    )


def bulk_update(
    base: DataFrame, queue: DataFrame, table: KeyValueTable, location: str
) -> DataFrame:
    """Apply only the updates in a queue, recording each row's `action`."""
    validated = _validate_writes_for_op(writes.UPDATE, queue, table)
    updated = writes.update_rows(
        base, accepted(validated), table.key_columns, table.image_columns
    )
    return _store(updated, validated, location)


def bulk_delete(
    base: DataFrame, queue: DataFrame, table: KeyValueTable, location: str
) -> DataFrame:
    """Apply only the deletes in a queue."""
    validated = _validate_writes_for_op(writes.DELETE, queue, table)
    return _store(
        writes.delete_rows(base, accepted(validated), table.key_columns),
        validated,
        location,
    )


def split_entities(order_table: DataFrame, location: str) -> dict[str, DataFrame]:
    """Write the order table as one typed table per entity, and return those tables and the `rejected` rows."""
    spark = order_table.sparkSession
    entity_tables = entities.split_by_entity(order_table)

    def write_target(target: str) -> DataFrame:
        if target in entity_tables:
            return (
                StoredTable(spark, f"{location}/{target}")
                .replace(entity_tables[target])
                .read()
            )
        quarantine = Quarantine(spark, f"{location}/quarantine")
        quarantine.sift(entities.validate_for_split(order_table))
        return quarantine.read()

    targets = [*entity_tables, "rejected"]
    return dict(
        zip(targets, run_concurrently(spark, write_target, targets), strict=True)
    )


def _validate_writes_for_op(
    op: str, queue: DataFrame, table: KeyValueTable
) -> DataFrame:
    return writes.validate_writes(queue.filter(col("op") == op), table)


def _store(df: DataFrame, validated: DataFrame, location: str) -> DataFrame:
    """Quarantine rejected rows before replacing the table, so an updated table always has its quarantine."""
    Quarantine(df.sparkSession, f"{location}/quarantine").sift(validated)
    return StoredTable(df.sparkSession, f"{location}/table").replace(df).read()
