"""Bulk writes to keyed tables: puts, updates, deletes, and checkouts encoded as puts.

A batch of writes has key and value columns and is ordered by `write_time` and `write_id`.
Operators return the new table; the caller is responsible for persisting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)

from exportlake.functions import keys
from exportlake.operators import joins
from exportlake.tables import CUSTOMER, CUSTOMER_ORDER, ORDER, ORDER_ITEM, KeyValueTable

PUT = "put"
UPDATE = "update"
DELETE = "delete"


def write_order() -> Column:
    return struct("write_time", "write_id")


def validate_writes(writes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Add a `reason` to each write the store would reject, or null if the write is valid."""
    is_valid_op = col("op").isin(PUT, UPDATE, DELETE).eqNullSafe(True)
    is_key_missing = keys.any_missing(array(*table.key_columns))
    return writes.withColumn(
        "reason", when(~is_valid_op, "unknown_op").when(is_key_missing, "missing_key")
    )


def put_rows(target: DataFrame, puts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert whole rows, recording the outcome for each row in `action`."""
    value_cols = [name for name in target.columns if name not in key_cols]
    return _upsert(target, puts, key_cols, value_cols, "replaced")


def update_rows(
    target: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Upsert `value_cols`, leaving other columns unchanged and recording the outcome in `action`."""
    return _upsert(target, updates, key_cols, value_cols, "updated")


def delete_rows(
    target: DataFrame, deletes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    return joins.anti_join(target, deletes.select(*key_cols), unique=True)


def apply_writes(
    target: DataFrame, writes: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Apply a batch of puts, updates and deletes, identified by `op`, to `target`.

    Updates set only the declared attributes, so a key's history need not be replayed: its latest
    write determines those attributes, and its latest put or delete determines all other columns.
    """
    key_cols = table.key_columns
    declared_cols = table.image_columns
    undeclared_cols = [
        name for name in target.columns if name not in key_cols + declared_cols
    ]
    reset_order = when(col("op") != UPDATE, write_order())
    latest_writes = writes.groupBy(*key_cols).agg(
        max_by(struct("op", *declared_cols), write_order()).alias("last"),
        max_by(struct("op", *undeclared_cols), reset_order).alias("reset"),
    )

    def resolve_value(name: str) -> Column:
        if name in declared_cols:
            return when(col("last").isNull(), col(name)).otherwise(col(f"last.{name}"))
        existing_value = when(col("reset").isNull(), col(name))
        return existing_value.when(col("reset.op") == PUT, col(f"reset.{name}"))

    merged = target.join(latest_writes, key_cols, "full").filter(
        ~col("last.op").eqNullSafe(DELETE)
    )
    return merged.select(
        [
            name if name in key_cols else resolve_value(name).alias(name)
            for name in target.columns
        ]
    )


def with_new_image(writes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Return each write with its resulting declared attributes as `new_image`, which is null for deletes.

    Each undeclared attribute becomes a struct holding its new `value`, or null if the write leaves it unchanged.
    """
    op = col("op")
    image = when(op != DELETE, struct(*table.image_columns)).alias("new_image")
    undeclared_exprs = (
        when(op != UPDATE, struct(when(op == PUT, col(name)).alias("value"))).alias(
            name
        )
        for name in table.undeclared_columns
    )
    return writes.select(
        *table.key_columns, "write_time", "write_id", image, *undeclared_exprs
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a rejection `reason` to invalid checkouts. Each checkout is accepted or rejected as a whole."""
    item_ids = col("order_items.item_id")
    reason = (
        when(keys.is_missing(col("order_id")), "missing_order_id")
        .when(keys.is_missing(col("customer_id")), "missing_customer_id")
        .when(col("order_items").isNull(), "missing_items")
        .when(keys.any_missing(item_ids), "missing_item_id")
        .when(size(array_distinct(item_ids)) < size(item_ids), "repeated_item_id")
    )
    return requests.withColumn("reason", reason)


def encode_requests(requests: DataFrame) -> DataFrame:
    """Encode each checkout as puts to the order table: a customer row, an order row and one row per line."""

    def build_entity_rows(entity_type: str, *columns: str | Column) -> DataFrame:
        type_tag = lit(entity_type).alias("entity_type")
        return requests.select(
            "request_time", "request_id", "date_text", type_tag, *columns
        )

    return (
        build_entity_rows(CUSTOMER, "customer_id", "name", "email")
        .unionByName(
            build_entity_rows(ORDER, "customer_id", "order_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            build_entity_rows(ORDER_ITEM, "order_id", inline("order_items")),
            allowMissingColumns=True,
        )
        .select(
            keys.partition_key().alias("pk"),
            keys.sort_key().alias("sk"),
            *CUSTOMER_ORDER.image_columns,
            col("request_time").alias("write_time"),
            col("request_id").alias("write_id"),
            lit(PUT).alias("op"),
        )
    )


def get_latest_writes(
    writes: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the `value_cols` of its latest write in the struct `last`."""
    return writes.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), write_order()).alias("last")
    )


def replace_rows(
    target: DataFrame, puts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert like `put_rows`, without `action`. `target` is only filtered, so small batches do not shuffle it."""
    value_cols = [name for name in target.columns if name not in key_cols]
    latest_puts = get_latest_writes(puts, key_cols, value_cols).select(
        *key_cols, "last.*"
    )
    return joins.anti_join(target, puts.select(*key_cols), unique=True).unionByName(
        latest_puts
    )


def _upsert(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    matched_action: str,
) -> DataFrame:
    existing = target.withColumn("existed", lit(True))
    joined = existing.join(
        get_latest_writes(batch, key_cols, value_cols), list(key_cols), "full"
    )
    has_write = col("last").isNotNull()
    new_values = {
        name: when(has_write, col(f"last.{name}")).otherwise(col(name))
        for name in value_cols
    }
    action = (
        when(~has_write, "kept")
        .when(col("existed"), matched_action)
        .otherwise("inserted")
    )
    return joined.withColumns(new_values).select(
        *target.columns, action.alias("action")
    )
