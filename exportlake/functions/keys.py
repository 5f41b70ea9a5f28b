"""Composite keys for the single-table design that stores customers, orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, concat, lit, when

from exportlake.tables import CUSTOMER, ORDER, ORDER_ITEM

# Keys have the form `<entity type>#<id>`. The sort key identifies the entity, the partition key its owner.
SEPARATOR = "#"
ID_COLUMN = {CUSTOMER: "customer_id", ORDER: "order_id", ORDER_ITEM: "item_id"}
PARTITION_KEY_ENTITY = {CUSTOMER: CUSTOMER, ORDER: CUSTOMER, ORDER_ITEM: ORDER}


def partition_key() -> Column:
    """Derive the expected `pk` from a row's entity type and id columns; null if either is unknown."""
    return _select_by_entity(
        {
            entity: _build_entity_key(owner)
            for entity, owner in PARTITION_KEY_ENTITY.items()
        }
    )


def sort_key() -> Column:
    """Derive the expected `sk` from a row's entity type and id columns; null if either is unknown."""
    return _select_by_entity(
        {entity: _build_entity_key(entity) for entity in PARTITION_KEY_ENTITY}
    )


def has_entity_prefix(key_column: str, entity: str) -> Column:
    """Check whether the key column starts with the prefix for `entity`."""
    return col(key_column).startswith(entity + SEPARATOR)


def is_missing(identifier: Column) -> Column:
    """Check whether an identifier is null or empty; the store accepts neither as a key."""
    return identifier.isNull() | (identifier == "")


def any_missing(identifiers: Column) -> Column:
    """Check whether any element is null or empty. With nulls and no match, `array_contains` returns null."""
    return coalesce(array_contains(identifiers, ""), lit(True))


def _build_entity_key(entity: str) -> Column:
    return concat(lit(entity + SEPARATOR), ID_COLUMN[entity])


def _select_by_entity(keys_by_entity: dict[str, Column]) -> Column:
    entity_type = col("entity_type")
    return coalesce(
        *(when(entity_type == entity, key) for entity, key in keys_by_entity.items())
    )
