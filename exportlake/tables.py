"""Definitions of the exported key-value tables.

The store is schemaless apart from its keys, so a table's schema is declared here and applied
when an export is read. Readers, writers and the catalog take a `KeyValueTable`, so adding a
table only requires a new definition.
"""

from __future__ import annotations

from dataclasses import dataclass

PRICE_TYPE = "decimal(10,2)"
QUANTITY_TYPE = "decimal(10,0)"
TOTAL_TYPE = "decimal(31,2)"

# Values of `entity_type` that distinguish the three entities sharing the order table.
CUSTOMER = "CUSTOMER"
ORDER = "ORDER"
ORDER_ITEM = "ORDER_ITEM"
ENTITY_TYPES = (CUSTOMER, ORDER, ORDER_ITEM)

# The item categories that the shop uses.
CATEGORIES = ("Electronics", "Clothing", "Books")

# The two export types, as they appear in export requests and object notifications.
FULL_EXPORT = "FULL_EXPORT"
INCREMENTAL_EXPORT = "INCREMENTAL_EXPORT"

RecordSchema = dict[str, "str | Shape"]
"""The declared fields of an exported struct, mapping each source name to a SQL type or a nested schema."""


@dataclass(frozen=True)
class Attribute:
    """An attribute's case-sensitive source name, its DataFrame column name and its SQL type."""

    stored: str
    column: str
    type: str = "string"


@dataclass(frozen=True)
class KeyValueTable:
    """A source table definition. `undeclared` attributes are exported, but no report reads them."""

    name: str
    sql_name: str
    key: tuple[Attribute, ...]
    attributes: tuple[Attribute, ...]
    undeclared: tuple[Attribute, ...] = ()

    @property
    def declared(self) -> tuple[Attribute, ...]:
        return self.key + self.attributes

    @property
    def key_columns(self) -> list[str]:
        return [attribute.column for attribute in self.key]

    @property
    def image_columns(self) -> list[str]:
        """The fields of a change's old and new images: all declared non-key columns."""
        return [attribute.column for attribute in self.attributes]

    @property
    def undeclared_columns(self) -> list[str]:
        return [attribute.column for attribute in self.undeclared]

    @property
    def snapshot_shape(self) -> RecordSchema:
        """The schema of a full export record."""
        return {"Item": _build_record_schema(self.declared)}

    @property
    def change_shape(self) -> RecordSchema:
        """The schema of an incremental export record, with only the key declared in the old image."""
        return {
            "Record": {
                "Metadata": {"WriteTimestampMicros": "bigint"},
                "Keys": _build_record_schema(self.key),
                "OldImage": _build_record_schema(self.key),
                "NewImage": _build_record_schema(self.declared),
            }
        }

    @property
    def whole_change_shape(self) -> RecordSchema:
        """The schema of an incremental export record, with both images declared in full."""
        return {
            "Record": {
                **self.change_shape["Record"],
                "OldImage": _build_record_schema(self.declared),
            }
        }

    def stored_name(self, column: str) -> str:
        """Return the source attribute name for a column. Unknown column names are returned unchanged."""
        return next(
            (
                attribute.stored
                for attribute in self.declared + self.undeclared
                if attribute.column == column
            ),
            column,
        )

    def declaring_all(self) -> KeyValueTable:
        """Return a copy of this definition with all attributes declared."""
        return KeyValueTable(
            self.name, self.sql_name, self.key, self.attributes + self.undeclared
        )


def _build_record_schema(attributes: tuple[Attribute, ...]) -> RecordSchema:
    return {attribute.stored: attribute.type for attribute in attributes}


# The shop's two tables, with the attribute names and types under which they are exported.
CUSTOMER_ORDER = KeyValueTable(
    name="CustomerOrder",
    sql_name="customer_order",
    key=(Attribute("PK", "pk"), Attribute("SK", "sk")),
    attributes=(
        Attribute("customerId", "customer_id"),
        Attribute("date", "date_text"),
        Attribute("ENTITY_TYPE", "entity_type"),
        Attribute("orderId", "order_id"),
        Attribute("email", "email"),
        Attribute("name", "name"),
        Attribute("itemId", "item_id"),
        Attribute("itemName", "item_name"),
        Attribute("price", "price", PRICE_TYPE),
        Attribute("quantity", "quantity", QUANTITY_TYPE),
    ),
)

ITEM = KeyValueTable(
    name="Item",
    sql_name="item",
    key=(Attribute("itemId", "item_id"),),
    attributes=(
        Attribute("category", "category"),
        Attribute("name", "name"),
        Attribute("price", "price", PRICE_TYPE),
    ),
    undeclared=(Attribute("description", "description"),),
)

TABLES = (CUSTOMER_ORDER, ITEM)
TABLE_NAMES = tuple(table.name for table in TABLES)
