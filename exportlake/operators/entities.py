"""Customers, orders and lines: the three entities that share the order table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from exportlake.functions.lines import line_amount
from exportlake.functions.times import parse_day, parse_timestamp
from exportlake.operators import joins
from exportlake.staging import stage_if_large
from exportlake.tables import CUSTOMER, ENTITY_TYPES, ORDER, ORDER_ITEM

CUSTOMER_COLUMNS = ("customer_id", "name", "email")
LINE_COLUMNS = ("order_id", "item_id", "item_name", "price", "quantity")


def is_entity_type(entity_type: str) -> Column:
    return col("entity_type") == entity_type


def is_known_entity() -> Column:
    """Check whether the row has one of the three entity types. A null type yields false, not null."""
    return col("entity_type").isin(*ENTITY_TYPES).eqNullSafe(True)


def is_undated_order() -> Column:
    """Check whether the row is an order without a valid date, which excludes it from all reports."""
    return is_entity_type(ORDER) & parse_day(col("date_text")).isNull()


def has_date_prefix(day: date) -> Column:
    """Check whether `date_text` starts with `day`. Unlike a filter on the parsed date, this can be pushed down."""
    return col("date_text").startswith(day.isoformat())


def is_in_date_range(days: Collection[date]) -> Column:
    """Build a range predicate covering all `days`. Like `has_date_prefix`, it can be pushed down to the scan."""
    return (
        col("date_text").between(f"{min(days)}", f"{max(days)}T24")
        if days
        else lit(False)
    )


def customers(df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the customers from the order table, with `extra_columns` first."""
    return df.filter(is_entity_type(CUSTOMER)).select(*extra_columns, *CUSTOMER_COLUMNS)


def orders(
    df: DataFrame, *extra_columns: str | Column, day: date | None = None
) -> DataFrame:
    """Select orders with a valid date and add their UTC `order_date`, optionally filtering to `day`."""
    order_rows = df.filter(
        is_entity_type(ORDER)
        if day is None
        else is_entity_type(ORDER) & has_date_prefix(day)
    )
    order_date = parse_day(col("date_text")).alias("order_date")
    return order_rows.select(
        *extra_columns, "order_id", "customer_id", order_date
    ).filter("order_date IS NOT NULL")


def lines(df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the order lines from the order table, with `extra_columns` first."""
    return df.filter(is_entity_type(ORDER_ITEM)).select(*extra_columns, *LINE_COLUMNS)


def validate_for_split(df: DataFrame) -> DataFrame:
    """Add a rejection `reason` for rows that cannot be assigned to any entity table."""
    reason = when(~is_known_entity(), "unknown_entity").when(
        is_undated_order(), "bad_date"
    )
    return df.withColumn("reason", reason)


def split_by_entity(df: DataFrame) -> dict[str, DataFrame]:
    """Split the order table into one DataFrame per entity, preserving each row's original key."""
    order_time = parse_timestamp(col("date_text")).alias("order_time")
    return {
        "customer": customers(df, "pk", "sk"),
        "order": orders(df, "pk", "sk", order_time),
        "order_item": lines(df, "pk", "sk"),
    }


@dataclass(frozen=True)
class Entities:
    """The input DataFrames for the reports.

    `scope` lists extra grouping columns, such as `export_id`, that distinguish independent copies
    of the table, so that all of them can be reported on in a single pass.
    """

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of_table(
        cls, df: DataFrame, day: date | None = None, scope: Sequence[str] = ()
    ) -> Entities:
        """Build entities from the order table, optionally limited to what the reports for `day` need."""
        entities = cls(
            customers(df, *scope),
            orders(df, *scope, day=day),
            lines(df, *scope),
            tuple(scope),
        )
        return (
            entities
            if day is None
            else entities.with_orders(stage_if_large(entities.orders))
        )

    @classmethod
    def of_log(cls, changes: DataFrame, day: date | None = None) -> Entities:
        """Build entities from the distinct versions among a change log's new images.

        Replayed exports are deduplicated, but an updated row is counted once per version and a
        deleted row is still counted. For the actual table state, merge the log
        into a snapshot and use `of_table`.
        """
        return cls.of_table(changes.select("new_image.*"), day).distinct()

    def distinct(self) -> Entities:
        """Deduplicate each entity on its selected columns."""
        return Entities(
            self.customers.distinct(),
            self.orders.distinct(),
            self.lines.distinct(),
            self.scope,
        )

    def with_orders(self, selected_orders: DataFrame) -> Entities:
        """Restrict the orders to `selected_orders`, which is read several times and so should be staged.

        A Bloom filter drops nearly all lines of other orders before any shuffle.
        """
        filtered_lines = joins.bloom_prefilter(
            self.lines, selected_orders.select(*self.scope, "order_id")
        )
        return replace(self, orders=selected_orders, lines=filtered_lines)

    def line_totals(self) -> DataFrame:
        """Aggregate lines into an exact `total` and a `line_count` per order id."""
        return (
            self.lines.filter("order_id IS NOT NULL")
            .groupBy(*self.scope, "order_id")
            .agg(F.sum(line_amount()).alias("total"), count("*").alias("line_count"))
        )

    def orders_with_totals(self, how: str = "inner") -> DataFrame:
        """Every order row with its `line_totals`; `left` keeps orders without lines."""
        return joins.lookup_join(
            self.orders, self.line_totals(), [*self.scope, "order_id"], how
        )

    def order_days(self) -> DataFrame:
        """Return the `total` per order id and `order_date` for orders with lines, counting duplicate order rows.

        Both sides are pre-aggregated, so the join is not skewed by a hot order id.
        """
        order_counts = self.orders.groupBy(
            *self.scope, "order_id", "order_date"
        ).count()
        return order_counts.join(self.line_totals(), [*self.scope, "order_id"]).select(
            *self.scope,
            "order_id",
            "order_date",
            (col("total") * col("count")).alias("total"),
        )
