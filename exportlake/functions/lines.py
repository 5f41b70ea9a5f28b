"""Expressions over the columns of an order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct

from exportlake.tables import TOTAL_TYPE


def line_amount() -> Column:
    """Return price times quantity, without rounding."""
    return col("price") * col("quantity")


def line_struct() -> Column:
    """Build the order line struct for reports. A quantity that overflows `int` is null here but counts in totals."""
    return struct(
        "item_id",
        "item_name",
        col("quantity").try_cast("int").alias("quantity"),
        col("price").cast("double").alias("price"),
    )


def total_or_zero(amount: Column) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)
