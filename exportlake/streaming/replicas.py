"""Streaming jobs that apply a change log to a snapshot to maintain the table's current state or aggregates.

Each job keeps a *replica*: the latest `write_time`, `export_id` and `new_image` per key. A deleted key is
retained as a tombstone with a null image, so that an older change cannot restore it.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from exportlake.functions import images
from exportlake.operators import changes, history, joins
from exportlake.streaming.job import StreamJob
from exportlake.streaming.state import KeyedLayeredState, LayeredState
from exportlake.tables import CUSTOMER_ORDER, ITEM, TOTAL_TYPE, KeyValueTable

_LINE_SUM_TYPES = {"line_count": "long", "priced_count": "long", "total": TOTAL_TYPE}


class TableReplica(StreamJob):
    """Maintains a stored replica of a table by merging changes as they arrive."""

    def __init__(
        self, snapshot: DataFrame, table: KeyValueTable, location: str, **layer_options
    ):
        super().__init__(snapshot.sparkSession, location)
        self.source = table
        latest_per_key = partial(changes.latest, per=table.key_columns)
        self.replica = LayeredState(
            self.spark, f"{location}/replica", latest_per_key, **layer_options
        )
        self.replica.load(changes.snapshot_as_changes(snapshot, table))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("old_image")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.replica.add(batch, batch_id)

    def result(self) -> DataFrame:
        snapshot, change_log = self.replica.initial_and_added()
        return changes.merge_changes(
            change_log, self.source, changes.get_live_rows(snapshot, self.source)
        )


class RunningTotals(StreamJob):
    """Base class for aggregates over a table's live rows, updated from each batch's additions and retractions."""

    def __init__(
        self, snapshot: DataFrame, table: KeyValueTable, location: str, **layer_options
    ):
        super().__init__(snapshot.sparkSession, location)
        self.key = table.key_columns
        latest_per_key = partial(changes.latest, per=self.key)
        self.replica = KeyedLayeredState(
            self.spark, f"{location}/replica", self.key, latest_per_key, **layer_options
        )
        self.replica.load(
            self.prepare(changes.snapshot_as_changes(snapshot, table)).filter(
                images.has_new()
            )
        )

    @abstractmethod
    def share(self) -> Column:
        """Return the contribution of a row's `new_image` to the totals as a struct, or null if it has none."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *self.key, "write_time", "export_id", self.share().alias("new_image")
        )

    def initial_steps(self) -> DataFrame:
        """Return the contribution of every snapshot row, with `sign` 1."""
        snapshot, _ = self.replica.initial_and_added()
        return snapshot.select("new_image.*", lit(1).alias("sign"))

    def steps(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch and return its deltas: new contributions with `sign` 1, replaced ones with -1."""
        incoming = self.replica.add(batch, batch_id)
        existing = changes.latest(self.replica.before_last_batch(), self.key).select(
            *self.key,
            images.change_sort_key().alias("held_order"),
            col("new_image").alias("old_image"),
        )
        is_newer = col("held_order").isNull() | (
            images.change_sort_key() > col("held_order")
        )
        return changes.to_signed_images(
            incoming.join(existing, self.key, "left").filter(is_newer)
        )


class ItemCounts(RunningTotals):
    """Maintains the count and price range of live items per category.

    Min and max do not support retraction, so the job also counts items per category and price. Those counts
    are read only after a batch that decrements the count at a category's minimum or maximum price.
    """

    def __init__(self, catalog: DataFrame, location: str, **layer_options):
        super().__init__(catalog, ITEM, location, **layer_options)
        self.prices = LayeredState(
            self.spark, f"{location}/prices", _sum_counts_by_price, **layer_options
        )
        self.prices.load(
            _sum_counts_by_price(
                self.initial_steps().withColumnRenamed("sign", "items")
            )
        )
        self.counts = self.table("counts")

    def share(self) -> Column:
        return when(images.has_new(), struct("new_image.category", "new_image.price"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self.prices.add(
            self.steps(batch, batch_id).withColumnRenamed("sign", "items"), batch_id
        )
        version = self.counts.current()
        if version is None or _decrements_min_or_max(deltas, version.read()):
            partial_aggs = _to_price_ranges(_sum_counts_by_price(self.prices.read()))
        else:
            partial_aggs = _to_price_ranges(deltas).unionByName(version.read())
        counts = partial_aggs.groupBy("category").agg(
            F.sum("total_items"), F.min("min_price"), F.max("max_price")
        )
        self.counts.replace(
            counts.toDF(*partial_aggs.columns).filter("total_items > 0"), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyEarnings(RunningTotals):
    """Maintains daily earnings incrementally from the stored totals of the orders affected by each batch.

    Each order id has one row of totals for its lines, which have no date, and one row with its `copies`
    count for each date on which the order is stored.
    """

    def __init__(self, snapshot: DataFrame, location: str, **layer_options):
        super().__init__(snapshot, CUSTOMER_ORDER, location, **layer_options)
        self.orders = KeyedLayeredState(
            self.spark,
            f"{location}/orders",
            ["order_id"],
            _aggregate_by_order,
            **layer_options,
        )
        self.orders.load(_aggregate_by_order(_to_order_totals(self.initial_steps())))
        self.earnings = self.table("earnings")

    def share(self) -> Column:
        return history.earnings_contribution("new_image")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self.orders.add(
            _to_order_totals(self.steps(batch, batch_id)), batch_id
        )
        if self.earnings.current() is None:
            weighted = self.orders.read().withColumn("weight", lit(1))
        else:
            # For the affected orders, add the new totals and retract the previous ones.
            previous = self.orders.before_last_batch().withColumn(
                "weight", explode(lit([1, -1]))
            )
            weighted = previous.unionByName(deltas.withColumn("weight", lit(1)))
        updated = (
            self.earnings.plus(_aggregate_by_day(weighted))
            .groupBy("order_date")
            .agg(*_build_line_sum_exprs())
        )
        self.earnings.replace(updated.filter("line_count > 0"), batch_id)

    def result(self) -> DataFrame:
        total = when(col("priced_count") > 0, col("total")).alias("total")
        return self.earnings.read().select("order_date", "line_count", total)


def _sum_counts_by_price(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("category", "price")
        .agg(F.sum("items").alias("items"))
        .filter("items != 0")
    )


def _to_price_ranges(price_counts: DataFrame) -> DataFrame:
    price_bounds = (
        when(col("items") > 0, col("price")).alias(name)
        for name in ("min_price", "max_price")
    )
    return price_counts.select(
        "category", col("items").alias("total_items"), *price_bounds
    )


def _decrements_min_or_max(deltas: DataFrame, counts: DataFrame) -> bool:
    # A struct join key makes the comparison null-safe, so null categories match.
    join_key = struct("category", "price").alias("place")
    price_bounds = counts.withColumn(
        "price", explode(array("min_price", "max_price"))
    ).select(join_key)
    decremented = deltas.filter("items < 0 AND price IS NOT NULL").select(join_key)
    return not joins.lookup_join(
        decremented, price_bounds, ["place"], "left_semi"
    ).isEmpty()


def _to_order_totals(deltas: DataFrame) -> DataFrame:
    sign = col("sign")
    amount = col("amount")
    is_line = col("order_date").isNull()
    return deltas.select(
        "order_id",
        "order_date",
        when(~is_line, sign).otherwise(0).alias("copies"),
        when(is_line, sign).otherwise(0).alias("line_count"),
        when(amount.isNotNull(), sign).otherwise(0).alias("priced_count"),
        coalesce(sign * amount, lit(0)).alias("total"),
    )


def _aggregate_by_order(totals: DataFrame, *scope: str) -> DataFrame:
    """Sum totals per order id and date, dropping rows in which every sum nets to zero."""
    summed = totals.groupBy(*scope, "order_id", "order_date").agg(
        F.sum("copies").alias("copies"), *_build_line_sum_exprs()
    )
    return summed.filter(
        " OR ".join(f"{name} != 0" for name in ("copies", *_LINE_SUM_TYPES))
    )


def _aggregate_by_day(totals: DataFrame) -> DataFrame:
    """Match orders to their line totals within each `weight` and compute the weighted sums per day.

    A window copies each order id's line totals onto its dated rows, so the input is read only once.
    """
    order_window = Window.partitionBy("weight", "order_id")
    is_line_total = col("order_date").isNull()
    return (
        _aggregate_by_order(totals, "weight")
        .withColumns(
            {
                name: F.max(when(is_line_total, col(name))).over(order_window)
                for name in _LINE_SUM_TYPES
            }
        )
        .filter("order_date IS NOT NULL AND line_count IS NOT NULL")
        .groupBy("order_date")
        .agg(*_build_line_sum_exprs(col("weight") * col("copies")))
    )


def _build_line_sum_exprs(factor: Column | int = 1) -> list[Column]:
    return [
        F.sum(col(name) * factor).cast(data_type).alias(name)
        for name, data_type in _LINE_SUM_TYPES.items()
    ]
