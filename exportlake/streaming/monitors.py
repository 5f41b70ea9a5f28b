"""Streaming jobs that monitor changes and writes. Duplicates are dropped no matter how late they arrive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from exportlake import sizing
from exportlake.functions import images, times
from exportlake.functions.lines import line_amount
from exportlake.operators import joins, writes
from exportlake.operators.entities import is_entity_type
from exportlake.sources.quarantine import accepted
from exportlake.staging import stage
from exportlake.streaming.job import StreamJob
from exportlake.streaming.state import (
    DeduplicatedLog,
    KeyedLayeredState,
    to_partition_date,
)
from exportlake.tables import ENTITY_TYPES, ITEM, ORDER, ORDER_ITEM


class PriceAlerts(StreamJob):
    """Emits one alert per item update whose relative price change is at least `threshold`."""

    def __init__(
        self, spark: SparkSession, location: str, threshold: Decimal = Decimal("0.25")
    ):
        super().__init__(spark, location)
        self.threshold = threshold
        self.alerts = DeduplicatedLog(spark, f"{location}/alerts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        old_price = col("old_image.price")
        new_price = col("new_image.price")
        return stream_df.filter(
            (old_price > 0)
            & (F.abs(new_price - old_price) >= old_price * self.threshold)
        ).select(
            "item_id",
            "write_time",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            (new_price.cast("double") / old_price.cast("double")).alias("change_ratio"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("write_date")


class ChangeRates(StreamJob):
    """Counts writes to the order table by hour, entity type and change type."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        raw_entity_type = expr(
            "if(new_image IS NULL, old_image.entity_type, new_image.entity_type)"
        )
        entity_type = when(
            raw_entity_type.isin(*ENTITY_TYPES), raw_entity_type
        ).otherwise("OTHER")
        return stream_df.filter(images.has_old() | images.has_new()).select(
            "pk",
            "sk",
            "write_time",
            entity_type.alias("entity"),
            images.get_change_type().alias("kind"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_writes_df = (
            DeduplicatedLog(self.spark, f"{self.location}/writes")
            .add(batch_df, batch_id)
            .rows
        )
        hour_start = times.floor_timestamp(col("write_time"), times.HOUR).alias(
            "hour_start"
        )
        rates_table = self.table("rates")
        counts_df = rates_table.plus(
            new_writes_df.select(hour_start, "entity", "kind", lit(1).alias("writes"))
        )
        totals_df = counts_df.groupBy("hour_start", "entity", "kind").agg(
            F.sum("writes").alias("writes")
        )
        rates_table.replace(totals_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("rates").read()


class LineMatches(StreamJob):
    """Joins new order lines to orders inserted within `match_window` of them, and flags unmatched lines.

    A late-arriving order can match previously unmatched lines, so the date partitions within the match
    window of a batch are recomputed. Older partitions are neither read nor rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        match_window: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, location)
        self.reach = match_window
        self.matches = self.table("matches", by="write_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        col_to_entity = dict.fromkeys(("pk", "sk", "price", "quantity"), ORDER_ITEM) | {
            "customer_id": ORDER
        }
        cols = (
            when(is_entity_type(entity), col(name)).alias(name)
            for name, entity in col_to_entity.items()
        )
        return (
            stream_df.filter(images.is_insert())
            .select("pk", "sk", "write_time", "new_image.*")
            .filter(is_entity_type(ORDER) | is_entity_type(ORDER_ITEM))
            .select("entity_type", "order_id", "write_time", *cols)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_log = DeduplicatedLog(self.spark, f"{self.location}/inserts")
        affected_dates = self._within_reach(insert_log.add(batch_df, batch_id).days)
        candidates_df = insert_log.read(self._within_reach(affected_dates))
        lines_df = candidates_df.filter(
            is_entity_type(ORDER_ITEM) & col("write_date").isin(affected_dates)
        ).select(
            *("write_date", "pk", "sk", "order_id"),
            col("write_time").alias("line_write_time"),
            line_amount().alias("amount"),
        )
        orders_df = candidates_df.filter(is_entity_type(ORDER)).select(
            "order_id", "customer_id", col("write_time").alias("order_write_time")
        )
        matches_df = sizing.repartition_for_write(
            self._matched(lines_df, orders_df), "write_date"
        )
        self.matches.replace_folders(matches_df, affected_dates, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop("write_date")

    def _matched(self, lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        time_diff_micros = F.abs(
            unix_micros("line_write_time") - unix_micros("order_write_time")
        )
        hot_keys = joins.HotKeys(lines_df, ["order_id"])
        salted_lines_df = hot_keys.spread(lines_df)
        salted_orders_df = hot_keys.replicate(orders_df)
        keys_match = expr(
            f"l.order_id = o.order_id AND l.{joins.SALT} = o.{joins.SALT}"
        )
        joined_df = salted_lines_df.alias("l").join(
            salted_orders_df.alias("o"),
            keys_match & (time_diff_micros <= times.to_micros(self.reach)),
            "left",
        )
        return joined_df.select(
            *(f"l.{name}" for name in lines_df.columns),
            col("order_write_time").isNotNull().alias("matched"),
            "customer_id",
            "order_write_time",
        )

    def _within_reach(self, dates: Iterable[date]) -> list[date]:
        window_days = ceil(self.reach / times.DAY)
        return sorted(
            {
                day + offset * times.DAY
                for day in dates
                for offset in range(-window_days, window_days + 1)
            }
        )


class WriteBursts(StreamJob):
    """Detects bursts: runs of two or more writes to an item, each within `session_gap` of the previous one.

    Writes are sessionized into runs and stored by item, including single-write runs. Each batch looks up its
    items' runs, appends the resulting runs with `sign` 1, and retracts those it extends or merges with -1.
    Updates are append-only, so late-arriving writes never require a rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        session_gap: timedelta = timedelta(minutes=30),
        **layer_options,
    ):
        super().__init__(spark, location)
        self.pause = session_gap
        self.runs = KeyedLayeredState(
            spark,
            f"{location}/bursts",
            ["item_id"],
            _drop_cancelled_runs,
            **layer_options,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = accepted(writes.validate_writes(stream_df, ITEM))
        return valid_df.select("item_id", "write_time", "write_id", "op")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_writes = DeduplicatedLog(self.spark, f"{self.location}/writes").add(
            batch_df, batch_id
        )
        # An item's writes in a time bucket as wide as the session gap always belong to the same run.
        # Pre-aggregating reduces even a hot key to one row per bucket.
        time_bucket = times.floor_timestamp(col("write_time"), self.pause).alias(
            "period"
        )
        intervals_df = (
            new_writes.rows.groupBy("item_id", time_bucket)
            .agg(
                F.min("write_time").alias("first_time"),
                F.max(struct("write_time", "write_id", "op")).alias("last"),
                count("*").alias("writes"),
            )
            .drop("period")
        )

        reopened_df = intervals_df.limit(0)
        if self.runs.exists() and new_writes.days:
            cutoff_date = (
                min(new_writes.days) - ceil(self.pause / times.DAY) * times.DAY
            )
            recent_df = self.runs.of_keys(new_writes.rows).filter(
                to_partition_date("last.write_time") >= cutoff_date
            )
            reopened_df = _drop_cancelled_runs(recent_df).drop("sign")
        merged_df = self._joined(intervals_df.unionByName(reopened_df)).withColumn(
            "sign", lit(1)
        )
        self.runs.add(
            stage(merged_df.unionByName(reopened_df.withColumn("sign", lit(-1)))),
            batch_id,
        )

    def result(self) -> DataFrame:
        bursts_df = _drop_cancelled_runs(self.runs.read().filter("writes >= 2"))
        return bursts_df.selectExpr(
            "item_id",
            "first_time",
            "last.write_time AS last_time",
            "writes",
            "last.op AS last_op",
        )

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        item_window = Window.partitionBy("item_id").orderBy("first_time", "last")
        max_prior_end = F.max("last.write_time").over(
            item_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn(
                "starts_run",
                col("first_time") > times.add_duration(max_prior_end, self.pause),
            )
            .withColumn("run_no", count_if("starts_run").over(item_window))
            .groupBy("item_id", "run_no")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last").alias("last"),
                F.sum("writes").alias("writes"),
            )
            .drop("run_no")
        )


def _drop_cancelled_runs(signed: DataFrame) -> DataFrame:
    """Sum `sign` for each run and drop the runs that net to zero."""
    grouped_runs = signed.groupBy("item_id", "first_time", "last", "writes")
    return grouped_runs.agg(F.sum("sign").alias("sign")).filter("sign != 0")
