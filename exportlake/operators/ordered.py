"""Order-dependent operators that avoid sending all rows, or all rows of a skewed key, to one task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    last,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from exportlake.functions import times
from exportlake.operators.joins import SALT, HotKeys
from exportlake.staging import stage


def as_of(
    events: DataFrame,
    event_time: str,
    states: DataFrame,
    state_time: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """As-of join each event to its key's latest state at or before the event time.

    The match is added as the struct `state`, or null if there is none. A state with a null timestamp
    is valid from the beginning. Events and states are sorted together and the state is forward-filled,
    so the cost does not multiply with the number of states per key.
    `hot_keys` provides the join key columns and the skewed keys whose events need salting.
    """
    payload = struct(
        *(name for name in states.columns if name not in hot_keys.on)
    ).alias("state")
    state_rows = states.select(*hot_keys.on, col(state_time).alias("moment"), payload)
    fill_window = (
        Window.partitionBy(*hot_keys.on, SALT)
        .orderBy("moment", "is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hot_keys.spread(events)
        .withColumns({"moment": col(event_time), "is_event": lit(True)})
        .unionByName(hot_keys.replicate(state_rows), allowMissingColumns=True)
        .withColumn("state", last("state", ignorenulls=True).over(fill_window))
        .filter("is_event")
        .select(*events.columns, "state")
    )


def add_sums_before_and_after(
    events: DataFrame,
    event_time: str,
    amounts: DataFrame,
    hot_keys: HotKeys,
    duration: timedelta,
) -> DataFrame:
    """Add the per-key sums of `amounts` in the intervals `before` and `after` each event.

    `events` must be distinct. `amounts` has the key columns, `moment` and an integer `amount`. Both
    intervals span `duration`, start inclusive and end exclusive. Each sum is the difference of a running
    sum at two timestamps, which avoids a range join. `hot_keys` provides the key columns and the skewed
    keys whose amounts need salting.
    """

    def make_boundary(offset: timedelta, sign_before: int, sign_after: int) -> Column:
        """Build an interval boundary: its timestamp and the running sum's sign in each difference."""
        return struct(
            times.add_duration(col(event_time), offset).alias("moment"),
            lit(sign_before).alias("sign_before"),
            lit(sign_after).alias("sign_after"),
        )

    boundaries = array(
        make_boundary(-duration, -1, 0),
        make_boundary(timedelta(0), 1, -1),
        make_boundary(duration, 0, 1),
    )
    preceding_window = (
        Window.partitionBy(*hot_keys.on, SALT)
        .orderBy("moment", col("sign_before").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hot_keys.replicate(events)
        .select("*", inline(boundaries))
        .unionByName(hot_keys.spread(amounts), allowMissingColumns=True)
        .withColumn("so_far", coalesce(F.sum("amount").over(preceding_window), lit(0)))
        .filter("sign_before IS NOT NULL")
        .groupBy(*events.columns)
        .agg(
            F.sum(col("so_far") * col("sign_before")).alias("before"),
            F.sum(col("so_far") * col("sign_after")).alias("after"),
        )
    )


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add each row's global `position` and the `running_total` of `amount_col`.

    `order_by` must define a total order. Rows are range-partitioned and ranked in parallel; only one
    subtotal row per partition goes through a single task. Range boundaries depend on random sampling,
    so the partitioned rows are materialized before use.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("range")
        .agg(count("*").alias("rows"), F.sum(amount_col).alias("subtotal"))
        .select(
            "range",
            coalesce(F.sum("rows").over(preceding_window), lit(0)).alias("rows_before"),
            coalesce(F.sum("subtotal").over(preceding_window), lit(0)).alias(
                "total_before"
            ),
        )
    )
    partition_window = Window.partitionBy("range").orderBy(*order_by)
    running_sum = F.sum(amount_col).over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(broadcast(offsets), "range").select(
        *df.columns,
        (col("rows_before") + row_number().over(partition_window)).alias("position"),
        (col("total_before") + running_sum)
        .cast(df.schema[amount_col].dataType)
        .alias("running_total"),
    )
