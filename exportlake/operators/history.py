"""Reconstruct the history of keys and totals from snapshots and change logs.

Per-key window functions run after an aggregation that leaves at most one row per key and export, so
their partition size is bounded by the number of exports rather than the key's write volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from exportlake import sizing
from exportlake.functions import images, times
from exportlake.functions.lines import total_or_zero
from exportlake.operators import changes, joins
from exportlake.staging import stage
from exportlake.tables import CUSTOMER_ORDER, ORDER, ORDER_ITEM, KeyValueTable


def build_timeline(
    base: DataFrame, change_log: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Return each key's states: its `base` row, with no timestamp, and one change per `write_time`."""
    deduped_changes = changes.latest(change_log, [*table.key_columns, "write_time"])
    return changes.snapshot_as_changes(base, table).unionByName(deduped_changes)


def build_version_history(
    base: DataFrame, change_log: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Build an SCD Type 2 history with every version of each key and its validity interval."""
    key_window = Window.partitionBy(*table.key_columns).orderBy("write_time")
    return (
        build_timeline(base, change_log, table)
        .withColumn("previous_image", lag("new_image").over(key_window))
        .filter("new_image IS DISTINCT FROM previous_image")
        .withColumn("valid_to", lead("write_time").over(key_window))
        .filter(images.has_new())
        .select(
            *table.key_columns,
            row_number().over(key_window).alias("version"),
            "new_image.*",
            col("write_time").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def export_times(snapshots: DataFrame) -> Column:
    """Return the distinct `export_time` values of unioned snapshots as a sorted array literal."""
    time_rows = sizing.collect_control_rows(
        snapshots.select(unix_micros("export_time")).distinct(), "snapshots"
    )
    return array(*(timestamp_micros(lit(row[0])) for row in sorted(time_rows))).cast(
        "array<timestamp>"
    )


def diff_snapshots(old: DataFrame, new: DataFrame, table: KeyValueTable) -> DataFrame:
    """Compare unioned snapshots by `export_time` and key, returning the changes from `old` to `new`."""
    join_keys = ["export_time", *table.key_columns]
    image = struct(*table.image_columns)
    return (
        old.select(*join_keys, image.alias("old_image"))
        .join(new.select(*join_keys, image.alias("new_image")), join_keys, "full")
        .filter("old_image IS DISTINCT FROM new_image")
    )


def diff_consecutive_snapshots(snapshots: DataFrame, table: KeyValueTable) -> DataFrame:
    """Return the changes between each snapshot and the previous one."""
    snapshot_times = export_times(snapshots)
    position = array_position(snapshot_times, col("export_time")).cast("int")
    previous_snapshots = snapshots.withColumn(
        "export_time", get(snapshot_times, position)
    )
    return diff_snapshots(
        previous_snapshots.filter("export_time IS NOT NULL"),
        snapshots.filter(position > 1),
        table,
    )


def get_states_before(
    base: DataFrame, change_log: DataFrame, table: KeyValueTable, cutoffs: Column
) -> DataFrame:
    """Return the table's point-in-time state just before each cutoff, with the cutoff as `export_time`.

    Only a key's latest change before each cutoff matters, so the rest are dropped before the window function.
    """
    key_cols = table.key_columns
    latest_changes = changes.latest(
        change_log,
        [*key_cols, _first_instant_after(cutoffs, "write_time").alias("due")],
    )
    key_window = Window.partitionBy(*key_cols).orderBy("write_time")

    def is_valid_at(cutoff: Column) -> Column:
        is_outside = (cutoff <= col("write_time")) | (cutoff > col("next_time"))
        return ~is_outside.eqNullSafe(True)

    return (
        changes.snapshot_as_changes(base, table)
        .unionByName(latest_changes.filter("due IS NOT NULL").drop("due"))
        .withColumn("next_time", lead("write_time").over(key_window))
        .filter(images.has_new())
        .withColumn("export_time", explode(F.filter(cutoffs, is_valid_at)))
        .select("export_time", *key_cols, "new_image.*")
    )


def find_missing_changes(
    base: DataFrame, change_log: DataFrame, snapshots: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Return the changes needed just before each `export_time` to reconcile base plus log with every snapshot.

    Each snapshot is compared with the previous one plus the changes in between. A missing write is
    therefore backfilled only once, at the first snapshot that reflects it.
    """
    snapshot_times = export_times(snapshots)
    state_cols = [*table.key_columns, struct(*table.image_columns).alias("new_image")]
    base_states = base.select(get(snapshot_times, 0).alias("due"), *state_cols)
    snapshot_states = snapshots.select(
        _first_instant_after(snapshot_times, "export_time").alias("due"), *state_cols
    )
    log_states = change_log.withColumn(
        "due", _first_instant_after(snapshot_times, "write_time")
    )
    states = base_states.unionByName(snapshot_states).unionByName(
        log_states, allowMissingColumns=True
    )
    expected = (
        changes.latest(states.filter("due IS NOT NULL"), ["due", *table.key_columns])
        .filter(images.has_new())
        .select(col("due").alias("export_time"), *table.key_columns, "new_image.*")
    )
    return diff_snapshots(expected, snapshots, table)


def count_keys_by_export(
    base: DataFrame, change_log: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Count the keys ever inserted (`reported_items`) and the live keys (`live_items`) as of each export."""
    key_cols = table.key_columns
    change_flags = change_log.select(
        *key_cols,
        "export_id",
        images.has_new().cast("int").alias("live"),
        images.is_insert().alias("new"),
    ).distinct()
    base_keys = base.select(*key_cols, lit(1).alias("live"))
    key_window = Window.partitionBy(*key_cols).orderBy("export_id")
    deltas = change_flags.unionByName(base_keys, allowMissingColumns=True).select(
        "export_id",
        (col("new") & (count_if("new").over(key_window) == 1)).alias("first_insert"),
        (col("live") - lag("live", default=0).over(key_window)).alias("growth"),
    )
    export_deltas = deltas.groupBy("export_id").agg(
        count_if("first_insert").alias("inserted"), F.sum("growth").alias("growth")
    )
    cumulative_window = Window.orderBy("export_id")
    return export_deltas.select(
        "export_id",
        F.sum("inserted").over(cumulative_window).alias("reported_items"),
        F.sum("growth").over(cumulative_window).alias("live_items"),
    ).filter("export_id IS NOT NULL")


def earnings_contribution(image_col: str) -> Column:
    """Return an order table row's contribution to earnings: the date for an order, the amount for a line.

    `order_date` is null if and only if the row is a line. The contribution is null for rows that
    cannot be part of an order-line pair.
    """
    image = col(image_col)
    is_line = image.entity_type == ORDER_ITEM
    order_date = when(image.entity_type == ORDER, times.parse_day(image.date_text))
    contribution = struct(
        image.order_id.alias("order_id"),
        order_date.alias("order_date"),
        when(is_line, image.price * image.quantity).alias("amount"),
    )
    return when(
        image.order_id.isNotNull() & (is_line | order_date.isNotNull()), contribution
    )


def compute_restatements(base: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the order dates whose earnings changed on each `write_date`, with the old and new totals.

    No daily state is materialized. Earnings are a sum over order-line pairs, so they change by the delta
    in an order's copies times the delta in its line amount, on the later of the two write dates.
    """
    deltas = stage(_compute_earnings_deltas(base, change_log))
    line_deltas = deltas.filter("order_date IS NULL").selectExpr(
        "order_id", "write_date AS line_date", "amount"
    )
    adjustments = (
        deltas.filter("order_date IS NOT NULL")
        .drop("amount")
        .join(line_deltas, "order_id")
        .groupBy(greatest("write_date", "line_date").alias("write_date"), "order_date")
        .agg(total_or_zero(F.sum(col("copies") * col("amount"))).alias("move"))
    )
    running_total = F.sum("move").over(
        Window.partitionBy("order_date").orderBy("write_date")
    )
    return (
        adjustments.withColumn("old_total", total_or_zero(running_total - col("move")))
        .withColumn("new_total", total_or_zero(running_total))
        .filter("write_date IS NOT NULL AND move != 0")
        .drop("move")
    )


def _first_instant_after(timestamps: Column, time_col: str) -> Column:
    """Return the first of the sorted `timestamps` later than `time_col`, or null if there is none."""
    return get(F.filter(timestamps, lambda timestamp: timestamp > col(time_col)), 0)


def _compute_earnings_deltas(base: DataFrame, change_log: DataFrame) -> DataFrame:
    """Compute deltas per order id and `write_date`: in `copies` for an `order_date`, or in line `amount`.

    A key's latest change each day adds its `earnings_contribution` and retracts the previous one.
    Snapshot contributions are deltas with a null `write_date`.
    """
    key_cols = CUSTOMER_ORDER.key_columns
    contribution = earnings_contribution("new_image")
    write_date = times.utc_day(col("write_time")).alias("write_date")
    daily = changes.latest(
        change_log.withColumn("new_image", contribution), [*key_cols, write_date]
    )
    base_states = changes.snapshot_as_changes(base, CUSTOMER_ORDER).withColumn(
        "new_image", contribution
    )
    key_window = Window.partitionBy(*key_cols).orderBy("write_date")
    transitions = (
        daily.unionByName(
            joins.bloom_prefilter(base_states, change_log.select(*key_cols)),
            allowMissingColumns=True,
        )
        .withColumn("old_image", lag("new_image").over(key_window))
        .filter("write_date IS NOT NULL")
    )
    initial_deltas = base_states.filter(images.has_new()).select(
        "new_image.*", lit(1).alias("sign")
    )
    return (
        changes.to_signed_images(transitions, "write_date")
        .unionByName(initial_deltas, allowMissingColumns=True)
        .groupBy("order_id", "order_date", "write_date")
        .agg(
            F.sum("sign").alias("copies"),
            F.sum(col("sign") * col("amount")).alias("amount"),
        )
    )
