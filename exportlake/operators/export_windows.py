"""Incremental export windows and the net changes within each window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from exportlake import sizing
from exportlake.functions import images, times
from exportlake.operators import joins
from exportlake.operators.writes import PUT, with_new_image, write_order
from exportlake.tables import INCREMENTAL_EXPORT, KeyValueTable


@dataclass(frozen=True)
class ExportRun:
    """An incremental export request whose window ends at `run_time` (exclusive).

    The window starts at `since` (default: UTC midnight of the run day), but never before
    `earliest_restorable`. With the default, writes between a run and the next midnight fall outside
    every window; `without_gaps` sets `since` to close these gaps.
    """

    export_id: str
    run_time: datetime
    earliest_restorable: datetime | None = None
    since: datetime | None = None

    def __post_init__(self):
        timestamps = filter(None, (self.run_time, self.earliest_restorable, self.since))
        if any(timestamp.tzinfo is None for timestamp in timestamps):
            raise ValueError(f"The times of export {self.export_id} need a time zone.")

    @property
    def day(self) -> date:
        return self.run_time.astimezone(UTC).date()

    @property
    def window_start(self) -> datetime:
        requested_start = self.since or datetime.combine(self.day, time.min, UTC)
        return max(requested_start, self.earliest_restorable or requested_start)


def get_incremental_runs(
    export_runs: DataFrame, table: KeyValueTable
) -> list[ExportRun]:
    """Collect the table's incremental runs from the export requests, sorted by run time."""
    incremental_runs = export_runs.filter(
        (col("table_name") == table.name) & (col("export_type") == INCREMENTAL_EXPORT)
    ).select("export_id", unix_micros("run_time"), unix_micros("earliest_restorable"))
    return sort_runs(
        [
            ExportRun(
                export_id, times.from_micros(run_time), times.from_micros(earliest)
            )
            for export_id, run_time, earliest in sizing.collect_control_rows(
                incremental_runs, "export runs"
            )
        ]
    )


def sort_runs(runs: Sequence[ExportRun]) -> list[ExportRun]:
    return sorted(runs, key=lambda run: (run.run_time, run.export_id))


def without_gaps(runs: Sequence[ExportRun]) -> list[ExportRun]:
    """Return the runs with contiguous windows, each starting where the previous one ended.

    Only writes older than a run's `earliest_restorable` can still be missed.
    """
    sorted_runs = sort_runs(runs)
    return sorted_runs[:1] + [
        replace(run, since=previous.run_time) for previous, run in pairwise(sorted_runs)
    ]


def find_uncovered_periods(
    runs: Sequence[ExportRun], since: datetime, until: datetime
) -> list[tuple[datetime, datetime]]:
    """Return the periods between `since` and `until` that no export window covers.

    Windows that end after `until` are ignored, because a later write to a key hides an earlier one.
    """
    gaps, covered_until = [], since
    for run in sorted(runs, key=lambda run: run.window_start):
        if max(covered_until, run.window_start) < run.run_time <= until:
            gaps.append((covered_until, run.window_start))
            covered_until = run.run_time
    return [
        (start, end) for start, end in [*gaps, (covered_until, until)] if start < end
    ]


def assign_export_windows(writes: DataFrame, runs: Sequence[ExportRun]) -> DataFrame:
    """Return one row per write and window containing it, tagged with the run's `export_id`."""
    windows = [(run.export_id, run.window_start, run.run_time) for run in runs]
    return _join_to_periods(writes, windows, "export_id string")


def compute_net_changes(
    base: DataFrame, writes: DataFrame, table: KeyValueTable, runs: Sequence[ExportRun]
) -> DataFrame:
    """Return one net change per run and key written in its window, with the old and new images.

    `writes` is the output of `writes.with_new_image` for writes after the `base` snapshot. Writes outside
    all windows are not exported, but still affect the old images. An image is the full row, including any
    undeclared attributes from the last put or the snapshot. The snapshot and older writes are prefiltered
    to the keys affected by the runs before any shuffle.

    The window bounds split the timeline into slices, and only a key's latest write per slice matters.
    One aggregation therefore leaves at most two rows per key and run, however often the key was written.
    """
    key_cols = table.key_columns
    undeclared = table.undeclared_columns
    write_time = col("write_time")
    bounds = sorted(
        {bound for run in runs for bound in (run.window_start, run.run_time)}
    ) or [times.EPOCH]
    writes_before_end = writes.filter(write_time < bounds[-1])
    affected_keys = writes_before_end.filter(write_time >= bounds[0]).select(*key_cols)

    slices = [
        (index, start, end) for index, (start, end) in enumerate(pairwise(bounds))
    ]
    last_non_null = (
        max_by(name, when(isnotnull(name), write_order())).alias(name)
        for name in undeclared
    )
    slice_states = (
        _join_to_periods(
            joins.bloom_prefilter(writes_before_end, affected_keys),
            slices,
            "slice int",
            how="left",
        )
        .groupBy(*key_cols, "slice")
        .agg(
            max_by(struct("write_time", "new_image"), write_order()).alias("last"),
            *last_non_null,
        )
        .select(*key_cols, "last.*", *undeclared)
    )
    synthetic_put = {"op": lit(PUT), "write_time": lit(None), "write_id": lit(None)}
    base_states = with_new_image(
        joins.bloom_prefilter(base, affected_keys).withColumns(synthetic_put), table
    )

    key_window = Window.partitionBy(*key_cols).orderBy("write_time")
    full_image = col("new_image")
    for name in undeclared:
        full_image = full_image.withField(
            name, last(name, ignorenulls=True).over(key_window)["value"]
        )
    transitions = (
        slice_states.unionByName(base_states.drop("write_id"))
        .withColumn("new_image", full_image)
        .withColumn("old_image", lag("new_image").over(key_window))
    )
    return (
        assign_export_windows(transitions, runs)
        .groupBy("export_id", *key_cols)
        .agg(
            F.max("write_time").alias("write_time"),
            max_by("new_image", "write_time").alias("new_image"),
            min_by("old_image", "write_time").alias("old_image"),
        )
        .filter(images.has_old() | images.has_new())
    )


def compute_window_gaps(
    writes: DataFrame, table: KeyValueTable, runs: Sequence[ExportRun]
) -> DataFrame:
    """Count the writes covered by each non-empty export window and those missed in the preceding gap."""
    non_empty_runs = [run for run in sort_runs(runs) if run.window_start < run.run_time]
    gap_starts = [run.window_start for run in non_empty_runs[:1]] + [
        run.run_time for run in non_empty_runs[:-1]
    ]
    periods, windows = [], []
    for run, previous_end in zip(non_empty_runs, gap_starts, strict=True):
        gap_start = min(previous_end, run.window_start)
        periods.append((run.export_id, False, run.window_start, run.run_time))
        periods.append((run.export_id, True, gap_start, run.window_start))
        gap_micros = times.to_micros(run.window_start - gap_start)
        windows.append((run.export_id, run.window_start, run.run_time, gap_micros))

    distinct_writes = writes.select(
        "write_id", "write_time", *table.key_columns
    ).distinct()
    is_missed = col("missed")
    counts = (
        _join_to_periods(distinct_writes, periods, "export_id string, missed boolean")
        .groupBy("export_id")
        .agg(
            count_if(~is_missed).alias("covered_writes"),
            count_if(is_missed).alias("missed_writes"),
            count_distinct(when(is_missed, struct(*table.key_columns))).alias(
                "missed_keys"
            ),
        )
    )
    schema = "export_id string, window_start timestamp, window_end timestamp, gap_micros bigint"
    windows_df = sizing.create_control_df(writes.sparkSession, windows, schema)
    return windows_df.join(counts, "export_id", "left").fillna(0)


def _join_to_periods(
    writes: DataFrame, periods: Sequence[tuple], label_schema: str, how: str = "inner"
) -> DataFrame:
    """Range-join writes to their `(*labels, start, end)` periods, using the day as an equi-join key.

    The broadcast side has one row per period and day, so its size is independent of the write volume.
    """
    write_time = col("write_time")
    join_condition = (
        (times.utc_day(write_time) == col("day"))
        & (write_time >= col("start"))
        & (write_time < col("end"))
    )
    periods_by_day = _explode_periods_by_day(writes.sparkSession, periods, label_schema)
    return writes.join(broadcast(periods_by_day), join_condition, how).drop(
        "day", "start", "end"
    )


def _explode_periods_by_day(
    spark: SparkSession, periods: Sequence[tuple], label_schema: str
) -> DataFrame:
    non_empty_periods = [period for period in periods if period[-2] < period[-1]]
    periods_df = sizing.create_control_df(
        spark, non_empty_periods, f"{label_schema}, start timestamp, end timestamp"
    )
    days = sequence(times.utc_day(col("start")), times.utc_day(col("end")))
    return periods_df.withColumn("day", explode(days))
