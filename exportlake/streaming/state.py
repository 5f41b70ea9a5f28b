"""Table-backed state for streaming jobs, laid out so that a batch's cost is roughly proportional to its size.

Batches only append files. Rows that later batches look up are sorted by a numeric lookup key, `slot`, and
written in small Parquet pages. A batch with few keys reads only the matching pages. A larger batch scans its
slot range once and joins it to its broadcast keys. Either way, only rows relevant to the batch are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    row_number,
    unix_micros,
    xxhash64,
)

from exportlake import sizing
from exportlake.functions import times
from exportlake.operators import joins
from exportlake.sources.stored_table import StoredTable, TableVersion
from exportlake.staging import stage

ROWS_PER_PAGE = 128
MAX_PUSHDOWN_SLOTS = 512

_SLOT_COLUMN = "slot"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
_BYTES_PER_BROADCAST_SLOT = 32
_INITIAL = "initial"

# Clamp timestamps from a faulty clock to the first or last partition instead of creating one per date.
_MIN_PARTITION_DATE = date(2000, 1, 1)
_MAX_PARTITION_DATE = date(2100, 1, 1)

# Reduces rows to a smaller, equivalent set, such as the latest change or the sums per key.
CombineFn = Callable[[DataFrame], DataFrame]


def to_partition_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, clamped to the supported partition range."""
    day = times.utc_day(col(timestamp_col))
    return least(greatest(day, lit(_MIN_PARTITION_DATE)), lit(_MAX_PARTITION_DATE))


@dataclass(frozen=True)
class NewRecords:
    """A batch's previously unseen rows and their `write_date` partitions."""

    rows: DataFrame
    days: list[date]


class DeduplicatedLog:
    """A deduplicated log of rows with a `write_time`, partitioned by `write_date`.

    Duplicates have the same `write_time` however late they arrive, so it serves as the slot, and a batch is
    compared only with the partitions it touches. Every batch adds a folder to those partitions; a partition
    with `merge_after` folders is compacted into one.
    """

    def __init__(self, spark: SparkSession, location: str, merge_after: int = 32):
        self._table = StoredTable(
            spark, location, by="write_date", options=_SMALL_PAGE_OPTIONS
        )
        self._merge_after = merge_after

    def add(self, batch: DataFrame, batch_id: int) -> NewRecords:
        """Append and return a batch's new rows. Replaying the batch returns the same records."""
        dated_batch = batch.withColumn("write_date", to_partition_date("write_time"))
        candidates = dated_batch.withColumn("is_new", lit(True))
        version = self._table.current()
        if version is not None and version.batch_id != batch_id:
            days = sizing.collect_control_rows(
                dated_batch.select("write_date").distinct(), "days in a batch"
            )
            partition_rows = self._merge_crowded_days(version).read(
                day for (day,) in days
            )
            existing = _filter_by_batch_slots(
                partition_rows, self._slotted(dated_batch)
            ).drop(_SLOT_COLUMN)
            candidates = candidates.unionByName(
                existing.withColumn("is_new", lit(False))
            )
        added = self._table.append(
            self._arranged(self._unseen(candidates)), batch_id
        ).additions()
        return NewRecords(
            added.read().drop(_SLOT_COLUMN),
            [date.fromisoformat(day) for day in added.values],
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._table.read(days).drop(_SLOT_COLUMN)

    def _merge_crowded_days(self, version: TableVersion) -> TableVersion:
        days_to_compact = [
            day
            for day, folder_count in Counter(version.values).items()
            if folder_count >= self._merge_after
        ]
        if not days_to_compact:
            return version
        return self._table.replace_folders(
            self._arranged(
                sizing.repartition_for_write(
                    version.read(days_to_compact), "write_date"
                )
            )
        )

    @staticmethod
    def _unseen(candidates: DataFrame) -> DataFrame:
        """Deduplicate rows, keeping only those for which every occurrence has `is_new` set.

        The window sorts in the same order as the files, so deduplication and writing share one shuffle.
        Spark drops duplicates within each task before the shuffle, so a heavily duplicated row causes no skew.
        """
        other_columns = candidates.drop("write_date", "write_time", "is_new").columns
        dedup_window = Window.partitionBy(
            "write_date", "write_time", *other_columns
        ).orderBy("is_new")
        return (
            sizing.repartition_for_write(candidates, "write_date", regrouped=True)
            .withColumn("copy_no", row_number().over(dedup_window))
            .filter("copy_no = 1 AND is_new")
            .drop("copy_no", "is_new")
        )

    @staticmethod
    def _slotted(rows: DataFrame) -> DataFrame:
        return rows.withColumn(_SLOT_COLUMN, unix_micros("write_time"))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self._slotted(rows).sortWithinPartitions("write_date", "write_time")


class LayeredState:
    """State stored as an initial layer plus one layer per batch, with tiered compaction.

    Once a level has `merge_after` layers, they are compacted into one layer at the next level. This keeps
    the layer count low and rewrites each row only a few times. The initial layer is never rewritten.
    """

    _options: dict = {}

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: CombineFn,
        merge_after: int = 8,
    ):
        if merge_after < 2:
            raise ValueError("It takes at least two layers to merge.")
        self._table = StoredTable(spark, location, by="level", options=self._options)
        self._combine = combine
        self._merge_after = merge_after

    def exists(self) -> bool:
        return self._table.current() is not None

    def load(self, rows: DataFrame) -> None:
        """Initialize the state from already combined rows. Do nothing if the table exists."""
        if not self.exists():
            self._table.replace(self._layer(rows, _INITIAL))

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append and return a batch's combined rows. A batch stored before a restart is not written again."""
        version = self._table.current()
        if version is not None and version.batch_id != batch_id:
            self._merge_full_levels(version)
        return _drop_internal_columns(
            self._table.append(self._layer(self._combine(rows), 0), batch_id)
            .additions()
            .read()
        )

    def read(self) -> DataFrame:
        """Return the rows of all layers without combining them."""
        return _drop_internal_columns(self._table.read())

    def initial_and_added(self) -> tuple[DataFrame, DataFrame]:
        version = self._table.current()
        return _drop_internal_columns(version.read([_INITIAL])), _drop_internal_columns(
            version.read(set(version.values) - {_INITIAL})
        )

    def _merge_full_levels(self, version: TableVersion) -> None:
        for level in count():
            if version.values.count(str(level)) < self._merge_after:
                return
            compacted = self._combine(_drop_internal_columns(version.read([level])))
            version = self._table.append(
                self._layer(compacted, level + 1), instead_of=[level]
            )

    def _layer(self, rows: DataFrame, level: int | str) -> DataFrame:
        return rows.withColumn("level", lit(str(level)))


class KeyedLayeredState(LayeredState):
    """A `LayeredState` that supports lookups by key. A row's slot is a hash of its `key` columns."""

    _options = _SMALL_PAGE_OPTIONS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        combine: CombineFn,
        **options,
    ):
        super().__init__(spark, location, combine, **options)
        self._key = key

    def of_keys(self, rows: DataFrame) -> DataFrame:
        """Return all stored rows for the keys in `rows`. Hash collisions may add rows for other keys."""
        return _drop_internal_columns(
            _filter_by_batch_slots(self._table.read(), self._slotted(rows))
        )

    def before_last_batch(self) -> DataFrame:
        """Return the result of `of_keys` for the last batch, as it was before that batch was added."""
        version = self._table.current()
        return _drop_internal_columns(
            _filter_by_batch_slots(
                version.without_additions().read(), version.additions().read()
            )
        )

    def _slotted(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_SLOT_COLUMN, xxhash64(*self._key))

    def _layer(self, rows: DataFrame, level: int | str) -> DataFrame:
        return super()._layer(self._slotted(rows), level).orderBy("level", _SLOT_COLUMN)


def _drop_internal_columns(state: DataFrame) -> DataFrame:
    return state.drop("level", _SLOT_COLUMN)


def _filter_by_batch_slots(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the rows of `state` whose slot appears in `batch`.

    If there are too many slots for one broadcast, they are split into ranges that fit. Each range is looked
    up in a separate job, which reads only the files for that range.
    """
    batch_slots = batch.select(_SLOT_COLUMN).distinct()
    collected_slots = sorted(
        slot for (slot,) in batch_slots.take(MAX_PUSHDOWN_SLOTS + 1)
    )
    if len(collected_slots) <= MAX_PUSHDOWN_SLOTS:
        return state.filter(_build_slot_predicate(collected_slots))
    slots_per_broadcast = (
        sizing.broadcast_bytes(batch.sparkSession) // _BYTES_PER_BROADCAST_SLOT
    )
    if slots_per_broadcast < MAX_PUSHDOWN_SLOTS:
        return state.join(batch_slots, _SLOT_COLUMN, "left_semi").select(state.columns)

    batch_slots = stage(batch_slots)
    num_slots, min_slot, max_slot = batch_slots.agg(
        F.count("*"), F.min(_SLOT_COLUMN), F.max(_SLOT_COLUMN)
    ).first()
    num_ranges = -(-num_slots // slots_per_broadcast)
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        map(
            int,
            batch_slots.approxQuantile(_SLOT_COLUMN, probabilities, 0.05 / num_ranges),
        )
        if probabilities
        else []
    )
    matches = []
    for low, high in pairwise(sorted([min_slot - 1, *boundaries, max_slot])):
        in_range = f"{_SLOT_COLUMN} > {low} AND {_SLOT_COLUMN} <= {high}"
        matches.append(
            stage(
                state.filter(in_range).join(
                    broadcast(batch_slots.filter(in_range)), _SLOT_COLUMN, "left_semi"
                )
            )
        )
    return joins.union_all(matches).select(state.columns)


def _build_slot_predicate(slots: list[int]) -> str:
    """Build a balanced OR tree of equalities. Parquet prunes pages per equality, but only by min/max for a long IN."""
    if len(slots) < 2:
        return f"{_SLOT_COLUMN} = {slots[0]}L" if slots else "false"
    middle = len(slots) // 2
    return f"({_build_slot_predicate(slots[:middle])} OR {_build_slot_predicate(slots[middle:])})"
