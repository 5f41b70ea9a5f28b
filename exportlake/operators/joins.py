"""Join helpers that handle data skew.

Adaptive query execution only splits a skewed join if both inputs come directly from a shuffle. Most
joins here have an aggregate on one side, so hot keys are detected and salted explicitly. These
helpers only affect the query plan, not the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from exportlake import sizing

SALT = "salt"

_PROBED_SHARE = 0.01
_FEWEST_PROBED_ROWS = 20
_BYTES_PER_FILTER_WORD = 32


class HotKeys:
    """Detect and salt values of the join key `on` that are too frequent in `rows` for a single task.

    Hot keys are detected once and can then salt any DataFrame with a similar key distribution.
    To avoid computing an expensive DataFrame just to sample it, pass its source table instead.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.on = list(on)
        self.parts_by_hash = {} if sizing.is_small(rows) else self._probe(rows)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to `lookup_df`, salting each hot key to split it across several tasks."""
        if not self.parts_by_hash:
            return rows.join(lookup_df, self.on, how)
        return (
            self.spread(rows)
            .join(self.replicate(lookup_df), [*self.on, SALT], how)
            .drop(SALT)
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a `SALT` column that distributes each hot key's rows across its salt buckets.

        The salt is deterministic, so a retried task salts its rows the same way. It includes the
        input partition id so that even identical rows are distributed.
        """
        if not self.parts_by_hash:
            return rows.withColumn(SALT, lit(0))
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return rows.withColumn(
            SALT, pmod(F.hash(*hashable_cols, spark_partition_id()), self._parts())
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once for every `SALT` value that `spread` assigns to that key."""
        if not self.parts_by_hash:
            return lookup_df.withColumn(SALT, lit(0))
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), self._parts() - 1)))

    def _probe(self, rows: DataFrame) -> dict[int, int]:
        """Map each hot key's hash to its number of salt buckets, which is a power of two.

        A key is hot if its share of a random sample exceeds half of an average shuffle partition.
        There are thus fewer than twice as many hot keys as partitions, regardless of data size.
        """
        max_hot_keys = 2 * sizing.get_shuffle_partitions(rows.sparkSession)
        sample = (
            rows.select(*self.on)
            .sample(_PROBED_SHARE, seed=0)
            .select(xxhash64(*self.on).alias("key"))
        )
        counts = dict(
            sample.rollup("key").count().orderBy(desc("count")).take(max_hot_keys + 1)
        )
        sample_size = counts.pop(None, 0)
        return {
            key_hash: 2 << (count * max_hot_keys // sample_size).bit_length()
            for key_hash, count in counts.items()
            if count >= _FEWEST_PROBED_ROWS and count * max_hot_keys > sample_size
        }

    def _parts(self) -> Column:
        hashes_by_buckets = defaultdict(list)
        for hot_hash, num_buckets in self.parts_by_hash.items():
            hashes_by_buckets[num_buckets].append(hot_hash)
        key_hash = xxhash64(*self.on)
        cases = (
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in hashes_by_buckets.items()
        )
        return coalesce(*cases, lit(1))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which has few rows per key.

    Broadcasts `lookup_df` if it is small; otherwise salts hot keys. `how` must be inner, left,
    left_semi or left_anti.
    """
    if sizing.table_fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    return HotKeys(rows, on).join(rows, lookup_df, how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner `lookup_join` for iterative algorithms where only the lookup side changes.

    Large `rows` are salted, shuffled and sorted once, then cached. They should be staged so that
    partitions are cheap to recompute after an executor is lost.
    """
    if sizing.is_small(rows):
        yield lambda lookup_df: rows.join(lookup_df, list(on))
        return
    hot_keys = HotKeys(rows, on)
    # Spark drops a constant salt from the join keys, which would reshuffle the cached rows in every iteration.
    join_keys = [*on, SALT] if hot_keys.parts_by_hash else list(on)
    cached_df = (
        hot_keys.spread(rows)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda lookup_df: cached_df.join(
            hot_keys.replicate(lookup_df), join_keys
        ).drop(SALT)
    finally:
        cached_df.unpersist()


def anti_join(rows: DataFrame, keys: DataFrame, unique: bool = False) -> DataFrame:
    """Return the `rows` whose key is not in `keys`. Small key sets are broadcast to avoid shuffling `rows`.

    Set `unique` to skip hot key detection when the key is unique in `rows`.
    """
    return _filter_by_keys(rows, keys, "left_anti", unique)


def semi_join(rows: DataFrame, keys: DataFrame, unique: bool = False) -> DataFrame:
    """Return the `rows` whose key is in `keys`, planned as in `anti_join`. Few unmatched rows are shuffled."""
    return _filter_by_keys(rows, keys, "left_semi", unique)


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop nearly all rows that would not match a later join to `keys`, without shuffling them.

    Builds a Bloom filter that always fits the broadcast limit: each key sets three bits in one of a
    fixed number of words. More keys only raise the false positive rate, which is about 1% at ten
    million keys. Rows with the same key are kept or dropped together.
    """
    num_words = sizing.broadcast_bytes(rows.sparkSession) // _BYTES_PER_FILTER_WORD
    if sizing.is_small(rows) or num_words < 1:
        return rows
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(key_hash, lit(num_words))
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") for shift in (46, 52, 58)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = (
        keys.groupBy(word_index).agg(bit_or(mask)).toDF("filter_word", "filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, unique: bool
) -> DataFrame:
    on = keys.columns
    if sizing.is_small(rows):
        return rows.join(
            keys if sizing.is_small(keys) else keys.distinct(), on, how
        ).select(rows.columns)
    if sizing.keys_fit_broadcast(keys):
        return rows.join(broadcast(keys), on, how).select(rows.columns)
    if how == "left_semi":
        rows = bloom_prefilter(rows, keys)
    filtered_df = (
        rows.join(keys.distinct(), on, how)
        if unique
        else HotKeys(rows, on).join(rows, keys.distinct(), how)
    )
    return filtered_df.select(rows.columns)
