"""Mixing sources to target weights by thresholds on a hash, with built-in functions only.

Every document draws a fixed *lot*. A source is taken whole as often as that fits its target, and once
more for the documents whose lot is below a threshold. The threshold is read off a histogram of words by
the lot's leading bits, and only the bucket in which the target falls is divided further. So documents
are never sorted, and a source of any size costs a few thousand sums.

A larger budget only raises thresholds, so the mix for a smaller budget is part of that for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from exportlake.llm import columns
from exportlake.operators import joins
from exportlake.staging import scratch_folder, stage

WORD = r"[^\x20\x09-\x0D]+"

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """The weight of each listed source. Others weigh nothing and are left out of the mix."""
    listed = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*listed, lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """`weights` over and over, for the sources in order of code point with null last."""
    position = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[position % len(weights)]


def allocate_budgets(
    documents: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """How much of each row the mix for each budget takes. A budget is a multiple of all words.

    The values of `source` share a budget by `weight`, an expression over one row per source. No source
    gets more than `max_repeats` times its size; what it cannot take is shared among the others. The words
    taken of a source miss its target by at most half of one document and half a word.

    The columns are `doc_id`, `size` in words, `source_size`, the source's `target`, the words `taken`
    with repeats counted, the number of `copies`, `source` and `budget`. They depend on `seed` and the
    rows, not on their order or partitions.

    A null or blank text has size 0, and a long one is taken whole or not at all. Null is a source like
    any other. Every row gives one row per budget, also with a null id; rows with the same id and text tie,
    and are taken together as one document. Other columns are ignored, and no rows give no rows.
    """
    sized = stage(_compute_document_sizes(documents, seed))
    plan = _build_sampling_plan(sized, weight, budgets, max_repeats)
    taken = (col("size") * _copy_count()).alias("taken")
    return joins.lookup_join(sized, plan, ["stratum"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken,
        _copy_count().alias("copies"),
        "source",
        "budget",
    )


def mix(
    documents: DataFrame,
    weight: Column,
    budget: float,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Each row, unchanged, as often as `allot` takes it for one budget."""
    with scratch_folder(documents.sparkSession) as scratch:
        plan = _build_sampling_plan(
            stage(_compute_document_sizes(documents, seed), scratch),
            weight,
            [budget],
            max_repeats,
        )
    rows = joins.lookup_join(
        columns.pack_rows(documents, _stratum_key(), _lot(seed)), plan, ["stratum"]
    )
    return rows.select(
        "row", explode(array_repeat(lit(0), _copy_count().cast("int")))
    ).select("row.*")


def _stratum_key() -> Column:
    """The source as a key that is never null."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "stratum"
    )


def _lot(seed: int) -> Column:
    drawn = xxhash64(lit(seed), columns.doc_id(), columns.text_or_empty())
    return shiftrightunsigned(drawn, 64 - _SAMPLING_HASH_BITS).alias("lot")


def _copy_count() -> Column:
    return col("passes") + (col("lot") < col("threshold")).cast("long")


def _compute_document_sizes(documents: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(columns.text_or_empty(), lit(WORD)).cast("long").alias("size")
    return documents.select(
        columns.doc_id(), col("source").cast("string"), _stratum_key(), _lot(seed), size
    )


def _build_sampling_plan(
    sized: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Per source and budget, the whole `passes` over the source and the `threshold` of the last, partial one."""
    if not budgets or min(budgets) < 0 or max_repeats < 0:
        raise ValueError(
            "Expected at least one budget, and no negative budget or number of repeats."
        )
    with scratch_folder(sized.sparkSession) as scratch:
        start = {
            "passes": expr("goal div greatest(source_size, 1)"),
            "missing": expr("goal % greatest(source_size, 1)"),
            "prefix": lit(0).cast("long"),
        }
        searches = (
            _compute_source_targets(sized, weight, budgets, max_repeats)
            .withColumn("goal", F.round("target").cast("long"))
            .withColumns(start)
            .withColumn("threshold", when(col("missing") == 0, col("prefix")))
        )
        levels = [stage(searches, scratch)]
        for bits_left in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
            unsettled = levels[-1].filter("threshold IS NULL")
            if unsettled.isEmpty():
                break
            levels.append(
                stage(_refine_threshold_searches(unsettled, sized, bits_left), scratch)
            )
        settled = joins.union_all(levels).filter("threshold IS NOT NULL")
        return stage(
            settled.select(
                "stratum", "budget", "source_size", "target", "passes", "threshold"
            )
        )


def _compute_source_targets(
    sized: DataFrame, weight: Column, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Each source's share of each budget. The windows here run over one row per source.

    Sources fill up in the order of capacity per weight. Supposing that those before some source are
    full gives a number of words per unit of weight for the rest; the true number is the largest of these.
    """
    sources = sized.groupBy("stratum", "source").agg(F.sum("size").alias("source_size"))
    share = col("weight")
    capacity = col("source_size") * max_repeats
    everything = Window.partitionBy("budget")
    filling = everything.orderBy(
        try_divide(capacity, share).asc_nulls_last(), "stratum"
    )
    emptying = everything.orderBy(
        try_divide(capacity, share).desc_nulls_first(), desc("stratum")
    )
    words = col("budget") * F.sum("source_size").over(everything)
    rate = try_divide(
        words - (F.sum(capacity).over(filling) - capacity), F.sum(share).over(emptying)
    )
    return (
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn("rate", coalesce(rate, lit(0.0)))
        .withColumn("target", least(capacity, share * F.max("rate").over(everything)))
        .select("stratum", "budget", "source_size", "target")
    )


def _refine_threshold_searches(
    searches: DataFrame, sized: DataFrame, bits_left: int
) -> DataFrame:
    """Narrow each search to the bucket, among the lots with its `prefix`, in which its `missing` words end.

    The search is over if that bucket has a single lot, which is taken if that comes closer to the target.
    """
    keys = ["stratum", "prefix"]
    prefix = shiftright("lot", bits_left).alias("prefix")
    lots = sized.filter("size > 0").select("stratum", prefix, "lot", "size")
    histogram = (
        joins.lookup_join(lots, searches.select(keys), keys, "left_semi")
        .groupBy(*keys, shiftright("lot", bits_left - _BUCKET_BITS).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("lowest"),
            F.max("lot").alias("highest"),
        )
    )
    words = col("words")
    missing = col("missing")
    lowest = col("lowest")
    before = (
        F.sum(words).over(Window.partitionBy("stratum", "budget").orderBy("bucket"))
        - words
    )
    is_settled = (lowest == col("highest")) | (missing == 0)
    threshold = when(is_settled, lowest + (2 * missing >= words).cast("long"))
    return (
        histogram.join(searches, keys)
        .withColumn("missing", missing - before)
        .filter((missing >= 0) & (missing < words))
        .withColumns({"prefix": col("bucket"), "threshold": threshold})
        .select(searches.columns)
    )
