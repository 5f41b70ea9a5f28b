"""Exact substring deduplication: remove long byte strings that are repeated in a corpus (Lee et al., 2022).

An index of the whole corpus does not fit on one machine, so the corpus is sharded to co-locate equal strings.
A *window* is a substring of the minimum match length. Its *anchor* (a minimizer) is a shorter substring that
depends only on the window's bytes, and consecutive windows with the same anchor form a *segment*. Every window
belongs to exactly one segment, and equal windows have equal anchors. The steps are:

1. List segments by hash, without their bytes. Drop those whose anchor occurs only once, as they have no repeats.
2. Deduplicate segments, so that a passage with a million copies costs the same as one with two, and periodic
   text costs the same as a single period.
3. Fetch the bytes of the remaining segments and partition them by anchor into small shards. Compute matching
   statistics from a run-length index of each shard, and keep matches at least one window long.
4. Join the matched spans back to every occurrence of the segment.

A hot anchor, such as a common phrase, has too many distinct segments for one shard. These are processed recursively
as a separate corpus with longer anchors. An anchor as long as a window has only one distinct window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from exportlake.llm import columns
from exportlake.llm.arrays import RaggedArray, counts_to_parent_indices, run_start_mask
from exportlake.llm.columns import let
from exportlake.llm.run_length_index import RunLengthIndex
from exportlake.llm.workers import Batches, map_batches
from exportlake.operators import joins
from exportlake.staging import scratch_folder, stage

BYTES_PER_ANCHOR = 2_000_000

_BYTES_PER_SHARD = 48_000
_WINDOWS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_spans(documents: DataFrame, window: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that also occurs at another position.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but never cross
    document boundaries. All occurrences are removed. Returns `doc_id`, `n_bytes`, the maximal removed `spans`
    as half-open [`start`, `end`) ranges, and the `kept` bytes, which may begin or end in the middle of a
    multi-byte character.

    Null text is treated as empty, text shorter than `window` is unchanged, and long text is searched in full.
    Each input row produces one output row, even with a null id. A duplicate row counts as another occurrence
    of its text. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one byte.")
    anchor_lengths = sorted({max(window // 4, 1), max(window * 15 // 16, 1), window})
    texts = documents.select(
        columns.doc_id(),
        columns.row_key().alias("owner"),
        columns.text_or_empty().cast("binary").alias("text"),
    )
    with scratch_folder(documents.sparkSession) as scratch_dir:
        corpus = texts.select("owner", "text", lit(1).alias("copies"))
        spans = stage(_find_repeated_spans(corpus, window, anchor_lengths, scratch_dir))
    return joins.lookup_join(texts, spans, ["owner"], "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        when(isnull("spans"), col("text"))
        .otherwise(let(col("text"), _strip_spans))
        .alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], scratch_dir: str
) -> DataFrame:
    """Return the repeated `spans` of each `owner` that has any. Each `text` counts as `copies` occurrences."""
    occurrences = _locate_shared_anchors(texts, window, anchor_lengths[0], scratch_dir)
    # Cap the count at two, since further copies of a segment do not change which spans are repeated.
    segments = occurrences.groupBy("anchor", "digest", "length").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("owner", "start")).alias("source"),
    )
    segments = stage(segments, scratch_dir)

    span_dfs = []
    total_bytes = F.sum(col("length") * col("copies")).alias("load")
    n_shards = (segments.agg(total_bytes).first().load or 0) // _BYTES_PER_SHARD + 1
    if len(anchor_lengths) > 1:
        anchor_loads = segments.groupBy("anchor").agg(total_bytes)
        hot_anchors = stage(
            anchor_loads.filter(col("load") > BYTES_PER_ANCHOR).select("anchor"),
            scratch_dir,
        )
        if not hot_anchors.isEmpty():
            hot_segments = _attach_segment_text(
                joins.lookup_join(segments, hot_anchors, ["anchor"], "left_semi"), texts
            ).drop("anchor")
            span_dfs.append(
                _find_repeated_spans(
                    stage(hot_segments, scratch_dir),
                    window,
                    anchor_lengths[1:],
                    scratch_dir,
                )
            )
            segments = joins.lookup_join(segments, hot_anchors, ["anchor"], "left_anti")
    # Segments overlap, so they are several times the size of their texts. Shuffle them without staging:
    # a shuffle can spill, whereas a Parquet writer would buffer a whole row group in each task.
    sharded = (
        _attach_segment_text(segments, texts)
        .withColumn("shard", pmod("anchor", lit(n_shards)))
        .groupBy("shard")
    )
    span_dfs.append(
        sharded.applyInArrow(
            lambda shard: _find_long_matches(shard, window),
            f"owner string, spans {_SPANS_TYPE}",
        )
    )

    segment_spans = stage(joins.union_all(span_dfs).toDF("piece", "spans"), scratch_dir)
    keyed_occurrences = occurrences.select(
        "owner", "start", "overhang", _segment_key().alias("piece")
    )
    occurrence_spans = joins.lookup_join(keyed_occurrences, segment_spans, ["piece"])
    absolute_span = expr(
        "named_struct('start', start + span.start, 'end', start + span.end + overhang)"
    )
    return (
        occurrence_spans.withColumn("span", explode("spans"))
        .groupBy("owner")
        .agg(sort_array(collect_set(absolute_span)).alias("spans"))
        .withColumn("spans", let(col("spans"), _merge_spans))
    )


def _locate_shared_anchors(
    texts: DataFrame, window: int, anchor_length: int, scratch_dir: str
) -> DataFrame:
    """Return the positions of segments whose anchor occurs more than once."""
    occurrences = map_batches(
        texts.filter(length("text") >= window),
        partial(_generate_segments, window, anchor_length),
        "owner string, copies int, start long, length long, overhang long, anchor long, digest long, sightings long",
    )
    occurrences = stage(occurrences, scratch_dir)
    anchor_counts = occurrences.groupBy("anchor").agg(
        F.sum(col("sightings") * col("copies")).alias("sightings")
    )
    shared_anchors = stage(
        anchor_counts.filter("sightings > 1").select("anchor"), scratch_dir
    )
    return stage(
        joins.lookup_join(
            occurrences.drop("sightings"), shared_anchors, ["anchor"], "left_semi"
        ),
        scratch_dir,
    )


def _segment_key() -> Column:
    return concat_ws(":", F.hex("anchor"), F.hex("digest"))


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each segment's `text`, `anchor` and `copies`, with the segment key as `owner`."""

    def slice_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "text", substring(text, segment.start + 1, segment.length)
            ),
        )

    segment_struct = struct(
        _segment_key().alias("owner"), "anchor", "copies", "source.start", "length"
    )
    segments_by_owner = segments.groupBy("source.owner").agg(
        collect_list(segment_struct).alias("wanted")
    )
    source_texts = joins.bloom_prefilter(
        texts.select("owner", "text"), segments_by_owner.select("owner")
    )
    return (
        source_texts.dropDuplicates(["owner"])
        .join(segments_by_owner, "owner")
        .select(inline(let(col("text"), slice_segments)))
        .select("owner", "text", "copies", "anchor")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They are sorted and never nested, since they cover different windows."""
    first_spans = F.filter(
        spans, lambda span, i: coalesce(get(spans, i - 1).end < span.start, lit(True))
    )
    last_spans = F.filter(
        spans, lambda span, i: coalesce(span.end < get(spans, i + 1).start, lit(True))
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _strip_spans(text: Column) -> Column:
    starts = array_prepend(col("spans.end"), lit(0).cast("long"))
    ends = array_append(col("spans.start"), length(text).cast("long"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _generate_segments(window: int, anchor_length: int, batches: Batches) -> Batches:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        if segment_batches := [
            _extract_segments_in_range(batch, texts, *bounds, window, anchor_length)
            for bounds in _iter_chunk_ranges(texts, window)
        ]:
            yield pa.concat_batches(segment_batches)


def _iter_chunk_ranges(texts: RaggedArray, window: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of window start offsets, sized to bound memory and aligned to text boundaries where possible."""
    chunk_start = 0
    n_windows = len(texts.values) - window + 1
    while chunk_start < n_windows:
        limit = chunk_start + _WINDOWS_PER_CHUNK
        text_start = int(
            texts.offsets[np.searchsorted(texts.offsets, limit, "right") - 1]
        )
        chunk_end = min(text_start if text_start > chunk_start else limit, n_windows)
        yield chunk_start, chunk_end
        chunk_start = chunk_end


def _extract_segments_in_range(
    batch: pa.RecordBatch,
    texts: RaggedArray,
    chunk_start: int,
    chunk_end: int,
    window: int,
    anchor_length: int,
) -> pa.RecordBatch:
    """Return the segments of the windows starting in [`chunk_start`, `chunk_end`) of the concatenated `texts`."""
    anchor_positions = _find_anchor_positions(
        texts.values[chunk_start : chunk_end + window - 1], window, anchor_length
    )
    is_segment_start = run_start_mask(anchor_positions)
    is_segment_start[
        texts.offsets[slice(*np.searchsorted(texts.offsets, [chunk_start, chunk_end]))]
        - chunk_start
    ] = True
    starts = chunk_start + np.flatnonzero(is_segment_start)
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], chunk_end) + window - 1, texts.offsets[text_idx + 1]
    )
    has_full_window = ends - starts >= window
    starts = starts[has_full_window]
    ends = ends[has_full_window]
    text_idx = text_idx[has_full_window]
    anchor_starts = chunk_start + anchor_positions[starts - chunk_start]
    anchors = _hash_spans(texts.values, anchor_starts, anchor_starts + anchor_length)
    digests = _hash_spans(texts.values, starts, ends)

    # In periodic text the anchor's position keeps changing but its bytes do not. Collapse each run of identical
    # segments into the first, which counts as two copies and has its spans extended by `overhang`. The
    # differing segments at either end of the periodic region are merged into one segment per end.
    equals_previous = ~(run_start_mask(digests) | run_start_mask(text_idx))
    is_periodic = equals_previous | np.roll(equals_previous, -1)
    is_in_or_after_period = is_periodic | np.roll(is_periodic, 1)
    run_starts = np.flatnonzero(
        ~equals_previous
        & (run_start_mask(anchors) | run_start_mask(text_idx) | is_in_or_after_period)
    )
    run_lengths = np.diff(run_starts, append=len(starts))
    run_end_offsets = ends[run_starts + run_lengths - 1]
    is_periodic = is_periodic[run_starts]
    digests = digests[run_starts]
    starts = starts[run_starts]
    ends = np.where(is_periodic, ends[run_starts], run_end_offsets)
    text_idx = text_idx[run_starts]
    is_merged = (run_lengths > 1) & ~is_periodic
    digests[is_merged] = _hash_spans(texts.values, starts[is_merged], ends[is_merged])
    return pa.record_batch(
        {
            "owner": batch["owner"].take(text_idx),
            "copies": np.where(is_periodic, 2, batch["copies"].to_numpy()[text_idx]),
            "start": starts - texts.offsets[text_idx],
            "length": ends - starts,
            "overhang": run_end_offsets - ends,
            "anchor": anchors[run_starts],
            "digest": digests,
            "sightings": run_lengths,
        }
    )


def _find_anchor_positions(
    data: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Return each window's anchor offset: the leftmost position whose leading bytes have the minimum hash."""
    n_positions = len(data) - anchor_length + 1
    candidates_per_window = window - anchor_length + 1
    prefixes = np.ndarray(n_positions, "<u8", np.pad(data, (0, 8)), strides=(1,))
    position_mask = np.uint64((1 << n_positions.bit_length()) - 1)
    min_keys = (
        prefixes << 8 * max(8 - anchor_length, 0)
    ) * _HASH_MULTIPLIER & ~position_mask
    min_keys |= np.arange(n_positions, dtype=np.uint64)
    n_covered = 1
    while n_covered < candidates_per_window:
        step = min(n_covered, candidates_per_window - n_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered = n_covered + step
    return (min_keys & position_mask).view(np.int64)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array(
        [xxh3_64_intdigest(view[start:end]) for start, end in spans], np.uint64
    ).view(np.int64)


def _find_long_matches(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans covered by repeated windows in each segment of a shard."""
    segment_idx = counts_to_parent_indices(shard["copies"].to_numpy())
    strings = RaggedArray.of_bytes(shard["text"].take(segment_idx).combine_chunks())
    is_repeated = RunLengthIndex.of(strings).matching_statistics() >= window
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )

    string_starts = strings.offsets + np.arange(len(strings) + 1)
    string_idx = np.searchsorted(string_starts, run_starts, "right") - 1
    starts = run_starts - string_starts[string_idx]
    ends = run_ends - string_starts[string_idx] + window - 1
    in_first_copy = run_start_mask(segment_idx)[string_idx]
    matched_segments = segment_idx[string_idx[in_first_copy]]
    spans = pa.StructArray.from_arrays(
        [starts[in_first_copy], ends[in_first_copy]], ["start", "end"]
    )
    list_offsets = np.flatnonzero(run_start_mask(matched_segments))
    span_lists = pa.ListArray.from_arrays(
        np.append(list_offsets, len(matched_segments)), spans
    )
    return pa.table(
        {
            "owner": shard["owner"].take(matched_segments[list_offsets]),
            "spans": span_lists,
        }
    )
