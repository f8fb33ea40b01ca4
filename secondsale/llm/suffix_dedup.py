"""Exact substring deduplication: use suffix sorting to remove passages that occur earlier in the corpus.

A *window* is the first ``min_bytes`` of a suffix, and its *anchor* (minimizer) is the minimum hash of its short
substrings. Equal windows have equal anchors, so anchors serve as the suffix array's bucket keys. Consecutive
windows usually share an anchor and are shuffled together as one *segment* of text.

1. Shuffle only the anchors first, to prune single-segment buckets that cannot contain a repeat.
2. Range-partition and sort the remaining segments, which splits even a skewed bucket into evenly sized batches.
3. Deep-shallow sort each batch: first the leading suffix of each segment, then all suffixes of the distinct
   segments. A window that equals its predecessor in the suffix array is a repeat.
4. Match the distinct windows of each batch's first and last bucket by fingerprint, as these may span batches.
5. Merge each document's repeats into spans.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    length,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from secondsale.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_slices,
    uint64_windows,
    mix64,
    ragged_indices,
    is_run_start,
)
from secondsale.llm.batches import to_binary_array, to_bytes_and_offsets
from secondsale.llm.columns import let, pack_columns, text_or_empty, unpack_columns
from secondsale.llm.shipping import ship_package
from secondsale.llm.suffix_sort import deep_shallow_sort
from secondsale.operators.joins import lookup_join
from secondsale.sources.scratch import materialize

MIN_BYTES = 100
SPANS_TYPE = "array<struct<start: long, end: long>>"

_WINDOW_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 10_000
# An anchor's status within a batch: its only occurrence, the first of several, or a later one.
_ONCE, _FIRST, _AGAIN = range(3)
# Rows with the same id are distinguished by ``variant``, a hash of their text.
_POSITION_KEY = ["id", "variant", "start"]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Add the maximal byte spans of each text covered by ``min_bytes``-long substrings that also start earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Matches are computed on
    the input text and may overlap, but never cross documents. Spans are sorted, half-open, 0-based UTF-8 byte ranges.

    Null, empty and short texts have no spans. Rows with the same id and text count as one document and get the same
    spans; other rows with the same id are ordered by a hash of their text. Rows with a null id are excluded from
    matching and have no spans. Other columns pass through, except that an existing ``output`` column is replaced.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    ship_package(docs.sparkSession)
    packed = pack_columns(docs, id=col(doc_id).cast("long"), variant=F.hash(text))
    with_id = packed.filter(col("id").isNotNull())
    duplicates = materialize(
        _exact_duplicate_spans(with_id, col("row")[text], min_bytes)
    )

    # All three consumers of the texts join on id and read full rows, so that they reuse this shuffle.
    by_id = with_id.repartition("id")
    unique_docs = (
        by_id.join(
            duplicates.groupBy("id").agg(collect_set("variant").alias("copied")),
            "id",
            "left",
        )
        .filter(col("copied").isNull() | ~array_contains("copied", col("variant")))
        .withColumn(
            "row_no",
            row_number().over(Window.partitionBy("id", "variant").orderBy(lit(0))),
        )
        .filter("row_no = 1")
        .drop("copied", "row_no")
    )
    segments = (
        unique_docs.join(_find_shared_anchors(unique_docs, text, min_bytes), "id")
        .sortWithinPartitions("id", "variant")
        .mapInArrow(
            partial(_cut_segments, text=text, min_bytes=min_bytes),
            "anchor long, id long, variant int, start long, bytes binary",
        )
    )
    spans = _merge_spans(
        _find_repeated_windows(segments, min_bytes).unionByName(duplicates)
    )

    variant_spans = F.filter("spans", lambda span: span.variant == col("variant"))
    empty_spans = array().cast(SPANS_TYPE)
    repeats = coalesce(
        transform(variant_spans, lambda span: span.dropFields("variant")), empty_spans
    )
    annotated = by_id.join(spans, "id", "left").select("row", repeats.alias("found"))
    return unpack_columns(
        annotated.union(packed.filter(col("id").isNull()).select("row", empty_spans)),
        {output: col("found")},
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, preserving all rows and other columns.

    A character split by a span boundary is removed entirely, as are replacement characters at the ends of
    each remaining slice. Texts without spans, including nulls, are unchanged.
    """
    packed = pack_columns(docs, doc_id=col(doc_id), text=col(text).cast("string"))
    packed = packed.withColumn("row", col("row").withField(f"`{text}`", lit("")))
    parts = _slices_outside_spans(col("text"), col("repeats"))
    cleaned = array_join(
        transform(parts, lambda part: btrim(make_valid_utf8(part), lit("\ufffd"))), ""
    )
    has_no_repeats = size("repeats") == 0
    return unpack_columns(
        find_repeats(packed, min_bytes),
        {text: when(has_no_repeats, col("text")).otherwise(cleaned)},
    )


def remaining_bytes(text: Column, spans: Column) -> Column:
    """Return the exact bytes outside the spans. The result may be invalid UTF-8."""
    return array_join(_slices_outside_spans(text, spans), "").cast("binary")


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    def extract_slices(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = spans["start"]
        return zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, nvl(end, length(data)) - start),
        )

    return let(text_or_empty(text).cast("binary"), extract_slices).cast("array<string>")


def _exact_duplicate_spans(docs: DataFrame, text: Column, min_bytes: int) -> DataFrame:
    """Return a full-text span for each text that also occurs under a smaller id. These skip suffix sorting."""
    hash_cols = {"text_hash": xxhash64(text), "text_check": xxhash64(lit(1), text)}
    hashed = materialize(
        docs.withColumns(hash_cols | {"end": octet_length(text).cast("long")})
        .filter(col("end") >= min_bytes)
        .drop("row")
    )
    duplicate_groups = (
        hashed.groupBy(*hash_cols)
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last")
    )
    duplicates = lookup_join(hashed, duplicate_groups, list(hash_cols), "inner").filter(
        "id > first"
    )
    return duplicates.select("id", "variant", lit(0).cast("long").alias("start"), "end")


def _find_shared_anchors(docs: DataFrame, text: str, min_bytes: int) -> DataFrame:
    """Return, for each id, the ``anchors`` whose bucket may contain a repeat."""
    # Sort deterministically so that a retried task sees the same batches.
    anchors = docs.sortWithinPartitions("id", "variant").mapInArrow(
        partial(_list_anchors, text=text, min_bytes=min_bytes),
        "anchor long, id long, seen byte",
    )
    # Avoid skew from frequent anchors: each batch sends one row to the anchor's group and salts the rest by id.
    anchor_window = Window.partitionBy("anchor", when(col("seen") == _AGAIN, col("id")))
    shared = anchors.withColumn("n", count("*").over(anchor_window)).filter(
        (col("n") > 1) | (col("seen") != _ONCE)
    )
    return (
        shared.repartition("id")
        .groupBy("id")
        .agg(collect_list("anchor").alias("anchors"))
    )


def _find_repeated_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return spans that together cover every window with an earlier occurrence."""
    candidates = (
        segments.repartitionByRange("anchor", *_POSITION_KEY)
        .sortWithinPartitions("anchor", *_POSITION_KEY)
        .mapInArrow(
            partial(_sort_suffixes, min_bytes=min_bytes),
            "id long, variant int, start long, end long, window_hash long, window_check long",
        )
    )
    is_repeat = col("window_hash").isNull()
    fingerprint_window = Window.partitionBy(
        nvl("window_hash", xxhash64(*_POSITION_KEY)), "window_check"
    ).orderBy(*_POSITION_KEY)
    ranked = candidates.withColumn("rank", rank().over(fingerprint_window))
    return ranked.filter(is_repeat | (col("rank") > 1)).select(*_POSITION_KEY, "end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted ``spans`` array for each id."""
    doc_window = Window.partitionBy("id", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = count_if(col("start") > col("reached")).over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.repartition("id")
        .withColumn("reached", prev_max_end)
        .withColumn("run", run_id)
        .groupBy("id", "variant", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("variant", "start", "end"))).alias("spans"))
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``start`` is a byte offset into the batch."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    may_repeat_itself: np.ndarray


def _build_segments(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> _Segments:
    """Assign each window that lies within one text to exactly one segment of at most ``min_bytes`` windows."""
    text_boundaries = np.sort(np.concatenate([offsets, offsets - min_bytes + 1]))
    chunk_runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for chunk_start in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        hashes, anchors = _window_anchors(
            data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + min_bytes - 1],
            min_bytes,
        )
        is_start = is_run_start(anchors)
        is_start[
            text_boundaries[
                slice(
                    *np.searchsorted(
                        text_boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        chunk_runs.append(
            (
                chunk_start + starts,
                anchors[starts],
                _has_repeated_anchor(anchors[starts], hashes),
            )
        )
    start, anchor, may_repeat = map(np.concatenate, zip(*chunk_runs))
    row = np.searchsorted(offsets, start, side="right") - 1
    n_windows = np.diff(start, append=len(data) - min_bytes + 1) * (
        start + min_bytes <= offsets[row + 1]
    )
    run, part = ragged_indices(-(-n_windows // min_bytes))
    part_offset = part * min_bytes
    part_size = np.minimum(n_windows[run] - part_offset, min_bytes)
    return _Segments(
        row[run],
        start[run] + part_offset,
        part_size,
        mix64(anchor[run]).view(np.int64),
        may_repeat[run],
    )


def _window_anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all substrings about a quarter of a window long, and the minimum hash in each window."""
    anchor_bytes = 8 * max(1, min_bytes // 32)
    limbs = np.array(uint64_windows(data))
    n_substrings = len(data) - anchor_bytes + 1
    hashes = limbs[:n_substrings] * GOLDEN_GAMMA
    for offset in range(8, anchor_bytes, 8):
        hashes ^= hashes >> 32
        hashes += limbs[offset : offset + n_substrings]
        hashes *= GOLDEN_GAMMA
    min_hashes = hashes
    n_covered = 1
    hashes_per_window = min_bytes - anchor_bytes + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return hashes, min_hashes


def _has_repeated_anchor(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag recurring anchors. A segment can contain equal windows only if its anchor occurs twice, as in "abab"."""
    candidate_hashes = np.sort(hashes.compress(hashes <= anchors.max()))
    return np.isin(anchors, candidate_hashes[~is_run_start(candidate_hashes)])


def _list_anchors(
    batches: Iterator[pa.RecordBatch], text: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = _build_segments(
            *to_bytes_and_offsets(batch["row"].field(text)), min_bytes
        )
        order = np.argsort(segments.anchor, kind="stable")
        anchor = segments.anchor[order]
        ids = batch["id"].to_numpy()[segments.row[order]]
        is_first = is_run_start(anchor)
        may_repeat = ~np.roll(is_first, -1) | segments.may_repeat_itself[order]
        status = np.select([~is_first, may_repeat], [_AGAIN, _FIRST], _ONCE).astype(
            np.int8
        )
        yield pa.record_batch({"anchor": anchor, "id": ids, "seen": status}).filter(
            is_run_start(anchor, ids)
        )


def _cut_segments(
    batches: Iterator[pa.RecordBatch], text: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, text_offsets = to_bytes_and_offsets(batch["row"].field(text))
        segments = _build_segments(data, text_offsets, min_bytes)
        shared_indices = np.flatnonzero(
            pc.is_in(segments.anchor, batch["anchors"].flatten())
        )
        for chunk_start in range(0, len(shared_indices), _SEGMENT_BATCH_SIZE):
            indices = shared_indices[chunk_start : chunk_start + _SEGMENT_BATCH_SIZE]
            row = segments.row[indices]
            start = segments.start[indices]
            lengths = segments.n_windows[indices] + min_bytes - 1
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "anchor": segments.anchor[indices],
                    "id": batch["id"].take(row),
                    "variant": batch["variant"].take(row),
                    "start": start - text_offsets[row],
                    "bytes": to_binary_array(
                        data[
                            np.arange(offsets[-1])
                            + np.repeat(start - offsets[:-1], lengths)
                        ],
                        offsets,
                    ),
                }
            )


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans and windows that need a cross-batch check. Input must be sorted by anchor and position."""
    for batch in batches:
        for chunk_start in range(0, batch.num_rows, _SEGMENT_BATCH_SIZE):
            yield from _find_batch_repeats(
                batch[chunk_start : chunk_start + _SEGMENT_BATCH_SIZE], min_bytes
            )


def _find_batch_repeats(
    batch: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    data, segment_offsets = to_bytes_and_offsets(batch["bytes"])
    bucket = np.cumsum(is_run_start(batch["anchor"].to_numpy()))
    lengths = np.diff(segment_offsets)

    def build_spans(
        segment: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        *fingerprint: np.ndarray,
    ) -> pa.RecordBatch:
        segment_start = batch["start"].to_numpy()[segment]
        span_cols = [
            batch["id"].take(segment),
            batch["variant"].take(segment),
            segment_start + start,
            segment_start + end,
        ]
        hash_cols = fingerprint or [pa.nulls(len(segment), pa.int64())] * 2
        return pa.record_batch(
            [*span_cols, *hash_cols],
            [*_POSITION_KEY, "end", "window_hash", "window_check"],
        )

    def flag_duplicates(
        starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        order, equals_predecessor = deep_shallow_sort(data, starts, ends, buckets)
        mask = np.zeros(len(order), bool)
        mask[order] = equals_predecessor
        return mask

    is_duplicate_segment = flag_duplicates(
        segment_offsets[:-1], segment_offsets[1:], bucket * 2 * min_bytes + lengths
    )
    yield build_spans(
        np.flatnonzero(is_duplicate_segment), 0, lengths[is_duplicate_segment]
    )

    segment, offset = ragged_indices(
        np.where(is_duplicate_segment, 0, lengths - min_bytes + 1)
    )
    window_starts = segment_offsets[segment] + offset
    is_repeat = flag_duplicates(
        window_starts, window_starts + min_bytes, bucket[segment]
    )
    run_offsets = np.append(
        np.flatnonzero(is_run_start(segment, is_repeat)), len(window_starts)
    )
    first = run_offsets[:-1][is_repeat[run_offsets[:-1]]]
    last = run_offsets[1:][is_repeat[run_offsets[:-1]]] - 1
    yield build_spans(segment[first], offset[first], offset[last] + min_bytes)

    unresolved = np.flatnonzero(~is_repeat & np.isin(bucket, bucket[[0, -1]])[segment])
    for chunk in np.split(
        unresolved, range(_WINDOW_BATCH_SIZE, len(unresolved), _WINDOW_BATCH_SIZE)
    ):
        fingerprint = [
            hash_slices(
                data, window_starts[chunk], window_starts[chunk] + min_bytes, seed
            ).view(np.int64)
            for seed in range(2)
        ]
        yield build_spans(
            segment[chunk], offset[chunk], offset[chunk] + min_bytes, *fingerprint
        )
