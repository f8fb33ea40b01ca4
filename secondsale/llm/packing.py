"""Pack documents into training sequences using best-fit bin packing in bulk-synchronous steps.

A piece is a contiguous slice of a document's tokens, and a gap is the remaining capacity of a sequence.
Each step processes all unassigned pieces and all gaps at once:

1. Open new sequences based on a lower bound on the number still required.
2. Range-partition and sort pieces and gaps together by descending size.
3. Match pieces to gaps. A sequential sweep would push each gap onto a stack, and each piece would pop the
   smallest free gap that fits it. A running total computes each row's stack depth without building the
   stack, and each piece is matched to the preceding gap at the same depth. Pieces competing for the same
   gap are prioritized by descending length, then by rank, and the rest get the next larger gaps.
4. Subtract the assigned lengths from the gaps and materialize the remaining state for the next step.

Each task holds at most one range of the sorted rows, even when piece lengths are heavily skewed.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from secondsale.llm.arrays import ragged_indices
from secondsale.llm.batches import to_binary_array, iter_chunks
from secondsale.llm.columns import pack_columns, text_or_empty, unpack_columns
from secondsale.llm.shipping import ship_package
from secondsale.llm.token_ids import TokenEncoder
from secondsale.operators.ordered import with_running_totals
from secondsale.session import choose_task_count
from secondsale.sources.scratch import materialize

CAPACITY = 4096
# Number of initial steps that open only half of the required sequences, but at least one per piece longer than
# half the capacity. Most sequences then fill up while all piece lengths are available, and few rely on leftovers.
GRADUAL_STEPS = 4
_CHUNK_BYTES = 2 << 20
_MIN_ROWS_PER_FILE = 20_000


def split_into_pieces(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = CAPACITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document and split those longer than ``capacity`` into full pieces and a remainder.

    Each piece has its index and ``start`` offset within the document, its ``length``, and its ``token_ids`` as
    little-endian 32-bit integers. Null or empty text yields one piece containing only the end token. Each row
    is split independently, even if its ID is null or duplicated. Other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                token_ids, doc_offsets = encoder(texts)
                doc_idx, piece_idx = ragged_indices(
                    -(-np.diff(doc_offsets) // capacity)
                )
                piece_offsets = np.append(
                    doc_offsets[doc_idx] + capacity * piece_idx, len(token_ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": capacity * piece_idx,
                        "length": np.diff(piece_offsets),
                        "token_ids": to_binary_array(token_ids, piece_offsets),
                    }
                )
                row_offset += len(texts)

    ship_package(docs.sparkSession)
    input_df = docs.select(
        col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    return input_df.mapInArrow(
        split_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    length: str = "length",
    keys: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Sequences are filled contiguously from offset 0.

    Ties in length are broken by a hash of ``keys``, so the result does not depend on input partitioning.
    Duplicate rows are assigned separately. A piece whose length is null or outside 1 to ``capacity`` gets
    nulls. Existing ``sequence_id`` and ``offset`` columns are overwritten, and all other columns pass through.
    """
    indexed_df = materialize(
        pack_columns(
            pieces,
            size=col(length).cast("long"),
            rank=xxhash64(*keys),
            id=monotonically_increasing_id(),
        )
    )
    state = indexed_df.filter(col("size").between(1, capacity)).select(
        lit(True).alias("is_piece"), "size", "rank", "id"
    )
    assigned_dfs = [
        state.limit(0).select("size", "rank", "id", col("id").alias("sequence_id"))
    ]
    n_sequences = 0
    for step in itertools.count():
        n_pieces, n_gaps = _count_by_size(state, capacity)
        if not n_pieces.any():
            break
        min_length, max_length = np.flatnonzero(n_pieces)[[0, -1]].tolist()
        n_new = min_new_sequences(n_pieces, n_gaps)
        if step < GRADUAL_STEPS:
            n_new = max((n_new + 1) // 2, int(n_pieces[capacity // 2 + 1 :].sum()))
        first_new_id = n_sequences
        n_sequences = n_sequences + n_new
        new_gaps = pieces.sparkSession.range(first_new_id, n_sequences).select(
            lit(False).alias("is_piece"),
            lit(capacity).cast("long").alias("size"),
            col("id").alias("rank"),
            "id",
        )
        candidates = state.filter(col("size") >= min_length).unionByName(new_gaps)
        # Later steps have few rows, so scale the file count to avoid writing many small files.
        n_files = choose_task_count(
            pieces.sparkSession, int(n_pieces.sum() + n_gaps.sum()), _MIN_ROWS_PER_FILE
        )
        step_result = materialize(
            _sweep(_replicate_gaps(candidates, max_length)).coalesce(n_files)
        )
        assigned_dfs.append(
            step_result.filter(col("sequence_id").isNotNull()).drop("is_piece")
        )
        state = step_result.filter(col("sequence_id").isNull()).drop("sequence_id")

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "rank", "id"
    )
    offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    assignments = reduce(DataFrame.unionByName, assigned_dfs).select(
        "id", "sequence_id", offset.alias("offset")
    )
    return unpack_columns(
        indexed_df.join(assignments, "id", "left"),
        {name: col(name) for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            array_join(col("pieces.token_ids").cast("array<string>"), "")
            .cast("binary")
            .alias("token_ids"),
        )
    )


def min_new_sequences(n_pieces: np.ndarray, n_gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences required, given piece and gap counts by size.

    Pieces of at least a given size fit only in gaps of at least that size. For each size, this gives one
    bound on the token count and one on the piece count.
    """
    capacity = len(n_pieces) - 1
    sizes = np.arange(capacity + 1)

    def suffix_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    excess_tokens = suffix_sum((n_pieces - n_gaps) * sizes)
    gap_suffix_sums = suffix_sum(n_gaps)
    excess_pieces = suffix_sum(n_pieces)[1:] - [
        gap_suffix_sums[size::size].sum() for size in sizes[1:]
    ]
    return int(
        max(
            0,
            -(-excess_tokens.max() // capacity),
            -(-excess_pieces // (capacity // sizes[1:])).min(),
        )
    )


def _count_by_size(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    n_pieces, n_gaps = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in state.groupBy("is_piece", "size").count().collect():
        (n_pieces if is_piece else n_gaps)[size] = count
    return n_pieces, n_gaps


def _replicate_gaps(state: DataFrame, max_length: int) -> DataFrame:
    """Replicate each gap once per piece it is guaranteed to fit, so one step can assign it several short pieces."""
    gap_sizes = sequence(
        "size", least("size", lit(max_length)), lit(-max_length).cast("long")
    )
    return state.withColumn(
        "size", explode(when(col("is_piece"), array("size")).otherwise(gap_sizes))
    )


def _sweep(offers: DataFrame) -> DataFrame:
    """Return each piece with its assigned ``sequence_id``, if any, and each gap with its remaining size."""
    is_piece = col("is_piece")
    stack_ops = offers.withColumns(
        {"descending": -col("size"), "push": when(is_piece, -1).otherwise(1)}
    )
    totals_df = with_running_totals(
        stack_ops, [], ["descending", "is_piece", "rank", "id"], ["push"]
    )
    # Each stack depth is crossed at most twice per size, which bounds the size of the window partitions.
    depth_window = Window.partitionBy(
        col("running_push") + is_piece.cast("int")
    ).orderBy("descending", "is_piece")
    prev_gap_id = lag(when(~is_piece, col("id"))).over(depth_window)
    next_piece_size = lead(when(is_piece, col("size")).otherwise(0), default=0).over(
        depth_window
    )
    return (
        totals_df.select(
            "is_piece",
            "size",
            "rank",
            "id",
            prev_gap_id.alias("won"),
            next_piece_size.alias("taken"),
        )
        .groupBy("is_piece", "rank", "id")
        .agg(
            (F.max("size") - F.sum("taken")).alias("size"),
            F.max("won").alias("sequence_id"),
        )
    )
