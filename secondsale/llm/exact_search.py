"""Exact top-k search by inner product: branch and bound on a ball tree per shard (Ram and Gray, 2012).

``query . centre + |query| * radius`` is an upper bound on the score of any vector in a ball. Each shard
visits balls in descending order of that bound, and prunes a ball for a query whose current k-th score is
higher. This threshold is also shared across shards: they are searched in waves of increasing size, each
seeded with the k-th scores from all earlier waves. Later shards therefore return very few hits, even when
little can be pruned.

Vectors hold integers, as in a quantised index, so scores and ties are exact.
"""

import heapq
import itertools
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, transform, when
from pyspark.sql.types import IntegralType

from secondsale.llm.vectors import (
    QUERIES_PER_BLOCK,
    top_k_hits,
    partition_vectors,
    to_padded_matrices,
    select_valid_vectors,
    search_shards,
)
from secondsale.sources.scratch import materialize

SHARD_ROWS = 32_768
LEAF_ROWS = 256
WAVE_GROWTH = 8

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Tolerance relative to the vector norms, well above the rounding error of a bound.
_BOUND_TOLERANCE = 1e-9


def quantize(vector: Column, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``. Non-finite components become null."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < float("inf"), floor(scale * x)),
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` hits by inner product (all, if fewer) as ``query_id, rank, vec_id, score``.

    Ties are broken by the smaller id. In both tables, rows with a null id, vector or component are dropped,
    and the rest are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. Other columns are ignored.
    """
    if not all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    ):
        raise TypeError(f"{vector} must hold integers; see quantize")
    shards = partition_vectors(
        select_valid_vectors(vectors, vec_id, vector, "long"), shard_rows
    )
    blocks = partition_vectors(
        select_valid_vectors(queries, vec_id, vector, "long"), queries_per_block
    )
    search = partial(_search_shard, k=k, skip_own_id=skip_own_id)

    wave = range(1)
    hits = top_k_hits(search_shards(shards.rows, wave, blocks, search, "long"), k)
    while wave := range(wave.stop, min(WAVE_GROWTH * wave.stop, shards.n_parts)):
        hits = materialize(hits)
        thresholds = hits.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS kth_score", "vec_id AS kth_id"
        )
        seeded_blocks = replace(
            blocks, rows=blocks.rows.join(thresholds, "vec_id", "left")
        )
        hits = top_k_hits(
            search_shards(shards.rows, wave, seeded_blocks, search, "long").unionByName(
                hits.drop("rank")
            ),
            k,
        )
    return hits


@dataclass(frozen=True)
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]

    @classmethod
    def around(
        cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "Ball":
        """Build a ball tree by bisecting the rows along the axis between two distant pivots, down to leaf size."""
        ball_points = points[rows].astype(np.float64)
        centre = ball_points.mean(axis=0)
        distances = np.linalg.norm(ball_points - centre, axis=1)
        children = ()
        if len(rows) > leaf_rows:
            pivot_a = ball_points[distances.argmax()]
            pivot_b = ball_points[
                np.linalg.norm(ball_points - pivot_a, axis=1).argmax()
            ]
            sorted_rows = rows[
                np.argsort(ball_points @ (pivot_a - pivot_b), kind="stable")
            ]
            children = tuple(
                cls.around(points, child_rows, leaf_rows)
                for child_rows in np.array_split(sorted_rows, 2)
            )
        return cls(
            rows,
            centre,
            distances.max()
            + _BOUND_TOLERANCE * (distances.max() + np.linalg.norm(centre)),
            children,
        )


class TopKResults:
    """The running top ``k`` per query. Every slot is initialised to the shared k-th result, which a hit must beat."""

    def __init__(self, kth_scores: np.ndarray, kth_ids: np.ndarray, k: int) -> None:
        self.scores = np.repeat(kth_scores[:, None], k, axis=1)
        self.ids = np.repeat(kth_ids[:, None], k, axis=1)

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray | bool,
    ) -> None:
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        k = self.ids.shape[1]
        row, column = np.nonzero(
            ((scores > kth_score) | (scores == kth_score) & (ids < kth_id)) & allowed
        )
        updated_idx = np.unique(query_idx[row])
        all_query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx[row]])
        all_scores = np.concatenate(
            [self.scores[updated_idx].ravel(), scores[row, column]]
        )
        all_ids = np.concatenate([self.ids[updated_idx].ravel(), ids[column]])
        order = np.lexsort((all_ids, ~all_scores, all_query_idx))
        top_k_idx = order[
            np.searchsorted(all_query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = (
            all_scores[top_k_idx],
            all_ids[top_k_idx],
        )


def branch_and_bound(
    tree: Ball,
    ids: np.ndarray,
    points: np.ndarray,
    queries: np.ndarray,
    own_ids: np.ndarray | None,
    top_k: TopKResults,
) -> int:
    """Search the tree for a block of queries, updating ``top_k`` in place. Return the number of scores computed."""
    float_queries = queries.astype(np.float64)
    query_norms = np.linalg.norm(float_queries, axis=1)
    heap = []
    tie_breaker = itertools.count()
    n_scores = 0

    def enqueue(ball: Ball, active_idx: np.ndarray) -> None:
        bounds = (
            float_queries[active_idx] @ ball.centre
            + query_norms[active_idx] * ball.radius
        )
        heapq.heappush(
            heap,
            (
                -bounds.max(),
                next(tie_breaker),
                ball,
                active_idx,
                np.maximum(bounds, _LOWEST),
            ),
        )

    enqueue(tree, np.arange(len(queries)))
    while heap:
        _, _, ball, active_idx, bounds = heapq.heappop(heap)
        active_idx = active_idx[bounds >= top_k.scores[active_idx, -1]]
        if not len(active_idx):
            continue
        for child in ball.halves:
            enqueue(child, active_idx)
        if not ball.halves:
            allowed = own_ids is None or own_ids[active_idx, None] != ids[ball.rows]
            top_k.offer(
                active_idx,
                ids[ball.rows],
                _exact_inner_products(queries[active_idx], points[ball.rows]),
                allowed,
            )
            n_scores += len(active_idx) * len(ball.rows)
    return n_scores


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using fast doubles if partial sums stay below 2 ** 53 and Python ints otherwise."""
    left = queries.astype(np.float64)
    right = points.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**53:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ points.astype(object).T, _LOWEST, _HIGHEST
    ).astype(np.int64)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    def get_column_or_default(name: str, default: int) -> np.ndarray:
        return (
            block[name].fill_null(default).to_numpy()
            if name in block.schema.names
            else np.full(len(block), default)
        )

    kth_scores = get_column_or_default("kth_score", _LOWEST)
    kth_ids = get_column_or_default("kth_id", _HIGHEST)
    query_ids = block["vec_id"].to_numpy()
    top_k = TopKResults(kth_scores, kth_ids, k)
    if len(shard) and len(block):
        points, queries = to_padded_matrices(shard, block)
        tree = Ball.around(points, np.arange(len(points)))
        branch_and_bound(
            tree,
            shard["vec_id"].to_numpy(),
            points,
            queries,
            query_ids if skip_own_id else None,
            top_k,
        )
    hits = np.nonzero(
        (top_k.scores != kth_scores[:, None]) | (top_k.ids != kth_ids[:, None])
    )
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": top_k.ids[hits],
            "score": top_k.scores[hits],
        }
    )
