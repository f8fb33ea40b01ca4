"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

The index is stored as a table with one row per node, so it can be built once and searched by later jobs.
Edges connect vectors by cosine similarity, while traversal ranks nodes by raw inner product. Each block
of queries runs a beam search on every shard, and the candidates are scored exactly and merged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from secondsale.llm.arrays import lengths_to_offsets, ragged_indices
from secondsale.llm.batches import to_list_array
from secondsale.llm.pruned_graph import GraphSettings, build_graph, find_nearest_nodes
from secondsale.llm.shipping import ship_package
from secondsale.llm.vectors import (
    HITS_SCHEMA,
    QUERIES_PER_BLOCK,
    top_k_hits,
    partition_vectors,
    inner_products,
    to_padded_matrices,
    select_valid_vectors,
    search_shards,
)
from secondsale.sources.folder import Folder

SHARD_ROWS = 8_192
BEAM_WIDTH = 100
NODE_SCHEMA = (
    "part int, node long, vec_ids array<long>, vector array<double>, edges array<int>"
)


@dataclass(frozen=True)
class GraphIndex:
    """A persistent, sharded graph index for approximate nearest neighbour search.

    Indexed rows and queries are dropped if the id is null or the vector is null, zero or non-finite. Rows
    are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Other columns are
    ignored, and an empty table produces no hits.
    """

    folder: Folder

    def build(
        self,
        vectors: DataFrame,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        settings: GraphSettings = GraphSettings(),
        shard_rows: int = SHARD_ROWS,
    ) -> "GraphIndex":
        """Index every row. Duplicate vectors in a shard share a node. The folder must not already contain an index."""
        ship_package(vectors.sparkSession)
        shards = partition_vectors(
            _filter_nonzero_vectors(vectors, vec_id, vector), shard_rows
        )
        # Building is expensive relative to the input size, so give each shard its own task, however small.
        by_shard = shards.rows.repartitionById(shards.n_parts, "part").groupBy("part")
        nodes = by_shard.applyInArrow(
            lambda shard: _build_shard(shard, settings), NODE_SCHEMA
        )
        nodes.write.parquet((self.folder / "nodes").path)
        self.folder.write_record("index", {"n_shards": shards.n_parts})
        return self

    def search(
        self,
        queries: DataFrame,
        k: int,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        skip_own_id: bool = True,
        beam: int = BEAM_WIDTH,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours (all, if fewer) as ``query_id, rank, vec_id, score``.

        The score is the double-precision inner product of the original vectors, with ties broken by the
        smaller id. A wider ``beam`` improves recall but takes longer.
        """
        n_shards = self.folder.require_record("index")["n_shards"]
        nodes = self.folder.spark.read.schema(NODE_SCHEMA).parquet(
            (self.folder / "nodes").path
        )
        blocks = partition_vectors(
            _filter_nonzero_vectors(queries, vec_id, vector), queries_per_block
        )
        search = partial(
            _search_shard, k=k, beam=max(beam, 2 * k), skip_own_id=skip_own_id
        )
        return top_k_hits(
            search_shards(nodes, range(n_shards), blocks, search, "double"), k
        )


def _filter_nonzero_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    return select_valid_vectors(
        df.filter(exists(vector, lambda x: x != 0)), vec_id, vector, "double"
    )


def _normalize_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return float32 vectors scaled so that the largest norm is 1 or, with ``axis=1``, every norm is 1."""
    vectors = vectors / np.abs(vectors).max(axis=axis, keepdims=True)
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True).max(axis=axis, keepdims=True)
    ).astype(np.float32)


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("vec_id")
    distinct, inverse_idx = np.unique(
        to_padded_matrices(shard)[0], axis=0, return_inverse=True
    )
    # High-norm vectors dominate inner products. Insert them first so they become the graph's entry points and hubs.
    tie_breaker = np.random.default_rng(settings.seed).permutation(len(distinct))
    order = np.lexsort(
        (tie_breaker, -np.linalg.norm(_normalize_vectors(distinct), axis=1).round(3))
    )
    vectors = distinct[order]
    node_idx = np.argsort(order)[inverse_idx]
    edges = build_graph(_normalize_vectors(vectors, axis=1), settings)
    row_offsets = np.arange(len(vectors) + 1)
    return pa.table(
        {
            "part": shard["part"][: len(vectors)],
            "node": row_offsets[:-1],
            "vec_ids": to_list_array(
                shard["vec_id"].to_numpy()[np.argsort(node_idx, kind="stable")],
                lengths_to_offsets(np.bincount(node_idx)),
            ),
            "vector": to_list_array(vectors.ravel(), row_offsets * vectors.shape[1]),
            "edges": to_list_array(edges.ravel(), row_offsets * edges.shape[1]),
        }
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, k: int, beam: int, skip_own_id: bool
) -> pa.Table:
    if not (len(nodes) and len(block)):
        return HITS_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    query_ids = block["vec_id"].to_numpy()
    vectors, queries = to_padded_matrices(nodes, block)
    edges = pc.list_flatten(nodes["edges"]).to_numpy().reshape(len(nodes), -1)
    candidates = find_nearest_nodes(
        _normalize_vectors(vectors), edges, _normalize_vectors(queries, axis=1), beam
    )
    query_idx = np.nonzero(candidates >= 0)[0]
    node_idx = candidates[candidates >= 0]
    scores = inner_products(queries, vectors, query_idx, node_idx)

    # Each node's ids are sorted in ascending order, so only the first k + 1 can survive tie-breaking.
    node_vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1).take(
        node_idx
    )
    hit_idx = pc.list_parent_indices(node_vec_ids).to_numpy()
    ids = node_vec_ids.flatten().to_numpy()
    order = np.lexsort((ids, -scores[hit_idx], query_idx[hit_idx]))
    if skip_own_id:
        order = order[ids[order] != query_ids[query_idx[hit_idx[order]]]]
    top_k_idx = order[ragged_indices(np.bincount(query_idx[hit_idx[order]]))[1] < k]
    return pa.table(
        [
            query_ids[query_idx[hit_idx[top_k_idx]]],
            ids[top_k_idx],
            scores[hit_idx[top_k_idx]],
        ],
        schema=HITS_SCHEMA,
    )
