"""Shared vector search helpers: input validation, sharding and searching shards with query blocks."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from secondsale.llm.arrays import ragged_indices
from secondsale.llm.shipping import ship_package
from secondsale.operators.ordered import top_k_per_group
from secondsale.sources.scratch import materialize

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
QUERIES_PER_BLOCK = 4096


@dataclass(frozen=True)
class PartitionedVectors:
    """Materialised vectors with a ``part`` column in ``[0, n_parts)``."""

    rows: DataFrame
    n_parts: int


def select_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str, component_type: str
) -> DataFrame:
    """Return ``vec_id, vector`` for rows with a non-null id and finite components, keeping the min vector per id."""
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        rows.filter(col(id_col).isNotNull() & is_finite)
        .groupBy(col(id_col).cast("long").alias("vec_id"))
        .agg(F.min(col(vector_col).cast(f"array<{component_type}>")).alias("vector"))
    )


def partition_vectors(vectors: DataFrame, rows_per_part: int) -> PartitionedVectors:
    """Hash-partition by id, so partitions stay balanced even when vectors are clustered or duplicated."""
    materialized = materialize(vectors)
    n_parts = max(1, math.ceil(materialized.count() / rows_per_part))
    return PartitionedVectors(
        materialized.withColumn(
            "part", pmod(xxhash64("vec_id"), lit(n_parts)).cast("int")
        ),
        n_parts,
    )


def search_shards(
    shards: DataFrame,
    shard_ids: range,
    queries: PartitionedVectors,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Run ``search_fn(shard, block)`` for each shard in ``shard_ids`` and each query block, and return the hits."""
    ship_package(shards.sparkSession)
    group_keys = ["shard", "block"]
    all_blocks = explode(sequence(lit(0), lit(queries.n_parts - 1)))
    all_shards = explode(sequence(lit(shard_ids[0]), lit(shard_ids[-1])))
    shard_rows = shards.filter(
        col("part").between(shard_ids[0], shard_ids[-1])
    ).withColumnRenamed("part", "shard")
    query_rows = queries.rows.withColumnRenamed("part", "block")
    return (
        shard_rows.withColumn("block", all_blocks)
        .groupBy(*group_keys)
        .cogroup(query_rows.withColumn("shard", all_shards).groupBy(*group_keys))
        .applyInArrow(
            lambda shard, block: search_fn(shard, block),
            f"query_id long, vec_id long, score {score_type}",
        )
    )


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    table_lengths = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = max(lengths.max(initial=1) for lengths in table_lengths)
    matrices = []
    for table, lengths in zip(tables, table_lengths):
        components = pc.list_flatten(table["vector"]).to_numpy()
        matrices.append(np.zeros((len(lengths), width), components.dtype))
        matrices[-1][ragged_indices(lengths)] = components
    return matrices


def inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_idx] . right[right_idx]``, summing in component order so equal vectors tie exactly."""
    return sum(a[left_idx] * b[right_idx] for a, b in zip(left.T, right.T))
