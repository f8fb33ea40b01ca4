"""Distributed training for random forests whose trees scale with the data and do not fit on one machine.

Large nodes are split level by level, using label histograms computed per task and aggregated in a shuffle.
Once a node's rows fit in a single task, they are shuffled to it, and it builds the whole subtree and scores them.
The driver holds only the nodes above the subtrees. See Panda et al., "PLANET: Massively Parallel Learning
of Tree Ensembles with MapReduce", 2009.

Every tree processes every row, so rows are shuffled as compressed blocks with one byte per feature.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from secondsale.learning import splits, tree_tops
from secondsale.learning.folds import FOLD_KEYS
from secondsale.learning.models import N_TREES, SEED
from secondsale.learning.preprocessing import TrainingSet
from secondsale.learning.splits import LEAF, N_BINS, Splitter, node_depth
from secondsale.learning.tree_tops import (
    SUBTREE,
    Node,
    UpperTree,
    bootstrap_weights,
    descend,
    compress_array,
    decompress_array,
)
from secondsale.operators.ordered import with_running_totals
from secondsale.session import choose_task_count
from secondsale.sources.scratch import materialize

MAX_SUBTREE_ROWS = 250_000
SUBTREE_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 10_000
MAX_SUPPORTED_DEPTH = 30

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(splits)
cloudpickle.register_pickle_by_value(tree_tops)


class ForestResults(NamedTuple):
    """Row scores (``label``, ``is_held_out``, ``score``) and sizes (``n_leaves``, ``deepest``) per ``max_depth``."""

    scores: DataFrame
    sizes: dict[int, tuple[int, int]]


def grow_forests(
    training: TrainingSet,
    depths: Sequence[int],
    fold: int,
    min_leaf_rows: int = 1,
    n_trees: int = N_TREES,
    seed: int = SEED,
) -> ForestResults:
    """Train bootstrapped Gini trees per depth limit, holding out ``fold``, and score all rows by mean leaf probability.

    For a given seed, a shallower forest is a truncation of a deeper one, so shared levels are built only once.
    """
    depths = sorted(set(depths))
    if not 0 <= depths[0] <= depths[-1] <= MAX_SUPPORTED_DEPTH or min_leaf_rows < 1:
        raise ValueError(
            f"Depths must lie within 0 to {MAX_SUPPORTED_DEPTH}, and a leaf must hold a row"
        )
    splitter = Splitter(training.n_features, depths[-1], min_leaf_rows, seed)
    blocks = _build_binned_blocks(training, fold)
    trees = _grow_upper_trees(blocks, splitter, n_trees)
    n_tree_rows = training.count() * n_trees
    spark = blocks.sparkSession
    n_tasks = max(
        math.ceil(n_tree_rows / SUBTREE_ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    subtrees = materialize(_grow_subtrees(blocks, trees, splitter, depths, n_tasks))

    subtree_splits = (
        subtrees.select(posexplode("n_splits"))
        .where("col > 0")
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    upper_splits = [
        (node_depth(node_id), 1)
        for tree in trees
        for node_id, node in tree.items()
        if node.is_split
    ]
    sizes = {}
    for max_depth in depths:
        counts = [
            (depth, n_splits)
            for depth, n_splits in upper_splits + subtree_splits
            if depth < max_depth
        ]
        n_roots = n_trees if training.labels_outside(fold) else 0
        sizes[max_depth] = n_roots + sum(n for _, n in counts), max(
            (depth + 1 for depth, _ in counts), default=0
        )
    return ForestResults(
        _average_leaf_probabilities(
            blocks, subtrees, trees, splitter, depths, training.n_parts
        ),
        sizes,
    )


def _compute_bin_edges(training: TrainingSet, fold: int) -> list[list[float]]:
    """Return each feature's lower bin edges, omitting the first bin.

    Edges are the distinct training values, or quantiles if there are more than ``N_BINS`` of them.
    """
    values = training.rows.where(col("fold") != fold).select(
        posexplode("features").alias("slot", "value")
    )
    value_counts = values.groupBy("slot", "value").agg(
        count("*").alias("rows"), lit(1).alias("values")
    )
    quantile = expr(f"{N_BINS} * (running_rows - rows) div total_rows")
    lower_edges = (
        with_running_totals(value_counts, ["slot"], ["value"], ["rows", "values"])
        .groupBy(
            "slot",
            when(col("total_values") > N_BINS, quantile).otherwise(
                col("running_values")
            ),
        )
        .agg(F.min("value").alias("value"))
        .collect()
    )
    return [
        sorted(row.value for row in lower_edges if row.slot == slot)[1:]
        for slot in range(training.n_features)
    ]


def _build_binned_blocks(training: TrainingSet, fold: int) -> DataFrame:
    """Materialize one compressed block per partition.

    A block stacks each feature's bin indices, the labels, and a training mask (1 for rows outside ``fold``).
    """
    bin_edges = _compute_bin_edges(training, fold)
    sort_keys = [(key, "ascending") for key in FOLD_KEYS]

    def encode_block(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by(sort_keys)
        features = (
            partition["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partition), -1)
        )
        bins = [
            np.searchsorted(edges, values, "right")
            for edges, values in zip(bin_edges, features.T)
        ]
        rows = np.array(
            [
                *bins,
                partition["label"].to_numpy(),
                partition["fold"].to_numpy() != fold,
            ],
            np.uint8,
        )
        return pa.table({"part": partition["part"][:1], "rows": [compress_array(rows)]})

    grouped = training.rows.repartition(training.n_parts, "part").groupBy("part")
    n_tasks = min(
        training.n_parts,
        choose_task_count(
            training.rows.sparkSession, training.count(), MIN_ROWS_PER_TASK
        ),
    )
    return materialize(
        grouped.applyInArrow(encode_block, "part int, rows binary")
    ).repartitionById(n_tasks, "part")


def _grow_upper_trees(
    blocks: DataFrame, splitter: Splitter, n_trees: int
) -> list[UpperTree]:
    """Split nodes that are too large for a single task. Each pass over the blocks builds one level of all trees."""
    trees: list[UpperTree] = [{} for _ in range(n_trees)]
    hist_schema, to_hist_table = _make_schema_and_converter(
        "tree int, node long, n_rows long, counts array<double>"
    )
    split_schema, to_split_table = _make_schema_and_converter(
        "tree int, node long, feature int, cut int, share double"
    )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_sizes = defaultdict(int)
        counts = defaultdict(int)
        for block in (block for batch in batches for block in batch.to_pylist()):
            rows = decompress_array(block["rows"], splitter.n_features + 2)
            for tree_id, tree in enumerate(trees):
                weights = bootstrap_weights(
                    rows[-1], splitter.seed, tree_id, block["part"]
                )
                for node, indices in descend(tree, rows):
                    if node not in tree:
                        in_bag = indices.compress(weights.take(indices))
                        offsets, bag_weights = rows[-2].take(
                            in_bag
                        ) * N_BINS, weights.take(in_bag).astype(float)
                        bins = [
                            rows[feature].take(in_bag)
                            for feature in splitter.tried(tree_id, np.array([node]))[0]
                        ]
                        histograms = [
                            np.bincount(offsets + bin_ids, bag_weights, 2 * N_BINS)
                            for bin_ids in bins
                        ]
                        counts[tree_id, node] += np.array(histograms, float)
                        node_sizes[tree_id, node] += len(indices)
        yield from to_hist_table(
            [(*key, node_sizes[key], counts[key].ravel()) for key in node_sizes]
        ).to_batches()

    def find_split(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        counts = group["counts"].to_numpy().sum().reshape(1, -1, 2, N_BINS)
        (feature,), (cut,), (prob,) = splitter.best(
            counts, splitter.tried(tree_id, np.array([node])), node_depth(node)
        )
        if feature != LEAF and group["n_rows"].to_numpy().sum() <= MAX_SUBTREE_ROWS:
            feature = SUBTREE
        return to_split_table([(tree_id, node, feature, cut, prob)])

    while True:
        level = (
            blocks.mapInArrow(build_histograms, hist_schema)
            .groupBy("tree", "node")
            .applyInArrow(find_split, split_schema)
            .collect()
        )
        for tree_id, node, *split in level:
            trees[tree_id][node] = Node(*split)
        if not any(trees[row.tree][row.node].is_split for row in level):
            return trees


def _grow_subtrees(
    blocks: DataFrame,
    trees: list[UpperTree],
    splitter: Splitter,
    depths: list[int],
    n_tasks: int,
) -> DataFrame:
    """Build the subtrees and return their rows' leaf probabilities (``shares``) per subtree and partition.

    Only one output row per subtree has ``n_splits``, the subtree's split counts by depth.
    """
    chunk_schema, to_chunk_table = _make_schema_and_converter(
        "tree int, node long, part int, rows binary"
    )
    result_schema, to_result_table = _make_schema_and_converter(
        "tree int, node long, part int, shares binary, n_splits array<long>"
    )

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            part_id, rows = block["part"], decompress_array(
                block["rows"], splitter.n_features + 2
            )
            for tree_id, tree in enumerate(trees):
                weighted = np.vstack(
                    [
                        rows[:-1],
                        bootstrap_weights(rows[-1], splitter.seed, tree_id, part_id),
                    ]
                )
                roots = [
                    (node, indices)
                    for node, indices in descend(tree, rows)
                    if tree[node].feature == SUBTREE
                ]
                chunks = [
                    (
                        tree_id,
                        node,
                        part_id,
                        compress_array(weighted.take(indices, axis=1)),
                    )
                    for node, indices in roots
                ]
                yield from to_chunk_table(chunks).to_batches()

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        chunks = [
            decompress_array(chunk, splitter.n_features + 2)
            for chunk in group["rows"].to_pylist()
        ]
        probs, n_splits = splitter.grow(tree_id, node, np.hstack(chunks), depths)
        probs_by_chunk = np.hsplit(
            probs, np.cumsum([chunk.shape[1] for chunk in chunks])
        )
        return to_result_table(
            [
                (
                    tree_id,
                    node,
                    part_id,
                    compress_array(probs_by_chunk[index]),
                    None if index else n_splits,
                )
                for index, part_id in enumerate(group["part"].to_pylist())
            ]
        )

    grouped = (
        blocks.mapInArrow(route_rows, chunk_schema)
        .repartition(n_tasks, "tree", "node")
        .groupBy("tree", "node")
    )
    return grouped.applyInArrow(grow_subtree, result_schema)


def _average_leaf_probabilities(
    blocks: DataFrame,
    subtrees: DataFrame,
    trees: list[UpperTree],
    splitter: Splitter,
    depths: list[int],
    n_parts: int,
) -> DataFrame:
    """Average leaf probabilities across trees per partition, using the upper tree where a path ends above a subtree."""

    def score_block(block: pa.Table, chunks: pa.Table) -> pa.Table:
        rows = decompress_array(block["rows"][0].as_py(), splitter.n_features + 2)
        compressed = {
            (chunk["tree"], chunk["node"]): chunk["shares"]
            for chunk in chunks.to_pylist()
        }
        totals = np.zeros((len(depths), rows.shape[1]))
        for tree_id, tree in enumerate(trees):
            for node, indices in descend(tree, rows):
                probs = (
                    decompress_array(compressed[tree_id, node], len(depths), np.float32)
                    if tree[node].feature == SUBTREE
                    else None
                )
                for depth_idx, max_depth in enumerate(depths):
                    if probs is None or max_depth < node_depth(node):
                        totals[depth_idx][indices] += np.float32(
                            tree[node >> max(node_depth(node) - max_depth, 0)].share
                        )
                    else:
                        totals[depth_idx][indices] += probs[depth_idx]
        return pa.table(
            {
                "max_depth": np.repeat(np.int32(depths), rows.shape[1]),
                "label": np.tile(np.int32(rows[-2]), len(depths)),
                "is_held_out": np.tile(rows[-1] == 0, len(depths)),
                "score": totals.ravel() / len(trees),
            }
        )

    left, right = (
        df.repartition(n_parts, "part").groupBy("part")
        for df in (blocks, subtrees.drop("n_splits"))
    )
    return left.cogroup(right).applyInArrow(
        score_block, "max_depth int, label int, is_held_out boolean, score double"
    )


def _make_schema_and_converter(ddl: str):
    """Return the Spark schema for ``ddl`` and a function that converts tuples to a matching Arrow table."""
    spark_schema = StructType.fromDDL(ddl)
    schema = to_arrow_schema(spark_schema)
    return spark_schema, lambda rows: pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
