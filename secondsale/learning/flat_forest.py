"""Fitted regression forests stored as flat arrays for vectorised batch inference.

MLlib traverses node objects scattered across the heap one row at a time, so it is bound by memory latency.
Flat arrays stay in the CPU cache. The comparisons and sums are the same, so predictions are bit-identical.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PredictionModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Each Python worker holds its own copy of the arrays, so larger forests fall back to MLlib.
MAX_NODES = 200_000

# Small enough that a slice's node indices for all trees fit in the CPU cache.
ROWS_PER_SLICE = 256

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class FlatForest(NamedTuple):
    """A forest as parallel arrays with one entry per node, roots first.

    A row moves to the left child, ``right - 1``, if its ``feature`` is at most ``threshold``, and else to ``right``.
    A leaf has a NaN threshold and its ``right`` points to itself, so further traversal steps are no-ops.
    """

    n_trees: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    right: np.ndarray
    value: np.ndarray


def flatten(model: PredictionModel) -> FlatForest | None:
    """Flatten a regression forest with only threshold splits and at most ``MAX_NODES`` nodes; otherwise return None.

    Nodes are parsed from the model's debug string, which lists them depth-first and at full precision.
    """
    if (
        not isinstance(model, RandomForestRegressionModel)
        or model.totalNumNodes > MAX_NODES
    ):
        return None
    parsed_nodes = _NODE_PATTERN.findall(model.toDebugString)
    n_trees = model.getNumTrees
    n_nodes = model.totalNumNodes
    if len(parsed_nodes) != n_nodes:
        return None
    feature = np.zeros(n_nodes, np.intp)
    right = np.arange(n_nodes)
    threshold, value = np.full((2, n_nodes), np.nan)
    stack = [(root, 0) for root in reversed(range(n_trees))]
    next_index = n_trees
    max_depth = 0
    for split_feature, split_threshold, prediction in parsed_nodes:
        node, depth = stack.pop()
        if prediction:
            value[node], max_depth = float(prediction), max(max_depth, depth)
        else:
            feature[node], threshold[node], right[node] = (
                int(split_feature),
                float(split_threshold),
                next_index + 1,
            )
            stack += [(next_index + 1, depth + 1), (next_index, depth + 1)]
            next_index += 2
    return FlatForest(n_trees, max_depth, feature, threshold, right, value)


def predict_forests(forests: Sequence[FlatForest]) -> Column:
    """Return an array column with each forest's prediction for ``features``."""
    # Use plain tuples so executors can unpickle them without this package installed.
    forest_tuples = [tuple(forest) for forest in forests]

    @arrow_udf("array<double>")
    def forest_scores(features: pa.Array) -> pa.Array:
        flat_features = features.flatten().to_numpy()
        lengths = features.value_lengths().to_numpy()
        row_offsets = lengths.cumsum(dtype=np.intp) - lengths
        scores = np.empty((len(features), len(forest_tuples)))
        for index, (n_trees, depth, feature, threshold, right, value) in enumerate(
            forest_tuples
        ):
            if (lengths <= feature.max()).any():
                raise ValueError(
                    "A row has fewer features than the forest was trained on"
                )
            for start in range(0, len(features), ROWS_PER_SLICE):
                rows = slice(start, start + ROWS_PER_SLICE)
                nodes = np.arange(n_trees)[:, None]
                for _ in range(depth):
                    goes_left = flat_features.take(
                        feature.take(nodes) + row_offsets[rows]
                    ) <= threshold.take(nodes)
                    nodes = right.take(nodes) - goes_left
                # Unlike sum, cumsum always adds the trees in order, so rounding does not depend on the slice size.
                scores[rows, index] = value.take(nodes).cumsum(axis=0)[-1] / n_trees
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, len(forest_tuples), dtype=np.int32),
            scores.ravel(),
        )

    return forest_scores("features")
