"""Tests for distributed forest training against a recursive reference implementation."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from secondsale.learning import deep_forest, experiments
from secondsale.learning.splits import Splitter, node_depth
from secondsale.learning.tree_tops import bootstrap_weights
from tests.comparing import assert_rows
from tests.test_learning import make_training_set

RNG = np.random.default_rng(1)
POINTS = RNG.integers(0, 9, (400, 5)).astype(float)
FOLDS = np.arange(400) % 5
LABELS = (POINTS[:, 0] + POINTS[:, 1] + RNG.normal(0, 2, 400) > 10).astype(int)


def reference_leaves(
    splitter: Splitter,
    tree: int,
    weights: np.ndarray,
    indices: np.ndarray,
    node: int = 1,
) -> list[tuple]:
    """Return each leaf's depth, row indices and weighted positive rate, using a brute-force threshold search."""

    def impurity(rows: np.ndarray) -> float:
        return (
            (weights * LABELS)[rows].sum()
            * (weights * (1 - LABELS))[rows].sum()
            / weights[rows].sum()
        )

    min_impurity, best_split = impurity(indices), None
    for feature in (
        splitter.tried(tree, np.array([node]))[0]
        if node_depth(node) < splitter.max_depth
        else []
    ):
        for threshold in range(9):
            children = (
                indices[POINTS[indices, feature] <= threshold],
                indices[POINTS[indices, feature] > threshold],
            )
            is_valid_split = (
                min(weights[child].sum() for child in children)
                >= splitter.min_leaf_rows
            )
            if is_valid_split and sum(map(impurity, children)) < min_impurity - 1e-9:
                min_impurity, best_split = sum(map(impurity, children)), children
    if best_split is None:
        return [
            (
                node_depth(node),
                indices,
                np.average(LABELS[indices], weights=weights[indices]),
            )
        ]
    return [
        leaf
        for side in (0, 1)
        for leaf in reference_leaves(
            splitter, tree, weights, best_split[side], 2 * node + side
        )
    ]


@pytest.mark.parametrize("subtree_rows, min_leaf_rows", [(400, 3), (90, 1)])
def test_trees_match_recursive_reference_regardless_of_subtree_size(
    spark, monkeypatch, subtree_rows, min_leaf_rows
):
    monkeypatch.setattr(deep_forest, "MAX_SUBTREE_ROWS", subtree_rows)
    training = make_training_set(spark, POINTS, LABELS.tolist(), FOLDS.tolist())
    forests = deep_forest.grow_forests(
        training, [1, 4, 30], 0, min_leaf_rows, n_trees=3, seed=7
    )
    expected = []
    for max_depth in (1, 4, 30):
        leaves, scores = [], np.zeros(400)
        for tree in range(3):
            weights = np.concatenate(
                [
                    bootstrap_weights(FOLDS[:200] != 0, 7, tree, partition)
                    for partition in (0, 1)
                ]
            )
            leaves += reference_leaves(
                Splitter(5, max_depth, min_leaf_rows, 7), tree, weights, np.arange(400)
            )
        for _, indices, positive_rate in leaves:
            scores[indices] += positive_rate / 3
        assert forests.sizes[max_depth] == (
            len(leaves),
            max(depth for depth, _, _ in leaves),
        )
        expected += zip(
            [max_depth] * 400, LABELS.tolist(), (FOLDS == 0).tolist(), scores.tolist()
        )
    assert_rows(forests.scores, expected, tolerance=1e-6)


def test_depth_search_does_not_build_forests_on_the_driver(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("MLlib keeps all nodes on the driver"),
    )
    training = make_training_set(spark, POINTS, LABELS.tolist(), FOLDS.tolist())
    assert experiments.search_forest_depths(training, [30]).first().train_auc > 0.99


@pytest.mark.parametrize(
    "folds, n_train, n_leaves", [([0, 0, 1], 1, 60), ([0, 0, 0], 0, 0)]
)
def test_trees_do_not_split_with_fewer_than_two_training_classes(
    spark, folds, n_train, n_leaves
):
    results_df = experiments.search_forest_depths(
        make_training_set(spark, POINTS[:3], [0, 1, 1], folds), [5, 30]
    )
    assert_rows(
        results_df,
        [
            (depth, n_train, 3 - n_train, n_leaves, 0, None, 0.5, depth == 5)
            for depth in (5, 30)
        ],
    )
