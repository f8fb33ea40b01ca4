"""Decision tree splitting by Gini impurity on binned features.

The root is node 1, and node n has children 2n and 2n + 1. Data arrays are indexed by [feature, sample].
"""

import math
from typing import NamedTuple

import numpy as np

N_BINS = 32
LEAF = -1


class Splits(NamedTuple):
    """Each node's split ``feature`` (or ``LEAF``) and positive rate (``share``). Bins above ``cut`` go right."""

    feature: np.ndarray
    cut: np.ndarray
    share: np.ndarray


def node_depth(node: int) -> int:
    return node.bit_length() - 1


class Splitter(NamedTuple):
    """Splits nodes. Feature sampling is seeded by node ID, so splits are the same across tasks and depth limits."""

    n_features: int
    max_depth: int
    min_leaf_rows: int
    seed: int

    def tried(self, tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Sample ceil(sqrt(n_features)) candidate features per node using the SplitMix64 hash."""
        salts = np.random.SeedSequence([self.seed, tree_id]).generate_state(
            self.n_features, np.uint64
        )
        hashes = nodes.astype(np.uint64)[:, None] * 0x9E3779B97F4A7C15 + salts
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ (hashes >> shift)) * multiplier
        return hashes.argsort(axis=1)[:, : math.ceil(math.sqrt(self.n_features))]

    def best(
        self, histograms: np.ndarray, candidates: np.ndarray, depth: int
    ) -> Splits:
        """Find each node's highest-gain split. ``histograms`` is indexed by [node, candidate feature, label, bin]."""
        cum_counts = histograms.cumsum(axis=3, dtype=float)
        left, left_pos = (
            counts.reshape(len(candidates), -1)
            for counts in (
                cum_counts[:, :, 0] + cum_counts[:, :, 1],
                cum_counts[:, :, 1],
            )
        )
        total, total_pos = left[:, -1:], left_pos[:, -1:]
        gain = (left_pos * total - total_pos * left) ** 2 / np.maximum(
            left * (total - left), 1
        )
        gain *= np.minimum(left, total - left) >= self.min_leaf_rows
        nodes = np.arange(len(candidates))
        best = gain.argmax(axis=1)
        feature = np.where(
            (gain[nodes, best] > 0) & (depth < self.max_depth),
            candidates[nodes, best // N_BINS],
            LEAF,
        )
        return Splits(feature, best % N_BINS, (total_pos / np.maximum(total, 1))[:, 0])

    def grow(
        self, tree_id: int, node: int, rows: np.ndarray, depths: list[int]
    ) -> tuple[np.ndarray, list[int]]:
        """Grow the subtree rooted at ``node``. ``rows[-2]`` holds the labels and ``rows[-1]`` the bootstrap weights.

        Returns each sample's leaf positive rate for each depth limit, and the number of splits at each depth.
        """
        scores = np.zeros((len(depths), rows.shape[1]), np.float32)
        n_splits = [0] * (self.max_depth + 1)
        nodes, active, current_scores = (
            np.array([node]),
            np.arange(rows.shape[1]),
            np.zeros(rows.shape[1], np.float32),
        )
        node_idx = np.zeros(len(active), int)
        flat_rows = rows.ravel()
        for depth in range(node_depth(node), self.max_depth + 1):
            candidates, in_bag = self.tried(tree_id, nodes), np.flatnonzero(
                rows[-1].take(active)
            )
            bag_idx, bag_node_idx = active.take(in_bag), node_idx.take(in_bag)
            bin_offsets, weights = (
                2 * bag_node_idx + rows[-2].take(bag_idx)
            ) * N_BINS, rows[-1].take(bag_idx).astype(float)
            histograms = [
                np.bincount(
                    bin_offsets
                    + flat_rows.take(feature_offsets.take(bag_node_idx) + bag_idx),
                    weights,
                    len(nodes) * 2 * N_BINS,
                )
                for feature_offsets in candidates.T * rows.shape[1]
            ]
            splits = self.best(
                np.reshape(histograms, (-1, len(nodes), 2, N_BINS)).swapaxes(0, 1),
                candidates,
                depth,
            )
            current_scores[active] = splits.share.take(node_idx)
            scores[np.greater_equal(depths, depth)] = current_scores
            is_split = splits.feature != LEAF
            if not is_split.any():
                break
            n_splits[depth], still_active = int(is_split.sum()), np.flatnonzero(
                is_split.take(node_idx)
            )
            active = active.take(still_active)
            node_idx = node_idx.take(still_active)
            goes_right = flat_rows.take(
                (splits.feature * rows.shape[1]).take(node_idx) + active
            ) > splits.cut.take(node_idx)
            node_idx = (2 * is_split.cumsum() - 2).take(node_idx) + goes_right
            nodes = (2 * nodes[is_split, None] + [0, 1]).ravel()
        return scores, n_splits
