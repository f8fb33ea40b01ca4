"""The upper levels of a decision tree, and helpers for the row blocks routed through them."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinel feature index: the node's rows fit in a single task, which grows the entire subtree.
SUBTREE = -2


class Node(NamedTuple):
    feature: int
    cut: int
    share: float

    @property
    def is_split(self) -> bool:
        return self.feature >= 0


UpperTree = dict[int, Node]


def descend(
    upper_tree: UpperTree, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows through the upper tree and yield each non-empty terminal node with its sorted row indices."""
    stack = [(1, np.arange(rows.shape[1]))]
    while stack:
        node, row_indices = stack.pop()
        if len(row_indices) and node in upper_tree and upper_tree[node].is_split:
            goes_right = (
                rows[upper_tree[node].feature].take(row_indices) > upper_tree[node].cut
            )
            stack += [
                (2 * node, row_indices.compress(~goes_right)),
                (2 * node + 1, row_indices.compress(goes_right)),
            ]
        elif len(row_indices):
            yield node, row_indices


def bootstrap_weights(
    is_training: np.ndarray, seed: int, tree_id: int, part: int
) -> np.ndarray:
    """Return a tree's bootstrap weights for one partition. Poisson sampling keeps partitions independent."""
    return (
        np.random.default_rng([seed, tree_id, part, 1])
        .poisson(size=len(is_training))
        .astype(np.uint8)
        * is_training
    )


def compress_array(array: np.ndarray) -> bytes:
    return array.nbytes.to_bytes(8, "little") + pa.compress(
        array.tobytes(), "zstd", asbytes=True
    )


def decompress_array(
    compressed: bytes, leading_dim: int, dtype: type = np.uint8
) -> np.ndarray:
    buffer = pa.decompress(
        compressed[8:], int.from_bytes(compressed[:8], "little"), "zstd"
    )
    return np.frombuffer(buffer, dtype).reshape(leading_dim, -1)
