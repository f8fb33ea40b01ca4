"""Batched construction and search of one shard's robust-pruned directed graph (Subramanya et al., 2019).

Similarity is the inner product. Graphs are built from unit vectors, so a larger product means a smaller distance.
Each row of ``edges`` is a node's adjacency list, padded with the node's own index.
"""

from dataclasses import dataclass

import numpy as np

from secondsale.llm.arrays import ragged_indices, is_run_start

# Searches start from this many of the first nodes, plus the same number spaced evenly across all nodes.
N_ENTRY_POINTS = 32
_SEARCH_BATCH_SIZE = 256
_N_BATCH_NEIGHBOURS = 16


@dataclass(frozen=True)
class GraphSettings:
    degree: int = 40
    build_beam: int = 48
    # One factor per pass. A candidate is pruned only if a selected neighbour is alpha times closer to it than the node is.
    # The last pass handles noisy copies of a vector, which would otherwise all be pruned in favour of the original.
    alphas: tuple[float, ...] = (1.0, 1.2, 2.0)
    seed: int = 2019


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the graph in growing batches, finding each point's neighbours by greedy search and adding reverse edges.

    Each node also gets one edge in a random ring, so that a search can reach every node and escape any cluster.
    """
    n, degree = len(points), settings.degree
    # Spare columns buffer reverse edges to avoid re-pruning a node each time one is added.
    edges = np.repeat(
        np.arange(n, dtype=np.int32)[:, None], degree + 1 + degree // 2, axis=1
    )
    n_inserted = 1
    while n_inserted < n:
        batch = np.arange(
            n_inserted,
            min(n, n_inserted + min(1 + n_inserted // 4, _SEARCH_BATCH_SIZE)),
        )
        _, expanded = beam_search(
            points, edges, points[batch], settings.build_beam, n_inserted
        )
        # The search cannot find earlier points in the same batch, which may be the only members of a new cluster.
        distances = np.where(
            batch < batch[:, None], -points[batch] @ points[batch].T, np.inf
        )
        batch_neighbours = np.minimum(
            batch[np.argsort(distances, axis=1)[:, :_N_BATCH_NEIGHBOURS]],
            batch[:, None],
        )
        edges[batch, :degree] = robust_prune(
            points, batch, np.hstack([expanded, batch_neighbours]), settings
        )
        _add_reverse_edges(points, edges, batch, settings)
        n_inserted += len(batch)
    overfull_nodes = np.flatnonzero(edges[:, degree] != np.arange(n))
    edges[overfull_nodes, :degree] = robust_prune(
        points, overfull_nodes, edges[overfull_nodes], settings
    )
    ring = np.random.default_rng(settings.seed).permutation(n)
    edges[ring, degree] = np.roll(ring, -1)
    return edges[:, : degree + 1]


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    n_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` best matches, nearest first, and its expanded nodes, both padded with -1.

    Each step expands the nearest unexpanded node in the beam, until none remain.
    """
    entry_points = np.union1d(
        np.arange(N_ENTRY_POINTS) % n_nodes,
        np.arange(N_ENTRY_POINTS) * n_nodes // N_ENTRY_POINTS,
    )
    query_rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n_nodes), bool)
    beam = np.full((len(queries), beam_width), -1, np.int32)
    beam_dist = np.full(beam.shape, np.inf, np.float32)
    is_open = np.zeros(beam.shape, bool)
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while True:
        query, slot = np.nonzero(~seen[query_rows, candidates])
        unseen = candidates[query, slot]
        seen[query, unseen] = True
        candidate_dist = np.full(candidates.shape, np.inf, np.float32)
        candidate_dist[query, slot] = -np.einsum(
            "ij,ij->i", points.take(unseen, axis=0), queries.take(query, axis=0)
        )

        merged_dist = np.hstack([beam_dist, candidate_dist])
        nearest = (
            np.argsort(merged_dist, axis=1, kind="stable")[:, :beam_width]
            + query_rows * merged_dist.shape[1]
        )
        beam = np.hstack([beam, candidates]).take(nearest)
        beam_dist = merged_dist.take(nearest)
        is_open = np.hstack([is_open, candidate_dist < np.inf]).take(nearest)

        next_idx = query_rows[:, 0], is_open.argmax(axis=1)
        if not is_open[next_idx].any():
            return beam, np.column_stack(expanded)
        expanded.append(np.where(is_open[next_idx], beam[next_idx], -1))
        candidates, is_open[next_idx] = edges[beam[next_idx]], False


def find_nearest_nodes(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    batches = np.split(
        queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
    )
    return np.vstack(
        [
            beam_search(points, edges, batch, beam_width, len(points))[0]
            for batch in batches
        ]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, pruning candidates occluded by an already selected neighbour.

    A strict pass keeps a few edges in diverse directions, including long-range ones. Relaxed passes fill the other slots.
    """
    selected_edges = np.repeat(nodes[:, None], settings.degree, axis=1)
    for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
        batch = nodes[start : start + _SEARCH_BATCH_SIZE]
        batch_candidates = candidates[start : start + _SEARCH_BATCH_SIZE]
        # Centre on the node to preserve floating-point precision for distances within a tight cluster.
        centred = points[batch_candidates] - points[batch, None]
        sq_dist = np.einsum("ijk,ijk->ij", centred, centred)
        pairwise_sq_dist = (
            sq_dist[:, :, None]
            + sq_dist[:, None, :]
            - 2 * centred @ centred.transpose(0, 2, 1)
        )
        sq_dist[(batch_candidates < 0) | (batch_candidates == batch[:, None])] = np.inf
        sq_dist_to_selected = np.full_like(sq_dist, np.inf)
        degree = np.zeros(len(batch), np.int64)
        for alpha in settings.alphas:
            while True:
                eligible_sq_dist = np.where(
                    alpha**2 * sq_dist_to_selected > sq_dist, sq_dist, np.inf
                )
                rows = np.flatnonzero(
                    (eligible_sq_dist.min(axis=1) < np.inf) & (degree < settings.degree)
                )
                if not len(rows):
                    break
                nearest = eligible_sq_dist.argmin(axis=1)[rows]
                selected_edges[start + rows, degree[rows]] = batch_candidates[
                    rows, nearest
                ]
                sq_dist_to_selected[rows] = np.minimum(
                    sq_dist_to_selected[rows], pairwise_sq_dist[rows, nearest]
                )
                sq_dist[rows, nearest] = np.inf
                degree[rows] += 1
    return selected_edges


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    row, slot = np.nonzero(edges[new_nodes] != new_nodes[:, None])
    order = np.argsort(edges[new_nodes[row], slot], kind="stable")
    sources = new_nodes[row][order]
    targets = edges[new_nodes[row], slot][order]
    run_starts = np.flatnonzero(is_run_start(targets))
    nodes = targets[run_starts]
    n_new_edges = np.diff(run_starts, append=len(targets))
    degrees = np.count_nonzero(edges[nodes] != nodes[:, None], axis=1)

    padded_edges = np.hstack(
        [edges[nodes], np.repeat(nodes[:, None], n_new_edges.max(), axis=1)]
    )
    node_idx, edge_idx = ragged_indices(n_new_edges)
    padded_edges[node_idx, degrees[node_idx] + edge_idx] = sources
    edges[nodes] = padded_edges[:, : edges.shape[1]]
    is_overfull = degrees + n_new_edges > edges.shape[1]
    edges[nodes[is_overfull]] = nodes[is_overfull, None]
    candidates = padded_edges[is_overfull, : (degrees + n_new_edges).max()]
    edges[nodes[is_overfull], : settings.degree] = robust_prune(
        points, nodes[is_overfull], candidates, settings
    )
