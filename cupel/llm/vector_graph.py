"""A flat, robust-pruned proximity graph over the unit vectors of one shard.

Construction and search follow Vamana (Subramanya, Devvrit, Kadekodi, Krishnaswamy and Simhadri,
2019), vectorized over batches of points. A graph is a matrix with one row of neighbours per point,
padded with ``NO_NEIGHBOUR``.
"""

import numpy as np

from cupel.llm.batches import find_run_boundaries

NO_NEIGHBOUR = -1

# A candidate is pruned if a selected neighbour is this many times closer to it than the point is.
ALPHA = 1.2
NUM_MEDOIDS = 8
RANDOM_CANDIDATES = 8

# Maximum number of elements in a single gather of vectors.
GATHER_LIMIT = 2**22


def kmeans(points: np.ndarray, k: int, iterations: int = 6) -> np.ndarray:
    """Compute up to ``k`` centroids with Lloyd's algorithm, seeded with evenly spaced points."""
    centroids = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(iterations):
        blocks = np.array_split(
            points, 1 + len(points) * len(centroids) // GATHER_LIMIT
        )
        labels = np.concatenate(
            [score_centroids(block, centroids).argmax(axis=1) for block in blocks]
        )
        order = np.argsort(labels, kind="stable")
        bounds = find_run_boundaries(labels[order])
        sums = np.add.reduceat(points[order], bounds[:-1])
        centroids[labels[order[bounds[:-1]]]] = sums / np.diff(bounds)[:, None]
    return centroids


def score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score the centroids for each point. A higher score means a smaller Euclidean distance."""
    return points @ centroids.T - 0.5 * np.square(centroids).sum(axis=1)


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the points nearest to a few centroids, for use as search entry points.

    Using several keeps a search from getting stuck in one cluster.
    """
    return np.unique((kmeans(vectors, NUM_MEDOIDS, 2) @ vectors.T).argmax(axis=1))


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Insert points in batches of doubling size: search, prune, add reverse edges, prune again."""
    rng = np.random.default_rng(0)
    entry_points = find_medoids(vectors)
    remaining = rng.permutation(np.setdiff1d(np.arange(len(vectors)), entry_points))
    order = np.concatenate([entry_points, remaining])
    graph = np.full((len(vectors), degree), NO_NEIGHBOUR)
    n_inserted = 1
    while n_inserted < len(order):
        batch = order[n_inserted : 2 * n_inserted]
        nearest = greedy_search(
            vectors, graph, vectors[batch], entry_points[:n_inserted], beam
        )
        sampled = order[rng.integers(n_inserted, size=(len(batch), RANDOM_CANDIDATES))]
        graph[batch] = robust_prune(
            vectors, batch, np.hstack([nearest, sampled]), degree
        )

        rows, columns = np.nonzero(graph[batch] != NO_NEIGHBOUR)
        by_rank = np.argsort(columns, kind="stable")
        sources = batch[rows[by_rank]]
        targets = graph[batch[rows], columns][by_rank]
        incoming = neighbour_matrix(targets, sources, len(vectors))[:, : 2 * degree]
        affected = np.unique(targets)
        candidates = np.hstack([graph[affected], incoming[affected]])
        graph[affected] = robust_prune(vectors, affected, candidates, degree)
        n_inserted += len(batch)
    return graph


def neighbour_matrix(sources: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Build a graph of ``size`` points from an edge list, preserving edge order within each row."""
    order = np.argsort(sources, kind="stable")
    bounds = find_run_boundaries(sources[order])
    columns = np.arange(len(order)) - np.repeat(bounds[:-1], np.diff(bounds))
    graph = np.full((size, columns.max(initial=0) + 1), NO_NEIGHBOUR)
    graph[sources[order], columns] = targets[order]
    return graph


def robust_prune(
    vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` of each point's candidates, nearest first, in diverse directions.

    A first pass with alpha = 1 leaves room for long-range edges even among near-duplicates.
    """
    if candidates.size * vectors.shape[1] > GATHER_LIMIT and len(points) > 1:
        halves = zip(np.array_split(points, 2), np.array_split(candidates, 2))
        return np.vstack([robust_prune(vectors, *half, degree) for half in halves])
    distance = 1 - np.einsum("pcd,pd->pc", vectors[candidates], vectors[points])
    distance[(candidates == NO_NEIGHBOUR) | (candidates == points[:, None])] = np.inf
    order = np.argsort(distance, axis=1)
    candidates, distance = (
        np.take_along_axis(x, order, axis=1) for x in (candidates, distance)
    )
    candidate_vecs = vectors[candidates]
    pairwise_distance = np.maximum(
        1 - candidate_vecs @ candidate_vecs.transpose(0, 2, 1), 1e-12
    )

    # Cosine distance is half the squared Euclidean distance, so compare ratios with alpha squared.
    occlusion = np.where(np.isinf(distance), distance, 0)
    selected = np.full((len(points), degree), NO_NEIGHBOUR)
    n_selected = np.zeros(len(points), int)
    for alpha_squared in (1, ALPHA**2):
        for column in range(candidates.shape[1]):
            rows = np.flatnonzero(
                (occlusion[:, column] < alpha_squared) & (n_selected < degree)
            )
            if len(rows):
                selected[rows, n_selected[rows]] = candidates[rows, column]
                n_selected[rows] += 1
                ratio = distance[rows] / pairwise_distance[rows, column]
                ratio[candidates[rows] == candidates[rows, column, None]] = np.inf
                occlusion[rows] = np.maximum(occlusion[rows], ratio)
    return selected


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest points that best-first search finds for each query."""
    if queries.size * graph.shape[1] > GATHER_LIMIT and len(queries) > 1:
        halves = np.array_split(queries, 2)
        return np.vstack(
            [greedy_search(vectors, graph, half, entry_points, beam) for half in halves]
        )
    # The extra last column is a sentinel, indexed by NO_NEIGHBOUR.
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, NO_NEIGHBOUR] = True
    best = np.full((len(queries), beam), NO_NEIGHBOUR)
    scores = np.full((len(queries), beam), -np.inf, np.float32)
    is_open = np.zeros((len(queries), beam), bool)
    active = np.arange(len(queries))
    frontier = np.tile(entry_points, (len(queries), 1))
    while len(active):
        is_new = ~seen[active[:, None], frontier]
        query_ids = active[np.nonzero(is_new)[0]]
        points = frontier[is_new]
        seen[query_ids, points] = True
        new_scores = np.full(frontier.shape, -np.inf, np.float32)
        new_scores[is_new] = np.einsum(
            "nd,nd->n", vectors.take(points, 0), queries.take(query_ids, 0)
        )
        top = np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[:, :beam]
        candidates = np.where(is_new, frontier, NO_NEIGHBOUR)
        for state, update in (
            (best, candidates),
            (scores, new_scores),
            (is_open, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], update]), top, axis=1
            )
        active = active[is_open[active].any(axis=1)]
        to_expand = is_open[active].argmax(axis=1)
        is_open[active, to_expand] = False
        frontier = graph[best[active, to_expand]]
    return best


def expand_range(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find (query, point) pairs with cosine similarity >= ``threshold``, at the input precision.

    Starting from each query's ``seeds``, the search follows edges in both directions for as long
    as it finds points within range. The number of results is unbounded.
    """
    size = len(vectors)
    adjacency = np.zeros((size, size + 1), np.float32)
    adjacency[np.arange(size)[:, None], graph] = 1
    adjacency = adjacency[:, :size] + adjacency[:, :size].T
    frontier = np.zeros((len(queries), size + 1), bool)
    frontier[np.arange(len(queries))[:, None], seeds] = True
    active = np.arange(len(queries))
    frontier = frontier[:, :size]
    seen = frontier.copy()
    in_range = np.zeros_like(frontier)
    while len(active):
        points = np.flatnonzero(frontier.any(axis=0))
        hits = frontier[:, points] & (queries[active] @ vectors[points].T >= threshold)
        has_hits = hits.any(axis=1)
        active, hits = active[has_hits], hits[has_hits]
        in_range[np.ix_(active, points)] |= hits
        frontier = (hits.astype(np.float32) @ adjacency[points] > 0) & ~seen[active]
        seen[active] |= frontier
    return np.nonzero(in_range)


def label_components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` points with the smallest index in its connected component.

    ``left`` and ``right`` hold the endpoints of the edges.
    """
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root
