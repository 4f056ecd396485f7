"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so each vector is augmented with one component that gives all vectors the same
norm. The Euclidean nearest neighbour then has the highest inner product. Distances are used only for pruning;
results are ranked by the exact integer inner product.
"""

from __future__ import annotations

import numpy as np

from eventmart.llm.arrays import expand_ranges, run_offsets

_NO_SCORE = np.iinfo(np.int64).min
# Relax bounds by this fraction of the maximum possible distance, so that rounding errors never prune a result.
_TOLERANCE = 1e-6
_COMPONENTS_PER_BATCH = 1 << 16


class MTree:
    """M-tree with up to ``page_size`` entries per page, bulk-loaded top-down by assigning vectors to sampled pivots.

    An entry holds a vector's row index and its distance to the page's pivot. A routing entry also has a
    child page and a covering radius for its subtree. Unused entries have row index -1.
    """

    def __init__(self, vectors: np.ndarray, page_size: int = 64):
        self.vectors = vectors
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._length = np.sqrt(squared_norms.max())
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )

        rng, pages = np.random.default_rng(0), []
        build_queue = [(np.arange(len(points)), 0)]
        for members, parent_pivot in build_queue:
            rows = members
            children = [-1] * len(members)
            radii = [0.0] * len(members)
            if len(members) > page_size:
                clusters = _partition_by_pivot(points, members, page_size, rng)
                rows = np.array([pivot for _, pivot in clusters])
                children = range(len(build_queue), len(build_queue) + len(clusters))
                radii = [
                    _distances_to_pivot(points, cluster, pivot).max()
                    for cluster, pivot in clusters
                ]
                build_queue += clusters
            pages.append(
                (rows, children, radii, _distances_to_pivot(points, rows, parent_pivot))
            )

        self.rows, self.children = np.full((2, len(pages), page_size), -1)
        self.radii, self.to_parent = np.zeros((2, len(pages), page_size))
        for page_idx, page in enumerate(pages):
            for table, values in zip(
                (self.rows, self.children, self.radii, self.to_parent),
                page,
                strict=True,
            ):
                table[page_idx, : len(values)] = values

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top ``k`` rows (padded with -1), their scores, and the total inner products computed.

        Ties are broken by lowest row index, and query ``i`` never returns ``excluded_rows[i]``. Each query has its own
        priority queue of pages, ordered by distance lower bound. All queries advance one page per iteration.
        """
        num_queries = len(queries)
        best_rows = np.full((num_queries, k), -1)
        best_scores = np.full((num_queries, k), _NO_SCORE)
        squared_norms = np.square(queries, dtype=float).sum(axis=1)
        tolerance = _TOLERANCE * (np.sqrt(squared_norms) + self._length)

        def score_to_distance(query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norms[query_idx] + self._length**2 - 2.0 * scores, 0)
            )

        active = np.arange(num_queries)
        num_products = num_queries
        search_radius = np.full(num_queries, np.finfo(float).max)
        queue = np.full((num_queries, len(self.rows)), np.inf)
        pivot_distances = np.zeros((num_queries, len(self.rows)))
        queue[:, 0], pivot_distances[:, 0] = 0, score_to_distance(
            active, queries @ self.vectors[0]
        )
        while len(active):
            pages = queue[active].argmin(axis=1)
            within_radius = queue[active, pages] <= search_radius[active]
            active = active[within_radius]
            pages = pages[within_radius]
            queue[active, pages] = np.inf

            # Prune entries using the stored distances and the triangle inequality before computing inner products.
            lower_bounds = (
                np.abs(pivot_distances[active, pages, None] - self.to_parent[pages])
                - self.radii[pages]
            )
            active_idx, slot = np.nonzero(
                (lower_bounds <= search_radius[active, None]) & (self.rows[pages] >= 0)
            )
            query_idx, page_idx = active[active_idx], pages[active_idx]
            row = self.rows[page_idx, slot]
            child = self.children[page_idx, slot]
            scores = self._products(queries, query_idx, row)
            num_products += len(scores)

            routing = np.flatnonzero(child >= 0)
            enqueue_idx = query_idx[routing], child[routing]
            pivot_distances[enqueue_idx] = score_to_distance(
                query_idx[routing], scores[routing]
            )
            queue[enqueue_idx] = (
                pivot_distances[enqueue_idx]
                - self.radii[page_idx[routing], slot[routing]]
            )

            hits = np.flatnonzero(
                (child < 0)
                & (scores >= best_scores[query_idx, -1])
                & (row != excluded_rows[query_idx])
            )
            updated_queries = _merge_top_k(
                best_rows, best_scores, query_idx[hits], row[hits], scores[hits]
            )
            filled_queries = updated_queries[best_rows[updated_queries, -1] >= 0]
            search_radius[filled_queries] = (
                score_to_distance(filled_queries, best_scores[filled_queries, -1])
                + tolerance[filled_queries]
            )
        return best_rows, best_scores, num_products

    def _products(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        products = np.empty(len(rows), np.int64)
        batch_size = max(1, _COMPONENTS_PER_BATCH // max(1, queries.shape[1]))
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            products[batch] = np.einsum(
                "ij,ij->i",
                queries.take(query_idx[batch], 0),
                self.vectors.take(rows[batch], 0),
            )
        return products


def _distances_to_pivot(
    points: np.ndarray, members: np.ndarray, pivot: int
) -> np.ndarray:
    return np.linalg.norm(points[members] - points[pivot], axis=1)


def _partition_by_pivot(
    points: np.ndarray, members: np.ndarray, page_size: int, rng
) -> list[tuple[np.ndarray, int]]:
    """Partition members by nearest sampled pivot, or split evenly under heavy skew (e.g. duplicate vectors)."""
    pivots = rng.choice(
        members, min(page_size, 2 * len(members) // page_size), replace=False
    )
    nearest = (points[members] @ points[pivots].T).argmax(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(members):
        sorted_members = members[
            np.argsort(_distances_to_pivot(points, members, pivots[0]))
        ]
        return [
            (cluster, cluster[0])
            for cluster in np.array_split(sorted_members, len(pivots))
        ]
    return [
        (members[nearest == pivot_idx], pivots[pivot_idx])
        for pivot_idx in np.unique(nearest)
    ]


def _merge_top_k(
    best_rows, best_scores, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Merge candidates into the sorted top-k results in place, and return the affected query indices."""
    updated_queries = np.unique(query_idx)
    k = best_rows.shape[1]
    query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
    rows = np.concatenate([best_rows[updated_queries].ravel(), rows])
    scores = np.concatenate([best_scores[updated_queries].ravel(), scores])
    order = np.lexsort((rows, ~scores, query_idx))
    top_k = order[
        expand_ranges(
            run_offsets(query_idx[order])[:-1], np.full(len(updated_queries), k)
        )
    ]
    best_rows[updated_queries], best_scores[updated_queries] = rows[top_k].reshape(
        -1, k
    ), scores[top_k].reshape(-1, k)
    return updated_queries
