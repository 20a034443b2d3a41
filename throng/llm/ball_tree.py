"""A ball tree for maximum inner product search over integer vectors (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass

import numpy as np

from throng.llm.tasks import run_start_mask

LEAF_SIZE = 128

# Sentinel values for unfilled slots in a top-k list.
NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max

# Relative tolerance that widens floating-point bounds so that rounding errors never prune a valid result.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """An array-backed ball tree in which node n holds `points[starts[n]:ends[n]]`.

    Its children are `children[n]` and `children[n] + 1`. For a leaf, `children[n]` is 0.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "BallTree":
        """Build the tree by splitting each node at the median along the axis between two distant pivot points."""
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        nodes = []
        while len(nodes) < len(ranges):
            start, end = ranges[len(nodes)]
            node_points = points[order[start:end]].astype(np.float64)
            centre = node_points.mean(axis=0)
            distances = np.linalg.norm(node_points - centre, axis=1)
            radius = distances.max() + _TOLERANCE * (
                distances.max() + np.linalg.norm(centre)
            )
            should_split = end - start > leaf_size
            nodes.append((len(ranges) if should_split else 0, centre, radius))
            if should_split:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.lexsort(
                        (ids[order[start:end]], node_points @ (pivot_a - pivot_b))
                    )
                ]
                ranges += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order],
            points[order],
            *map(np.array, zip(*ranges)),
            *map(np.array, zip(*nodes))
        )

    def search(
        self,
        queries: np.ndarray,
        top_k: "BestResults",
        query_ids: np.ndarray | None = None,
    ) -> int:
        """Update `top_k` in place and return the number of inner products computed. `query_ids` excludes self-matches.

        A node's scores are bounded above by its centre's score plus its radius times the query norm. Nodes are
        visited best-first by this bound, and pruned for queries whose current kth score exceeds it.
        """
        float_queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(float_queries, axis=1)
        # Floating point is faster, and exact as long as all products stay within float64's exact integer range.
        max_product = query_norms.max() * (
            np.linalg.norm(self.centres[0]) + self.radii[0]
        )
        query_matrix = (
            float_queries if max_product < 2**52 else queries.astype(np.int64)
        )
        heap, num_products = [], 0

        def push_node(node: int, rows: np.ndarray) -> None:
            bounds = (
                float_queries[rows] @ self.centres[node]
                + query_norms[rows] * self.radii[node]
            )
            heapq.heappush(heap, (-bounds.max(), node, rows, bounds))

        push_node(0, np.arange(len(queries)))
        while heap:
            _, node, rows, bounds = heapq.heappop(heap)
            rows = rows[bounds >= top_k.scores[rows, -1]]
            if len(rows) and self.children[node]:
                push_node(self.children[node], rows)
                push_node(self.children[node] + 1, rows)
            elif len(rows):
                leaf = slice(self.starts[node], self.ends[node])
                scores = (
                    query_matrix[rows] @ self.points[leaf].T.astype(query_matrix.dtype)
                ).astype(np.int64)
                if query_ids is not None:
                    scores[query_ids[rows, None] == self.ids[leaf]] = NO_SCORE - 1
                top_k.offer(rows, self.ids[leaf], scores)
                num_products += scores.size
        return num_products


class BestResults:
    """The running top-k (score, id) pairs per query, ordered by descending score and then ascending id.

    Every slot is initialized to the query's floor: its kth result from other searches, which a candidate must outrank.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray):
        self._floor_scores = floor_scores[:, None]
        self._floor_ids = floor_ids[:, None]
        self.scores, self.ids = np.repeat(self._floor_scores, k, axis=1), np.repeat(
            self._floor_ids, k, axis=1
        )

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the `scores` matrix of query `rows` by point `ids` into the top k. `rows` must be sorted ascending."""
        k = self.scores.shape[1]
        kth_scores = self.scores[rows, -1:]
        kth_ids = self.ids[rows, -1:]
        query_idx, point_idx = np.nonzero(
            (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        )
        updated_rows = rows[query_idx[run_start_mask(query_idx)]]
        all_rows = np.append(np.repeat(updated_rows, k), rows[query_idx])
        all_scores = np.append(self.scores[updated_rows], scores[query_idx, point_idx])
        all_ids = np.append(self.ids[updated_rows], ids[point_idx])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        top_k_idx = order[
            np.searchsorted(all_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            all_scores[top_k_idx],
            all_ids[top_k_idx],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row indices, point ids and scores of all results that outrank their query's floor."""
        is_found = (self.scores != self._floor_scores) | (self.ids != self._floor_ids)
        return np.nonzero(is_found)[0], self.ids[is_found], self.scores[is_found]
