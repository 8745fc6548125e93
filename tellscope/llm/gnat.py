"""A geometric near-neighbour access tree (GNAT) for inner product range queries.

Based on Brin, "Near neighbor search in large metric spaces" (1995). A node has several split
points, and each vector is assigned to the subtree of its nearest one. Each split point stores its
distance range to every sibling subtree, so a query's distance to it bounds the distance to each.

The inner product is not a metric, so an extra coordinate lifts all vectors onto a sphere of radius
R. With that coordinate set to 0 for a query q, distance^2 = |q|^2 + R^2 - 2 * score. A score window
thus maps to an annulus around the query, and subtrees that cannot intersect it are pruned.
"""

from typing import NamedTuple

import numpy as np

from tellscope.llm.leaders import MIN_SCORE, TopK

ARITY = 8
LEAF_ROWS = 384

# Number of candidates sampled per split point.
CANDIDATES_PER_SPLIT = 3

# Rows that the split points fail to separate end up in one leaf, which is scored in chunks.
_MAX_DEPTH = 12

# Annuli are widened by this fraction of the maximum distance, well above any rounding error.
_TOLERANCE = 1e-5


def lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Append a coordinate to each vector so that its norm equals `radius`."""
    points = vectors.astype(float)
    return np.column_stack(
        [points, np.sqrt((radius**2 - _squares(points)).clip(min=0))]
    )


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between `points` and `others`."""
    squared = _squares(points)[:, None] + _squares(others) - 2 * points @ others.T
    return np.sqrt(squared.clip(min=0))


def farthest_point_sample(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct candidates, each the farthest from those already selected."""
    selected = []
    min_sq_dist = np.full(len(candidates), np.inf)
    while len(selected) < count and min_sq_dist.max() > 0:
        selected.append(min_sq_dist.argmax())
        min_sq_dist = np.minimum(
            min_sq_dist, _squares(candidates - candidates[selected[-1]])
        )
    return candidates[selected]


class SplitPoints(NamedTuple):
    """A node's split points. Subtree j lies `nearest[i, j]` to `farthest[i, j]` from point i."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to each subtree."""
        lower = np.zeros((len(queries), self.nearest.shape[1]))
        upper = np.full_like(lower, np.inf)
        distances = pairwise_distances(self.points, queries)[:, :, None]
        for distance, nearest, farthest in zip(distances, self.nearest, self.farthest):
            lower = np.maximum(
                lower, np.maximum(distance - farthest, nearest - distance)
            )
            upper = np.minimum(upper, distance + farthest)
        return lower, upper


class RangeQueries:
    """Queries with score windows from `lows` to `highs`; `owners` maps each window to its query."""

    def __init__(self, ids, labels, vectors, owners, lows, highs, radius: float):
        self.ids = ids
        self.labels = labels
        self.vectors = vectors
        self.owners = owners
        self.lows = lows
        self.highs = highs
        self.points = np.pad(vectors.astype(float), ((0, 0), (0, 1)))
        self._spans = (_squares(self.points) + radius**2)[owners]
        # Doubles multiply much faster than integers and are exact while scores stay below 2^53.
        self.exact_type = float if self._spans.max(initial=0) < 2.0**53 else np.int64

    def open(self) -> np.ndarray:
        """Return the indices of the non-empty score windows."""
        return np.flatnonzero(self.lows <= self.highs)

    def reach(
        self, splits: SplitPoints, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `SplitPoints.reach` bounds for the `active` windows, with one row per subtree."""
        queries, inverse = np.unique(self.owners[active], return_inverse=True)
        lower, upper = splits.reach(self.points[queries])
        return lower[inverse].T, upper[inverse].T

    def meeting(
        self, active, lows: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return the `active` windows whose annulus intersects the distance range [lower, upper].

        `lows` gives the current minimum score of each window.
        """
        spans = self._spans[active]
        inner = np.sqrt((spans - 2.0 * self.highs[active]).clip(min=0))
        outer = np.sqrt((spans - 2.0 * lows[active]).clip(min=0))
        slack = _TOLERANCE * np.sqrt(spans)
        return active[(lower <= outer + slack) & (upper >= inner - slack)]


def grow(ids, labels, vectors, radius: float, leaf_rows: int = LEAF_ROWS) -> dict:
    """Build a tree, as plain serializable data, from vectors that fit in a single task.

    Internal nodes have `splits` and `children`; leaves have `rows` as (ids, labels, vectors).
    """
    points = lift_to_sphere(vectors, radius)
    rng = np.random.default_rng(0)
    downcast = vectors.astype(np.min_scalar_type(-1 - np.abs(vectors).max(initial=0)))

    def build_subtree(rows: np.ndarray, depth: int) -> dict:
        if len(rows) <= leaf_rows or depth == _MAX_DEPTH:
            return {"rows": (ids[rows], labels[rows], downcast[rows])}
        splits = farthest_point_sample(
            points[rng.choice(rows, CANDIDATES_PER_SPLIT * ARITY)], ARITY
        )
        distances = pairwise_distances(points[rows], splits)
        assignments = distances.argmin(axis=1)
        child_masks = [assignments == split_idx for split_idx in np.unique(assignments)]
        nearest = np.column_stack([distances[mask].min(axis=0) for mask in child_masks])
        farthest = np.column_stack(
            [distances[mask].max(axis=0) for mask in child_masks]
        )
        children = [build_subtree(rows[mask], depth + 1) for mask in child_masks]
        return {"splits": (splits, nearest, farthest), "children": children}

    return build_subtree(np.argsort(ids), 0)


def search(
    tree: dict, windows: RangeQueries, k: int, same_label: bool
) -> tuple[TopK, int]:
    """Return the top `k` rows per window and the number of (window, row) pairs evaluated.

    Rows must have the query's label if `same_label` is set, and a different label otherwise. Rows
    with the query's id are excluded. Each window first descends to its most promising leaf, whose
    rows tighten the annulus before the remaining leaves are searched.
    """
    top_k = TopK(windows.lows, k)
    first_leaf_ids = np.zeros(len(windows.lows), np.uint64)

    def visit(node: dict, active: np.ndarray, first_pass: bool) -> int:
        if not len(active):
            return 0
        if "rows" in node:
            unscored = active[first_leaf_ids[active] != id(node)]
            if first_pass:
                first_leaf_ids[active] = id(node)
            _score_leaf(node["rows"], windows, unscored, same_label, top_k)
            return len(unscored) * len(node["rows"][0])
        lower, upper = windows.reach(SplitPoints(*node["splits"]), active)
        closest, pair_count = upper.argmin(axis=0), 0
        for i, child in enumerate(node["children"]):
            routed = closest == i if first_pass else slice(None)
            unpruned = windows.meeting(
                active[routed], top_k.bars, lower[i, routed], upper[i, routed]
            )
            pair_count += visit(child, unpruned, first_pass)
        return pair_count

    return top_k, sum(
        visit(tree, windows.open(), first_pass) for first_pass in (True, False)
    )


def _score_leaf(
    rows, windows: RangeQueries, active: np.ndarray, same_label: bool, top_k: TopK
):
    queries, inverse = np.unique(windows.owners[active], return_inverse=True)
    query_vectors = windows.vectors[queries].astype(windows.exact_type)
    for start in range(0, len(rows[0]), LEAF_ROWS):
        ids, labels, vectors = (column[start : start + LEAF_ROWS] for column in rows)
        scores = (query_vectors @ vectors.T.astype(query_vectors.dtype)).astype(
            np.int64
        )
        eligible = (windows.labels[queries, None] == labels) == same_label
        scores = np.where(
            eligible & (windows.ids[queries, None] != ids), scores, MIN_SCORE
        )[inverse]
        scores[scores > windows.highs[active, None]] = MIN_SCORE
        top_k.offer(active, ids, scores)


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
