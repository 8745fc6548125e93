"""Track the running top-k rows for many queries within a single task."""

import numpy as np

from tellscope.llm.arrays import sizes_to_offsets

# Sentinel score for rows that are not candidates.
MIN_SCORE = np.iinfo(np.int64).min


class TopK:
    """The top `k` rows per query, ordered by descending score, then ascending id.

    `bars` holds each query's score threshold: the minimum that can still enter its top k. It
    starts at `min_scores` and increases once the query has `k` rows.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.k = k
        self.bars = np.maximum(min_scores, MIN_SCORE + 1)
        self._scores = np.full((len(min_scores), k), MIN_SCORE)
        self._ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge in a score matrix with one row per query. `queries` must be distinct."""
        k = self.k
        is_candidate = scores >= self.bars[queries, None]
        if np.count_nonzero(is_candidate) > 2 * k * len(queries):
            is_candidate &= scores >= np.partition(scores, -k)[:, -k, None]
        rows, columns = np.nonzero(is_candidate)
        query_idx = queries[rows]
        ids = ids[columns]
        scores = scores[rows, columns]
        is_better = (scores > self._scores[query_idx, -1]) | (
            ids < self._ids[query_idx, -1]
        )
        updated, counts = np.unique(query_idx[is_better], return_counts=True)

        query_idx = np.concatenate([query_idx[is_better], updated.repeat(k)])
        ids = np.concatenate([ids[is_better], self._ids[updated].ravel()])
        scores = np.concatenate([scores[is_better], self._scores[updated].ravel()])
        top_idx = np.lexsort((ids, ~scores, query_idx))[
            sizes_to_offsets(counts + k)[:-1, None] + np.arange(k)
        ]
        self._ids[updated], self._scores[updated] = ids[top_idx], scores[top_idx]
        self.bars[updated] = np.maximum(self.bars[updated], self._scores[updated, -1])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every current top-k row."""
        filled = self._scores > MIN_SCORE
        return np.nonzero(filled)[0], self._ids[filled], self._scores[filled]
