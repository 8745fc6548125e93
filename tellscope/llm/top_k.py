"""Exact top-k inner product search, using MaxScore pruning within each shard.

Based on Turtle and Flood, "Query evaluation: strategies and optimizations" (1995). Each dimension
is a term whose posting list holds the vectors that are nonzero in it. Vectors are hash-partitioned
into shards and queries into batches. Each task indexes one shard and searches it for one batch, and
a window function merges the per-shard results. Neither table has to fit in memory.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.llm.arrays import (
    flat_lists,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)

SHARD_ROWS = 8192
BATCH_ROWS = 8192

_SEED_TERMS = 8


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Non-finite components become null."""

    def quantize_component(component):
        as_double = component.cast("double")
        return F.when(F.abs(as_double) < math.inf, F.floor(as_double * scale))

    return F.transform(vector, quantize_component)


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Return each query's top `k` inner products as query_id, rank (1-based), vec_id and score.

    Both tables need a `vec_id` and an integer `vector`. Ties are broken by the smaller vec_id. If
    there are fewer than `k` candidates, all are returned. `skip_own` excludes vectors with the same
    id as the query.

    Rows with a null id, vector or vector component are dropped. Short or empty vectors are treated
    as zero-padded. Duplicate vectors are separate candidates. Identical queries are deduplicated,
    while different queries that share an id are ranked separately. If a score could overflow 64
    bits, the job fails with the vector's id in the error. Other columns are ignored, and the result
    is empty if either table is empty.
    """
    if k < 1:
        raise UsageError("k must be at least 1")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query_key", F.xxhash64("vec_id", "vector"))
    )
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_batches = max(1, math.ceil(queries.count() / batch_rows))

    # Salt with the input partition id to spread duplicate rows. The id is stable across retries.
    shard_hash = F.xxhash64("vec_id", "vector", F.spark_partition_id())
    vectors = vectors.withColumn(
        "shard", F.pmod(shard_hash, F.lit(num_shards)).cast("int")
    )
    queries = queries.withColumn(
        "batch", F.pmod("query_key", F.lit(num_batches)).cast("int")
    )
    shard_results = (
        _replicate_rows(queries, "shard", num_shards)
        .groupBy("shard", "batch")
        .cogroup(
            _replicate_rows(vectors, "batch", num_batches).groupBy("shard", "batch")
        )
        .applyInArrow(
            lambda batch, shard: _search_batch(batch, shard, k, skip_own),
            "query_id long, query_key long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        shard_results.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class Shard:
    """An inverted index over one shard of vectors, with postings sorted by term and then row."""

    def __init__(self, ids: np.ndarray, components: np.ndarray, sizes: np.ndarray):
        terms = ranges(np.zeros_like(sizes), sizes)
        nonzero_idx = np.flatnonzero(components)
        nonzero_idx = nonzero_idx[np.argsort(terms[nonzero_idx], kind="stable")]
        term_offsets = np.searchsorted(terms[nonzero_idx], np.arange(1, sizes.max()))
        self.ids = ids
        self.rows = np.split(sizes_to_segment_ids(sizes)[nonzero_idx], term_offsets)
        self.weights = np.split(components[nonzero_idx], term_offsets)
        self.by_weight = [
            rows[np.argsort(w)] for rows, w in zip(self.rows, self.weights)
        ]
        self.highest = np.array([weights.max(initial=0) for weights in self.weights])
        self.lowest = np.array([weights.min(initial=0) for weights in self.weights])

    def top(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows within the `allowed` mask."""
        terms, suffix_bounds = self._terms_by_bound(query)
        threshold = self._opening_bar(query, terms, k, allowed)

        # A row that appears in no essential term's posting list cannot reach the threshold.
        num_essential = np.count_nonzero(suffix_bounds[:-1] >= threshold)
        scores = np.zeros(len(self.ids), np.int64)
        matched = np.full(len(self.ids), threshold <= 0)
        for term in terms[:num_essential]:
            np.add.at(scores, self.rows[term], query[term] * self.weights[term])
            matched[self.rows[term]] = True
        rows = np.flatnonzero(matched & allowed)
        scores = scores[rows]

        for term, bound in zip(terms[num_essential:], suffix_bounds[num_essential:]):
            competitive = scores + bound >= threshold
            rows = rows[competitive]
            scores = scores[competitive] + query[term] * self._probe(term, rows)
        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_idx = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_idx]], scores[top_idx]

    def _terms_by_bound(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query terms by descending score upper bound, and the bounds' suffix sums."""
        query = query[: len(self.rows)]
        highest = self.highest[: len(query)]
        lowest = self.lowest[: len(query)]
        abs_bounds = np.abs(query * 1.0) * np.maximum(highest * 1.0, lowest * -1.0)
        if abs_bounds.sum() >= 2.0**63:
            term = abs_bounds.argmax()
            vec_id = self.ids[
                self.rows[term][np.abs(self.weights[term] * 1.0).argmax()]
            ]
            raise OverflowError(
                f"scores of vector {vec_id} may exceed 64 bits; lower the scale"
            )
        bounds = np.maximum(query * highest, query * lowest)
        terms = np.flatnonzero((query != 0) & (highest != lowest))
        terms = terms[np.argsort(-bounds[terms])]
        return terms, sizes_to_offsets(bounds[terms][::-1])[::-1]

    def _opening_bar(
        self, query: np.ndarray, terms: np.ndarray, k: int, allowed: np.ndarray
    ) -> int:
        """Return a lower bound on the k-th best score, seeded from the leading terms' top rows."""
        seed_rows = [
            (
                self.by_weight[term][-2 * k :]
                if query[term] > 0
                else self.by_weight[term][: 2 * k]
            )
            for term in terms[:_SEED_TERMS]
        ]
        rows = np.unique(np.concatenate([terms[:0], *seed_rows]))
        rows = rows[allowed[rows]]
        if len(rows) < k:
            return np.iinfo(np.int64).min
        return np.sort(sum(query[term] * self._probe(term, rows) for term in terms))[-k]

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        positions = self.rows[term].searchsorted(rows)
        has_posting = self.rows[term].take(positions, mode="clip") == rows
        return self.weights[term].take(positions, mode="clip") * has_posting


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_rows(df: DataFrame, index_col: str, num_copies: int) -> DataFrame:
    return df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    )


def _search_batch(
    batch: pa.Table, vectors: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    results = [(np.zeros(0, np.int64),) * 3]
    if len(vectors) and len(batch):
        shard = Shard(vectors["vec_id"].to_numpy(), *flat_lists(vectors["vector"]))
        components, sizes = flat_lists(batch["vector"])
        queries = zip(
            batch["vec_id"].to_numpy(),
            np.split(components, sizes_to_offsets(sizes)[1:-1]),
        )
        for row, (query_id, query) in enumerate(queries):
            ids, scores = shard.top(query, k, (shard.ids != query_id) | (not skip_own))
            results.append((np.full(len(ids), row), ids, scores))
    rows, ids, scores = map(np.concatenate, zip(*results))
    query_columns = batch.select(["vec_id", "query_key"]).take(rows).columns
    return pa.table(
        [*query_columns, ids, scores], ["query_id", "query_key", "vec_id", "score"]
    )
