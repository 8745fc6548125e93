"""A distributed geometric near-neighbour access tree (GNAT) for exact search in score windows.

The root partitions the table: each vector is assigned to the cell of its nearest split point, and
cells too large for one task are hash-partitioned into shards. Each shard's subtree is built once
and materialized. Queries are routed only to the cells that the root's distance ranges cannot prune,
so neither the vectors nor the queries have to fit in memory. See `gnat` for the geometry.
"""

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.llm import gnat
from tellscope.llm.arrays import (
    flat_lists,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
)
from tellscope.runtime import collect_bounded, materialize

# Approximate number of components per vector shard and per query batch.
SHARD_COMPONENTS = 1 << 20

# Bounds driver memory, which holds only the split point candidates and the root's distance ranges.
_MAX_CELLS = 256

# Minimum width used for sizing, to account for per-row memory overhead with short vectors.
_MIN_WIDTH = 64

# The inner product of two vectors with norms below this limit fits in 64 bits.
_MAX_NORM = 2.0**31

_NORM_SQL = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
_RESULTS_SCHEMA = "query long, window int, vec_id long, score long"


@dataclass(frozen=True)
class WindowIndex:
    """A GNAT index. `trees` has one row per `cell` and `shard`; `shards` counts shards per cell."""

    width: int
    radius: float
    root: gnat.SplitPoints
    shards: list[int]
    trees: DataFrame
    batch_rows: int

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top `k` per window as query, window (0-based), rank (1-based), vec_id, score.

        `queries` needs a unique integer `query`, the columns returned by `usable`, and the arrays
        `lows` and `highs` holding its window bounds. Candidates must have the query's label if
        `same_label` is true, and a different label otherwise. Vectors with the query's vec_id are
        excluded. Ties are broken by the smaller vec_id.
        """
        width = self.width
        radius = self.radius
        root = self.root

        def route_queries(batches):
            for batch in _slice_batches(batches, width):
                windows = _build_query_windows(batch, width, radius)
                active = windows.open()
                for cell, bounds in enumerate(zip(*windows.reach(root, active))):
                    query_idx = np.unique(
                        windows.owners[windows.meeting(active, windows.lows, *bounds)]
                    )
                    cell_ids = pa.array(np.full(len(query_idx), cell, np.int32))
                    yield batch.take(query_idx).append_column("cell", cell_ids)

        def search_shard(batch, tree_table):
            query_idx, window_idx, ids, scores = np.zeros((4, 0), np.int64)
            if len(batch) and len(tree_table):
                windows = _build_query_windows(batch, width, radius)
                tree = pickle.loads(tree_table["tree"][0].as_buffer())
                window_idx, ids, scores = gnat.search(tree, windows, k, same_label)[
                    0
                ].entries()
                query_idx = windows.owners[window_idx]
                window_idx = window_idx - np.searchsorted(windows.owners, query_idx)
            columns = (
                batch["query"].take(query_idx),
                window_idx.astype(np.int32),
                ids,
                scores,
            )
            return pa.table(list(columns), ["query", "window", "vec_id", "score"])

        projected = queries.select(
            "query", "vec_id", "label", "vector", "lows", "highs"
        )
        num_windows = _compute_vector_stats(projected, F.sum(F.size("lows")))[0] or 1
        num_batches = math.ceil(num_windows / self.batch_rows)
        keys = ["cell", "shard", "batch"]
        routed = (
            projected.mapInArrow(
                route_queries, projected.withColumn("cell", F.lit(0)).schema
            )
            .withColumn("shard", _explode_range(F.lit(self.shards)[F.col("cell")]))
            .withColumn(
                "batch", F.pmod(F.xxhash64("query"), F.lit(num_batches)).cast("int")
            )
        )
        trees = self.trees.withColumn("batch", _explode_range(F.lit(num_batches)))
        results = (
            routed.groupBy(*keys)
            .cogroup(trees.groupBy(*keys))
            .applyInArrow(search_shard, _RESULTS_SCHEMA)
        )
        rank_window = Window.partitionBy("query", "window").orderBy(
            F.desc("score"), "vec_id"
        )
        return results.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def usable(df: DataFrame) -> DataFrame:
    """Select `vec_id`, `label` and `vector` as longs, dropping rows that contain any null."""
    column_types = {"vec_id": "long", "label": "long", "vector": "array<long>"}
    typed = df.select([F.col(name).cast(dtype) for name, dtype in column_types.items()])
    return typed.dropna().filter("forall(vector, x -> x IS NOT NULL)")


def build_index(
    vectors: DataFrame,
    shard_components: int = SHARD_COMPONENTS,
    leaf_rows: int = gnat.LEAF_ROWS,
) -> WindowIndex | None:
    """Deduplicate and index the vectors returned by `usable`. Return None if there are none.

    All vectors are indexed; a sample of at most 768 rows is used only for the root's split points.
    """
    num_vectors, width, radius = _compute_vector_stats(vectors, F.count("*"))
    if not num_vectors:
        return None
    shard_rows = math.ceil(shard_components / max(width, _MIN_WIDTH))
    num_cells = min(_MAX_CELLS, 1 + math.ceil(num_vectors / shard_rows))
    shuffled = vectors.orderBy(F.xxhash64("vec_id", "vector"))
    sample = shuffled.limit(gnat.CANDIDATES_PER_SPLIT * num_cells).toArrow()
    points = gnat.farthest_point_sample(
        gnat.lift_to_sphere(_to_matrix(sample, width), radius), num_cells
    )

    def compute_root_distances(table) -> np.ndarray:
        return gnat.pairwise_distances(
            gnat.lift_to_sphere(_to_matrix(table, width), radius), points
        )

    def assign_cells(batches):
        for batch in _slice_batches(batches, width):
            yield batch.append_column(
                "cell",
                pa.array(compute_root_distances(batch).argmin(axis=1), pa.int32()),
            )

    def build_subtree(table):
        arrays = (
            table["vec_id"].to_numpy(),
            table["label"].to_numpy(),
            _to_matrix(table, width),
        )
        tree = pickle.dumps(gnat.grow(*arrays, radius, leaf_rows))
        distances = compute_root_distances(table)
        fields = {
            "nearest": distances.min(axis=0),
            "farthest": distances.max(axis=0),
            "tree": tree,
        }
        key_columns = {name: table[name][:1] for name in ("cell", "shard")}
        return pa.table(key_columns | {name: [value] for name, value in fields.items()})

    schema_with_cell = vectors.withColumn("cell", F.lit(0)).schema
    cell_sizes = (
        vectors.mapInArrow(assign_cells, schema_with_cell).groupBy("cell").count()
    )
    cell_sizes = dict(collect_bounded(cell_sizes, num_cells, "cells"))
    shard_counts = [
        math.ceil(cell_sizes.get(cell, 1) / shard_rows) for cell in range(len(points))
    ]
    shard = F.pmod(
        F.xxhash64("vec_id", "label", "vector"), F.lit(shard_counts)[F.col("cell")]
    )
    trees = materialize(
        vectors.distinct()
        .mapInArrow(assign_cells, schema_with_cell)
        .withColumn("shard", shard.cast("int"))
        .groupBy("cell", "shard")
        .applyInArrow(
            build_subtree,
            "cell int, shard int, nearest array<double>, farthest array<double>, tree binary",
        )
    )
    root = gnat.SplitPoints(points, *_compute_cell_ranges(trees, len(points)))
    return WindowIndex(
        width, radius, root, shard_counts, trees.drop("nearest", "farthest"), shard_rows
    )


def _compute_vector_stats(df: DataFrame, count: Column) -> tuple[int, int, float]:
    """Return the `count` aggregate, maximum width and maximum norm. Raise on overflow risk."""
    longest = F.expr(f"max(struct({_NORM_SQL} AS length, vec_id))")
    count, width, longest = df.agg(count, F.max(F.size("vector")), longest).first()
    if longest and longest.length >= _MAX_NORM:
        raise DataCheckError(
            f"the scores of vector {longest.vec_id} may not fit 64 bits"
        )
    return count, width, longest and longest.length


def _compute_cell_ranges(
    trees: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root's distance ranges. Empty cells get empty ranges, so are always pruned."""
    spans = trees.selectExpr(
        "cell", "posexplode(arrays_zip(nearest, farthest)) AS (point, span)"
    )
    spans = spans.groupBy("point", "cell").agg(
        F.min("span.nearest"), F.max("span.farthest")
    )
    nearest = np.full((num_cells, num_cells), np.inf)
    farthest = np.zeros((num_cells, num_cells))
    for point, cell, min_dist, max_dist in collect_bounded(
        spans, num_cells * num_cells, "ranges"
    ):
        nearest[point, cell], farthest[point, cell] = min_dist, max_dist
    return nearest, farthest


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _slice_batches(batches, width: int):
    step = math.ceil(SHARD_COMPONENTS / max(width, _MAX_CELLS))
    return (
        batch.slice(offset, step)
        for batch in batches
        for offset in range(0, len(batch), step)
    )


def _to_matrix(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Convert the `vector` column to a matrix, truncating or zero-padding each row to `width`."""
    components, sizes = flat_lists(table["vector"])
    clipped_sizes = sizes.clip(max=width)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < clipped_sizes[:, None]] = components[
        ranges(sizes_to_offsets(sizes)[:-1], clipped_sizes)
    ]
    return matrix


def _build_query_windows(
    queries: pa.Table | pa.RecordBatch, width: int, radius: float
) -> gnat.RangeQueries:
    (lows, counts), (highs, _) = flat_lists(queries["lows"]), flat_lists(
        queries["highs"]
    )
    arrays = (
        queries["vec_id"].to_numpy(),
        queries["label"].to_numpy(),
        _to_matrix(queries, width),
    )
    return gnat.RangeQueries(*arrays, sizes_to_segment_ids(counts), lows, highs, radius)
