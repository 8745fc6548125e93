"""Distributed connected components for graphs that need not fit on a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.operators.joins import join_lookup
from tellscope.runtime import materialize

_EDGES_PER_STEP = 1 << 20
_MAX_CORE_EDGES = 1 << 18


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result and truncate its lineage.

    Its shuffle files are released immediately rather than at a later garbage collection. Its size
    estimate is also reset: estimates multiply at every join, and a loop would soon spend its time
    on numbers with millions of digits. Joining two such results shuffles both sides, so adaptive
    query execution can split a skewed key across tasks or broadcast a side that turns out small.
    """
    materialized_jdf = materialize(df)._jdf
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            materialized_jdf.rdd(), materialized_jdf.schema()
        ),
        spark,
    )


def connected_components(
    input_edges: DataFrame, core_links: int = _MAX_CORE_EDGES
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `input_edges` has two integer columns, `node` and `root`; either may be the larger. Edges are
    deduplicated, and self-loops and edges with a null endpoint are ignored.

    Each iteration shrinks the graph by pruning leaves and contracting the other nodes towards their
    smallest neighbours. Once at most `core_links` edges remain, a single task resolves them. The
    pruned leaves then inherit their parents' roots. A high-degree node's edges are never collected
    in one place, and `core_links` affects only the number of iterations, not the result.
    """
    edges = truncate_lineage(_orient_edges(input_edges))
    pruned_leaves = []
    while not pruned_leaves or edges.count() > core_links:
        parents = truncate_lineage(_hooks(edges))
        pruned_leaves.append(parents.filter("degree = 1").drop("degree"))
        edges = truncate_lineage(
            _orient_edges(
                _contract_edges(edges, parents.filter("degree > 1").drop("degree"))
            )
        )

    roots = spanning_edges(edges.coalesce(1), core_links + 1)
    for leaves in reversed(pruned_leaves):
        roots = truncate_lineage(roots)
        leaf_roots = join_lookup(
            leaves, roots.toDF("parent", "root"), ["parent"], "left"
        )
        roots = roots.union(leaf_roots.select("node", F.coalesce("root", "parent")))
    return roots


def spanning_edges(
    edges: DataFrame, edges_per_step: int = _EDGES_PER_STEP
) -> DataFrame:
    """Reduce each partition's edges in a streaming pass while preserving connectivity.

    A dense component has far more edges than nodes. Call this where the edges are generated to
    avoid storing or shuffling them all. Each task buffers about `edges_per_step` edges at a time.
    """

    def sparsify_partition(batches):
        buffer = [np.zeros((2, 0), np.int64)]
        num_edges = 0
        for batch in batches:
            buffer.append(np.stack(batch.columns))
            num_edges += len(batch)
            if num_edges >= edges_per_step:
                star_edges = _build_star_edges(np.hstack(buffer))
                if 2 * star_edges.shape[1] > edges_per_step:
                    yield pa.record_batch(list(star_edges), ["node", "root"])
                    star_edges = star_edges[:, :0]
                buffer = [star_edges]
                num_edges = star_edges.shape[1]
        yield pa.record_batch(
            list(_build_star_edges(np.hstack(buffer))), ["node", "root"]
        )

    return edges.select("node", "root").mapInArrow(
        sparsify_partition, "node long, root long"
    )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter("node != root").select(*endpoints).distinct()


def _hooks(edges: DataFrame) -> DataFrame:
    """Return each node that has a smaller neighbour, the smallest as `parent`, and its `degree`."""
    return (
        edges.selectExpr("stack(2, node, root, root, NULL) AS (node, below)")
        .groupBy("node")
        .agg(F.min("below").alias("parent"), F.count("*").alias("degree"))
        .filter("parent IS NOT NULL")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Contract edges from nodes in `parents`: halve tree paths and remap other edges to parents."""
    joined_df = join_lookup(edges, parents, ["node"], "inner")
    return join_lookup(
        joined_df, parents.toDF("root", "above"), ["root"], "left"
    ).selectExpr(
        "if(root = parent, node, parent) AS node", "coalesce(above, root) AS root"
    )
