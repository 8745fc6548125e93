from random import Random

import pytest

from tellscope.operators import components
from tellscope.operators.components import connected_components
from tests.compare import collect_sorted_tuples


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "node long, root long")


def reference_label_propagation(edges):
    """Propagate minimum labels until convergence and return (node, root) for each non-root node."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return sorted(pair for pair in labels.items() if pair[0] != pair[1])


@pytest.fixture
def links_per_pass(monkeypatch):
    """Record the edge count at the start of each pass."""
    edge_counts = []
    original_hooks = components._hooks

    def hooks_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_hooks(edges_df)

    monkeypatch.setattr(components, "_hooks", hooks_spy)
    return edge_counts


def test_finds_components_of_shuffled_path_and_star_graphs(spark, as_if_large):
    path = Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(100, 4000)),
        (7000, 7000),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 4000), 5000)
    ]
    assert (
        collect_sorted_tuples(connected_components(make_edges_df(spark, edges)))
        == expected
    )


def test_contraction_converges_with_zero_core_edge_limit(spark, links_per_pass):
    rng = Random(3)
    edges = [(rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(130)]
    edges += [(node, node + 1) for node in range(1000, 1032)]
    assert collect_sorted_tuples(
        connected_components(make_edges_df(spark, edges), core_links=0)
    ) == reference_label_propagation(edges)
    assert 2 < len(links_per_pass) < 9
    assert links_per_pass == sorted(set(links_per_pass), reverse=True)


def test_leaf_edges_do_not_count_towards_core_edge_limit(spark, links_per_pass):
    edges = [(leaf, leaf % 5) for leaf in range(5, 3000)] + [(4, 3), (3, 2), (4, 1)]
    assert collect_sorted_tuples(
        connected_components(make_edges_df(spark, edges), core_links=3)
    ) == reference_label_propagation(edges)
    assert links_per_pass == [len(edges)]


def test_ignores_self_loops_duplicate_edges_and_null_endpoints(spark):
    min_long, max_long = -(1 << 63), (1 << 63) - 1
    ignored_edges = [(1, 1), (None, 2), (3, None), (None, None)]
    edges = [
        *ignored_edges,
        (min_long, max_long),
        (max_long, min_long),
        (min_long, max_long),
        (0, max_long),
    ]
    assert collect_sorted_tuples(connected_components(make_edges_df(spark, edges))) == [
        (0, min_long),
        (max_long, min_long),
    ]
    assert (
        collect_sorted_tuples(connected_components(make_edges_df(spark, ignored_edges)))
        == []
    )
