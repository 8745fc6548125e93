from random import Random

import numpy as np
import pytest

from tellscope.errors import DataCheckError, UsageError
from tellscope.llm import gnat
from tellscope.llm.hard_negatives import mine_hard_negatives
from tellscope.llm.leaders import MIN_SCORE, TopK
from tellscope.llm.window_index import build_index, usable
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import table, with_conflicting_columns

SMALL_TREE_OPTIONS = {"shard_components": 64 * 90, "leaf_rows": 6}


def vectors(spark, rows):
    df = with_conflicting_columns(
        table(spark, rows, "vec_id long, own long, vector array<long>")
    )
    return (
        df.drop("label")
        .withColumnRenamed("own", "label")
        .selectExpr("*", "'own' AS query")
    )


def brute_force_hard_negatives(anchors, rows):
    expected = []
    for anchor_id, anchor_label, query in anchors:
        scored = [(-sum(map(int.__mul__, query, v)), n, label) for n, label, v in rows]
        ranked = [
            (n, label, -sort_key)
            for sort_key, n, label in sorted(scored)
            if n != anchor_id
        ]
        for pos_id, _, pos_score in [row for row in ranked if row[1] == anchor_label][
            :5
        ]:
            candidates = [
                (n, score)
                for n, label, score in ranked
                if label != anchor_label
                and 30 * pos_score <= 100 * score <= 90 * pos_score
            ]
            top_k = enumerate(candidates[:10], 1)
            expected += [
                (anchor_id, pos_id, rank, n, pos_score, score)
                for rank, (n, score) in top_k
            ]
    return sorted(expected)


def make_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return rng.normal(centroids[np.arange(count) % 12], 15).astype(np.int64)


@pytest.mark.parametrize(
    ("values", "width"),
    [(range(-200, 200), 3), ([-1, 0, 1, 2], 12), (range(-(10**8), 10**8), 20)],
)
def test_triplets_match_brute_force_for_varied_tied_and_large_components(
    spark, values, width
):
    rng = Random(11)
    repeated_vector = rng.choices(values, k=width)
    rows = [
        (
            n,
            rng.randrange(4),
            rng.choices(values, k=width) if n % 3 else repeated_vector,
        )
        for n in range(600)
    ]
    result_df = mine_hard_negatives(
        vectors(spark, rows[::13]), vectors(spark, rows), **SMALL_TREE_OPTIONS
    )
    expected = brute_force_hard_negatives(rows[::13], rows)
    assert len(expected) > 1500 and collect_sorted_tuples(result_df) == expected


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, 0, [10, 0]),
        (2, 0, [10]),
        (3, 1, [3, 5]),
        (4, 1, [9]),
        (5, 1, [10]),
        (6, 0, []),
    ]
    valid_rows += [(7, 1, [0, 4]), (8, 0, [-1] * 5000), (4, 1, [2, 1]), (9, 2, [5, 5])]
    invalid_rows = [(None, 1, [5]), (10, None, [5]), (11, 1, None), (12, 1, [5, None])]
    df = vectors(spark, valid_rows + valid_rows[:4] + invalid_rows)
    actual = collect_sorted_tuples(mine_hard_negatives(df, df))
    assert actual == brute_force_hard_negatives(valid_rows, valid_rows)
    # The score window is inclusive, and a positive with score 0 matches negatives with score 0.
    assert {(1, 2, 1, 4, 100, 90), (1, 2, 3, 3, 100, 30), (1, 6, 1, 7, 0, 0)} < set(
        actual
    )

    empty_df = vectors(spark, [])
    zero_dim_df = vectors(spark, [(1, 0, []), (2, 0, []), (3, 1, [])])
    for anchors_df, corpus_df in [(df, empty_df), (empty_df, df)]:
        result_df = mine_hard_negatives(anchors_df, corpus_df)
        assert result_df.count() == 0 and result_df.dtypes[2] == ("rank", "int")
    assert collect_sorted_tuples(mine_hard_negatives(zero_dim_df, zero_dim_df)) == [
        (1, 2, 1, 3, 0, 0),
        (2, 1, 1, 3, 0, 0),
    ]


def test_rejects_excessive_vector_norm_and_invalid_window(spark):
    df = vectors(spark, [(1, 0, [1]), (77, 0, [2**62])])
    with pytest.raises(DataCheckError, match="vector 77"):
        mine_hard_negatives(df, df)
    with pytest.raises(UsageError):
        mine_hard_negatives(df, df, window=(90, 30))


def test_search_prunes_subtrees_above_and_below_score_range():
    rows = make_clustered_vectors(6000)
    ids = np.arange(6000)
    radius = np.linalg.norm(rows, axis=1).max()
    scores = rows @ rows[0]
    upper_bound = np.sort(scores)[3000]
    zeros = np.zeros(1, np.int64)
    queries = gnat.RangeQueries(
        zeros,
        zeros - 1,
        rows[:1],
        zeros,
        zeros + upper_bound - 20_000,
        zeros + upper_bound,
        radius,
    )
    top_k, num_scanned = gnat.search(
        gnat.grow(ids, ids % 3, rows, radius, 32), queries, 10, False
    )
    assert (
        top_k.entries()[2].tolist()
        == np.sort(scores[scores <= upper_bound])[::-1][:10].tolist()
    )
    assert num_scanned < 0.4 * len(rows)


def test_index_prunes_cells_and_splits_duplicate_vectors_across_shards(spark):
    rows = make_clustered_vectors(1800)
    rows[::3] = rows[0]
    df = usable(vectors(spark, [(n, 0, row) for n, row in enumerate(rows.tolist())]))
    index = build_index(df, **SMALL_TREE_OPTIONS)
    zeros = np.zeros(1, np.int64)
    assert max(index.shards) >= 600 / 90 and index.trees.count() == sum(index.shards)

    queries = gnat.RangeQueries(
        zeros, zeros, rows[1:2], zeros, zeros + 950_000, zeros + 10**7, index.radius
    )
    cell_bounds = zip(*queries.reach(index.root, zeros))
    num_visited = sum(
        len(queries.meeting(zeros, queries.lows, *bounds)) for bounds in cell_bounds
    )
    assert 0 < num_visited < len(index.shards) / 2


def test_top_k_keeps_highest_scores_regardless_of_insertion_order():
    rng = np.random.default_rng(3)
    scores = rng.integers(-3, 6, (9, 200))
    ids = rng.permutation(200)
    scores[0], scores[1, 2:] = MIN_SCORE, MIN_SCORE
    top_k = TopK(np.full(9, -1), 4)
    for columns in np.split(np.arange(200), [1, 3, 90, 100]):
        top_k.offer(np.arange(9), ids[columns], scores[:, columns])
    expected = [
        (query, n, -sort_key)
        for query, row in enumerate(scores.tolist())
        for sort_key, n in sorted(
            (-score, n) for score, n in zip(row, ids) if score >= -1
        )[:4]
    ]
    assert list(zip(*top_k.entries())) == expected
