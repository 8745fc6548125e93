import math
from random import Random

import numpy as np
import pytest

from tellscope.llm import queries, queries_sql, top_k
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.llm.corpora import read_table_tuples, table, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(query_rows, rows, k):
    expected = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    "values",
    [range(-300, 300), [-1, 0, 0, 1], [0] * 30 + [1, 2, 40], [-5, -2, 0]],
    ids=str,
)
def test_search_matches_brute_force_for_dense_tied_sparse_and_negative_vectors(
    spark, values
):
    rng = Random(10)
    rows = [
        (vec_id, rng.choices(values, k=rng.choice([24, 24, 20])))
        for vec_id in range(700)
    ]
    query_rows = rows[::25] + [(1000, [1] * 30), (1001, [0] * 24), (1002, [])]
    search_options = {"shard_rows": 200, "batch_rows": 12}
    result_df = top_k.search(
        vectors(spark, query_rows), vectors(spark, rows), 7, **search_options
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(query_rows, rows, 7)


def test_search_handles_null_duplicate_and_empty_inputs(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-1] * 5000),
        (1, [0, -1]),
    ]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None])]
    vectors_df = vectors(spark, valid_rows + invalid_rows)
    distinct_rows = valid_rows[:2] + valid_rows[3:]
    assert collect_sorted_tuples(
        top_k.search(vectors_df, vectors_df)
    ) == brute_force_top_k(distinct_rows, valid_rows, 10)
    self_match_df = top_k.search(
        vectors(spark, valid_rows[1:2]), vectors_df, 1, skip_own=False
    )
    assert collect_sorted_tuples(self_match_df) == [(2, 1, 2, 9)]
    assert top_k.search(vectors_df, vectors(spark, [])).count() == 0
    assert top_k.search(vectors(spark, []), vectors_df).count() == 0


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    df = table(spark, [([0.5, -0.0001, math.nan, -math.inf, None],)], "v array<float>")
    assert df.select(top_k.quantize("v", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]


def test_prunes_candidates_before_probing_frequent_low_weight_term(monkeypatch):
    components = np.array([[100 + n if n < 5 else 0, 1] for n in range(1000)]).ravel()
    shard = top_k.Shard(np.arange(1000), components, np.full(1000, 2))
    probe_sizes = []
    original_probe = shard._probe
    monkeypatch.setattr(
        shard,
        "_probe",
        lambda term, rows: probe_sizes.append(len(rows)) or original_probe(term, rows),
    )
    ids, scores = shard.top(np.array([1, 1]), 2, np.ones(1000, bool))
    assert (ids.tolist(), scores.tolist()) == ([4, 3], [105, 104])
    assert 0 < max(probe_sizes) < 10
    with pytest.raises(OverflowError, match="vector 4 "):
        shard.top(np.array([2**62, 1]), 2, np.ones(1000, bool))


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_nearest_vectors_matches_reference_sql(spark, tables, size):
    actual = queries.nearest_vectors(spark, tables(size)).toArrow()
    assert_matches_sql(actual, queries_sql.NEAREST_VECTORS, tables(size))


def test_nearest_vectors_matches_brute_force_on_edge_cases(spark, tables):
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in read_table_tuples(
            tables("odd"), "embeddings", "vec_id", "embedding"
        )
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert (
        expected
        and collect_sorted_tuples(queries.nearest_vectors(spark, tables("odd")))
        == expected
    )
