import re
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from tellscope.errors import UsageError
from tellscope.llm import queries, queries_sql
from tellscope.llm.bitmaps import Bitmaps, build_bitmaps
from tellscope.llm.jaccard_join import (
    JoinMetrics,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tellscope.llm.set_relations import SetIndex
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    read_table_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id"


def extract_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def brute_force_components(rows, width, threshold):
    """Return (doc_id, n_shingles, component_id) tuples by comparing all pairs of shingle sets."""
    sets = [extract_shingles(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            sets[left] | sets[right]
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    members = [
        (group, doc_id)
        for group, (doc_id, _) in zip(groups, rows)
        if doc_id is not None
    ]
    min_ids = dict(sorted(members, reverse=True))
    return [
        (row[0], len(shingles), min_ids.get(group))
        for row, shingles, group in zip(rows, sets, groups)
    ]


def make_near_duplicate_corpus():
    """Build a corpus of borderline near-duplicates, sliding-window texts and shared boilerplate."""
    texts = [
        replace_random_words(prose(0, 120), seed, 1 + seed % 3) for seed in range(90)
    ]
    texts += [
        replace_random_words(prose(group, 60), seed, seed % 3)
        for group in range(1, 9)
        for seed in range(6)
    ]
    chain_words = prose("drift", 400).split(" ")
    texts += [" ".join(chain_words[i : i + 70]) for i in range(0, 240, 4)]
    texts += [
        f"{prose('footer', 50)} {prose(seed, 2 + seed % 12)}"
        for seed in range(100, 160)
    ]
    texts += texts[:20]
    Random(1).shuffle(texts)
    return list(enumerate(texts))


def make_templated_texts(count, num_paragraphs=14):
    """Build (doc_id, text) rows, sampling each paragraph from three variants per position."""
    rng = Random(count)
    variants = [
        [prose(f"{i}.{n}", 28) for n in range(3)] for i in range(num_paragraphs)
    ]
    return [(doc_id, " ".join(map(rng.choice, variants))) for doc_id in range(count)]


def compute_components_by_matmul(rows, width, threshold_pct):
    """Like `brute_force_components`, for many texts with few distinct shingles and IDs 0..n-1."""
    sets = [extract_shingles(text, width) for _, text in rows]
    vocabulary = {}
    shingle_ids = [
        [vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles]
        for shingles in sets
    ]
    matrix = np.zeros((len(rows), len(vocabulary)), np.float32)
    for row, columns in enumerate(shingle_ids):
        matrix[row, columns] = 1
    sizes = matrix.sum(axis=1)
    groups = np.arange(len(rows))
    for start in range(0, len(rows), 500):
        overlap = matrix[start : start + 500] @ matrix.T
        union = sizes[start : start + 500, None] + sizes - overlap
        for left, right in np.argwhere(100 * overlap >= threshold_pct * union) + (
            start,
            0,
        ):
            if groups[left] != groups[right]:
                low, high = sorted(groups[[left, right]])
                groups[groups == high] = low
    return list(zip(range(len(rows)), map(len, sets), groups.tolist()))


@pytest.mark.parametrize(
    "width, threshold, sizes",
    [(4, 0.85, {}), (5, 0.8, {"block_bytes": 4000, "cell_load": 2000})],
)
def test_components_match_brute_force(spark, as_if_large, width, threshold, sizes):
    rows = make_near_duplicate_corpus()
    components_df = jaccard_components(
        documents(spark, rows), words=width, threshold=threshold, **sizes
    )
    expected = brute_force_components(rows, width, threshold)
    assert 10 < len({component for *_, component in expected}) < len(rows) - 100
    assert_same_rows(collect_sorted_tuples(components_df, *RESULT_COLUMNS), expected)


@pytest.mark.parametrize(
    "count",
    [3000, *(pytest.param(count, marks=pytest.mark.slow) for count in (6000, 12_000))],
)
def test_join_on_templated_texts_is_exact_with_bounded_shuffle_and_comparisons(
    spark, record_property, count
):
    rows = make_templated_texts(count)
    metrics = JoinMetrics(spark)
    components_df = jaccard_components(documents(spark, rows), effort=metrics)
    expected = compute_components_by_matmul(rows, 5, 80)
    assert 10 < sum(doc_id != component for doc_id, _, component in expected)
    assert collect_sorted_tuples(components_df, *RESULT_COLUMNS) == expected
    record_property(
        "effort", {name: metric.value for name, metric in vars(metrics).items()}
    )
    assert metrics.counted_pairs.value < len(rows)
    assert len(rows) <= metrics.shipped_sets.value < 2 * len(rows)


def test_salting_skewed_duplicate_groups_preserves_components(spark, as_if_large):
    text = prose("hot", 20)
    rows = [(n, f"{text} w{n}") for n in range(4500)] + [
        (n, text) for n in range(4500, 8000)
    ]
    rows += [(8000, text)] * 2000 + [(n, f"alone {n}") for n in range(9000, 9009)]
    components_df = jaccard_components(documents(spark, rows))
    expected = [
        (n, len(extract_shingles(text, 5)), n * (n >= 9000)) for n, text in rows
    ]
    assert_same_rows(collect_sorted_tuples(components_df, *RESULT_COLUMNS), expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(17, 20), Fraction(1)])
def test_bitmaps_of_any_width_prune_most_pairs_without_false_negatives(threshold):
    rng, sets = Random(8), []
    for size in (1, 3, 40, 79, 160, 640, 3000):
        for vocab_size in (size, size + size // 12, size + size // 4, 9 * size):
            sets += [
                set(rng.sample(range(vocab_size), size - n * size // 40))
                for n in range(5)
            ]
    sizes = np.array([len(tokens) for tokens in sets])
    set_ids = np.arange(len(sets))
    bitmap_data = build_bitmaps(
        sizes, np.concatenate([list(tokens) for tokens in sets]), sizes, threshold
    )
    candidate_pairs = {
        (left_ids[left], right_ids[right])
        for left_ids, right_ids, mask in Bitmaps(
            sizes, sizes, *bitmap_data, threshold
        ).screen(set_ids, set_ids)
        for left, right in np.argwhere(mask)
    }
    links = {
        (left, right)
        for left, right in product(set_ids, set_ids)
        if len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    }
    assert links <= candidate_pairs
    assert len(candidate_pairs) < 1.5 * len(links)


def test_links_match_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_corpus()
    sets = {doc_id: extract_shingles(text, 5) for doc_id, text in rows}
    min_ids = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    expected = [
        (left, right, overlap, overlap / union)
        for left, right in combinations(sorted(min_ids.values()), 2)
        for overlap, union in [
            (len(sets[left] & sets[right]), len(sets[left] | sets[right]))
        ]
        if 5 * overlap >= 4 * union
    ]
    df = documents(spark, [*rows, (-1, None), (-2, None)])
    links_df, members_df = jaccard_links(df, block_bytes=20_000, cell_load=8000)
    assert_same_rows(collect_sorted_tuples(links_df), expected)
    assert collect_sorted_tuples(members_df) == [
        (-2, -2),
        (-1, -1),
        *((n, min_ids[shingles]) for n, shingles in sets.items()),
    ]


def test_components_handle_edge_case_rows(spark):
    words = [f"w{n}" for n in range(23)]
    long_text = prose("long", 60_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, None)],
        *[(5, "Two Words"), (6, "two\v\fwords\r"), (7, "twö words"), (8, "TWÖ words")],
        *[(9, " ".join(words)), (10, " ".join(words[:20])), (11, " ".join(words[4:]))],
        *[
            (12, long_text),
            (13, replace_random_words(long_text, 1, 500)),
            (12, long_text),
        ],
        *[(None, "two words"), (None, "all by itself")],
        *[(5, "same id, other text"), (-3, "a a a a a")],
    ]
    df = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_tuples(
        jaccard_components(df, words=4, threshold=0.85), *RESULT_COLUMNS
    )
    assert_same_rows(actual, brute_force_components(rows, 4, 0.85))
    assert {(10, 17, 9), (11, 16, 11), (8, 1, 8), (None, 1, 5), (None, 1, None)} <= set(
        actual
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (9, text),
        (4, None),
        (4, None),
        (None, "alone"),
    ]
    df = with_conflicting_columns(documents(spark, rows + rows[1:2]))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "key") == [
        (None, "own key"),
        (3, "own key"),
        (4, "own key"),
    ]


def test_accepts_empty_input_and_rejects_zero_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(UsageError):
        jaccard_components(documents(spark, []), threshold=0)


def test_index_pruning_has_no_false_negatives_and_derived_overlaps_are_exact():
    rng, threshold = Random(5), Fraction(7, 10)
    sets = [set(rng.sample(range(30), rng.randint(15, 27))) for _ in range(80)]
    sizes = np.array([len(tokens) for tokens in sets])
    index = SetIndex(
        sizes, np.concatenate([sorted(tokens) for tokens in sets]), sizes, threshold
    )
    result, num_pruned = None, 0
    for row, probe in enumerate(sets):
        candidates = index.candidates(row)
        matches = {
            i
            for i, s in enumerate(sets)
            if len(probe & s) >= threshold * len(probe | s)
        }
        assert matches <= set(candidates)
        num_pruned += len(sets) - len(candidates)
        result = index.answer(row, candidates, result)
        assert result.overlaps.tolist() == [
            len(probe & sets[candidate]) for candidate in candidates
        ]
    assert num_pruned


def test_query_matches_reference_sql(spark, tables):
    actual = queries.near_duplicate_groups(spark, tables("sf0.01")).toArrow()
    assert_matches_sql(actual, queries_sql.NEAR_DUPLICATE_GROUPS, tables("sf0.01"))


def test_query_matches_brute_force_on_edge_case_rows(spark, tables):
    expected = brute_force_components(
        read_table_tuples(tables("odd"), "documents", "doc_id", "text"), 4, 0.85
    )
    assert_same_rows(
        collect_sorted_tuples(queries.near_duplicate_groups(spark, tables("odd"))),
        expected,
    )
