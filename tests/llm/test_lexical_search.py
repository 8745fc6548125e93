import math
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tellscope.llm import lexical_search, queries, queries_sql
from tellscope.llm.lexical_search import rank_documents
from tellscope.llm.term_automaton import TermAutomaton
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_sorted_tuples,
)
from tests.llm.corpora import documents, prose, table, with_conflicting_columns


def search(spark, items, rows, *args, **kwargs):
    items_df = with_conflicting_columns(
        table(spark, items, "item_id string, text string")
    )
    corpus_df = with_conflicting_columns(documents(spark, rows))
    exprs = "*", "0 AS terms", "0 AS item", "0 AS length", "0 AS batch"
    return rank_documents(
        items_df.selectExpr(*exprs), corpus_df.selectExpr(*exprs), *args, **kwargs
    )


def count_terms(text) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(items, rows, k=10, k1=8, b=90):
    doc_terms = [
        (doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))
    ]
    num_docs = len(doc_terms)
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    expected = []

    def score(query_terms, terms):
        length_norm = 100 - b + b * terms.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term in query_terms.keys() & terms.keys()
        )

    for item_id, text in set(items):
        query_terms = count_terms(text)
        ranked = sorted(
            (-score(query_terms, terms), doc_id)
            for doc_id, terms in doc_terms
            if doc_id is not None
        )
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return expected


def test_matches_only_whole_terms_including_adjacent_and_boundary_terms():
    automaton = TermAutomaton.of(pa.array([["a", "ab"], ["é", "ab", "b1"]]))
    texts = ["a a,A\nab_abc", "b", "1 É é aé é ", "", "?!", "B1"]
    assert [
        tuple(row.values()) for row in automaton.count(pa.array(texts)).to_pylist()
    ] == [
        (5, [0, 1], [3, 1]),
        (1, [], []),
        (5, [2], [1]),
        (0, [], []),
        (0, [], []),
        (1, [3], [1]),
    ]


@pytest.mark.parametrize("batch_bytes", [1200, lexical_search.BATCH_BYTES])
def test_ranking_matches_brute_force_bm25(spark, batch_bytes, monkeypatch):
    rng, batch_sizes = Random(13), []
    rows = [(n, prose(n if n % 3 else "copy", rng.randint(3, 400))) for n in range(300)]
    rows += [(n, "The same few words, THE same.") for n in range(300, 450)]
    items = [(f"item {n}", f"the {prose(n, 12).upper()}") for n in range(30)]

    def build_and_record_size(terms):
        batch_sizes.append(
            sum(len(term.encode()) + 1 for term in terms.flatten().to_pylist())
        )
        return original_build(terms)

    original_build = TermAutomaton.of
    monkeypatch.setattr(TermAutomaton, "of", build_and_record_size)
    result_df = search(spark, items, rows, 7, k1=1.2, b=0.75, batch_bytes=batch_bytes)
    assert_same_rows(
        collect_sorted_tuples(result_df), brute_force_bm25(items, rows, 7, 12, 75)
    )
    assert (
        len(batch_sizes) >= sum(batch_sizes) // batch_bytes
        and max(batch_sizes) < batch_bytes + 150
    )


def test_ranking_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "--"),
        (None, "cat"),
        (5, "Cat dog"),
        (5, "Cat dog"),
    ]
    rows += [
        (4, "dog\0cat"),
        (6, "dog " * 400_000 + "猫"),
        (7, "x" * 100_000),
        (8, "cats"),
    ]
    items = [
        ("a", "cat cat"),
        ("a", "cat cat"),
        ("a", "猫"),
        (None, "DOG"),
        ("null", None),
    ]
    items += [
        ("empty", ""),
        ("unknown", "bird"),
        ("long", "x" * 100_000 + " " + prose(1, 9000)),
    ]
    expected = brute_force_bm25(items, rows)
    assert {row[0] for row in expected} == {"a", None, "long"}
    assert_same_rows(collect_sorted_tuples(search(spark, items, rows)), expected)
    for case_items, case_rows in [
        ([], rows),
        (items, []),
        (items, rows[:3]),
        (items[4:6], rows),
    ]:
        assert search(spark, case_items, case_rows).count() == 0


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_query_matches_reference_sql_without_shuffling_text_or_counts(
    spark, tables, size
):
    result_df = queries.ranked_documents(spark, tables(size))
    assert not re.search(r"Exchange\nInput .*(text|counts)#", get_query_plan(result_df))
    assert_matches_sql(result_df.toArrow(), queries_sql.RANKED_DOCUMENTS, tables(size))
