from itertools import groupby, pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellscope.llm import phrases
from tellscope.llm.arrays import GOLDEN_RATIO_64, mix64
from tellscope.llm.fingerprints import (
    fingerprint_texts,
    estimate_similarity,
    list_phrases,
    phrase_signatures,
    with_fingerprint,
)
from tests.compare import get_query_plan, collect_sorted_tuples
from tests.llm.corpora import documents, prose, table, with_conflicting_columns

TEXTS = st.lists(st.text("ab é\0", max_size=80) | st.text(max_size=30), max_size=6)


def scramble_int(value: int) -> int:
    return int(mix64(np.array([value % 2**64], np.uint64))[0])


def parse_symbol_by_symbol(text: str) -> list[tuple[int, int, int, int]]:
    """Return (level, start, end, hash) for every phrase, using a naive reference parser."""
    symbols = [
        (scramble_int(byte + 1), i, i + 1) for i, byte in enumerate(text.encode())
    ]
    parsed, level = [], 0
    while len(symbols) > 1 or (symbols and not level):
        runs = [list(run) for _, run in groupby(symbols, lambda symbol: symbol[0])]
        hashes = [
            scramble_int(run[0][0] + len(run) - 1) if run[1:] else run[0][0]
            for run in runs
        ]
        colours = hashes
        for _ in range(4):
            bits = [0] + [
                bin(prev ^ curr)[::-1].index("1") for prev, curr in pairwise(colours)
            ]
            colours = [2 * bit + (curr >> bit & 1) for bit, curr in zip(bits, colours)]
        peaks = [
            n
            for n in range(2, len(runs) - 1)
            if colours[n - 1] < colours[n] > colours[n + 1]
        ]
        symbols, level = [], level + 1
        for first, stop in pairwise([0, *peaks, len(runs)]):
            total = sum(
                h * int(GOLDEN_RATIO_64) ** n for n, h in enumerate(hashes[first:stop])
            )
            phrase_hash = scramble_int(total) if stop - first > 1 else total
            symbols.append((phrase_hash, runs[first][0][1], runs[stop - 1][-1][2]))
            assert 2 <= stop - first <= 12 or len(runs) == 1
        parsed += [
            (level, start, end, phrase_hash) for phrase_hash, start, end in symbols
        ]
    return parsed


def extract_phrases(*texts: str, min_bytes: int = 1) -> list[list[tuple]]:
    rows = list_phrases(pa.array(texts, pa.string()), min_bytes).to_pylist()
    return [
        [(p["level"], p["start"], p["end"], p["name"] % 2**64) for p in row]
        for row in rows
    ]


def compute_similarities(spark, pairs) -> list[float]:
    df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = with_fingerprint(with_fingerprint(df, "a", "a"), "b", "b")
    return [
        score
        for _, score in collect_sorted_tuples(
            fingerprints_df.select("n", estimate_similarity("a", "b"))
        )
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(TEXTS)
def test_batch_results_match_per_text_results(texts):
    assert extract_phrases(*texts) == list(map(parse_symbol_by_symbol, texts))
    expected = [fingerprint_texts(pa.array([text]))[0].as_py() for text in texts]
    assert fingerprint_texts(pa.array(texts, pa.string())).to_pylist() == expected
    assert len(set(expected)) == len(set(texts))


def test_deterministic_coin_tossing_yields_proper_six_colouring():
    bit_flips = 1 << np.random.default_rng(0).integers(0, 64, 9999, np.uint64)
    colours = phrases.compute_colours(
        np.bitwise_xor.accumulate(bit_flips), np.zeros(1, int)
    )
    assert set(colours.tolist()) == set(range(6)) and np.diff(colours).all()


@pytest.mark.parametrize("offset", [1, 2, 3, 77, 1000])
def test_inner_phrases_are_shift_invariant(offset):
    passage = prose("shared", 700).encode("ascii", "replace").decode()
    standalone, embedded = extract_phrases(
        passage, "xy z"[offset % 4] * offset + passage + prose(1, 50)
    )
    inner = {
        p for p in standalone if p[0] <= 3 and 300 < p[1] and p[2] < len(passage) - 300
    }
    shifted = {
        (level, start - offset, end - offset, h) for level, start, end, h in embedded
    }
    assert (
        len(inner) > 1500 and inner <= shifted and len(set(standalone) - shifted) < 40
    )


def test_similarity_reflects_text_overlap(spark):
    parts = [[prose(4 * n + part, 300) for part in range(4)] for n in range(25)]

    def mean_similarity(pairs):
        return mean(compute_similarities(spark, pairs))

    assert mean_similarity((a + b + c, c + a + b) for a, b, c, _ in parts) > 0.85
    assert mean_similarity(
        (a + b + c, a + b + d) for a, b, c, d in parts
    ) == pytest.approx(0.5, abs=0.05)
    assert mean_similarity((a + b, c + d) for a, b, c, d in parts) < 0.03


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    texts = [
        None,
        "",
        "a",
        "a" * 70_000,
        "a" * 70_001,
        "ab" * 9000,
        long_text,
        long_text + "!",
        "é😀",
    ]
    df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (8, "é😀"), (None, "a")])
    )
    result_df = with_fingerprint(df.selectExpr("*", "1 AS fingerprint"))
    assert collect_sorted_tuples(
        result_df.drop("fingerprint")
    ) == collect_sorted_tuples(df) and "Exchange" not in get_query_plan(result_df)
    null_id, null_text, empty_text, *others, duplicate = (
        f for _, f in collect_sorted_tuples(result_df, "doc_id", "fingerprint")
    )
    assert null_text == empty_text == "0" * 528 and (null_id, duplicate) == (
        others[0],
        others[-1],
    )
    assert len({fingerprint[:16] for fingerprint in [empty_text, *others]}) == 8

    pairs = [
        (None, ""),
        ("", "a"),
        ("a", "a"),
        (long_text, long_text),
        ("one short line", "one short word"),
    ]
    *exact_scores, partial_score = compute_similarities(spark, pairs)
    assert exact_scores == [1, 0, 1, 1] and 0.1 < partial_score < 0.9
    assert (
        df.selectExpr("string(NULL) AS a")
        .select(estimate_similarity("a", "a"))
        .first()[0]
        is None
    )
    empty_df = documents(spark, [])
    assert (
        with_fingerprint(empty_df).count() == phrase_signatures(empty_df).count() == 0
    )


def test_signatures_locate_a_shared_passage(spark):
    passage = prose("shared", 120)
    texts = [
        prose(1, 80) + passage,
        passage + prose(2, 90),
        prose(3, 200),
        None,
        "",
        "short",
    ]
    df = with_conflicting_columns(documents(spark, enumerate(texts)))
    signatures = collect_sorted_tuples(
        phrase_signatures(df), "name", "doc_id", "start", "end"
    )
    shared = [
        matches
        for _, group in groupby(signatures, lambda row: row[0])
        if (matches := [*group])[1:]
    ]
    assert len(shared) > 3 and {row[1] for row in signatures} == {0, 1, 2}
    for matches in shared:
        (content,) = {
            texts[doc_id].encode()[start:end] for _, doc_id, start, end in matches
        }
        assert content in passage.encode() and len(content) >= 64
