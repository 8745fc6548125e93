import hashlib
import os.path
import re
from collections import Counter
from itertools import compress
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellscope.llm import queries
from tellscope.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from tellscope.llm.suffix_dedup import remove_duplicate_substrings
from tests.compare import get_query_plan, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    read_table_tuples,
    with_conflicting_columns,
)


def brute_force_dedup(texts, length, keep_first):
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(w for doc_windows in windows for w in doc_windows)
    seen = set()
    results = []
    for text, doc_windows in zip(texts, windows):
        keep_mask = bytearray(b"\1" * len(text))
        for offset, window in enumerate(doc_windows):
            if window in seen or (not keep_first and counts[window] > 1):
                keep_mask[offset : offset + length] = bytes(length)
            seen.add(window)
        removed_spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results.append((removed_spans, bytes(compress(text, keep_mask))))
    return results


def collect_dedup_results(df):
    rows = sorted(collect_dicts(df), key=lambda row: row["doc_id"])
    return [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept"])
        for row in rows
    ]


def make_overlapping_texts():
    rng, passage = Random(3), prose("passage", 45)
    texts = [
        None,
        "",
        "short",
        "a" * 1500,
        "ab" * 400,
        "\0" * 300,
        prose("once", 16) * 3,
    ]
    texts += [f"{prose(n, 1 + n)} {passage} {prose(-n, 1 + n % 7)}" for n in range(40)]
    texts += [
        replace_random_words(prose("base", 300), seed, seed % 4) for seed in range(12)
    ]
    texts += ["".join(rng.choices("xy", k=900)) for _ in range(4)]
    texts += [
        passage[:150],
        passage[150:],
        passage[:199],
        prose("long", 9000) * 2,
        None,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(
    "length, sizes",
    [
        (200, {}),
        (200, {"block_bytes": 9000, "common_anchor": 8}),
        (200, {"block_bytes": 9000, "common_anchor": 1}),
        (17, {"block_bytes": 20_000}),
    ],
)
def test_dedup_matches_brute_force(spark, length, sizes, keep_first):
    texts = make_overlapping_texts()
    docs_df = documents(spark, enumerate(texts))
    deduped_df = remove_duplicate_substrings(
        docs_df,
        min_bytes=length,
        keep_first=keep_first,
        whole_characters=False,
        **sizes,
    )
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        texts, length, keep_first
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_duplicates_across_many_blocks(spark, keep_first):
    originals = [
        f"{prose(n, 40)} {prose('shared', 30)} {prose(-n, 10)}" for n in range(6)
    ]
    texts = [
        replace_random_words(text, i, i % 9 == 0)
        for i, text in enumerate(originals * 60)
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, enumerate(texts)),
        keep_first=keep_first,
        whole_characters=False,
        block_bytes=5000,
        common_anchor=16,
    )
    assert collect_dedup_results(deduped_df) == brute_force_dedup(
        texts, 200, keep_first
    )


@settings(deadline=None)
@given(st.text("ab\0", min_size=12, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    depth = 12
    data = np.frombuffer(text.encode(), np.uint8)
    prefixes = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    suffix_array, lcp = build_suffix_array(data, np.arange(len(prefixes)), depth)
    assert [prefixes[i] for i in suffix_array] == sorted(prefixes)
    expected = [
        max(
            (len(os.path.commonprefix([prefixes[i], p])) for p in prefixes[:i]),
            default=0,
        )
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


def test_dedup_preserves_utf8_character_boundaries(spark):
    passage = "x".join(map(str, range(100)))
    deduped_df = remove_duplicate_substrings(
        documents(spark, [(1, f"é{passage}é"), (2, f"ũ{passage}è")])
    )
    assert [
        kept_bytes.decode() for _, kept_bytes in collect_dedup_results(deduped_df)
    ] == [f"é{passage}é", "ũè"]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text_a, text_b = prose(1, 80), prose(2, 80)
    rows = [(None, text_a), (9, text_a), (4, text_b), (4, text_b), (None, None)]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), block_bytes=500
    )
    assert deduped_df.columns.count("kept") == 1
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "string(kept) AS rest"
    ) == [
        (None, None, ""),
        (None, text_a, ""),
        (4, text_b, ""),
        (4, text_b, text_b),
        (9, text_a, text_a),
    ]
    assert set(collect_sorted_tuples(deduped_df, "row", "block", "`a.b c`")) == {
        ("own row", "own block", "own a.b c")
    }
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_repeated_passages_matches_brute_force_and_scans_input_once(spark, tables):
    rows = sorted(read_table_tuples(tables("sf0.001"), "documents", "doc_id", "text"))
    reference_results = brute_force_dedup(
        [text for _, text in rows], 200, keep_first=False
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (removed_spans, kept_bytes) in zip(rows, reference_results)
        for size in [len(text.encode())]
    ]
    result_df = queries.repeated_passages(spark, tables("sf0.001"))
    assert collect_sorted_tuples(result_df) == expected
    assert (
        get_query_plan(result_df).partition("Initial Plan")[0].count("Scan parquet")
        == 1
    )
