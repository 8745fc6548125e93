import hashlib
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tellscope.llm import bpe, queries
from tellscope.llm.pair_merges import merge_pieces, pair_table
from tellscope.llm.tables import get_tokenizer_path
from tellscope.llm.word_tokens import SPLIT_PATTERN
from tests.compare import get_query_plan, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    prose,
    read_table_tuples,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_edge_case_texts():
    rng = Random(4)
    fragments = [*"  \n\t\r\0\x1c\x85\xa0 　'.,-€9é語😀"]
    fragments += ["'s", "'ll", "the", " a", "\r\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    letters = "".join(rng.choices("enrst", k=9000))
    long_words = ["a" * 30_001, "=" * 5000, " " * 3000 + "x", letters]
    return [None, "", " ", "same", "same", prose(1, 50_000), *texts, *long_words]


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks, library):
    texts = make_edge_case_texts()
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, enumerate(texts))), ranks
    )
    assert collect_sorted_tuples(
        bpe.decode(encoded_df, ranks), "doc_id", "ids", "decoded", "row"
    ) == [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode(), "own row")
        for doc_id, text in enumerate(texts)
    ]


def test_encoding_matches_tiktoken_for_every_code_point(spark, ranks, library):
    characters = [
        chr(point) for point in range(0x110000) if not 0xD800 <= point < 0xE000
    ]
    texts = [
        "'s".join(characters[i : i + 4096]) for i in range(0, len(characters), 4096)
    ]
    encoded = bpe.encode(
        documents(spark, enumerate(texts)).repartition(8), ranks
    ).toArrow()
    ids = encoded.sort_by("doc_id")["ids"].to_numpy()
    expected = map(library.encode_ordinary, texts)
    assert list(map(np.array_equal, ids, expected)) == [True] * len(texts)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1, max_size=5),
)
def test_merges_follow_rank_order_for_short_and_long_pieces(tokens, pieces):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    pieces = [*pieces, ("".join(pieces) * 520)[:520]]

    def merge_sequentially(piece):
        parts = [letter.encode() for letter in piece]
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(map(bytes.__add__, parts, parts[1:]))
            if pair in ranks
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[part] for part in parts]

    ids = np.array([letter == "b" for letter in "".join(pieces)], np.int32)
    merged, sizes = merge_pieces(
        pair_table(ranks), ids, np.array(list(map(len, pieces)))
    )
    expected = list(map(merge_sequentially, pieces))
    assert (merged.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = enumerate([None, [], [ranks[b"a"], None], [-1], [10**6], [ranks[b"a"]]])
    decoded_df = bpe.decode(table(spark, rows, "n int, ids array<int>"), ranks)
    assert collect_sorted_tuples(decoded_df, "n", "decoded") == list(
        enumerate([None, b"", None, None, None, b"a"])
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, ranks, rows):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks)
    assert collect_sorted_tuples(decoded_df, "ids", "decoded") == [([], b"")] * len(
        rows
    )
    assert collect_sorted_tuples(
        bpe.round_trip(documents(spark, rows), ranks)
    ) == collect_sorted_tuples(decoded_df)


def test_round_trip_query_hashes_ids_and_bytes_without_shuffle(spark, tables, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text or ""))
        for doc_id, text in read_table_tuples(
            tables("odd"), "documents", "doc_id", "text"
        )
        for ids in [library.encode_ordinary(text or "")]
    ]
    result_df = queries.token_round_trip(spark, tables("odd"))
    assert collect_sorted_tuples(result_df) == sorted(expected)
    assert "Exchange" not in get_query_plan(result_df)
