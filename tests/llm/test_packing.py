import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tellscope.errors import UsageError
from tellscope.llm import packing, queries
from tellscope.llm.tables import get_tokenizer_path
from tellscope.llm.tiers import Piece, balance_steps, pack_tiers
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    prose,
    read_table_tuples,
    table,
    with_conflicting_columns,
)
from tests.llm.test_bpe import make_edge_case_texts


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def id_bytes(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 1], "<u4").tobytes()

    return encode


def check_and_get_lengths(pieces, group_key: str, offset_key: str) -> dict:
    """Return the length of each document or sequence, asserting its pieces are contiguous from 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert piece[offset_key] == lengths[piece[group_key]] and piece["length"] > 0
        lengths[piece[group_key]] += piece["length"]
    return lengths


def test_concatenated_pieces_reconstruct_documents(spark, path, id_bytes):
    texts = make_edge_case_texts()
    df = with_conflicting_columns(documents(spark, enumerate(texts)))
    pieces = collect_dicts(packing.pack(df, path, end_id=1, block_bytes=200_000))
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        reconstructed[piece["doc_id"]] += piece["ids"]
    assert reconstructed == {
        doc_id: id_bytes(text) for doc_id, text in enumerate(texts)
    }
    sequence_lengths = check_and_get_lengths(pieces, "sequence_id", "offset")
    assert all(
        sequence_lengths[piece["sequence_id"]] <= piece["context"] for piece in pieces
    )
    assert len({(p["step_id"], p["replica"]) for p in pieces}) == len(sequence_lengths)
    contexts = {piece["step_id"]: piece["context"] for piece in pieces}
    assert all(piece["context"] == contexts[piece["step_id"]] for piece in pieces)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 90), max_size=60),
    st.sets(st.integers(1, 40), min_size=1, max_size=4),
)
def test_packs_each_token_once_with_at_most_one_partial_sequence(lengths, tiers):
    packed = pack_tiers(lengths, tiers)
    sequences = [(tier, pieces) for tier in packed for pieces in packed[tier]]
    padding = sorted(
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    )
    assert not any(padding[:-1]) and min(padding, default=0) >= 0
    all_pieces = [piece for _, pieces in sequences for piece in pieces]
    tokens = [
        (row, start + i) for length, row, start in all_pieces for i in range(length)
    ]
    assert sorted(tokens) == [
        (row, i) for row, size in enumerate(lengths) for i in range(size)
    ]


def test_fills_long_contexts_with_unsplit_documents_and_groups_steps_by_cost():
    packed = pack_tiers([13, 3, 5, 3], (8, 16))
    assert packed == {16: [[(13, 0, 0), (3, 3, 0)]], 8: [[(5, 2, 0), (3, 1, 0)]]}
    cheap = [Piece(1, 0, 0)] * 4
    costly = [Piece(4, 0, 0)]
    assert list(balance_steps([cheap, costly, cheap, costly], 2)) == [
        [costly, costly],
        [cheap, cheap],
    ]


def test_packs_duplicate_rows_and_null_ids(spark, path, id_bytes):
    rows = [(1, "twice"), (1, "twice"), (None, None)]
    pieces_df = packing.pack(documents(spark, rows), path, end_id=1)
    assert collect_sorted_tuples(
        packing.assemble_sequences(pieces_df), "context", "lengths", "ids"
    ) == [(512, [3, 3, 1], id_bytes("twice") * 2 + id_bytes(""))]
    assert packing.pack(documents(spark, []), path, end_id=1).count() == 0


def test_packing_is_independent_of_partitioning(spark, path):
    df = documents(spark, [(n, prose(n, 5 + 7 * n)) for n in range(60)])
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            packing.pack(
                df.repartition(num_partitions), path, end_id=1, block_bytes=40_000
            )
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(UsageError, match="byte-level"):
        packing.pack(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json"), end_id=1
        )


def test_query_covers_all_tokens_with_at_most_one_padded_sequence(
    spark, tables, id_bytes
):
    rows = read_table_tuples(tables("sf0.001"), "documents", "doc_id", "text")
    encoded_docs = {doc_id: id_bytes(text) for doc_id, text in rows}
    pieces = collect_dicts(queries.packed_pieces(spark, tables("sf0.001")))
    assert check_and_get_lengths(pieces, "doc_id", "start") == {
        doc_id: len(encoded) // 4 for doc_id, encoded in encoded_docs.items()
    }
    for piece in pieces:
        encoded = encoded_docs[piece["doc_id"]]
        assert piece["ids_crc32"] == zlib.crc32(
            encoded[4 * piece["start"] :][: 4 * piece["length"]]
        )
        assert piece["doc_tokens"] == len(encoded) // 4
    sequence_lengths = check_and_get_lengths(pieces, "sequence_id", "offset").values()
    assert sum(length not in (512, 1024, 2048) for length in sequence_lengths) <= 1


def test_assembles_edge_case_pieces_deterministically(spark):
    schema = "sequence_id long, offset long, length long, ids binary"
    rows = [
        *[
            (1, 1, 1, b"cccc"),
            (1, 1, 1, b"bbbb"),
            (1, None, 1, b"aaaa"),
            (1, 2, 0, b""),
        ],
        *[(2, 0, 1, None), (2, 1, 1, b"dddd")],
        *[(None, 0, 1, b"eeee")] * 2,
    ]
    pieces_df = table(spark, rows, schema).selectExpr(
        "*",
        "0 AS step_id",
        "0 AS replica",
        "8 AS context",
        "'own' AS parts",
        "'own' AS lengths",
    )
    assert collect_sorted_tuples(
        packing.assemble_sequences(pieces_df), "sequence_id", "ids"
    ) == [
        (None, b"eeeeeeee"),
        (1, b"aaaabbbbcccc"),
        (2, None),
    ]
    assert packing.assemble_sequences(pieces_df.limit(0)).isEmpty()


def test_driver_computes_token_sizes_without_building_tokenizer(path, monkeypatch):
    vocabulary = Tokenizer.from_file(str(path)).get_vocab()
    monkeypatch.setattr(packing, "Tokenizer", None)
    _, sizes = packing._read_tokenizer(path)
    assert dict(enumerate(sizes.tolist())) == {
        token_id: len(token) for token, token_id in vocabulary.items()
    }
