"""Byte-level BPE encoding and decoding by a file of ranks, with the results of tiktoken.

Both run where the rows are read and shuffle nothing. A task splits its distinct words into pieces
and merges the distinct pieces as matrices; see `pair_merges`.
"""

import base64
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tellscope.errors import DataCheckError
from tellscope.llm.arrays import (
    binary_array,
    chunk_slices,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    ranges,
)
from tellscope.llm.columns import with_derived_columns
from tellscope.llm.pair_merges import merge_pieces, pair_table
from tellscope.llm.udfs import map_texts
from tellscope.llm.word_tokens import SPLIT_PATTERN, encode_by_word

# Every executor gets a copy of the vocabulary, so its size is checked.
MAX_TOKENS = 1 << 20

_CHUNK_BYTES = 4 << 20
_CHUNK_TOKENS = 1 << 18


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The tokens of a local `.tiktoken` file: lines of base64 bytes and a rank, which is the id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise DataCheckError(f"{path} lacks a token for some single byte")
    if max(ranks.values()) >= MAX_TOKENS:
        raise DataCheckError(f"{path} has ranks beyond {MAX_TOKENS}")
    return ranks


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `ids`, the tokens of `text`. No string is a special token.

    Every match of `SPLIT_PATTERN` is encoded by itself: as one id if it is a token, and otherwise
    by merging its pair of least rank, the leftmost on a tie, until none is left. A null or empty
    text has no ids; a text or word of any length is encoded whole. Repeated rows are all encoded,
    other columns pass through, and an empty table gives no rows.
    """
    vocabulary = _broadcast_vocabulary(documents, ranks)

    def work(texts):
        return _encode_texts(texts, *vocabulary.value)

    ids = map_texts("text", work, "array<int>", _CHUNK_BYTES)
    return with_derived_columns(documents, ids, lambda value: {"ids": value})


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the bytes that `ids` spell.

    It is null if `ids` is null or holds a null or an id that is no token. Repeated rows are all
    decoded, other columns pass through, and an empty table gives no rows.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    def spell(lists: pa.Array) -> pa.Array:
        return _decode_lists(lists, tokens.value)

    return encoded.withColumn("decoded", F.arrow_udf(spell, "binary")("ids"))


def round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`decode` after `encode`, in one Python process per task rather than two."""
    vocabulary = _broadcast_vocabulary(documents, ranks)

    def work(texts):
        ids = _encode_texts(texts, *vocabulary.value)
        decoded = _decode_lists(ids, vocabulary.value[0])
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    both = map_texts(
        "text", work, "struct<ids: array<int>, decoded: binary>", _CHUNK_BYTES
    )
    return with_derived_columns(
        documents,
        both,
        lambda value: {name: value[name] for name in ("ids", "decoded")},
    )


def _broadcast_vocabulary(documents: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    context = documents.sparkSession.sparkContext
    return context.broadcast((_tokens_by_id(ranks), byte_ids, pair_table(ranks)))


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Each id's bytes; null for unused ids, of which the last is one."""
    tokens = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def _encode_texts(
    texts: pa.Array, tokens: pa.Array, byte_ids: np.ndarray, table: tuple
) -> pa.Array:
    merge = partial(_encode_strings, tokens=tokens, byte_ids=byte_ids, table=table)
    token_sizes = np.asarray(pc.binary_length(tokens).fill_null(0))
    return list_array(*encode_by_word(texts, merge, token_sizes))


def _pretokenize(strings: list[str]) -> pa.Array:
    """The bytes of every match of `SPLIT_PATTERN`.

    Engines differ on which recent characters are letters or digits; this one agrees with tiktoken.
    """
    matches = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    return pa.array(
        (piece for string in strings for piece, _ in matches(string)), pa.binary()
    )


def _encode_strings(
    strings: list[str], tokens: pa.Array, byte_ids: np.ndarray, table: tuple
) -> np.ndarray:
    pieces = _pretokenize(strings).dictionary_encode()
    data, offsets = flatten_bytes(pieces.dictionary)
    known = np.asarray(pc.index_in(pieces.dictionary, tokens).fill_null(-1))

    sizes = np.where(known >= 0, 1, np.diff(offsets))
    ids = byte_ids[data[ranges(offsets[:-1], sizes)]]
    ids[sizes_to_offsets(sizes)[:-1][known >= 0]] = known[known >= 0]
    return np.asarray(
        list_array(*merge_pieces(table, ids, sizes)).take(pieces.indices).flatten()
    )


def _decode_lists(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    counts = np.asarray(pc.list_value_length(lists).fill_null(0))
    parts = [
        _ids_to_bytes(lists[part], counts[part], tokens)
        for part in chunk_slices(counts, _CHUNK_TOKENS)
    ]
    return pa.chunked_array(parts, pa.binary()).combine_chunks()


def _ids_to_bytes(lists: pa.Array, counts: np.ndarray, tokens: pa.Array) -> pa.Array:
    ids = np.asarray(lists.flatten().fill_null(-1))
    spelt = tokens.take(
        np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids)
    )
    borders = sizes_to_offsets(counts)
    unknown = np.diff(sizes_to_offsets(np.asarray(spelt.is_null()))[borders])
    data, offsets = flatten_bytes(spelt)
    sound = np.asarray(lists.is_valid()) & (unknown == 0)
    return pc.if_else(sound, binary_array(data, offsets[borders]), None)
