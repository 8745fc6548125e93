"""Tokenize a corpus and pack it into training sequences of several context sizes.

Documents are randomly partitioned into blocks, which mixes their sources, and each block is
tokenized and packed by one task; see `tiers`. Text is shuffled once and token ids are never
shuffled. A block of the default size holds thousands of sequences, at most one of which is not
full.
"""

import json
import os
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tellscope.errors import UsageError
from tellscope.llm.arrays import binary_array, chunk_slices, sizes_to_offsets
from tellscope.llm.blocks import BLOCK_BYTES, partition_into_blocks
from tellscope.llm.columns import sanitize_text
from tellscope.llm.tiers import balance_steps, pack_tiers
from tellscope.llm.word_tokens import encode_by_word

# The tokenizer is broadcast to every executor, so its size is capped.
MAX_TOKENIZER_BYTES = 64 << 20

_CHARACTERS_PER_CALL = 1 << 18
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context long, step_id long, replica long"
)


def pack(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    replicas: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    Each document is encoded with a local byte-level `tokenizers` file, treating special-token
    strings as plain text, and `end_id` is appended, giving `doc_tokens` tokens in total. Every
    token belongs to exactly one piece. A piece holds `length` tokens from `start`, stored in `ids`
    as little-endian 32-bit integers. It is placed at `offset` in sequence `sequence_id`, which has
    no gaps and a capacity of `context` tokens, one of `tiers`. Up to `replicas` sequences with the
    same context size and similar attention cost share a `step_id`, each assigned to a different
    `replica`. Sequence and step ids are unique but not consecutive.

    A null or empty text yields only `end_id`, and a long text is split as often as needed.
    Duplicate rows and rows with a null or duplicate doc_id are all packed; documents of equal
    length are ordered by id. Other columns are ignored, and empty input returns no rows.
    """
    if not tiers or min(tiers) < 1 or replicas < 1:
        raise UsageError("tiers and replicas must be positive")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        _read_tokenizer(tokenizer_path)
    )

    def pack_block(block, texts):
        ids, counts = _tokenize(texts["text"], *tokenizer.value)
        ids = np.insert(ids.astype("<u4"), sizes_to_offsets(counts)[1:], end_id)
        return _build_piece_table(
            block, texts["doc_id"], ids, counts + 1, tiers, replicas
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return partition_into_blocks(texts, block_bytes).apply(pack_block, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack` output into one row per training sequence, with `ids` and piece `lengths`.

    Pieces are concatenated in offset order, nulls first, with ties broken by length and then by
    ids. Duplicate pieces are all included, empty pieces add no tokens, and a piece with null ids
    makes its sequence's ids null. Null grouping keys are treated like any other value. Other
    columns are ignored, and empty input returns no rows.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "parts"
    )
    group_keys = ["step_id", "replica", "sequence_id", "context"]
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = pieces.groupBy(*group_keys).agg(parts)
    return sequences.select(
        *group_keys, F.col("parts.length").alias("lengths"), token_ids.alias("ids")
    )


def _read_tokenizer(path: str | Path) -> tuple[str, np.ndarray]:
    """Return the tokenizer's JSON definition and the byte length of each token, indexed by id.

    The tokenizer is only built inside tasks, because the driver would never reclaim its memory.
    """
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise UsageError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel" and config.get("normalizer") is None
    )
    is_supported = (
        is_supported
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported or not all(token["special"] for token in added_tokens):
        raise UsageError(f"{path} is not a plain byte-level tokenizer")
    vocabulary = config["model"]["vocab"]
    if isinstance(vocabulary, list):
        vocabulary = {token: token_id for token_id, (token, _) in enumerate(vocabulary)}
    for token in added_tokens:
        vocabulary.setdefault(token["content"], token["id"])
    token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return definition, token_sizes


def _tokenize(
    texts: pa.ChunkedArray, definition: str, token_sizes: np.ndarray
) -> tuple:
    # Each task has one core; by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(strings):
        batches = chunk_slices(
            np.array(list(map(len, strings)), np.int64), _CHARACTERS_PER_CALL
        )
        ids = (
            encoding.ids
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(
                strings[batch], add_special_tokens=False
            )
        )
        return np.fromiter(chain.from_iterable(ids), np.int32)

    return encode_by_word(texts, encode, token_sizes)


def _build_piece_table(
    block: int,
    doc_ids: pa.ChunkedArray,
    ids: np.ndarray,
    counts: np.ndarray,
    tiers: Sequence[int],
    replicas: int,
) -> pa.Table:
    piece_rows = []
    sequence_id = block << 32
    step_id = block << 32
    for context, sequences in pack_tiers(counts.tolist(), tiers).items():
        for step in balance_steps(sequences, replicas):
            for replica, pieces in enumerate(step):
                offset = 0
                for piece in pieces:
                    piece_rows.append(
                        (*piece, sequence_id, offset, context, step_id, replica)
                    )
                    offset += piece.length
                sequence_id += 1
            step_id += 1

    lengths, doc_indices, starts, *placements = np.array(piece_rows, np.int64).T.copy()
    token_offsets = sizes_to_offsets(counts)[doc_indices] + starts
    packed_ids = np.concatenate(
        [ids[start : start + size] for start, size in zip(token_offsets, lengths)]
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": binary_array(packed_ids, ids.itemsize * sizes_to_offsets(lengths)),
            "doc_tokens": counts[doc_indices],
            **dict(
                zip(
                    ("sequence_id", "offset", "context", "step_id", "replica"),
                    placements,
                )
            ),
        }
    )
