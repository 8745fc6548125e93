"""Document fingerprints that are robust to insertions, deletions and moved passages.

Each text is parsed into a hierarchy of hashed `phrases`. Its fingerprint is the root hash, which
identifies exact duplicates, followed by a MinHash sketch of its phrases, which estimates the
similarity of two texts. All operations are narrow transformations with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.llm.arrays import binary_array, flatten_bytes, list_array
from tellscope.llm.columns import bind_once
from tellscope.llm.phrases import parse
from tellscope.llm.udfs import map_texts

# A phrase hash's top bits select one of 128 bins, and each bin keeps 16 bits of its minimum hash.
_BIN_BITS = 7
_BINS = 1 << _BIN_BITS
_ROOT_BYTES, _BIN_BYTES = 8, 2

# Unrelated texts in the same language share many phrases shorter than this. Short phrases are used
# only for bins with no longer phrase, so that very short texts can still be compared.
_DIGEST_BYTES = 8

_EMPTY_BIN = np.iinfo(np.uint64).max
_CHUNK_BYTES = 1 << 18
_PHRASES_SCHEMA = "array<struct<level: int, start: bigint, end: bigint, name: bigint>>"


def with_fingerprint(
    df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add `output_col` with a fixed-length fingerprint (528 hex digits) of `text_col`.

    Equal texts have equal fingerprints, and different texts differ in the first 16 digits, barring
    64-bit hash collisions. Null text is treated as empty and has an all-zero fingerprint. Each text
    is parsed in full, using about 70 bytes of memory per input byte. All rows, including
    duplicates, and all other columns are preserved; an existing `output_col` is overwritten. Empty
    input returns no rows.
    """
    return df.withColumn(
        output_col, map_texts(text_col, fingerprint_texts, "string", _CHUNK_BYTES)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    The standard error is at most 0.045. Returns 1 for equal texts (including two empty texts), 0 if
    exactly one text is empty, and null if either fingerprint is null.
    """
    bin_positions = F.sequence(
        F.lit(_ROOT_BYTES + 1),
        F.lit(_ROOT_BYTES + _BINS * _BIN_BYTES),
        F.lit(_BIN_BYTES),
    )

    def compare_sketches(pair: Column) -> Column:
        def get_left_bin(pos):
            return F.substring(pair[0], pos, _BIN_BYTES)

        def compute_match_ratio(matches):
            num_empty = F.size(
                F.filter(
                    matches, lambda pos: get_left_bin(pos) == F.lit(bytes(_BIN_BYTES))
                )
            )
            return F.coalesce(
                F.try_divide(F.size(matches) - num_empty, _BINS - num_empty), F.lit(1)
            )

        matches = F.filter(
            bin_positions,
            lambda pos: get_left_bin(pos) == F.substring(pair[1], pos, _BIN_BYTES),
        )
        return F.when(
            pair[0].isNotNull() & pair[1].isNotNull(),
            bind_once(matches, compute_match_ratio),
        )

    return bind_once(F.array(F.unhex(left), F.unhex(right)), compare_sketches)


def phrase_signatures(documents: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least `min_bytes` bytes.

    The columns are doc_id, level (1-based), start and end (byte offsets), and name (phrase hash).

    Phrases inside a shared passage have the same hashes regardless of offset, so grouping by `name`
    finds duplicated passages. Texts that are null, empty or shorter than `min_bytes` produce no
    rows. Duplicate input rows produce duplicate output rows, a null doc_id is preserved, and other
    columns are ignored.
    """

    def extract_phrases(texts: pa.Array) -> pa.Array:
        return list_phrases(texts, min_bytes)

    phrases = map_texts("text", extract_phrases, _PHRASES_SCHEMA, _CHUNK_BYTES)
    return documents.select("doc_id", F.inline_outer(phrases)).filter(
        "name IS NOT NULL"
    )


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Compute the hex-encoded fingerprint of each text."""
    data, offsets = flatten_bytes(texts)
    min_ranks = np.full(len(texts) * _BINS, _EMPTY_BIN)
    root_hashes = np.zeros(len(texts), ">u8")
    for hashes, starts, text_indices in parse(data, offsets):
        is_short = np.diff(starts, append=len(data)) < _DIGEST_BYTES
        ranks = (
            hashes & np.uint64(_EMPTY_BIN >> _BIN_BITS)
            | is_short.astype(np.uint64) << 63
        )
        bins = (hashes >> 64 - _BIN_BITS).view(np.int64)
        np.minimum.at(min_ranks, text_indices * _BINS + bins, ranks)
    if len(data):
        root_hashes[text_indices] = hashes
    sketches = np.where(
        min_ranks == _EMPTY_BIN, 0, min_ranks.astype(np.uint16).clip(min=1)
    ).astype(">u2")
    packed = np.hstack(
        [
            root_hashes.view(np.uint8).reshape(-1, _ROOT_BYTES),
            sketches.view(np.uint8).reshape(-1, _BINS * _BIN_BYTES),
        ]
    )
    hex_digits = np.frombuffer(packed.tobytes().hex().encode(), np.uint8)
    return binary_array(
        hex_digits, 2 * packed.shape[1] * np.arange(len(texts) + 1)
    ).cast(pa.string())


def list_phrases(texts: pa.Array, min_bytes: int) -> pa.Array:
    """Return each text's phrases of at least `min_bytes` bytes, ordered by level and start."""
    data, offsets = flatten_bytes(texts)
    phrase_data = [np.zeros((5, 0), np.int64)]
    has_root = np.zeros(len(texts), bool)
    for level, (hashes, starts, text_indices) in enumerate(parse(data, offsets), 1):
        sizes = np.diff(starts, append=len(data))
        starts = starts - offsets[text_indices]
        columns = (
            text_indices,
            np.full(len(hashes), level),
            starts,
            starts + sizes,
            hashes.view(np.int64),
        )
        phrase_data.append(
            np.stack(columns)[:, (sizes >= min_bytes) & ~has_root[text_indices]]
        )
        has_root = np.bincount(text_indices, minlength=len(texts)) == 1
    phrase_data = np.hstack(phrase_data)
    text_indices, levels, *other_columns = phrase_data[
        :, np.argsort(phrase_data[0], kind="stable")
    ]
    fields = "level", "start", "end", "name"
    phrases = pa.StructArray.from_arrays(
        [levels.astype(np.int32), *other_columns], fields
    )
    return list_array(phrases, np.bincount(text_indices, minlength=len(texts)))
