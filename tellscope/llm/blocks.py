"""Partition a corpus into blocks of bounded size and count hashed keys across all blocks.

A corpus has far more shingles or substrings than rows. Shuffling one row per key would cost several
times the size of the text, so each block packs its distinct keys into one row per destination and
receives their frequencies in the same order. The text itself is shuffled only once, no matter how
many steps of a query read the blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.llm.arrays import binary_array, run_start_mask, flatten_bytes

BLOCK_BYTES = 8 << 20

# Above this many buckets, a block has too few keys per bucket to justify the per-row overhead.
FAN_OUT = 1 << 14

# Split even a small corpus into this many blocks, provided each is large enough to justify a task.
_MIN_BLOCKS = 32
_MIN_BLOCK_BYTES = 1 << 20

_ROW_BYTES = 64
_HASH_SLOTS = 1 << 14
_REQUEST_SCHEMA = "block int, bucket int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block int, bucket int, levels binary"
_CORPUS_ORDER = [("doc_id", "ascending"), ("text_hash", "ascending")]


@dataclass(frozen=True)
class Blocks:
    """A partitioned corpus: `rows` has doc_id, text, text_hash and `block`, an id below `count`.

    Applied functions receive one block as a table sorted by doc_id (nulls last), then text_hash.
    """

    rows: DataFrame
    count: int

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func(block_id, documents)` to each block and return the combined rows."""

        def process_group(key, documents):
            return _process_block(func, key, documents)

        return self.rows.groupBy("block").applyInArrow(process_group, schema)

    def apply_with(
        self,
        mail: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `apply`, but cogroup with `mail` by block and pass its rows as a third argument."""

        def process_cogroup(key, documents, messages):
            return _process_block(func, key, documents, messages)

        return (
            self.rows.groupBy("block")
            .cogroup(mail.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )


def partition_into_blocks(documents: DataFrame, block_bytes: int) -> Blocks:
    """Hash-partition rows by doc_id and text into blocks of about `block_bytes` of text.

    Duplicate texts are spread across blocks by their ids. Groups with the same id and text that
    would overflow a block are salted with their input partition id. The driver collects only which
    of the 16,384 hash slots contain such a skewed group, and every row in those slots is salted.
    """
    hashed_df = documents.withColumn("text_hash", F.xxhash64("text"))
    row_hash = F.xxhash64("doc_id", "text_hash")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    is_skewed = (F.col("rows") > 1) & (F.col("bytes") > block_bytes)
    skewed_slot = F.when(is_skewed, F.pmod("draw", F.lit(_HASH_SLOTS)))
    total_bytes, skewed_slots = (
        hashed_df.groupBy(row_hash.alias("draw"))
        .agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes"))
        .agg(F.coalesce(F.sum("bytes"), F.lit(1)), F.collect_set(skewed_slot))
        .first()
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(_MIN_BLOCKS, total_bytes // _MIN_BLOCK_BYTES),
    )
    if skewed_slots:
        needs_salt = F.pmod(row_hash, F.lit(_HASH_SLOTS)).isin(skewed_slots)
        row_hash = F.when(
            needs_salt, F.xxhash64(row_hash, F.spark_partition_id())
        ).otherwise(row_hash)
    return Blocks(
        hashed_df.withColumn("block", F.pmod(row_hash, F.lit(num_blocks)).cast("int")),
        num_blocks,
    )


def frequency_level(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to a one-byte logarithmic scale. Only a count of 1 maps to level 0."""
    return np.ceil(4 * np.log2(counts)).astype(np.uint8)


def count_keys(
    blocks: Blocks,
    extract_keys: Callable[[pa.Table], np.ndarray],
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count 64-bit keys across the corpus and return response rows for each block.

    Read the responses with `lookup_frequency_levels`.

    A key's upper 32 bits select its bucket and only the lower 32 bits are shuffled, so about one
    key in a few thousand collides with another. Counts below 2^32 are never underestimated, and all
    blocks get the same result for a key. A block sends each key once, regardless of its frequency.

    There are as many buckets as blocks. Above `fan_out` buckets, keys are routed through relays,
    one per (block group, bucket group) pair. This cuts the rows written per task to the square
    root of the bucket count without changing the results.
    """
    num_buckets = blocks.count
    use_relays = num_buckets > fan_out
    group_size = math.isqrt(num_buckets - 1) + 1

    def build_requests(block_id, documents):
        keys, counts = np.unique(extract_keys(documents), return_counts=True)
        bucket_ids = ((keys >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)
        if not use_relays:
            return _pack_requests(block_id, bucket_ids, keys=keys, counts=counts)
        relay_ids = block_id // group_size * group_size + bucket_ids // group_size
        return _pack_requests(
            block_id, relay_ids, keys=keys, counts=counts, homes=bucket_ids
        )

    if not use_relays:
        return (
            blocks.apply(build_requests, _REQUEST_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(_count_bucket_keys, _RESPONSE_SCHEMA)
        )
    # A relay acts as a bucket when receiving from blocks, and as a block when sending to buckets.
    by_relay = blocks.apply(build_requests, f"{_REQUEST_SCHEMA}, homes binary").groupBy(
        "bucket"
    )
    by_bucket = by_relay.applyInArrow(_forward_requests, _REQUEST_SCHEMA).groupBy(
        "bucket"
    )
    responses = by_bucket.applyInArrow(_count_bucket_keys, _RESPONSE_SCHEMA)
    return by_relay.cogroup(responses.groupBy("block")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def lookup_frequency_levels(keys: np.ndarray, mail: pa.Table) -> np.ndarray:
    """Look up each key's `frequency_level` in `mail`, the block's `count_keys` responses."""
    levels, _ = flatten_bytes(mail.sort_by("bucket")["levels"])
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    if len(unique_keys) != len(levels):
        raise RuntimeError(
            "the documents changed between two readings of the same block"
        )
    return levels[inverse]


def _pack_requests(
    block_id: int, bucket_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per run of `bucket_ids`, packing that slice of each column as uint32."""
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = 4 * np.append(starts, len(bucket_ids))
    packed = {
        name: binary_array(values.astype(np.uint32), offsets)
        for name, values in columns.items()
    }
    block_ids = np.full(len(starts), block_id, np.int32)
    return pa.table(
        {"block": block_ids, "bucket": bucket_ids[starts].astype(np.int32), **packed}
    )


def _unpack_column(requests: pa.Table, name: str) -> np.ndarray:
    return flatten_bytes(requests[name])[0].view(np.uint32)


def _build_response(asked: pa.Table, levels: np.ndarray) -> pa.Table:
    packed = binary_array(levels, flatten_bytes(asked["keys"])[1] // 4)
    return asked.select(["block", "bucket"]).append_column("levels", packed)


def _count_bucket_keys(asked: pa.Table) -> pa.Table:
    _, inverse = np.unique(_unpack_column(asked, "keys"), return_inverse=True)
    return _build_response(
        asked,
        frequency_level(np.bincount(inverse, _unpack_column(asked, "counts")))[inverse],
    )


def _unpack_full_keys(asked: pa.Table) -> np.ndarray:
    return _unpack_column(asked, "homes").astype(np.uint64) << np.uint64(
        32
    ) | _unpack_column(asked, "keys")


def _forward_requests(asked: pa.Table) -> pa.Table:
    keys, inverse = np.unique(_unpack_full_keys(asked), return_inverse=True)
    counts = np.bincount(inverse, _unpack_column(asked, "counts")).clip(
        max=np.iinfo(np.uint32).max
    )
    return _pack_requests(
        asked["bucket"][0].as_py(), keys >> np.uint64(32), keys=keys, counts=counts
    )


def _relay_responses(asked: pa.Table, mail: pa.Table) -> pa.Table:
    return _build_response(
        asked, lookup_frequency_levels(_unpack_full_keys(asked), mail)
    )


def _process_block(
    func: Callable, key: tuple, documents: pa.Table, *mail: pa.Table
) -> pa.Table:
    result = func(key[0].as_py(), documents.sort_by(_CORPUS_ORDER), *mail)
    # Python workers are reused across tasks, and NumPy cannot use memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()
    return result
