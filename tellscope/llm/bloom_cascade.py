"""Bloom filter cascade for exact membership tests in a known universe, at a few bytes per member.

Based on Larisch et al., "CRLite" (2017). The first Bloom filter stores the member keys, the second
stores the non-members that pass the first, the third stores the members that pass the second, and
so on until a filter has no false positives. A key is a member if it passes an odd number of
consecutive levels. Keys outside the universe may produce false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.llm.arrays import run_start_mask, list_array, sizes_to_offsets, mix64
from tellscope.runtime import materialize

# Enough for tens of millions of members in a universe of a trillion keys.
MAX_CASCADE_BYTES = 128 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets `probes` bits per key in a broadcast array of 64-bit `words`."""

    depth: int
    probes: int
    words: Broadcast

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that pass the filter."""
        words = self.words.value
        indices = np.arange(len(fingerprints))
        for probe in range(self.probes):
            slots, masks = _probe_positions(
                fingerprints[indices], self.depth, probe, len(words)
            )
            indices = indices[words[slots] & masks != 0]
        return indices


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    *,
    error_rate: float = 1 / 64,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> list[BloomFilter]:
    """Build the cascade levels that distinguish `members` from the rest of `universe`.

    Both DataFrames need a non-null string column `key`; duplicates are allowed.

    Each level is sized so that its false positive rate is at most `error_rate` and it has no more
    false positives than stored keys. The cascade therefore grows with the member count and only
    logarithmically with the universe, which is scanned but never shuffled. Raises `DataCheckError`
    if the cascade would exceed `max_bytes`.
    """
    members = materialize(members.select("key").distinct())
    included = members
    excluded = universe.select("key")
    included_count = included.count()
    excluded_count = excluded.count()
    levels, total_bytes = [], 0
    while included_count:
        num_probes = math.ceil(
            -math.log2(min(error_rate, included_count / max(excluded_count, 1)))
        )
        num_words = math.ceil(included_count * num_probes / math.log(2) / 64)
        if (total_bytes := total_bytes + 8 * num_words) > max_bytes:
            raise DataCheckError(
                f"the filter cascade would take more than {max_bytes} bytes"
            )
        level = _build_bloom_filter(included, len(levels), num_probes, num_words)
        false_positives = excluded.select(
            F.explode(filter_listed_keys([level], F.array("key"))).alias("key")
        )
        if not levels:
            false_positives = false_positives.distinct().join(members, "key", "anti")
        levels.append(level)
        included, excluded, excluded_count = (
            materialize(false_positives),
            included,
            included_count,
        )
        included_count = included.count()
    return levels


def filter_listed_keys(levels: list[BloomFilter], keys: Column) -> Column:
    """Filter an array column to the keys that are members of the cascade, preserving order."""

    def filter_batch(lists: pa.Array) -> pa.Array:
        flat_keys = lists.flatten()
        encoded_keys = flat_keys.dictionary_encode()
        fingerprints = _hash_keys(encoded_keys.dictionary)
        indices = np.arange(len(fingerprints))
        is_member = np.zeros(len(fingerprints), bool)
        for level in levels:
            indices = indices[level.passes(fingerprints[indices])]
            is_member[indices] ^= True
        is_member = is_member[np.asarray(encoded_keys.indices)]
        offsets = sizes_to_offsets(np.asarray(pc.list_value_length(lists).fill_null(0)))
        return list_array(
            flat_keys.filter(is_member), np.diff(sizes_to_offsets(is_member)[offsets])
        )

    return F.arrow_udf(filter_batch, "array<string>")(keys)


def _build_bloom_filter(
    keys: DataFrame, depth: int, num_probes: int, num_words: int
) -> BloomFilter:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _hash_keys(batch["key"])
            positions = [
                _probe_positions(fingerprints, depth, probe, num_words)
                for probe in range(num_probes)
            ]
            slots, masks = map(np.concatenate, zip(*positions))
            order = np.argsort(slots)
            run_starts = np.flatnonzero(run_start_mask(slots[order]))
            merged = np.bitwise_or.reduceat(masks[order], run_starts).view(np.int64)
            yield pa.record_batch({"slot": slots[order[run_starts]], "bits": merged})

    partial_words = keys.mapInArrow(set_bits, "slot long, bits long")
    merged_words = (
        partial_words.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[merged_words["slot"].to_numpy()] = (
        merged_words["bits"].to_numpy().view(np.uint64)
    )
    return BloomFilter(
        depth, num_probes, keys.sparkSession.sparkContext.broadcast(words)
    )


def _hash_keys(keys: pa.Array) -> np.ndarray:
    digests = map(
        xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _probe_positions(
    fingerprints: np.ndarray, depth: int, probe: int, num_words: int
) -> tuple:
    """Return each key's word index and bit mask for the given probe."""
    salt = np.uint64(depth << 32 | probe)
    hashes = mix64(mix64(fingerprints[:, 0] + salt) ^ fingerprints[:, 1])
    slots = (hashes >> np.uint64(6)) % np.uint64(num_words)
    return slots.view(np.int64), np.uint64(1) << (hashes & np.uint64(63))
