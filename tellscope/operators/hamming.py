"""Exact Hamming distance self-join on 64-bit hashes, without an all-pairs comparison.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007). The bits
are split into r + k blocks. Hashes within distance r match on at least k whole blocks, so each
combination of k blocks forms an *index*, and only hashes that share a key in some index are
compared. A larger k gives more indexes but smaller buckets; it is chosen from the number of hashes.
"""

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.operators.joins import join_lookup

MAX_DISTANCE = 32

# Skewed buckets are split into parts of about this size; each pair of parts can be a separate task.
PART_ROWS = 4096

# Approximate cost of shuffling one row, measured in hash comparisons.
_SHUFFLE_COST = 100
_MAX_INDEXES = 1024


def find_near_pairs(
    df: DataFrame,
    max_distance: int,
    key_blocks: int | None = None,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each ordered pair of rows whose `hash` differs in at most `max_distance` bits.

    Each pair appears exactly once, as the structs `one` and `other` with their `distance`.
    Self-pairs are included; rows with a null hash are dropped. `df` is scanned several times, so
    materialize it and deduplicate its hashes first. Aggregate the pairs in the same query to avoid
    storing them. `key_blocks` (the k above) and `part_rows` affect the plan, never the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise UsageError(
            f"the greatest distance must be between 0 and {MAX_DISTANCE} bits"
        )
    key_blocks = key_blocks or choose_key_blocks(df.count(), max_distance)
    num_blocks = max_distance + key_blocks
    # Adjacent bits of an image hash are often correlated, so interleave the bits across blocks.
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    indexes_sql = ", ".join(
        f"struct({_long_literal(sum(1 << n for n in block_ids))}, {_long_literal(sum(block_masks[n] for n in block_ids))})"
        for block_ids in combinations(range(num_blocks), key_blocks)
    )
    keyed_df = (
        df.filter("hash IS NOT NULL")
        .selectExpr(
            "hash", "struct(*) AS row", f"inline(array({indexes_sql})) AS (index, mask)"
        )
        .selectExpr("index", "hash & mask AS key", "hash", "row")
    )
    part_counts_df = keyed_df.groupBy("index", "key").agg(
        F.expr(f"ceil(count(*) / {part_rows}) AS parts")
    )
    salted_df = join_lookup(
        keyed_df, part_counts_df.filter("parts > 1"), ["index", "key"], "left"
    ).selectExpr(
        "index",
        "key",
        "pmod(xxhash64(row), coalesce(parts, 1)) AS own_part",
        "explode(sequence(0L, coalesce(parts, 1) - 1)) AS each_part",
        "hash",
        "row",
    )
    left_df = salted_df.toDF("index", "key", "line", "column", "one_hash", "one")
    right_df = salted_df.toDF("index", "key", "column", "line", "other_hash", "other")

    # To avoid duplicates, emit a pair only from the index of its lowest matching blocks: every
    # block that the index skips must differ.
    is_first_match = " AND ".join(
        f"((differing & {_long_literal(mask)}) != 0 OR (index & {1 << n}L) != 0 OR index < {1 << n}L)"
        for n, mask in enumerate(block_masks)
    )
    return (
        left_df.join(right_df.hint("merge"), ["index", "key", "line", "column"])
        .withColumn("differing", F.expr("one_hash ^ other_hash"))
        .filter(f"bit_count(differing) <= {max_distance} AND {is_first_match}")
        .selectExpr("one", "other", "bit_count(differing) AS distance")
    )


def choose_key_blocks(num_hashes: int, max_distance: int) -> int:
    """Return the number of blocks per key that minimizes total shuffle and comparison cost."""

    def count_indexes(k: int) -> int:
        return math.comb(max_distance + k, k)

    def estimate_cost(k: int) -> float:
        return count_indexes(k) * (
            _SHUFFLE_COST + num_hashes / 2 ** (64 * k / (max_distance + k))
        )

    return min(
        (k for k in range(1, 9) if count_indexes(k) <= _MAX_INDEXES), key=estimate_cost
    )


def _long_literal(bits: int) -> str:
    """Return the signed 64-bit SQL literal for a bit pattern."""
    return f"({bits - (bits >> 63 << 64)}L)"
