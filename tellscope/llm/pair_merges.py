"""Vectorized byte-pair encoding (BPE) merges, with pieces batched as rows of padded matrices."""

from collections.abc import Mapping

import numpy as np

from tellscope.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sizes_to_offsets,
    ranges,
)

# Sentinel used as the rank of a pair that forms no token, and as the padding id.
NONE = np.iinfo(np.int32).max

_WIDTHS = (1, 2, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
_SLOTS_PER_PAIR = 4


def pair_table(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing hash table mapping each id pair to the rank of its merged token."""
    pairs = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
    size = 2 << (_SLOTS_PER_PAIR * len(pairs) // 2).bit_length()
    keys = np.full(size, -1, np.int64)
    values = np.full(size, NONE, np.int32)
    pending_keys, slots = _keys_and_slots(left, right, size)
    while len(pending_keys):
        is_free = keys[slots] < 0
        keys[slots[is_free]] = pending_keys[is_free]
        inserted = keys[slots] == pending_keys
        values[slots[inserted]] = merged[inserted]
        pending_keys = pending_keys[~inserted]
        merged = merged[~inserted]
        slots = (slots[~inserted] + 1) % size
    return keys, values


def lookup_pair_ranks(table: tuple, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the rank of each id pair, or NONE if the pair is not in the table."""
    keys, values = table
    query_keys, slots = _keys_and_slots(left.ravel(), right.ravel(), len(keys))
    slot_keys = keys[slots]
    probing = np.flatnonzero((slot_keys != query_keys) & (slot_keys >= 0))
    while len(probing):
        slots[probing] = (slots[probing] + 1) % len(keys)
        slot_keys = keys[slots[probing]]
        probing = probing[(slot_keys != query_keys[probing]) & (slot_keys >= 0)]
    return values[slots].reshape(left.shape)


def merge_pieces(
    table: tuple, ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to each piece until none remain, and return the new ids and piece sizes.

    Both `ids` and the returned ids are flat arrays of concatenated pieces.
    """
    starts = sizes_to_offsets(sizes)[:-1]
    merged = np.full(len(ids), NONE, np.int32)
    buckets = np.searchsorted(_WIDTHS, sizes)
    for bucket, width in enumerate(_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        positions = ranges(starts[rows], sizes[rows])
        token_mask = np.arange(width) < sizes[rows, None]
        matrix = np.full(token_mask.shape, NONE, np.int32)
        matrix[token_mask] = ids[positions]
        merged[positions] = _merge_matrix(table, matrix)[token_mask]
    for start, size in zip(
        starts[buckets == len(_WIDTHS)], sizes[buckets == len(_WIDTHS)]
    ):
        row = _merge_long_row(table, ids[start : start + size])
        merged[start : start + len(row)] = row
    keep_mask = merged != NONE
    return merged[keep_mask], np.diff(
        sizes_to_offsets(keep_mask)[sizes_to_offsets(sizes)]
    )


def _keys_and_slots(left: np.ndarray, right: np.ndarray, size: int) -> tuple:
    keys = left.astype(np.int64) << 32 | right
    return keys, (
        keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(65 - size.bit_length())
    ).view(np.int64)


def _merge_matrix(table: tuple, matrix: np.ndarray) -> np.ndarray:
    """Repeatedly merge each row's leftmost lowest-rank pair, skipping rows that have finished."""
    result = np.full_like(matrix, NONE)
    rows = np.arange(len(matrix))
    ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NONE)
    ranks = lookup_pair_ranks(table, ids[:, :-1], ids[:, 1:])
    while len(rows):
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), positions]
        active = min_ranks != NONE
        result[rows[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
        rows = rows[active]
        ids = ids[active]
        ranks = ranks[active]
        positions = positions[active]
        min_ranks = min_ranks[active]

        before_merge = np.arange(ranks.shape[1]) < positions[:, None]
        ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        ids[row_idx, positions] = min_ranks
        ranks[row_idx, positions - 1] = lookup_pair_ranks(
            table, ids[row_idx, positions - 1], min_ranks
        )
        ranks[row_idx, positions] = lookup_pair_ranks(
            table, min_ranks, ids[row_idx, positions + 1]
        )
    return result


def _merge_long_row(table: tuple, row: np.ndarray) -> np.ndarray:
    """Apply the same merges as `_merge_matrix` to a single long piece.

    One merge per iteration would take quadratic time, so each iteration merges the lowest-rank
    pairs from left to right, stopping after the first merge that creates a pair of even lower rank.
    """
    ids = np.pad(row, 1, constant_values=NONE)
    ranks = lookup_pair_ranks(table, ids[:-1], ids[1:])
    while (min_rank := ranks.min()) != NONE:
        positions = np.flatnonzero(ranks == min_rank)
        run_starts = np.maximum.accumulate(
            np.where(
                run_start_mask(positions - np.arange(len(positions))), positions, 0
            )
        )
        positions = positions[(positions - run_starts) % 2 == 0]
        new_ids = np.full(len(positions), min_rank)
        left = np.where(
            positions - np.roll(positions, 1) == 2, new_ids, ids[positions - 1]
        )
        new_ranks = np.minimum(
            lookup_pair_ranks(table, left, new_ids),
            lookup_pair_ranks(table, new_ids, ids[positions + 2]),
        )
        if (new_ranks < min_rank).any():
            positions = positions[: np.argmax(new_ranks < min_rank) + 1]

        ids[positions] = min_rank
        ids = np.delete(ids, positions + 1)
        ranks = np.delete(ranks, positions)
        positions = positions - np.arange(len(positions))
        stale_pairs = np.concatenate([positions - 1, positions])
        ranks[stale_pairs] = lookup_pair_ranks(
            table, ids[stale_pairs], ids[stale_pairs + 1]
        )
    return ids[1:-1]
