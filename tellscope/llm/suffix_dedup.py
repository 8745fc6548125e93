"""Substring deduplication using longest previous factor arrays.

A single suffix array would be many times the size of the corpus, and only matches of a minimum
length matter. Suffixes are therefore sharded by the anchor of their leading bytes (see
`minimizers`), which co-locates any two that match for that length. Text whose anchor occurs only
once in the corpus is not sent to any shard. Each shard builds its suffix array, finds the earlier
matches, and returns the matched byte ranges to the source documents.

Each block deduplicates its segments before the shuffle. Segments with a hot anchor, such as
boilerplate or heavily duplicated text, are flagged `crowded`. To handle this skew, they are
partitioned by content hash so that exact duplicates are co-located and resolved directly. Their
first occurrences are then searched in balanced *batches*. To match across batches, a suffix is
shuffled as a 128-bit fingerprint of its leading bytes: once per batch, and only if the fingerprint
counts show that it also occurs in another batch.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    ranges,
    mix64,
)
from tellscope.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    count_keys,
    partition_into_blocks,
    frequency_level,
    lookup_frequency_levels,
)
from tellscope.llm.minimizers import Segments, cut_segments
from tellscope.llm.suffix_arrays import longest_previous_factors, build_suffix_array

HOT_ANCHOR_THRESHOLD = 1024

_FINGERPRINT_BYTES = 16
_SHARDS_PER_BLOCK = 4
_SEGMENTS_PER_ARRAY = 512

# `home` is the segment's source block, and `start` is its byte offset in that block's text.
_SEGMENTS_SCHEMA = (
    "shard int, crowded boolean, lot int, doc_id long, text_hash long, "
    "home int, start long, content binary"
)
_MATCHES_SCHEMA = "block int, start long, end long"
_CORPUS_ORDER = [(key, "ascending") for key in ("doc_id", "text_hash", "home", "start")]


def remove_duplicate_substrings(
    documents_df: DataFrame,
    *,
    min_bytes: int = 200,
    keep_first: bool = True,
    whole_characters: bool = True,
    block_bytes: int = BLOCK_BYTES,
    common_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add `removed`, the maximal (start, end) ranges of duplicate bytes, and `kept`, the remainder.

    A byte is a duplicate if it lies in a substring of `min_bytes` bytes that also starts earlier in
    the corpus: in a document with a smaller doc_id or earlier in the same one, including overlaps.
    If `keep_first` is false, later occurrences also count, so every copy is removed. Matches never
    cross documents and are computed on the original input. `whole_characters` shrinks each range so
    that `kept` is valid UTF-8. `block_bytes` and `common_anchor` control task size and do not
    affect the result.

    Null or empty text yields no kept bytes and no ranges. Texts are never truncated. Null ids sort
    last, rows sharing an id are ordered by text hash, and among duplicate rows one is treated as
    the first occurrence. Other columns pass through unchanged. Empty input produces no rows.
    """
    if min_bytes < _FINGERPRINT_BYTES:
        raise UsageError(f"min_bytes must be at least {_FINGERPRINT_BYTES}")
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    blocks = partition_into_blocks(
        documents_df.select(F.col("doc_id").cast("long"), "text", row), block_bytes
    )
    num_blocks = blocks.count

    def extract_anchors(texts):
        return cut_segments(*flatten_bytes(texts["text"]), min_bytes).anchors

    def emit_segments(block_id, texts, frequencies):
        return _emit_segments(
            block_id, texts, frequencies, min_bytes, num_blocks, common_anchor
        )

    def remove_matches(_, texts, matches):
        return _remove_matches(texts, matches, min_bytes, keep_first, whole_characters)

    segments_df = blocks.apply_with(
        count_keys(blocks, extract_anchors), emit_segments, _SEGMENTS_SCHEMA
    )
    matches_df = _find_matches(segments_df, min_bytes, min_bytes, keep_first).union(
        _find_skewed_matches(segments_df, num_blocks, min_bytes, keep_first)
    )
    template_df = blocks.rows.selectExpr(
        "row",
        "text",
        "CAST(NULL AS array<struct<start: long, end: long>>) AS removed",
        "CAST(NULL AS binary) AS kept",
    )
    output_row = F.col("row")
    for name in ("text", "removed", "kept"):
        output_row = output_row.withField(name, F.col(name))
    return (
        blocks.apply_with(matches_df, remove_matches, template_df.schema)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _find_matches(
    segments_df: DataFrame, min_bytes: int, depth: int, keep_first: bool
) -> DataFrame:
    return segments_df.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, min_bytes, depth, keep_first),
        _MATCHES_SCHEMA,
    )


def _find_skewed_matches(
    segments_df: DataFrame, num_blocks: int, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Find matches between distinct skewed segments, both within and across batches."""
    deduplicated_df = segments_df.groupBy("shard").applyInArrow(
        _deduplicate_skewed_segments, f"{_SEGMENTS_SCHEMA}, block int"
    )
    batches = Blocks(deduplicated_df, num_blocks)

    def extract_keys(batch):
        return _distinct_windows(batch, min_bytes)[1][:, 0]

    def emit_fingerprints(_, batch, frequencies):
        return _emit_fingerprints(
            batch, frequencies, min_bytes, _SHARDS_PER_BLOCK * num_blocks
        )

    def search_batch(_, batch):
        return _search_shard(batch, min_bytes, min_bytes, keep_first)

    fingerprints_df = batches.apply_with(
        count_keys(batches, extract_keys), emit_fingerprints, _SEGMENTS_SCHEMA
    )
    return batches.apply(search_batch, _MATCHES_SCHEMA).union(
        _find_matches(fingerprints_df, min_bytes, _FINGERPRINT_BYTES, keep_first)
    )


def _extract_segment_contents(
    data: np.ndarray, segments: Segments, min_bytes: int
) -> pa.Array:
    text = data.tobytes()
    ends = segments.starts + segments.windows + min_bytes - 1
    contents = [
        text[start:end] for start, end in zip(segments.starts.tolist(), ends.tolist())
    ]
    return pa.array(contents, pa.binary())


def _flag_duplicates(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occurred earlier, and values that occur more than once."""
    codes = np.asarray(contents.dictionary_encode().indices)
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices[codes] != np.arange(len(codes)), counts[codes] > 1


def _emit_segments(
    block_id: int,
    texts: pa.Table,
    frequencies: pa.Table,
    min_bytes: int,
    num_blocks: int,
    hot_threshold: int,
) -> pa.Table:
    """Assign a shard to the block's first occurrence of each segment with a repeated anchor.

    Skewed segments are salted so that at most about `hot_threshold` blocks send the same segment
    to one shard.
    """
    data, offsets = flatten_bytes(texts["text"])
    segments = cut_segments(data, offsets, min_bytes)
    levels = lookup_frequency_levels(segments.anchors, frequencies)
    segments = segments.select(levels > 0)
    levels = levels[levels > 0]
    contents = _extract_segment_contents(data, segments, min_bytes)
    is_first = ~_flag_duplicates(contents)[0]
    segments = segments.select(is_first)
    levels = levels[is_first]
    contents = contents.filter(is_first)

    shard_keys = segments.anchors.copy()
    is_skewed = levels > frequency_level(hot_threshold)
    digests = map(xxhash.xxh3_64_intdigest, contents.filter(is_skewed).to_pylist())
    salt_thresholds = frequency_level(
        hot_threshold << np.arange(((num_blocks - 1) // hot_threshold).bit_length())
    )
    salts = block_id % (1 << np.searchsorted(salt_thresholds, levels[is_skewed]))
    shard_keys[is_skewed] = mix64(
        np.fromiter(digests, np.uint64) + salts.astype(np.uint64)
    )

    text_indices = np.searchsorted(offsets, segments.starts, "right") - 1
    return pa.table(
        {
            "shard": (shard_keys % np.uint64(_SHARDS_PER_BLOCK * num_blocks)).astype(
                np.int32
            ),
            "crowded": is_skewed,
            "lot": _hash_buckets(segments.anchors),
            "doc_id": texts["doc_id"].take(text_indices),
            "text_hash": texts["text_hash"].take(text_indices),
            "home": np.full(len(shard_keys), block_id, np.int32),
            "start": segments.starts,
            "content": contents,
        }
    )


def _deduplicate_skewed_segments(shard: pa.Table) -> pa.Table:
    """Keep each skewed segment's first occurrence, clear `crowded` and add its batch as `block`."""
    skewed = shard.filter(shard["crowded"]).sort_by(_CORPUS_ORDER)
    deduplicated = skewed.filter(
        ~_flag_duplicates(skewed["content"].combine_chunks())[0]
    )
    unflagged = deduplicated.drop_columns("crowded").append_column(
        "crowded", [np.zeros(len(deduplicated), bool)]
    )
    return unflagged.append_column(
        "block", [deduplicated["shard"].to_numpy() // _SHARDS_PER_BLOCK]
    )


def _distinct_windows(
    segments: pa.Table, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct window's first content offset and its fingerprint as two uint64s."""
    data, offsets = flatten_bytes(segments["content"])
    starts = ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    text = memoryview(data)
    digests = (
        xxhash.xxh3_128_digest(text[start : start + min_bytes]) for start in starts
    )
    fingerprints = np.fromiter(digests, f"V{_FINGERPRINT_BYTES}", len(starts))
    fingerprints, first_indices = np.unique(fingerprints, return_index=True)
    return starts[first_indices], fingerprints.view(np.uint64).reshape(-1, 2)


def _emit_fingerprints(
    batch: pa.Table, frequencies: pa.Table, min_bytes: int, num_shards: int
) -> pa.Table:
    """Emit the first occurrence of each window shared across batches, sharded by fingerprint."""
    batch = batch.sort_by(_CORPUS_ORDER)
    starts, fingerprints = _distinct_windows(batch, min_bytes)
    is_shared = lookup_frequency_levels(fingerprints[:, 0], frequencies) > 0
    starts = starts[is_shared]
    fingerprints = fingerprints[is_shared]
    _, offsets = flatten_bytes(batch["content"])
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.table(
        {
            "shard": (fingerprints[:, 0] % np.uint64(num_shards)).astype(np.int32),
            "crowded": np.zeros(len(fingerprints), bool),
            "lot": _hash_buckets(fingerprints[:, 0]),
            **{
                key: batch[key].take(segment_indices)
                for key in ("doc_id", "text_hash", "home")
            },
            "start": batch["start"].to_numpy()[segment_indices]
            + starts
            - offsets[segment_indices],
            "content": binary_array(
                fingerprints.ravel(),
                _FINGERPRINT_BYTES * np.arange(len(fingerprints) + 1),
            ),
        }
    )


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int32)


def _search_shard(
    shard: pa.Table, min_bytes: int, depth: int, keep_first: bool
) -> pa.Table:
    """Return the byte ranges of duplicate windows by block, comparing `depth` bytes per window.

    Equal windows share a hash bucket (`lot`), so the shard is searched using several small suffix
    arrays, each covering the distinct segments of a subset of buckets in corpus order. Skewed
    segments are matched only on their full content.
    """
    array_ids = shard["lot"].to_numpy() % (len(shard) // _SEGMENTS_PER_ARRAY + 1)
    shard = shard.append_column("array", [array_ids]).sort_by(
        [("array", "ascending"), *_CORPUS_ORDER]
    )
    contents = shard["content"].combine_chunks()
    text, offsets = flatten_bytes(contents)
    window_counts = np.diff(offsets) - depth + 1
    seen_before, has_duplicate = _flag_duplicates(contents)

    duplicate_rows = np.flatnonzero(seen_before if keep_first else has_duplicate)
    runs = [
        (duplicate_rows, np.zeros_like(duplicate_rows), window_counts[duplicate_rows])
    ]
    distinct_rows = np.flatnonzero(~seen_before & ~shard["crowded"].to_numpy())
    boundaries = np.flatnonzero(
        run_start_mask(shard["array"].to_numpy()[distinct_rows])
    )
    for rows in np.split(distinct_rows, boundaries)[1:]:
        positions = ranges(offsets[rows], window_counts[rows])
        suffixes, lcp = build_suffix_array(text, positions, depth)
        match_lengths = longest_previous_factors(suffixes, lcp, depth)
        if not keep_first:
            match_lengths = np.maximum(
                match_lengths, longest_previous_factors(-suffixes, lcp, depth)
            )
        match_positions = positions[np.sort(suffixes[match_lengths >= depth])]
        run_starts = np.flatnonzero(
            run_start_mask(match_positions - np.arange(len(match_positions)))
        )
        segment_indices = (
            np.searchsorted(offsets, match_positions[run_starts], "right") - 1
        )
        run_lengths = np.diff(run_starts, append=len(match_positions))
        runs.append(
            (
                segment_indices,
                match_positions[run_starts] - offsets[segment_indices],
                run_lengths,
            )
        )

    rows, run_offsets, run_lengths = map(np.concatenate, zip(*runs))
    starts = shard["start"].to_numpy()[rows] + run_offsets
    return pa.table(
        {
            "block": shard["home"].take(rows),
            "start": starts,
            "end": starts + run_lengths + min_bytes - 1,
        }
    )


def _remove_matches(
    texts: pa.Table,
    matches: pa.Table,
    min_bytes: int,
    keep_first: bool,
    whole_characters: bool,
) -> pa.Table:
    """Remove the matched ranges and the block-local duplicate segments that were not shuffled."""
    data, offsets = flatten_bytes(texts["text"])
    segments = cut_segments(data, offsets, min_bytes)
    _, anchor_indices, counts = np.unique(
        segments.anchors, return_inverse=True, return_counts=True
    )
    segments = segments.select(counts[anchor_indices] > 1)
    seen_before, has_duplicate = _flag_duplicates(
        _extract_segment_contents(data, segments, min_bytes)
    )
    local_duplicates = segments.select(seen_before if keep_first else has_duplicate)

    starts = np.concatenate([matches["start"].to_numpy(), local_duplicates.starts])
    ends = np.concatenate(
        [
            matches["end"].to_numpy(),
            local_duplicates.starts + local_duplicates.windows + min_bytes - 1,
        ]
    )
    text_indices, starts, ends = _merge_ranges(starts, ends, offsets)
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts += is_continuation_byte[starts]
            ends -= is_continuation_byte[ends]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    range_counts = np.bincount(text_indices, minlength=len(texts))
    cumulative_removed = sizes_to_offsets(ends - starts)[sizes_to_offsets(range_counts)]
    spans = [pa.array(bounds - offsets[text_indices]) for bounds in (starts, ends)]
    return pa.table(
        {
            "row": texts["row"],
            "text": texts["text"],
            "removed": list_array(
                pa.StructArray.from_arrays(spans, ["start", "end"]), range_counts
            ),
            "kept": binary_array(data[keep_mask], offsets - cumulative_removed),
        }
    )


def _merge_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple:
    """Merge adjacent or overlapping ranges per text and return (text indices, starts, ends)."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_range_start = run_start_mask(text_indices) | (starts > np.roll(ends, 1))
    return (
        text_indices[is_range_start],
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)],
    )
