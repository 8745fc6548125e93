"""Train all trees of a large random forest in one job, using pre-aggregated row counts.

Spark ML scans every row for every level of every tree. However, rows with the same class and
feature bins (a *cell*) are indistinguishable to a tree, so this module bins the rows and counts
them per cell once. Each tree's bootstrap sample is then drawn from blocks of cells. A sum of
Poisson variables is also Poisson, so sampling a cell is equivalent to sampling its rows. Samples
are shuffled by tree, and each tree is trained in a single task. That task holds one sample in
memory, whose size is bounded by the caller.

Thresholds, splits and leaves follow Spark ML's rules. Each tree depends only on the input rows, the
seed and its tree id, and not on partitioning, core count or the other trees.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.runtime import collect_bounded

_ROWS_PER_SUMMARY = 200_000
_ROWS_PER_BLOCK = 32_768
_TASKS_PER_CORE = 2

# Values kept per bin in a quantile summary. Thresholds are accurate to 1/_VALUES_PER_BIN of a bin.
_VALUES_PER_BIN = 16

_VALUES_SCHEMA = "feature int, value double, weight long"
_SAMPLES_SCHEMA = "tree int, bins binary, target binary, draws binary"
_NODES_SCHEMA = (
    "tree long, id long, prediction double, impurity double, weights array<double>, draws long,"
    " gain double, left_child long, feature long, threshold double"
)


class _TreeLevel(NamedTuple):
    """Tree nodes with their per-class sample `counts` and weighted majority class (`verdict`).

    Rows whose `feature` bin is at most `last` go to the left child. `feature` is -1 for a leaf.
    """

    counts: np.ndarray
    verdict: np.ndarray
    feature: np.ndarray
    last: np.ndarray
    gain: np.ndarray


def find_thresholds(
    examples: DataFrame, total: int, class_weights: np.ndarray, max_bins: int
) -> list[np.ndarray]:
    """Return approximate weighted quantile bin edges for each of the `features`.

    `total` is the row count. A feature with at most `max_bins` distinct values gets a bin for each.
    """
    summary_size = _VALUES_PER_BIN * max_bins

    def summarize_quantiles(values: pa.Table) -> pa.Table:
        if len(values) <= summary_size:
            return values.drop_columns("part")
        values = values.sort_by("value")
        cum_weights = values["weight"].to_numpy().cumsum()
        idx = np.unique(
            cum_weights.searchsorted(
                np.linspace(0, cum_weights[-1], summary_size)
            ).clip(max=len(cum_weights) - 1)
        )
        weights = pa.array(np.diff(cum_weights[idx], prepend=0))
        return (
            values.select(["feature", "value"])
            .take(idx)
            .append_column("weight", weights)
        )

    def compute_bin_edges(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("value")
        values, weights = (summaries[name].to_numpy() for name in ("value", "weight"))
        idx = np.arange(min(len(values), max_bins) - 1)
        if len(values) > max_bins:
            midpoints = weights.cumsum()[1:] - weights[1:] / 2
            nearest = midpoints.searchsorted(
                (idx + 1) * (weights.sum() / max_bins), "right"
            )
            # When a frequent value spans several bins, reassign the extra bins to later values.
            idx += np.maximum.accumulate(nearest - idx)
            idx = idx[idx < len(values) - 1]
        bin_edges = values[idx] / 2 + values[idx + 1] / 2
        return pa.table({"feature": summaries["feature"][:1], "borders": [bin_edges]})

    # Use integer weights so that sums do not depend on aggregation order.
    weight = F.lit(np.ceil(1024 * class_weights).astype(int).tolist())[F.col("target")]
    thresholds = (
        examples.select(F.posexplode("features").alias("feature", "value"), "target")
        .groupBy("feature", "value")
        .agg(F.sum(weight).alias("weight"))
        .withColumn(
            "part", F.pmod(F.xxhash64("value"), math.ceil(total / _ROWS_PER_SUMMARY))
        )
        .groupBy("feature", "part")
        .applyInArrow(summarize_quantiles, _VALUES_SCHEMA)
        .groupBy("feature")
        .applyInArrow(compute_bin_edges, "feature int, borders array<double>")
    )
    return [
        np.array(row.borders)
        for row in sorted(collect_bounded(thresholds, 1 << 16, "features"))
    ]


def count_cells(examples: DataFrame, thresholds: Sequence[np.ndarray]) -> DataFrame:
    """Bin the features and return the row `count` per `target` and `bins` (packed as bytes)."""
    dtype = _bin_dtype(thresholds)

    def bin_features(batches):
        for batch in filter(len, batches):
            values = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            bins = np.empty(values.shape, dtype)
            for feature, bin_edges in enumerate(thresholds):
                bins[:, feature] = bin_edges.searchsorted(values[:, feature])
            buffers = [None, pa.py_buffer(bins)]
            packed = pa.Array.from_buffers(
                pa.binary(bins[0].nbytes), len(bins), buffers
            )
            yield pa.record_batch(
                {"bins": packed.cast(pa.binary()), "target": batch["target"]}
            )

    binned = examples.mapInArrow(bin_features, "bins binary, target int")
    return binned.groupBy("bins", "target").count()


def draw_samples(
    cells: DataFrame, total: int, tree_rows: int, trees: Sequence[int], seed: int
) -> DataFrame:
    """Sample about `tree_rows` of the `total` rows with replacement for each `tree`.

    Each output row holds one tree's sampled cells from one block, with sample counts in `draws`.
    """

    def sample_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        block = block.sort_by([("bins", "ascending"), ("target", "ascending")])
        bins = np.frombuffer(b"".join(block["bins"].to_pylist()), np.uint8).reshape(
            len(block), -1
        )
        target = block["target"].to_numpy()
        counts = block["count"].to_numpy()
        for tree in trees:
            rng = _make_rng(seed, tree, 1 + block["block"][0].as_py())
            draws = rng.poisson(counts * (tree_rows / total)).astype(np.int32)
            sampled_idx = np.flatnonzero(draws)
            packed = [
                [arr.take(sampled_idx, axis=0).tobytes()]
                for arr in (bins, target, draws)
            ]
            yield pa.record_batch(
                [np.int32([tree]), *packed], ["tree", "bins", "target", "draws"]
            )

    num_blocks = math.ceil(total / _ROWS_PER_BLOCK)
    bucketed = cells.withColumn("block", F.pmod(F.xxhash64("bins"), num_blocks))
    return _repartition_and_group(bucketed, "block", num_blocks).applyInArrow(
        sample_block, _SAMPLES_SCHEMA
    )


def grow_trees(
    samples: DataFrame,
    trees: int,
    thresholds: Sequence[np.ndarray],
    class_weights: np.ndarray,
    max_depth: int,
    seed: int,
) -> DataFrame:
    """Train one tree per bootstrap sample and return the nodes, numbered in breadth-first order.

    `weights` holds a node's total weight per class. Rows whose `feature` is at most `threshold` go
    to `left_child`, and the rest to `left_child + 1`. Leaves have -1 for feature and child.
    """

    def train_tree(sample: pa.Table) -> pa.Table:
        tree = sample["tree"][0].as_py()
        dtypes = {"bins": _bin_dtype(thresholds), "target": np.int32, "draws": np.int32}
        bins, target, draws = (
            np.frombuffer(b"".join(sample[name].to_pylist()), dtype)
            for name, dtype in dtypes.items()
        )
        bins = bins.reshape(-1, len(thresholds))
        rng = _make_rng(seed, tree, 0)
        levels = list(
            _build_tree_levels(bins, target, draws, class_weights, max_depth, rng)
        )
        return _node_table(tree, _prune_tree(levels), thresholds, class_weights)

    return _repartition_and_group(samples, "tree", trees).applyInArrow(
        train_tree, _NODES_SCHEMA
    )


def _repartition_and_group(rows: DataFrame, key: str, num_groups: int):
    """Group by `key`, repartitioning so Spark does not coalesce small but compute-heavy tasks."""
    max_tasks = _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(min(num_groups, max_tasks), key).groupBy(key)


def _bin_dtype(thresholds: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds)))


def _make_rng(seed: int, tree: int, stream_id: int) -> np.random.Generator:
    return np.random.default_rng([tree, stream_id, seed % (1 << 64)])


def _build_tree_levels(
    bins, target, draws, class_weights, max_depth, rng
) -> Iterator[_TreeLevel]:
    """Yield tree levels from the root down. Each node considers a random sqrt(n) of n features."""
    num_features = bins.shape[1]
    num_classes = len(class_weights)
    num_bins = int(bins.max(initial=0)) + 1
    flat_bins = bins.ravel()
    row_offsets = np.arange(len(bins)) * num_features
    row_nodes = np.zeros_like(row_offsets)
    draws = draws.astype(float)
    counts = np.bincount(target, draws, num_classes)[None].astype(float)
    for depth in range(max_depth + 1):
        num_nodes = len(counts)
        predictions = (counts * class_weights).argmax(axis=1)
        level = _TreeLevel(
            counts,
            predictions,
            np.full(num_nodes, -1),
            np.zeros(num_nodes, int),
            np.zeros(num_nodes),
        )
        best_left_counts = np.zeros_like(counts)
        if depth < max_depth and len(row_nodes):
            candidate_features = rng.random((num_features, num_nodes)).argsort(axis=0)[
                : math.ceil(num_features**0.5)
            ]
            for features in candidate_features:
                keys, inverse = _unique_with_inverse(
                    row_nodes * num_bins + flat_bins[row_offsets + features[row_nodes]],
                    num_nodes * num_bins,
                )
                histogram = np.bincount(
                    inverse * num_classes + target, draws, len(keys) * num_classes
                )
                histogram = histogram.reshape(-1, num_classes)
                split_idx, gain, left_counts = _find_best_splits(
                    keys // num_bins, histogram, counts, class_weights
                )
                nodes, split_bins = np.divmod(keys[split_idx], num_bins)
                is_better = gain > level.gain[nodes]
                nodes = nodes[is_better]
                level.feature[nodes], level.last[nodes] = (
                    features[nodes],
                    split_bins[is_better],
                )
                level.gain[nodes], best_left_counts[nodes] = (
                    gain[is_better],
                    left_counts[is_better],
                )
        yield level
        is_split = level.feature >= 0
        if not is_split.any():
            return
        child_counts = np.stack([best_left_counts, counts - best_left_counts], axis=1)
        is_impure = (np.count_nonzero(child_counts, axis=2) > 1) & is_split[:, None]
        child_idx = 2 * row_nodes + (
            flat_bins[row_offsets + level.feature[row_nodes]] > level.last[row_nodes]
        )
        active_idx = np.flatnonzero(is_impure.ravel()[child_idx])
        row_nodes = (is_split.repeat(2).cumsum() - 1)[child_idx[active_idx]]
        counts = child_counts[is_split].reshape(-1, num_classes)
        row_offsets = row_offsets[active_idx]
        target = target[active_idx]
        draws = draws[active_idx]


def _unique_with_inverse(keys: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices. All keys must be below `limit`."""
    if limit > 8 * len(keys):
        return np.unique(keys, return_inverse=True)
    seen = np.zeros(limit, bool)
    seen[keys] = True
    return np.flatnonzero(seen), (seen.cumsum() - 1)[keys]


def _find_best_splits(
    nodes, histogram, counts, class_weights
) -> tuple[np.ndarray, ...]:
    """Find the split that most reduces each node's Gini impurity, taking the first on ties.
    Return the histogram row to split after, the gain and the left child's class counts.
    """
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    lengths = np.diff(starts, append=len(nodes))
    left_counts = histogram.cumsum(axis=0)
    left_counts -= (left_counts[starts] - histogram[starts]).repeat(lengths, axis=0)
    left = left_counts * class_weights
    right = (counts[nodes] - left_counts) * class_weights
    left_total = left.sum(axis=1)
    right_total = right.sum(axis=1)
    squared_distance = np.square(
        _normalize_weights(left) - _normalize_weights(right)
    ).sum(axis=1)
    gain = squared_distance * (
        left_total * right_total / np.square(left_total + right_total)
    )
    max_gain_idx = np.flatnonzero(
        gain == np.maximum.reduceat(gain, starts).repeat(lengths)
    )
    split_idx = max_gain_idx[max_gain_idx.searchsorted(starts)]
    return split_idx, gain[split_idx], left_counts[split_idx]


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    totals = weights.sum(axis=1, keepdims=True)
    return weights / np.where(totals, totals, 1)


def _prune_tree(levels: Sequence[_TreeLevel]) -> _TreeLevel:
    """Merge sibling leaves with the same prediction into their parent and concatenate levels."""
    keep_masks = [np.ones(len(level.counts), bool) for level in levels]
    for depth in range(len(levels) - 1, 0, -1):
        parents = levels[depth - 1]
        children = levels[depth]
        leaf_predictions = np.where(children.feature < 0, children.verdict, -1)
        can_merge = (leaf_predictions[::2] >= 0) & (
            leaf_predictions[::2] == leaf_predictions[1::2]
        )
        parents.feature[np.flatnonzero(parents.feature >= 0)[can_merge]] = -1
        keep_masks[depth] = ~can_merge.repeat(2)
    return _TreeLevel(
        *(np.concatenate(column)[np.concatenate(keep_masks)] for column in zip(*levels))
    )


def _node_table(tree: int, nodes: _TreeLevel, thresholds, class_weights) -> pa.Table:
    is_split = nodes.feature >= 0
    weights = nodes.counts * class_weights
    class_probs = _normalize_weights(weights)
    feature_offsets = np.cumsum([0, *map(len, thresholds)])
    threshold = np.zeros(len(is_split))
    threshold[is_split] = np.concatenate(thresholds)[
        (feature_offsets[nodes.feature] + nodes.last)[is_split]
    ]
    weight_offsets = np.arange(len(is_split) + 1, dtype=np.int32) * len(class_weights)
    return pa.table(
        {
            "tree": np.full(len(is_split), tree),
            "id": np.arange(len(is_split)),
            "prediction": nodes.verdict.astype(float),
            "impurity": (class_probs * (1 - class_probs)).sum(axis=1),
            "weights": pa.ListArray.from_arrays(weight_offsets, weights.ravel()),
            "draws": nodes.counts.sum(axis=1).astype(np.int64),
            "gain": nodes.gain * is_split,
            "left_child": np.where(is_split, 2 * is_split.cumsum() - 1, -1),
            "feature": nodes.feature,
            "threshold": threshold,
        }
    )
