"""Tests for sampling, shuffling and splitting: exact quotas, disjointness and reproducibility."""

import math
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellscope.errors import DataCheckError
from tellscope.operators import listing, splits
from tellscope.plans.prepare import manifest_path, prepare_manifest
from tellscope.queries import manifests
from tellscope.queries.shared_sql import NUMBERED_MANIFEST
from tellscope.sources.layouts import FILE_LISTING, MANIFEST
from tellscope.sources.tables import read_table
from tellscope.study import SPLIT_COLUMNS
from tests import made_up
from tests.compare import collect_dicts, run_sql, collect_sorted_tuples
from tests.made_up import CATALOG

SOURCE_SIZES = {"oils": 401, "parks": 97, "pets": 250, "prints": 13}


def write_test_listing(folder, source_sizes) -> str:
    """Write a catalog and a file listing with every path duplicated and a third of all art by one artist."""
    rows = [
        {"file_path": f"raw/{source}/artist-{i % 3 and i % 47}_{i}.png"}
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    made_up.write_test_table(folder, FILE_LISTING, rows * 2)
    made_up.write_test_catalog(folder)
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_test_listing(tmp_path_factory.mktemp("listing"), SOURCE_SIZES)


def run_prepare_manifest(spark, folder, output, *options):
    catalog_path = made_up.write_test_catalog(folder)
    return prepare_manifest(
        spark, FILE_LISTING.path(folder), catalog_path, output, *options
    )


@settings(database=None)
@given(st.integers(0, 100), st.lists(st.integers(0, 10**13), min_size=1, max_size=6))
def test_quota_allocation_is_exact_and_proportional(percent, sizes):
    quotas = list(splits.apportion(percent, dict(zip("abcdef", sizes))).values())
    assert sum(quotas) == math.ceil(Fraction(percent * sum(sizes), 100))
    for size, quota in zip(sizes, quotas):
        assert (
            quota <= size
            and abs(quota - Fraction(size * sum(quotas), sum(sizes) or 1)) < 1
        )


def test_artist_leakage_across_splits_raises(spark):
    rows = [(f"a{n}", split_name) for n in range(7) for split_name in ("train", "val")]
    with pytest.raises(DataCheckError, match=r"\['a0', 'a1', 'a2', 'a3', 'a4'\]"):
        splits.require_disjoint_artists(
            spark.createDataFrame(rows, ["artist", "split_artist"])
        )


def test_full_manifest_has_expected_row_counts(spark, tmp_path, output):
    manifest_df = run_prepare_manifest(
        spark, write_test_listing(tmp_path, dict.fromkeys(SOURCE_SIZES, 10_500)), output
    )
    assert collect_sorted_tuples(manifest_df, "row_index") == [
        (index,) for index in range(40_000)
    ]
    assert collect_sorted_tuples(
        read_table(spark, manifest_path(output), MANIFEST)
    ) == collect_sorted_tuples(manifest_df)

    summary_df = spark.read.csv(
        f"{output}/manifest_summary.csv", header=True, inferSchema=True
    )
    counts = {row[:3]: row[3] for row in collect_sorted_tuples(summary_df)}
    assert len(counts) == 30 and counts["class_name", "art", None] == 20_000
    for source in CATALOG.sources:
        assert counts["source_dataset", source.name, None] == 10_000
        for split_name, size in {"train": 7000, "val": 1500, "test": 1500}.items():
            assert counts["split_random_by_source", split_name, source.name] == size
        for split_name, size in {"train": 8000, "val": 2000}.items():
            assert (
                counts[f"{source.trains_in}_by_source", split_name, source.name] == size
            )


def test_empty_source_raises_before_writing_output(spark, tmp_path, output):
    with pytest.raises(DataCheckError, match="pets has 0 images"):
        run_prepare_manifest(
            spark, write_test_listing(tmp_path, SOURCE_SIZES | {"pets": 0}), output
        )
    assert not Path(output).exists()


def test_dirty_manifest_samples_are_numbered_consecutively(spark, tables):
    dedup_sql = (
        f"FROM {NUMBERED_MANIFEST} WHERE occurrence = 1 AND image_path IS NOT NULL"
    )
    rows = run_sql(dedup_sql, tables("sf0.01")).to_pylist()
    capped_rows = collect_dicts(manifests.capped_split_sample(spark, tables("sf0.01")))
    valid_splits = [
        row[c]
        for row in rows
        for c in SPLIT_COLUMNS
        if row[c] in ("train", "val", "test")
    ]
    assert Counter(row["split_name"] for row in capped_rows) == Counter(valid_splits)

    stratum_sizes = Counter((row["split_random"], row["label"]) for row in rows)
    debug_df = manifests.debug_sample(spark, tables("sf0.01"))
    assert collect_sorted_tuples(
        debug_df, "split_random", "label", "draw_number", "available"
    ) == [
        (split_name, label, i + 1, stratum_sizes[split_name, label])
        for split_name in ("test", "train", "val")
        for label in (0, 1)
        for i in range(min(20, stratum_sizes[split_name, label]))
    ]
