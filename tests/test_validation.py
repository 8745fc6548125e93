"""Tests for validating and cleaning manifests and feature tables."""

import pytest

from tellscope.errors import DataCheckError
from tellscope.operators import manifest, validation
from tellscope.plans import curate
from tellscope.plans.dataset import quarantine_path
from tellscope.sources.layouts import FILE_LISTING, MANIFEST, METADATA_FEATURES
from tellscope.sources.tables import read_table
from tellscope.study import NUMERIC_FEATURES
from tests.compare import collect_sorted_tuples
from tests.made_up import (
    CATALOG,
    frame,
    make_manifest_row,
    make_valid_manifest,
    write_test_table,
)


def get_failed_checks(spark, rows):
    report = collect_sorted_tuples(
        validation.check_manifest(frame(spark, MANIFEST, rows), CATALOG, 12)
    )
    assert len(report) == 14
    return {
        name: (count, examples)
        for name, count, passed, examples in report
        if not passed
    }


def test_valid_manifest_passes_all_checks(spark):
    assert get_failed_checks(spark, make_valid_manifest()) == {}


def test_row_checks_count_all_violations_and_report_first_ten(spark):
    rows = make_valid_manifest()
    for row in rows[20:35]:
        row["image_path"] = rows[3]["image_path"]
    rows[0] |= {"image_path": None, "label": None}
    rows[1] |= {"image_path": None, "label": 2, "split_artist": "valid"}
    rows[2] |= {"source_dataset": "postcards", "split_cross_b": None}
    assert get_failed_checks(spark, rows) == {
        "missing_path": (2, [0, 1]),
        "duplicate_path": (15, list(range(20, 30))),
        "bad_label": (2, [0, 1]),
        "unknown_source": (1, [2]),
        "bad_split_artist": (1, [1]),
        "bad_split_cross_b": (1, [2]),
        "source_size": (1, []),
    }


def test_empty_manifest_fails_all_dataset_level_checks(spark):
    assert {
        name: count for name, (count, _) in get_failed_checks(spark, []).items()
    } == {
        "absent_source": 4,
        "source_size": 4,
        "class_size": 2,
        "absent_label": 2,
        "absent_split_value": 12,
        "empty_manifest": 1,
    }


def test_normalize_trims_names_parses_labels_and_is_idempotent(spark):
    row = (7, "\u00a0A b.PNG\t", " 1", " Art\r", "  ", "VALID", None, "Test", "val")
    normalized_df = manifest.normalize(
        spark.createDataFrame(
            [row], ", ".join(f"` {c} ` string" for c in MANIFEST.columns)
        )
    )
    assert collect_sorted_tuples(normalized_df) == [
        (7, "A b.PNG", 1, "art", None, "valid", None, "test", "val")
    ]
    assert collect_sorted_tuples(
        manifest.normalize(normalized_df)
    ) == collect_sorted_tuples(normalized_df)


def test_duplicates_are_numbered_and_dropped_from_output_manifest(
    spark, tmp_path, output
):
    rows = [
        make_manifest_row(9, "a", label=None),
        make_manifest_row(2, " a", label=None),
    ]
    rows += [
        make_manifest_row(5, "a"),
        make_manifest_row(6, "A"),
        make_manifest_row(7, ""),
        make_manifest_row(8, None),
    ]
    duplicates_df = curate.deduplicate_manifest(
        spark, write_test_table(tmp_path, MANIFEST, rows), output
    )
    assert collect_sorted_tuples(duplicates_df) == [
        (5, "a", 2, 2, True),
        (9, "a", 2, 3, False),
    ]
    written_df = read_table(spark, f"{output}/deduplicated_manifest.csv", MANIFEST)
    assert collect_sorted_tuples(written_df, "row_index") == [(2,), (6,), (7,), (8,)]


def test_quarantine_cleans_valid_rows_and_writes_invalid_rows_unchanged(
    spark, small_study, output
):
    curate.quarantine_manifest(spark, small_study, output)
    clean_df = read_table(spark, f"{output}/clean_manifest.csv", MANIFEST)
    assert clean_df.columns == list(MANIFEST.columns) and clean_df.count() == 48
    assert collect_sorted_tuples(
        clean_df.filter("row_index = 2"), "source_dataset"
    ) == [("oils",)]
    quarantined_df = spark.read.parquet(quarantine_path(output, "manifest"))
    assert collect_sorted_tuples(
        quarantined_df.drop("status")
    ) == collect_sorted_tuples(small_study.manifest(spark).filter("row_index > 99"))
    assert [
        status
        for _, status in collect_sorted_tuples(quarantined_df, "row_index", "status")
    ] == [
        "missing_path",
        "duplicate_path",
        "bad_label",
        "unknown_source",
        "unknown_source",
        "missing_file",
        "unreadable_file",
        "unreadable_file",
    ]


def test_strict_mode_raises_with_failure_details(spark, small_study, output):
    with pytest.raises(DataCheckError, match="row_index=105, .*status=missing_file"):
        curate.quarantine_manifest(spark, small_study, output, strict=True)
    with pytest.raises(
        DataCheckError, match=r"bad_label, violations=1, examples=\[102\]"
    ):
        paths = small_study.manifest_path, small_study.catalog_path
        curate.validate_manifest(spark, *paths, strict=True)


def test_strict_mode_reports_first_ten_missing_files(spark, tmp_path):
    manifest_path = write_test_table(
        tmp_path, MANIFEST, [make_manifest_row(n, f"{n}.png") for n in range(15)]
    )
    listing_path = write_test_table(
        tmp_path, FILE_LISTING, [{"file_path": "/top/0.png"}, {"file_path": "1.png"}]
    )
    with pytest.raises(DataCheckError) as exc_info:
        curate.find_missing_files(
            spark, manifest_path, listing_path, "/top", strict=True
        )
    reported_paths = [
        line.rpartition("=")[2] for line in str(exc_info.value).splitlines()[1:]
    ]
    assert reported_paths == [f"/top/{n}.png" for n in range(2, 12)]


def test_feature_checks_distinguish_missing_from_infinite_values(spark, tmp_path):
    valid_row = {
        "image_path": "a",
        "dataset_version": "v",
        **dict.fromkeys(NUMERIC_FEATURES, 1),
    }
    invalid_values = {
        "width": None,
        "megapixels": float("nan"),
        "aspect_ratio": float("-inf"),
    }
    path = write_test_table(
        tmp_path, METADATA_FEATURES, [valid_row, valid_row | invalid_values]
    )
    report_df = curate.validate_features(spark, path)
    assert collect_sorted_tuples(
        report_df.filter("NOT passed"), "check_name", "column_name"
    ) == [
        ("duplicate", "image_path"),
        ("infinite", "aspect_ratio"),
        ("missing", "megapixels"),
        ("missing", "width"),
    ]
    with pytest.raises(DataCheckError, match="megapixels"):
        curate.validate_features(spark, path, strict=True)
    with pytest.raises(DataCheckError, match="required columns: height"):
        validation.check_features(spark.read.parquet(path).drop("height"))
