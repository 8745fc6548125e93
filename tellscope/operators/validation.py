"""Data quality checks for manifests and feature tables.

Each check returns a DataFrame of violations. The `require_*` functions raise `DataCheckError`
when there are violations.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.operators.manifest import unpivot_splits, with_duplicate_flag
from tellscope.runtime import collect_bounded, create_literal_df, union_all
from tellscope.sources.catalog import Catalog
from tellscope.sources.layouts import MANIFEST, METADATA_FEATURES
from tellscope.study import (
    CLASS_NAMES,
    IMAGES_PER_SOURCE,
    NUMERIC_FEATURES,
    SPLIT_COLUMNS,
    SPLIT_NAMES,
)

LABELS = (0, 1)

# Maximum number of violations listed in a report or error message.
MAX_EXAMPLES = 10


def is_null_or_not_in(column: str, allowed: Sequence) -> Column:
    """Return a predicate that is true if the column is null or not one of the allowed values."""
    return ~F.coalesce(F.col(column).isin(*allowed), F.lit(False))


def check_manifest(
    manifest_df: DataFrame, catalog: Catalog, per_source: int = IMAGES_PER_SOURCE
) -> DataFrame:
    """Run all checks on a normalised manifest: `check_name`, `violations`, `passed`, `examples`.

    Row-level checks count invalid rows and list their lowest `row_index` values as examples.
    Dataset-level checks count the sources, classes, labels and split values that are missing or
    have an unexpected row count.
    """
    MANIFEST.require_columns(manifest_df)
    flagged_df = with_duplicate_flag(manifest_df)
    row_checks = _row_violations(catalog)
    count_exprs = {
        name: F.count_if(is_invalid) for name, is_invalid in row_checks.items()
    }
    count_exprs |= _set_violations(catalog, per_source)
    totals_df = flagged_df.agg(
        *(count.cast("bigint").alias(name) for name, count in count_exprs.items())
    )
    totals_df = totals_df.unpivot([], list(count_exprs), "check_name", "violations")
    return (
        union_all([totals_df, _first_violations(flagged_df, row_checks)])
        .groupBy("check_name")
        .agg(
            F.expr("max(violations) AS violations"),
            F.expr("max(violations) = 0 AS passed"),
            F.expr("sort_array(collect_list(row_index)) AS examples"),
        )
    )


def check_features(features_df: DataFrame) -> DataFrame:
    """Count missing and infinite feature values and duplicate paths per `dataset_version`."""
    METADATA_FEATURES.require_columns(features_df)
    check_templates = {
        "missing": "{0} IS NULL OR isnan({0})",
        "infinite": "abs({0}) = double('inf')",
    }
    count_exprs = [
        f"struct('{check}' AS check_name, '{name}' AS column_name,"
        f" count_if({template.format(f'double({name})')}) AS violations)"
        for name in NUMERIC_FEATURES
        for check, template in check_templates.items()
    ]
    by_version = features_df.groupBy("dataset_version")
    numeric_checks_df = by_version.agg(
        F.expr(f"array({', '.join(count_exprs)}) AS checks")
    ).selectExpr("dataset_version", "inline(checks)")
    duplicate_checks_df = by_version.agg(
        F.expr("'duplicate' AS check_name"),
        F.expr("'image_path' AS column_name"),
        F.expr("count(*) - count(DISTINCT image_path) AS violations"),
    )
    return numeric_checks_df.unionByName(duplicate_checks_df).withColumn(
        "passed", F.expr("violations = 0")
    )


def label_coverage(manifest_df: DataFrame) -> DataFrame:
    """Report the size and label balance of train, val and test per split column, even if empty."""
    expected_splits_df = create_literal_df(
        manifest_df.sparkSession,
        list(product(SPLIT_COLUMNS, SPLIT_NAMES)),
        "split_column string, split_name string",
    )
    unpivoted_df = unpivot_splits(manifest_df, ["label"]).withColumn(
        "is_row", F.lit(True)
    )
    return (
        union_all([unpivoted_df, expected_splits_df])
        .groupBy("split_column", "split_name")
        .agg(
            F.expr("count(is_row) AS row_count"),
            F.expr("count_if(label = 0) AS photo_rows"),
            F.expr("count_if(label = 1) AS art_rows"),
        )
        .withColumn("other_rows", F.expr("row_count - photo_rows - art_rows"))
        .withColumn(
            "passed", F.expr("photo_rows > 0 AND art_rows > 0 AND other_rows = 0")
        )
    )


def require_both_labels(
    unpivoted_df: DataFrame,
    split_columns: Sequence[str],
    split_names: Sequence[str] = SPLIT_NAMES,
) -> dict[tuple[str, str], int]:
    """Return the split sizes of an `unpivot_splits` table; raise if a split lacks either label."""
    expected_keys = list(product(split_columns, split_names, LABELS))
    counts_df = (
        unpivoted_df.filter(
            F.col("label").isin(*LABELS) & F.col("split_name").isin(*split_names)
        )
        .groupBy("split_column", "split_name", "label")
        .count()
    )
    counts = {
        row[:3]: row[3]
        for row in collect_bounded(counts_df, len(expected_keys), "split cells")
    }
    missing_keys = [key for key in expected_keys if key not in counts]
    if missing_keys:
        raise DataCheckError(
            "; ".join("{}={} has no label {}".format(*key) for key in missing_keys)
        )
    return {
        (column, name): sum(counts[column, name, label] for label in LABELS)
        for column, name in product(split_columns, split_names)
    }


def require_passed(report: DataFrame, what: str) -> None:
    """Raise `DataCheckError` if any check in the report has not `passed`."""
    require_none(report.filter("NOT passed").drop("passed"), f"{what} fails its checks")


def require_none(offenders: DataFrame, problem: str) -> None:
    """Raise `DataCheckError` if `offenders` has rows, listing the first ten in sorted order."""
    examples = offenders.orderBy(*offenders.columns).take(MAX_EXAMPLES)
    if examples:
        lines = [
            ", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in examples
        ]
        raise DataCheckError("\n  ".join([f"{problem}:", *lines]))


def _row_violations(catalog: Catalog) -> dict[str, Column]:
    return {
        "missing_path": F.expr("image_path IS NULL"),
        "duplicate_path": F.col("is_repeat"),
        "bad_label": is_null_or_not_in("label", LABELS),
        "unknown_source": is_null_or_not_in("source_dataset", catalog.names()),
        **{
            f"bad_{column}": is_null_or_not_in(column, SPLIT_NAMES)
            for column in SPLIT_COLUMNS
        },
    }


def _first_violations(
    flagged_df: DataFrame, row_checks: dict[str, Column]
) -> DataFrame:
    failed_checks = F.array_compact(
        F.array(*[F.when(is_invalid, name) for name, is_invalid in row_checks.items()])
    )
    violations_df = flagged_df.select(
        "row_index", F.explode(failed_checks).alias("check_name")
    )
    row_number = F.row_number().over(
        Window.partitionBy("check_name").orderBy("row_index")
    )
    return violations_df.withColumn("place", row_number).filter(
        F.col("place") <= MAX_EXAMPLES
    )


def _set_violations(catalog: Catalog, per_source: int) -> dict[str, Column]:
    """Build aggregates counting expected values that are missing or have the wrong row count."""

    def count_by_value(column: str, values: Sequence) -> list[Column]:
        return [F.count_if(F.col(column) == value) for value in values]

    def count_missing(counts: list[Column]) -> Column:
        return F.size(F.filter(F.array(*counts), lambda count: count == 0))

    def count_mismatches(expected_size: float, counts: list[Column]) -> Column:
        return F.size(F.filter(F.array(*counts), lambda count: count != expected_size))

    source_counts = count_by_value("source_dataset", catalog.names())
    per_class = per_source * len(catalog.sources) / len(CLASS_NAMES)
    return {
        "absent_source": count_missing(source_counts),
        "source_size": count_mismatches(per_source, source_counts),
        "class_size": count_mismatches(
            per_class, count_by_value("class_name", CLASS_NAMES)
        ),
        "absent_label": count_missing(count_by_value("label", LABELS)),
        "absent_split_value": count_missing(
            [n for c in SPLIT_COLUMNS for n in count_by_value(c, SPLIT_NAMES)]
        ),
        "empty_manifest": count_missing([F.count("*")]),
    }
