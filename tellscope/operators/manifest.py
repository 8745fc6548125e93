"""Clean, deduplicate and summarize a manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.functions import paths
from tellscope.functions.text import quoted, strip_to_null
from tellscope.operators.joins import join_lookup
from tellscope.operators.ranking import number_rows
from tellscope.sources.layouts import MANIFEST
from tellscope.study import DEFAULT_ROOT, METADATA_SPLITS, SPLIT_COLUMNS, SPLIT_NAMES

_CATEGORIES = ("class_name", "source_dataset", *SPLIT_COLUMNS)


def normalize(manifest_df: DataFrame) -> DataFrame:
    """Trim the string columns, lowercase all but the path, and convert empty strings to null."""
    cleaned_columns = {name: F.lower(strip_to_null(name)) for name in _CATEGORIES}
    return MANIFEST.conform(manifest_df).withColumns(
        {"image_path": strip_to_null("image_path"), **cleaned_columns}
    )


def manifest_checksum(manifest_df: DataFrame) -> int | None:
    """Compute a checksum of the manifest's rows, independent of row order and file format."""
    return manifest_df.select(F.bit_xor(F.xxhash64(*MANIFEST.columns))).first()[0]


def first_row_by_key(manifest_df: DataFrame, key: str = "image_path") -> DataFrame:
    """Return the row with the lowest `row_index` per non-null key, using map-side aggregation."""
    value_columns = [quoted(name) for name in manifest_df.columns if name != key]
    return (
        manifest_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*value_columns), "row_index").alias("_first"))
        .select(key, "_first.*")
        .select(*map(quoted, manifest_df.columns))
    )


def deduplicate_paths(manifest_df: DataFrame) -> DataFrame:
    """Keep the first row for each path, plus all rows with a null path."""
    return first_row_by_key(manifest_df).unionByName(
        manifest_df.filter("image_path IS NULL")
    )


def with_duplicate_flag(manifest_df: DataFrame) -> DataFrame:
    """Add `is_repeat`: whether the row's path also occurs at a lower `row_index`."""
    # Join on the unique row index rather than the path to avoid skew from heavily duplicated paths.
    first_rows_df = manifest_df.groupBy("image_path").agg(
        F.expr("min(row_index) AS row_index")
    )
    return (
        manifest_df.join(
            first_rows_df.selectExpr("row_index", "true AS _first"), "row_index", "left"
        )
        .withColumn("is_repeat", F.expr("image_path IS NOT NULL AND _first IS NULL"))
        .drop("_first")
    )


def first_value_by_file(
    manifest_df: DataFrame, column: str, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Return the value of `column` from each file's first row, keyed by relative `image_path`."""
    relative_path = paths.to_relative_path(F.col("image_path"), root).alias(
        "image_path"
    )
    return first_row_by_key(
        normalize(manifest_df).select(relative_path, "row_index", column)
    ).drop("row_index")


def unpivot_splits(
    manifest_df: DataFrame,
    id_columns: Sequence[str],
    split_columns: Sequence[str] = SPLIT_COLUMNS,
) -> DataFrame:
    """Unpivot the splits into `split_column` and `split_name`, keeping only train, val and test."""
    unpivoted_df = manifest_df.unpivot(
        list(id_columns), list(split_columns), "split_column", "split_name"
    )
    return unpivoted_df.filter(F.col("split_name").isin(*SPLIT_NAMES))


def find_duplicate_rows(manifest_df: DataFrame) -> DataFrame:
    """Return each path's rows after the first, flagging those that conflict with the first."""
    records_df = manifest_df.filter("image_path IS NOT NULL").select(
        "row_index", "image_path", F.struct("label", *_CATEGORIES).alias("claims")
    )
    first_rows_df = (
        records_df.groupBy("image_path")
        .agg(
            F.expr("min(row_index) AS first_row_index"),
            F.expr("min_by(claims, row_index) AS first_claims"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    duplicates_df = (
        join_lookup(records_df, first_rows_df, ["image_path"], "inner")
        .filter("row_index > first_row_index")
        .selectExpr(
            "row_index",
            "image_path",
            "first_row_index",
            "claims != first_claims AS conflicts",
        )
    )
    return number_rows(duplicates_df, ["image_path"], ["row_index"]).selectExpr(
        "row_index",
        "image_path",
        "first_row_index",
        "place + 1 AS occurrence",
        "conflicts",
    )


def summarize(manifest_df: DataFrame) -> DataFrame:
    """Count rows by source, by class, and by source within three splits, stacked in one pass."""
    total_groupings = [
        f"'{column}', {column}, false" for column in ("source_dataset", "class_name")
    ]
    source_groupings = [
        f"'{column}_by_source', {column}, true" for column in METADATA_SPLITS
    ]
    groupings = total_groupings + source_groupings
    return (
        manifest_df.selectExpr(
            f"stack({len(groupings)}, {', '.join(groupings)}) AS (summary_type, group_name, by_source)",
            "source_dataset",
        )
        .filter(
            "group_name IS NOT NULL AND (source_dataset IS NOT NULL OR NOT by_source)"
        )
        .withColumn("source_dataset", F.expr("if(by_source, source_dataset, NULL)"))
        .groupBy("summary_type", "group_name", "source_dataset")
        .agg(F.expr("count(*) AS row_count"))
    )


def rows_without_file(
    manifest_df: DataFrame, listing_df: DataFrame, root: str = DEFAULT_ROOT
) -> DataFrame:
    """Return the rows whose path, resolved against `root`, is missing from the listing."""
    resolved_df = manifest_df.filter("image_path IS NOT NULL").select(
        "row_index",
        paths.to_absolute_path(F.col("image_path"), root).alias("resolved_path"),
    )
    listed_paths_df = listing_df.select(
        paths.to_absolute_path(F.col("file_path"), root).alias("resolved_path")
    )
    manifest_paths_df = resolved_df.select("resolved_path").distinct()
    missing_paths_df = manifest_paths_df.join(
        listed_paths_df.distinct(), "resolved_path", "left_anti"
    )
    return join_lookup(
        resolved_df, missing_paths_df, ["resolved_path"], "left_semi"
    ).select(*resolved_df.columns)


def with_standardized_path(manifest_df: DataFrame) -> DataFrame:
    """Add `standardized_path`, the output path of each row's standardized image."""
    target_path = paths.standardized_path(F.col("source_dataset"), F.col("row_index"))
    return manifest_df.withColumn("standardized_path", target_path)


def pending_rows(manifest_df: DataFrame, processed_df: DataFrame | None) -> DataFrame:
    """Return rows with a path and source whose target is not a `file_path` in `processed_df`."""
    columns = ["row_index", "image_path", "standardized_path"]
    targets_df = with_standardized_path(manifest_df).select(*columns).dropna()
    if processed_df is None:
        return targets_df
    # Filtering on the folder prefix lets the scan skip the files of the original collections.
    existing_df = processed_df.filter(
        F.col("file_path").startswith(paths.STANDARDIZED_FOLDER)
    )
    existing_df = existing_df.select("file_path").distinct()
    return targets_df.join(
        existing_df, F.col("standardized_path") == F.col("file_path"), "left_anti"
    )
