"""Row-level manifest validation, with a rejection reason for each invalid row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.functions import paths
from tellscope.operators import images
from tellscope.operators.manifest import first_row_by_key, normalize
from tellscope.operators.validation import LABELS, is_null_or_not_in
from tellscope.sources.catalog import Catalog
from tellscope.study import DEFAULT_ROOT, SPLIT_COLUMNS, SPLIT_NAMES

FILE_COLUMNS = ("file_path", "size_bytes", "width", "height", "channels")


def normalize_keeping_input(manifest_df: DataFrame) -> DataFrame:
    """Normalise the manifest, preserving each raw row in the struct `input`."""
    return normalize(manifest_df.withColumn("input", F.struct("*")))


def screen(
    manifest_df: DataFrame,
    files_df: DataFrame,
    catalog: Catalog | None = None,
    *,
    check_splits: bool = False,
    root: str = DEFAULT_ROOT,
) -> DataFrame:
    """Normalise and validate every manifest row, adding `FILE_COLUMNS` and a `status`.

    The status is the first failed check, or `ok`. Labels and sources are checked only if a
    catalog is given. In a standardized manifest, duplicates are detected by `original_path`.
    """
    normalized_df = normalize_keeping_input(manifest_df)
    dedup_key = (
        "original_path" if "original_path" in normalized_df.columns else "image_path"
    )
    paths_df = normalized_df.select(
        "row_index",
        F.col(dedup_key).alias("identity"),
        paths.to_relative_path(F.col("image_path"), root).alias("file_path"),
    )
    shapes_df = images.read_shapes(
        images.prefilter_files(files_df.select("file_path", "file_bytes"), paths_df)
    )
    file_metadata_df = first_row_by_key(paths_df, "identity").join(
        shapes_df, "file_path", "left"
    )

    checks = [
        ("missing_path", F.expr("image_path IS NULL")),
        ("duplicate_path", F.expr("identity IS NULL")),
    ]
    if catalog:
        checks.append(("bad_label", is_null_or_not_in("label", LABELS)))
        checks.append(
            ("unknown_source", is_null_or_not_in("source_dataset", catalog.names()))
        )
    if check_splits:
        checks += [
            ("bad_split", is_null_or_not_in(column, SPLIT_NAMES))
            for column in SPLIT_COLUMNS
        ]
    checks.append(("missing_file", F.expr("readable IS NULL")))
    checks.append(("unreadable_file", F.expr("NOT readable")))
    status = F.coalesce(
        *[F.when(is_invalid, name) for name, is_invalid in checks], F.lit("ok")
    )
    joined_df = normalized_df.drop(*FILE_COLUMNS).join(
        file_metadata_df, "row_index", "left"
    )
    return joined_df.withColumn("status", status).drop("identity", "readable")


def accepted_rows(screened_df: DataFrame) -> DataFrame:
    """Return the normalised rows whose status is `ok`."""
    return screened_df.filter("status = 'ok'").drop("input", "status")


def rejected_rows(screened_df: DataFrame) -> DataFrame:
    """Return the rejected rows in their raw form, with their `status`."""
    rejected_df = screened_df.filter("status != 'ok'").selectExpr(
        "input.*", "status AS _status"
    )
    return rejected_df.drop("status").withColumnRenamed("_status", "status")
