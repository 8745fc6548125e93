"""Build labelled image records from a crawler's file listing."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.functions import paths
from tellscope.functions.text import translate
from tellscope.sources.catalog import Catalog
from tellscope.study import IMAGE_EXTENSIONS

RECORD_COLUMNS = (
    "image_path",
    "label",
    "class_name",
    "source_dataset",
    "original_split",
    "original_style",
    "artist",
)

# 2**14 registers per HyperLogLog (HLL) sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_image_entries(
    listing_df: DataFrame, catalog: Catalog, *extra_columns: str
) -> DataFrame:
    """Return `image_path`, `source_dataset` and `extra_columns` for images in catalog folders."""
    in_catalog = reduce(Column.__or__, _folder_predicates(catalog).values())
    return listing_df.filter(
        in_catalog & paths.has_image_extension("file_path")
    ).select(
        F.col("file_path").alias("image_path"),
        _source_from_path(catalog).alias("source_dataset"),
        *extra_columns
    )


def distinct_images(listing_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the images in catalog folders, deduplicated by path."""
    return filter_image_entries(listing_df, catalog).distinct()


def with_record_columns(images_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the source's label and class, and the split, style and artist parsed from the path."""
    source = F.col("source_dataset")
    has_styles = source.isin(catalog.names(has_style_folders=True))
    is_art = source.isin(catalog.names(class_name="art"))
    split, style = paths.extract_split_and_style("image_path")
    return images_df.withColumns(
        {
            "label": translate(source, catalog.by_name("label")),
            "class_name": translate(source, catalog.by_name("class_name")),
            "original_split": F.when(has_styles, split),
            "original_style": F.when(has_styles, style),
            "artist": F.when(is_art, paths.artist("image_path")),
        }
    )


def inventory(listing_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count files and bytes per source and extension, using each path's latest listed size."""
    latest_df = listing_df.groupBy("file_path").agg(
        F.expr("max(struct(listed_at, size_bytes)).size_bytes AS size_bytes")
    )
    totals_df = latest_df.groupBy(
        F.coalesce(_source_from_path(catalog), F.lit("none")).alias("source_dataset"),
        paths.extension("file_path").alias("file_extension"),
    ).agg(
        F.expr("count(*) AS file_count"),
        F.expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
    )
    return totals_df.select(
        "source_dataset",
        "file_extension",
        F.col("file_extension").isin(*IMAGE_EXTENSIONS).alias("is_image"),
        "file_count",
        "total_bytes",
    )


def estimate_art_counts(listing_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Estimate distinct images and artists per art source and for `all`, using HLL in one scan."""
    art_df = filter_image_entries(listing_df, catalog).filter(
        F.col("source_dataset").isin(catalog.names(class_name="art"))
    )
    sketches_df = art_df.groupBy("source_dataset").agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg("image_path", _SKETCH_BITS).alias("images"),
        F.hll_sketch_agg(paths.artist("image_path"), _SKETCH_BITS).alias("artists"),
    )
    return (
        sketches_df.withColumn(
            "source_dataset", F.expr("explode(array(source_dataset, 'all'))")
        )
        .groupBy("source_dataset")
        .agg(
            F.sum("sightings").alias("listed_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("images")).alias("image_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("artist_estimate"),
        )
    )


def _folder_predicates(catalog: Catalog) -> dict[str, Column]:
    path = F.col("file_path")
    return {
        name: path.startswith(folder.rstrip("/") + "/")
        for name, folder in catalog.by_name("folder").items()
    }


def _source_from_path(catalog: Catalog) -> Column:
    return F.coalesce(
        *[
            F.when(in_folder, name)
            for name, in_folder in _folder_predicates(catalog).items()
        ]
    )
