"""Detect and remove near-duplicate images in a dataset.

Collections overlap: the same painting can appear with a different name, size or source. Splitting
by path, artist or source then leaks training images into the test set.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.functions import pictures
from tellscope.functions.text import translate
from tellscope.operators import images, listing, near_copies
from tellscope.operators.screening import accepted_rows
from tellscope.plans.dataset import Dataset, screen_and_quarantine, quarantine_path
from tellscope.plans.prepare import prepare_manifest
from tellscope.runtime import collect_bounded, materialize, run_concurrently
from tellscope.sources.catalog import read_catalog
from tellscope.sources.tables import write_table
from tellscope.study import SEED, SPLIT_COLUMNS

log = logging.getLogger(__name__)

# A loose threshold is fine for leakage warnings. Deduplication drops images and groups matches
# transitively, so it needs a tighter one.
LEAKAGE_MAX_DISTANCE = 10
DUPLICATE_MAX_DISTANCE = 4


def find_leakage(
    spark: SparkSession,
    dataset: Dataset,
    output: str,
    max_distance: int = LEAKAGE_MAX_DISTANCE,
    strict: bool = False,
) -> DataFrame:
    """Find each valid manifest row's near duplicates and the splits in which it leaks.

    Near duplicates are images whose 64-bit `image_hash` values are within a Hamming distance of
    `max_distance`; the search is exact. See `near_copies.with_near_duplicates` for the columns.
    Writes the result to `near_copies.parquet`, the hashes and splits to `image_hashes.parquet`, and
    the counts of held-out and leaking images to `leakage_by_split.parquet`.
    """
    valid_rows = accepted_rows(
        screen_and_quarantine(
            spark, dataset, quarantine_path(output, "near_copies"), strict=strict
        )
    )
    files = images.prefilter_files(
        dataset.images(spark).select("file_path", "file_bytes"), valid_rows
    )
    hashed = valid_rows.select(
        "file_path", "image_path", "source_dataset", *SPLIT_COLUMNS
    ).hint("merge")
    hashed = hashed.join(
        images.compute_perceptual_hashes(files).select("file_path", "hash"), "file_path"
    )
    hashed = write_table(hashed.drop("file_path"), f"{output}/image_hashes.parquet")

    annotated = materialize(near_copies.with_near_duplicates(hashed, max_distance))
    counts = write_table(
        near_copies.leak_counts(annotated), f"{output}/leakage_by_split.parquet"
    )
    for row in collect_bounded(
        counts.filter("leaking > 0"), len(SPLIT_COLUMNS), "splits"
    ):
        log.warning(
            "%s holds out %d images, of which %d have a near copy in training", *row
        )
    formatted = annotated.withColumn("hash", F.format_string("%016x", "hash"))
    result = formatted.withColumnRenamed("hash", "image_hash").drop(*SPLIT_COLUMNS)
    return write_table(result, f"{output}/near_copies.parquet")


def deduplicated_manifest(
    files: DataFrame,
    catalog_path: str,
    output: str,
    max_distance: int = DUPLICATE_MAX_DISTANCE,
    per_source: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Keep one image per near-duplicate group and run `prepare_manifest` on the retained images.

    The resulting manifest has no duplicate images, so none can leak across its splits. Image files
    are not modified: `dropped_copies.parquet` maps each duplicate to the retained image, and
    `shared_groups.parquet` counts the groups shared by each pair of sources. Returns every readable
    image with its `kept_path` and `group_size`, plus its row index and splits if it was sampled.
    """
    spark = files.sparkSession
    catalog = read_catalog(spark, catalog_path)
    image_files = listing.filter_image_entries(
        files, catalog, "file_path", "file_bytes"
    )
    image_files = image_files.withColumn(
        "reason", pictures.infer_error_from_header("file_bytes")
    )
    hashed = materialize(images.compute_perceptual_hashes(image_files))
    unreadable = hashed.filter("NOT readable").select("file_path", "reason")
    readable = hashed.filter("readable").select(
        "image_path", "source_dataset", "hash", "pixels"
    )
    grouped = materialize(near_copies.with_duplicate_groups(readable, max_distance))

    listing_path = f"{output}/kept_images.parquet"
    tables = {
        listing_path: grouped.filter("image_path = kept_path").selectExpr(
            "image_path AS file_path"
        ),
        f"{output}/dropped_copies.parquet": grouped.filter(
            "image_path != kept_path"
        ).drop("hash"),
        f"{output}/shared_groups.parquet": near_copies.shared_groups(grouped),
        quarantine_path(output, "files"): unreadable,
    }
    run_concurrently(
        spark, [partial(write_table, df, path) for path, df in tables.items()]
    )

    manifest = prepare_manifest(
        spark, listing_path, catalog_path, output, per_source, seed
    )
    sampled = manifest.select("image_path", "row_index", *SPLIT_COLUMNS)
    label = translate(F.col("source_dataset"), catalog.by_name("label")).alias("label")
    labelled = grouped.select(
        "image_path", "source_dataset", label, "kept_path", "group_size"
    )
    return labelled.join(sampled, "image_path", "left")
