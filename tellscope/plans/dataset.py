"""Dataset inputs, and the row validation and quarantine helpers shared by jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.operators import screening
from tellscope.operators.images import with_formats
from tellscope.operators.validation import require_none
from tellscope.runtime import materialize
from tellscope.sources.catalog import Catalog, read_catalog
from tellscope.sources.layouts import IMAGE_FILES, MANIFEST, SOURCE_CATALOG, TableSchema
from tellscope.sources.tables import resolve_table_path, read_table, write_table
from tellscope.study import DEFAULT_ROOT, ORIGINAL, STANDARDIZED


@dataclass(frozen=True)
class Dataset:
    """Input paths for one version of a dataset. Absolute paths in its manifest begin with `root`.

    `formats` lists the accepted image formats. It defaults to the formats that the image table is
    tagged with, falling back to PNG.
    """

    manifest_path: str
    images_path: str
    catalog_path: str | None = None
    version: str = ORIGINAL
    root: str = DEFAULT_ROOT
    formats: Sequence[str] | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Dataset":
        """Return the original dataset in a folder of study tables."""
        schemas = (MANIFEST, IMAGE_FILES, SOURCE_CATALOG)
        return cls(*(resolve_table_path(spark, folder, schema) for schema in schemas))

    @classmethod
    def standardized(cls, output: str, catalog_path: str | None = None) -> "Dataset":
        """The dataset that the standardize job leaves in its output folder."""
        paths = f"{output}/standardized_manifest.csv", f"{output}/standardized_images"
        return cls(*paths, catalog_path, STANDARDIZED)

    def manifest(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.manifest_path, self._layout(MANIFEST))

    def images(self, spark: SparkSession) -> DataFrame:
        files = read_table(spark, self.images_path, self._layout(IMAGE_FILES))
        return with_formats(files, self.formats)

    def images_checksum(self, spark: SparkSession) -> str:
        """Return a checksum of the image metadata, without reading the image bytes.

        The checksum changes when an image is added, removed or re-fetched.
        """
        metadata = self.images(spark).drop("file_bytes")
        return str(metadata.agg(F.sum(F.xxhash64("*").cast("decimal(38)"))).first()[0])

    def catalog(self, spark: SparkSession) -> Catalog:
        if self.catalog_path is None:
            raise UsageError("this job needs the path of a source catalog")
        return read_catalog(spark, self.catalog_path)

    def _layout(self, schema: TableSchema) -> TableSchema:
        is_original = self.version == ORIGINAL
        return schema if is_original else replace(schema, made_by="the standardize job")


def quarantine_path(output: str, job: str) -> str:
    """Return the path of the quarantine table for a job's rejected rows."""
    return f"{output}/quarantine/{job}.parquet"


def quarantine_invalid_rows(screened: DataFrame, path: str, strict: bool) -> None:
    """Quarantine the rows whose status is not `ok`. In strict mode, fail on them instead."""
    if strict:
        invalid_rows = screened.filter("status != 'ok'").select(
            "row_index", "image_path", "status"
        )
        require_none(invalid_rows, "the manifest has rows that cannot be used")
    write_table(screening.rejected_rows(screened), path)


def screen_and_quarantine(
    spark: SparkSession,
    dataset: Dataset,
    quarantine: str,
    *,
    check_labels: bool = True,
    check_splits: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Validate the manifest against its files and quarantine invalid rows.

    Returns all rows, each with its status.
    """
    screened = screening.screen(
        dataset.manifest(spark),
        dataset.images(spark),
        dataset.catalog(spark) if check_labels else None,
        check_splits=check_splits,
        root=dataset.root,
    )
    screened = materialize(screened)
    quarantine_invalid_rows(screened, quarantine, strict)
    return screened


def write_readable(results: DataFrame, output: str, name: str) -> DataFrame:
    """Write per-file results, quarantine the unreadable paths, and return the readable rows."""
    written = write_table(results, f"{output}/{name}.parquet")
    write_table(
        written.filter("NOT readable").select("file_path"),
        quarantine_path(output, name),
    )
    return written.filter("readable").drop("readable")
