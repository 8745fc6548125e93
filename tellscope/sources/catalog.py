"""The catalog of a study's source image datasets."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tellscope.errors import DataCheckError
from tellscope.runtime import collect_bounded
from tellscope.sources.layouts import SOURCE_CATALOG
from tellscope.sources.tables import load, read_table

MAX_SOURCES = 1000


@dataclass(frozen=True)
class Source:
    """A source image dataset.

    `trains_in` names the cross-dataset split that trains on it; the other split tests on it.
    """

    name: str
    folder: str
    label: int
    class_name: str
    has_style_folders: bool
    trains_in: str


class Catalog:
    """Source datasets, sorted by name.

    The catalog is configuration. Jobs convert it to literal expressions, which avoids a join and
    allows folder filters to be pushed down to the file scan.
    """

    def __init__(self, sources: Iterable[Source]):
        self.sources = tuple(sorted(sources, key=lambda source: source.name))
        if not self.sources:
            raise DataCheckError("the source catalog is empty")

    def names(self, **filters) -> list[str]:
        """Return source names, optionally filtered by field values."""
        return [
            source.name
            for source in self.sources
            if all(getattr(source, field) == value for field, value in filters.items())
        ]

    def by_name(self, field: str) -> dict:
        """Map each source name to its value of `field`."""
        return {source.name: getattr(source, field) for source in self.sources}


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Load the catalog from a folder of study tables."""
    return _collect_catalog(load(spark, folder, SOURCE_CATALOG))


def read_catalog(spark: SparkSession, path: str) -> Catalog:
    """Read the catalog from a Parquet or CSV table."""
    return _collect_catalog(read_table(spark, path, SOURCE_CATALOG))


def _collect_catalog(table) -> Catalog:
    rows = collect_bounded(
        table.select(*SOURCE_CATALOG.columns), MAX_SOURCES, "sources"
    )
    return Catalog(Source(*row) for row in rows)
