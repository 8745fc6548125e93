"""Small synthetic study tables for tests."""

from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellscope.sources import layouts
from tellscope.sources.catalog import Catalog, Source
from tellscope.study import SPLIT_COLUMNS
from tests.pictures import make_block_image, encode_png

CATALOG = Catalog(
    [
        Source("oils", "raw/oils", 1, "art", False, "split_cross_a"),
        Source("prints", "raw/prints", 1, "art", True, "split_cross_b"),
        Source("parks", "raw/parks", 0, "photo", False, "split_cross_a"),
        Source("pets", "raw/pets", 0, "photo", False, "split_cross_b"),
    ]
)

# Each source has a distinct image size, and art uses warmer colours than photos.
IMAGE_SIZES = {
    "oils": (60, 48),
    "prints": (24, 24),
    "parks": (28, 28),
    "pets": (44, 32),
}
COLOURS = {"art": (170, 120, 80), "photo": (80, 120, 170)}


def table(table_schema: layouts.TableSchema, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(table_schema.schema))
    )


def frame(spark, table_schema: layouts.TableSchema, rows: list[dict]):
    return spark.createDataFrame(table(table_schema, rows), table_schema.schema)


def write_test_table(
    folder, table_schema: layouts.TableSchema, rows: list[dict]
) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table(table_schema, rows), table_schema.path(folder))
    return table_schema.path(folder)


def write_test_catalog(folder) -> str:
    rows = [
        {**vars(source), "source_dataset": source.name} for source in CATALOG.sources
    ]
    return write_test_table(folder, layouts.SOURCE_CATALOG, rows)


def make_manifest_row(row_index: int, image_path: str | None, **overrides) -> dict:
    """Build a valid `oils` row with every split column set to train, then apply `overrides`."""
    labels = {"label": 1, "class_name": "art", "source_dataset": "oils"}
    splits = dict.fromkeys(SPLIT_COLUMNS, "train")
    return {
        "row_index": row_index,
        "image_path": image_path,
        **labels,
        **splits,
        **overrides,
    }


def make_valid_manifest(rows_per_source: int = 12) -> list[dict]:
    """Build a manifest that passes every validation check."""
    rows = []
    for source in CATALOG.sources:
        for i, split_name in zip(
            range(rows_per_source), cycle(["train", "val", "train", "test"])
        ):
            splits = dict.fromkeys(SPLIT_COLUMNS, "test")
            splits |= {"split_random": split_name, "split_artist": split_name}
            splits[source.trains_in] = split_name.replace("test", "train")
            path = f"{source.folder}/painter-{i}_study.png"
            labels = {"label": source.label, "class_name": source.class_name}
            labels["source_dataset"] = source.name
            rows.append(make_manifest_row(len(rows), path, **labels, **splits))
    return rows


def write_test_study(folder) -> str:
    """Write a catalog, 48 valid images with their manifest, and one row per data quality issue."""
    manifest = make_valid_manifest()
    files = {
        row["image_path"]: encode_png(
            make_block_image(
                *IMAGE_SIZES[row["source_dataset"]],
                COLOURS[row["class_name"]],
                row["row_index"],
            )
        )
        for row in manifest
    }
    first_path = manifest[0]["image_path"]
    manifest[1]["image_path"] = " /srv/study/" + manifest[1]["image_path"]
    manifest[2] |= {"source_dataset": " OILS\t", "split_random": "Train\r"}
    # Add deliberately corrupt files and files outside the catalog's source folders.
    files |= {"raw/oils/cut.png": files[first_path][:60], "raw/oils/void.png": None}
    files |= {f"elsewhere/{i}.png": files[first_path] for i in range(3)}
    manifest += [
        make_manifest_row(100, " "),
        make_manifest_row(101, first_path, split_random="test"),
        make_manifest_row(102, "elsewhere/0.png", label=2),
        make_manifest_row(103, "elsewhere/1.png", source_dataset="postcards"),
        make_manifest_row(104, "elsewhere/2.png", source_dataset=None),
        make_manifest_row(105, "raw/oils/gone.png"),
        make_manifest_row(106, "raw/oils/cut.png"),
        make_manifest_row(1234567, "raw/oils/void.png"),
    ]
    write_test_catalog(folder)
    write_test_table(folder, layouts.MANIFEST, manifest)
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]
    write_test_table(folder, layouts.IMAGE_FILES, rows)
    return str(folder)
