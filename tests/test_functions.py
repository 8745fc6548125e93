"""Tests for column expressions using literal inputs."""

import math

import pytest
from pyspark.sql import functions as F

from tellscope.functions import paths, scores, text
from tellscope.operators.images import with_standard_geometry
from tellscope.operators.listing import inventory, distinct_images, with_record_columns
from tellscope.sources.layouts import FILE_LISTING
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import CATALOG, frame

EXPECTED_PATH_FIELDS = {
    "raw/prints/train/Baroque/Painter_night.JPG": ("train", "baroque", "painter"),
    "raw/prints/TEST/wood_cut/carver_x.y.png": ("test", "wood_cut", "carver"),
    "raw/prints/train/_Untitled.jpg": ("train", "_untitled.jpg", "_untitled"),
    "raw/prints/test/train/a_b.jpg": ("train", "a_b.jpg", "a"),
    "raw/prints/trainee/a.b.jpeg": (None, None, "a.b"),
    "raw/oils/train/x/noscore.webp": (None, None, "noscore"),
    "raw/oils/x/\u00a0 Éva Ørn _y.jpg": (None, None, "éva ørn"),
    "raw/oils/x/ _y.jpg": (None, None, " _y"),
    "raw/parks/val/Scene_val_1.jpg": (None, None, None),
}
NON_IMAGE_PATHS = [
    "raw/oils/a.txt",
    "raw/oils/a.png.tmp",
    "raw/oils/a.png/png",
    "raw/oils/a.png\n",
]
PATHS_OUTSIDE_CATALOG = ["raw/oils_old/a.png", "raw/Oils/a.png", "raw/oils.png"]


def test_parses_split_style_and_artist_from_path(spark):
    listing_rows = [
        {"file_path": path}
        for path in [
            *EXPECTED_PATH_FIELDS,
            *EXPECTED_PATH_FIELDS,
            *NON_IMAGE_PATHS,
            *PATHS_OUTSIDE_CATALOG,
        ]
    ]
    records_df = with_record_columns(
        distinct_images(frame(spark, FILE_LISTING, listing_rows), CATALOG), CATALOG
    )
    actual = collect_sorted_tuples(
        records_df, "image_path", "original_split", "original_style", "artist"
    )
    assert_same_rows(
        actual, [(path, *fields) for path, fields in EXPECTED_PATH_FIELDS.items()]
    )


def test_inventory_uses_latest_record_and_breaks_ties_by_largest_size(spark):
    entries = [("a.PNG", 9, 1), ("a.PNG", None, 2), ("a.PNG", 4, 2), ("b.png", 5, 1)]
    entries += [("b.png", None, 2), ("x.y/readme", 2**33, 1)]
    rows = [
        {"file_path": path, "size_bytes": size, "listed_at": listed_at}
        for path, size, listed_at in entries
    ]
    assert collect_sorted_tuples(
        inventory(frame(spark, FILE_LISTING, rows), CATALOG)
    ) == [
        ("none", "", False, 1, 2**33),
        ("none", "png", True, 2, 4),
    ]


def test_text_and_path_helpers(spark):
    cases = [
        (text.strip(F.lit("\t \u3000a  b\r\n")), "a  b"),
        (text.strip(F.lit("\u200ba")), "\u200ba"),
        (text.strip_to_null(F.lit("  ")), None),
        (text.translate(F.lit("x"), {}, "else"), "else"),
        (paths.to_absolute_path(F.lit("a.png"), "/top"), "/top/a.png"),
        (paths.to_absolute_path(F.lit("/b/a.png"), "/top/"), "/b/a.png"),
        (paths.to_relative_path(F.lit("/top/top/a.png"), "/top"), "top/a.png"),
        (paths.to_relative_path(F.lit("/topic/a.png"), "/top"), "/topic/a.png"),
        (
            paths.standardized_path(F.lit("s"), F.lit(7)),
            "data/standardized/s/00007.jpg",
        ),
        (
            paths.standardized_path(F.lit("s"), F.lit(123456)),
            "data/standardized/s/123456.jpg",
        ),
        (paths.standardized_path(F.lit(None), F.lit(7)), None),
    ]
    columns, expected = zip(*cases)
    assert tuple(spark.range(1).select(*columns).first()) == expected


def test_sigmoid_and_cross_entropy_are_stable_for_extreme_logits(spark):
    logits_df = spark.createDataFrame(
        [(0.0, 1), (100.0, 0), (-1e30, 0)], "z double, y int"
    )
    actual = logits_df.select(
        scores.sigmoid("z"), scores.cross_entropy("z", "y")
    ).collect()
    assert actual == [(0.5, pytest.approx(math.log(2))), (1.0, 100.0), (0.0, 0.0)]


def test_standard_geometry_rounds_half_to_even(spark):
    expected = [
        (1, 2**31 - 1, 256, 256 * (2**31 - 1), 0, 128 * (2**31 - 2)),
        (50, 100, 256, 512, 0, 128),
        (300, 200, 384, 256, 64, 0),
        (1025, 512, 512, 256, 128, 0),
        (1027, 512, 514, 256, 129, 0),
    ]
    sizes_df = spark.createDataFrame(
        [row[:2] for row in expected], "width int, height int"
    )
    assert collect_sorted_tuples(with_standard_geometry(sizes_df)) == expected
