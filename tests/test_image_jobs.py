"""Tests for the image standardization, preprocessing and augmentation jobs."""

import hashlib
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from tellscope.imaging import png, views
from tellscope.imaging.resample import Box
from tellscope.operators import images
from tellscope.plans import preprocess
from tellscope.plans.dataset import Dataset, quarantine_path
from tellscope.sources.layouts import IMAGE_FILES, MANIFEST
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.made_up import make_manifest_row, write_test_table
from tests.pictures import (
    make_noise_image,
    make_block_image,
    encode_png,
    reference_resize,
    triangle,
)

TEST_IMAGES = {
    "wide.png": make_block_image(70, 30, (200, 90, 40), 1),
    "tall.jpg": make_block_image(300, 410, (20, 90, 240), 2),
    "grey.tmp": make_noise_image(6, 7, 1),
    "alpha.png": make_noise_image(256, 256, 4),
}


def get_rgb_planes(path: str) -> np.ndarray:
    pixels = TEST_IMAGES[path]
    return np.broadcast_to(pixels[:, :, :3], (*pixels.shape[:2], 3)).transpose(2, 0, 1)


@pytest.fixture
def pictures(spark, tmp_path):
    rows = [
        {"file_path": path, "file_bytes": encode_png(pixels, range(5))}
        for path, pixels in TEST_IMAGES.items()
    ]
    # Simulate an HTML error page saved in place of an image.
    rows.append({"file_path": "page.png", "file_bytes": b"<html>"})
    write_test_table(tmp_path, IMAGE_FILES, rows)
    write_test_table(
        tmp_path,
        MANIFEST,
        [make_manifest_row(i, path) for i, path in enumerate(TEST_IMAGES)],
    )
    return Dataset.in_folder(spark, str(tmp_path))


def test_decoding_oversized_image_raises_with_file_path(spark, pictures, monkeypatch):
    monkeypatch.setattr(png, "MAX_DECODED_BYTES", 300_000)
    assert images.read_shapes(pictures.images(spark)).filter("readable").count() == len(
        TEST_IMAGES
    )
    with pytest.raises(
        PythonException, match="tall.jpg is too large to decode: 300x410"
    ):
        images.decode_and_resize(pictures.images(spark)).collect()


def test_evaluation_views_match_reference_bilinear_resize(spark, pictures, output):
    views_df = preprocess.preprocess_images(spark, pictures.images_path, output)
    rows_by_path = {
        row.pop("file_path"): row for row in collect_dicts(images.with_tensor(views_df))
    }
    geometry = [
        (597, 256, 186, 16),
        (256, 349, 16, 62),
        (256, 298, 16, 37),
        (256, 256, 16, 16),
    ]
    for path, (width, height, left, top) in zip(TEST_IMAGES, geometry, strict=True):
        crop = reference_resize(get_rgb_planes(path), width, height, triangle)[
            :, top : top + 224, left : left + 224
        ]
        tensor = views.to_tensor(crop)
        np.testing.assert_allclose(
            rows_by_path[path].pop("tensor"), tensor.ravel(), atol=0.01
        )
        channel_stats = [
            *crop.mean(axis=(1, 2)) / 255,
            *np.sqrt((tensor**2).mean(axis=(1, 2))).tolist(),
        ]
        expected = (width, height, left, top, *channel_stats)
        assert tuple(rows_by_path.pop(path).values()) == pytest.approx(
            expected, rel=0.001
        )
    assert not rows_by_path
    unreadable_df = spark.read.parquet(quarantine_path(output, "evaluation_views"))
    assert collect_sorted_tuples(unreadable_df) == [("page.png",)]


def test_augmentation_is_deterministic_per_file_and_varies_by_epoch(
    spark, pictures, output
):
    augmented_df = preprocess.augment_images(
        spark, pictures.images_path, output, (1, 2)
    )
    single_file_df = images.augmented_views(
        pictures.images(spark).filter("file_path = 'tall.jpg'"), [2]
    )
    expected_df = augmented_df.filter("file_path = 'tall.jpg' AND epoch = 2")
    assert collect_sorted_tuples(
        single_file_df, *augmented_df.columns
    ) == collect_sorted_tuples(expected_df)

    rows = collect_dicts(images.with_tensor(augmented_df))
    assert len({row["brightness"] for row in rows}) == 2 * len(TEST_IMAGES)
    for row in rows:
        size = row["resized_width"], row["resized_height"]
        left, top, width, height = (row[f"box_{name}"] for name in Box._fields)
        resized = reference_resize(get_rgb_planes(row["file_path"]), *size, triangle)
        crop = resized[:, top : top + height, left : left + width]
        assert row["box_mean"] == pytest.approx(crop.mean(), rel=0.002)
        assert row["output_mean"] == pytest.approx(
            row["brightness"] * row["box_mean"], rel=0.1
        )
        assert len(row["tensor"]) == 3 * 224 * 224
