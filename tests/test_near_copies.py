"""Tests for perceptual hashes, the Hamming distance join and the near-duplicate jobs."""

import logging
import re
from random import Random

import pytest

from tellscope.errors import DataCheckError, UsageError
from tellscope.operators import hamming, near_copies
from tellscope.operators.components import spanning_edges
from tellscope.plans import near_copies as jobs
from tellscope.plans.dataset import Dataset, quarantine_path
from tellscope.queries.images_sql import NEAR_DUPLICATES_FROM_HASHES
from tellscope.runtime import create_literal_df
from tellscope.sources.layouts import IMAGE_FILES
from tellscope.sources.tables import write_table
from tellscope.study import SPLIT_COLUMNS
from tests.compare import (
    assert_matches_sql,
    hamming_distance,
    brute_force_hash_groups,
    get_query_plan,
    collect_sorted_tuples,
)
from tests.made_up import CATALOG, frame, write_test_catalog
from tests.pictures import make_noise_image, encode_png

HASH_SCHEMA_PREFIX = "image_path string, source_dataset string, hash long, "
HASH_SCHEMA_PREFIX += ", ".join(f"{column} string" for column in SPLIT_COLUMNS)


def make_clustered_hashes(count: int, max_flips: int) -> list[int]:
    """Generate signed 64-bit hashes, a third clustered near zero and the rest near random centres."""
    rng = Random(5)
    centres = [rng.getrandbits(64) for _ in range(count // 8)]
    hashes = []
    for i in range(count):
        flipped_bits = rng.sample(range(64), rng.randint(0, max_flips))
        bits = (rng.choice(centres) if i % 3 else 0) ^ sum(
            1 << bit for bit in flipped_bits
        )
        hashes.append(bits - (bits >> 63 << 64))
    return hashes


@pytest.mark.parametrize(
    "distance, key_blocks, part_rows", [(0, 1, 9), (4, 3, 9), (10, 2, 30)]
)
def test_finds_each_near_pair_exactly_once(spark, distance, key_blocks, part_rows):
    rows = list(enumerate(make_clustered_hashes(240, distance * 2 // 3 + 1)))
    hashes_df = create_literal_df(spark, [*rows, (-1, None)], "id int, hash long")
    pairs_df = hamming.find_near_pairs(hashes_df, distance, key_blocks, part_rows)
    expected = [
        (a, b, d)
        for a, x in rows
        for b, y in rows
        if (d := hamming_distance(x, y)) <= distance
    ]
    assert (
        collect_sorted_tuples(pairs_df, "one.id AS a", "other.id AS b", "distance")
        == expected
    )
    assert max(row[2] for row in expected) == distance
    assert not re.search("CartesianProduct|NestedLoopJoin", get_query_plan(pairs_df))


def test_join_key_length_grows_with_hash_count(spark):
    assert [hamming.choose_key_blocks(10**power, 10) for power in (3, 5, 9)] == [
        1,
        2,
        4,
    ]
    with pytest.raises(UsageError):
        hamming.find_near_pairs(spark.range(1), -1)


def test_spanning_edges_reduce_dense_component_to_star_graph(spark):
    edges_df = spark.range(0, 40000, 1, 1).selectExpr(
        "id DIV 200 - 7 AS node", "id % 200 - 7 AS root"
    )
    assert collect_sorted_tuples(spanning_edges(edges_df, 1000)) == [
        (node, -7) for node in range(-6, 193)
    ]


@pytest.mark.slow
def test_near_duplicates_match_brute_force_on_skewed_hashes(
    spark, tmp_path, as_if_large
):
    rng = Random(1)
    hashes = make_clustered_hashes(200, 9) + [0] * 100 + [-1, 77 << 40, 77 << 40]
    rows = [
        (f"{rng.choice('aZé😀￿')}/{i}", rng.choice("xyz"), bits)
        + tuple(rng.choices(["train", "val", "test", "valid", None], k=4))
        for i, bits in enumerate(hashes)
    ]
    hashes_df = write_table(
        create_literal_df(spark, rows, HASH_SCHEMA_PREFIX),
        f"{tmp_path}/image_hashes.parquet",
    )
    result_df = near_copies.with_near_duplicates(hashes_df, 10).drop(*SPLIT_COLUMNS)
    select_exprs = [
        "printf('%016x', hash) AS image_hash" if c == "hash" else c
        for c in result_df.columns
    ]
    assert_matches_sql(
        result_df.selectExpr(select_exprs).toArrow(),
        NEAR_DUPLICATES_FROM_HASHES,
        tmp_path,
    )


@pytest.mark.slow
def test_duplicate_groups_are_transitive_and_keep_largest_image(spark, as_if_large):
    hashes = (
        make_clustered_hashes(150, 4)
        + [~((1 << 4 * step) - 1) for step in range(9)]
        + [0] * 70
    )
    rows_by_path = {f"{i:03}": (bits, i % 7) for i, bits in enumerate(hashes)}
    schema = "image_path string, hash long, pixels long"
    hashes_df = create_literal_df(
        spark, [(path, *row) for path, row in rows_by_path.items()], schema
    )
    groups = brute_force_hash_groups(
        {path: bits for path, (bits, _) in rows_by_path.items()}, 4
    )
    assert collect_sorted_tuples(
        near_copies.with_duplicate_groups(hashes_df, 4),
        "image_path",
        "kept_path",
        "group_size",
    ) == [
        (
            path,
            min(group, key=lambda member: (-rows_by_path[member][1], member)),
            len(group),
        )
        for path, group in groups.items()
    ]
    assert len(groups["150"]) == 9


@pytest.mark.slow
def test_leakage_job_matches_reference_sql_and_counts_leaks_per_split(
    spark, tables, output, caplog
):
    with caplog.at_level(logging.WARNING):
        result = jobs.find_leakage(
            spark, Dataset.in_folder(spark, tables("odd")), output
        ).toArrow()
    assert result.num_rows > 200
    assert_matches_sql(result, NEAR_DUPLICATES_FROM_HASHES, output)
    leaks = sum(result["leaking_splits"].to_pylist(), [])
    counts = collect_sorted_tuples(
        spark.read.parquet(f"{output}/leakage_by_split.parquet")
    )
    assert [row[::2] for row in counts] == [
        (c, leaks.count(c)) for c in sorted(SPLIT_COLUMNS)
    ]
    assert leaks and leaks[0] in caplog.text


@pytest.mark.slow
def test_deduplicated_manifest_drops_near_duplicate_images(spark, tmp_path, output):
    images = {
        f"{source.folder}/painter-{n}_study.png": make_noise_image(
            9, 9, seed=10 * i + n
        )
        for i, source in enumerate(CATALOG.sources)
        for n in range(4)
    }
    original_path = "raw/oils/painter-0_study.png"
    upscaled_path = "raw/prints/other_name.jpg"
    images[upscaled_path] = images[original_path].repeat(3, 0).repeat(3, 1)
    rows = [
        {"file_path": path, "file_bytes": encode_png(pixels)}
        for path, pixels in images.items()
    ]
    files_df = frame(
        spark, IMAGE_FILES, [*rows, {"file_path": "raw/pets/a.png", "file_bytes": b""}]
    )
    result_df = jobs.deduplicated_manifest(
        files_df, write_test_catalog(tmp_path), output
    )

    assert collect_sorted_tuples(
        result_df, "count(*)", "count(row_index)", "sum(group_size)"
    ) == [(17, 12, 19)]
    dropped_df = spark.read.parquet(f"{output}/dropped_copies.parquet")
    assert collect_sorted_tuples(dropped_df, "image_path", "kept_path") == [
        (original_path, upscaled_path)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/shared_groups.parquet")
    ) == [("oils", "prints", 1)]
    quarantined_df = spark.read.parquet(quarantine_path(output, "files"))
    assert collect_sorted_tuples(quarantined_df) == [("raw/pets/a.png", "empty file")]
    with pytest.raises(DataCheckError, match="source oils has 3 images"):
        jobs.deduplicated_manifest(
            files_df, write_test_catalog(tmp_path), output, per_source=4
        )
