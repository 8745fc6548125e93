"""Tests that ranks, medians and joins stay exact and evenly partitioned under key skew."""

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.operators import joins, ranking
from tellscope.operators.images import prefilter_files
from tellscope.operators.metrics import binary_metrics
from tellscope.runtime import collect_bounded
from tests.compare import assert_same_rows, collect_sorted_tuples

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 101) END AS key"
    return spark.range(ROWS, numPartitions=8).selectExpr("id", key_expr)


def get_max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_number_rows_matches_row_number_window(skewed, as_if_large):
    df = skewed.withColumn("order", F.xxhash64("id"))
    expected = collect_sorted_tuples(
        df,
        "id",
        "bigint(row_number() OVER (PARTITION BY key ORDER BY order))",
        "count(*) OVER (PARTITION BY key)",
    )
    assert (
        collect_sorted_tuples(
            ranking.number_rows(df, ["key"], ["order"]), "id", "place", "total"
        )
        == expected
    )


def test_range_buckets_are_balanced_for_clustered_values(skewed, as_if_large):
    clustered_df = skewed.withColumn("value", F.expr("0.5D + id * 1e-15"))
    assert (
        get_max_partition_rows(ranking.bucket_by_range(clustered_df, ["key", "value"]))
        < ROWS / 5
    )


@pytest.mark.parametrize("value", ["double(hash(id))", "double(pmod(hash(id), 3))"])
def test_medians_are_exact(skewed, as_if_large, value):
    df = skewed.withColumn("value", F.expr(f"if(id % 13 = 0, NULL, {value})"))
    groups = defaultdict(list)
    for key, number in collect_sorted_tuples(df.dropna(subset="value"), "key", "value"):
        groups[key].append(number)
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(ranking.exact_medians(df, ["key"], "value")), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("5", 2), ("unused", 3)], "key string, extra int"
    )
    salted_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("key", ["key", "nullif(key, 'hot')"])
def test_salted_join_spreads_duplicate_rows_across_partitions(skewed, as_if_large, key):
    duplicates_df = skewed.selectExpr(f"{key} AS key")
    joined_df = joins.join_lookup(
        duplicates_df, duplicates_df.distinct(), ["key"], "left"
    )
    assert get_max_partition_rows(joined_df) < ROWS / 3


@pytest.mark.parametrize(
    "build",
    [
        lambda df: joins.join_lookup(df, df.select("key").distinct(), ["key"], "left"),
        lambda df: binary_metrics(df, ["key"], "int(id % 3 = 0)", "1", "hash(id)"),
    ],
    ids=["salts", "slices"],
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, skewed, as_if_large, build
):
    jvm_sc = spark.sparkContext._jsc.sc()
    start_shuffle_id = jvm_sc.newShuffleId()
    result_df = build(skewed)
    expected = result_df.collect()
    tracker = jvm_sc.env().mapOutputTracker()
    block_manager = jvm_sc.env().blockManager()
    shuffle_ids = list(
        filter(tracker.containsShuffle, range(start_shuffle_id, jvm_sc.newShuffleId()))
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager.blockManagerId())
    assert shuffle_ids
    assert_same_rows(result_df.collect(), expected)


def test_broadcasts_only_tables_within_threshold(skewed, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10000")
    assert joins.broadcast_if_small(skewed.select("key").distinct())[1]
    assert not joins.broadcast_if_small(skewed)[1]


def test_file_prefilter_has_no_false_negatives_and_few_false_positives(skewed):
    files_df = skewed.selectExpr("string(id) AS file_path")
    requested_df = files_df.filter("file_path LIKE '%7'")
    matched_paths = set(collect_sorted_tuples(prefilter_files(files_df, requested_df)))
    assert set(collect_sorted_tuples(requested_df)) <= matched_paths
    assert len(matched_paths) < 1.01 * ROWS / 10


def test_collect_bounded_raises_when_row_limit_is_exceeded(skewed):
    with pytest.raises(DataCheckError, match="at most 10 things"):
        collect_bounded(skewed, 10, "things")
