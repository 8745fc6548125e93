"""Test that operators return the same rows after losing part of their shuffle output."""

import pytest

from tellscope.llm import queries
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.packed_pieces,
        queries.secret_spans,
        queries.nearest_vectors,
        queries.ranked_documents,
    ],
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, tables, as_if_large, query
):
    jvm_sc = spark.sparkContext._jsc.sc()
    start_shuffle_id = jvm_sc.newShuffleId()
    result_df = query(spark, tables("sf0.001"))
    expected = result_df.collect()
    tracker = jvm_sc.env().mapOutputTracker()
    block_manager = jvm_sc.env().blockManager()
    shuffle_ids = list(
        filter(
            tracker.getNumAvailableOutputs,
            range(start_shuffle_id, jvm_sc.newShuffleId()),
        )
    )
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager.blockManagerId())
    assert shuffle_ids
    assert_same_rows(result_df.collect(), expected)
