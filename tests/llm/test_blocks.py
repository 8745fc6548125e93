import numpy as np
import pyarrow as pa
import pytest

from tellscope.llm.arrays import mix64
from tellscope.llm.blocks import (
    FAN_OUT,
    count_keys,
    partition_into_blocks,
    frequency_level,
    lookup_frequency_levels,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents, prose


def test_duplicate_texts_and_rows_do_not_skew_blocks(spark):
    df = spark.range(0, 3000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "repeat('the same text ', 10) AS text"
    )
    sizes = collect_sorted_tuples(
        partition_into_blocks(df, 20_000).rows.groupBy("block").count(), "count"
    )
    assert sum(size for (size,) in sizes) == 3000
    assert max(sizes)[0] < 300


@pytest.mark.parametrize("fan_out", [FAN_OUT, 2])
def test_every_block_receives_global_key_frequencies(spark, fan_out):
    blocks = partition_into_blocks(
        documents(spark, [(n, prose(n, 20)) for n in range(100)]), 2000
    )

    def get_keys(block):
        return np.sqrt(block["doc_id"].to_numpy()).astype(np.uint64) * np.uint64(
            0x1234567890ABCDEF
        )

    def get_doc_levels(_, block, messages):
        levels = lookup_frequency_levels(get_keys(block), messages).astype(np.int64)
        return pa.table({"doc_id": block["doc_id"], "level": levels})

    messages_df = count_keys(blocks, get_keys, fan_out)
    result_df = blocks.apply_with(
        messages_df, get_doc_levels, "doc_id long, level long"
    )
    assert blocks.count > 5
    assert collect_sorted_tuples(result_df) == [
        (n, frequency_level(2 * int(n**0.5) + 1)) for n in range(100)
    ]


def test_relayed_counts_match_direct_counts_with_fewer_rows(spark):
    blocks = partition_into_blocks(
        documents(spark, [(n, "text") for n in range(1000)]), 500
    )

    def get_keys(block):
        seeds = block["doc_id"].to_numpy()[:, None] * np.arange(200)
        return mix64(seeds.ravel().astype(np.uint64))

    def collect_levels(fan_out):
        messages = collect_sorted_tuples(count_keys(blocks, get_keys, fan_out))
        levels = {}
        for block, _, payload in messages:
            levels[block] = levels.get(block, b"") + payload
        return levels, len(messages)

    (direct, direct_rows), (relayed, relayed_rows) = collect_levels(
        FAN_OUT
    ), collect_levels(16)
    assert relayed == direct
    assert 10 * relayed_rows < direct_rows
