"""Mine hard negatives for contrastive training: rows of another label that score near a positive.

A negative that scores far below the positive gives no training signal, and one that scores almost
as high is often a mislabelled positive. Negatives are therefore selected from a score window
relative to each positive. Both searches are exact and share one `window_index`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.llm.gnat import LEAF_ROWS
from tellscope.llm.window_index import SHARD_COMPONENTS, build_index, usable
from tellscope.runtime import materialize

_TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long,"
    " positive_score long, negative_score long"
)
_MAX_SCORE = (1 << 63) - 1


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    shard_components: int = SHARD_COMPONENTS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return (anchor_id, positive_id, negative_id) triplets with the negative's rank and both scores.

    Both inputs have integer `vec_id` and `label` columns and an integer array `vector`. A row's
    score is its inner product with the anchor. An anchor's positives are the top-scoring other rows
    with its label. A positive's negatives are the top-scoring rows with other labels whose score is
    within `window`, an inclusive range in percent of the positive's score. Ties go to the smaller
    vec_id.

    If fewer rows qualify than requested, all are used. A positive without negatives produces no
    output, which includes every positive with a score below zero.

    Rows with a null id, label, vector or vector element are skipped. Short or empty vectors are
    zero-padded. Duplicate rows count once. Distinct rows that share an id are treated separately,
    but never match an anchor with that id. A vector whose scores could overflow 64 bits fails the
    job with an error naming its id. Other columns are ignored, and empty input returns no rows.
    `shard_components` and `leaf_rows` affect the execution plan, never the result.
    """
    if min(positives, negatives) < 1 or not 0 <= window[0] < window[1] <= 100:
        raise UsageError(
            "counts must be at least 1, and the window must rise within 0 to 100"
        )
    index = build_index(usable(vectors), shard_components, leaf_rows)
    if index is None:
        return vectors.sparkSession.createDataFrame([], _TRIPLET_SCHEMA)

    anchors = usable(anchors).distinct()
    anchors = materialize(
        anchors.withColumn("query", F.xxhash64("vec_id", "label", "vector"))
    )
    unbounded_window = {
        "lows": F.array(F.lit(-_MAX_SCORE)),
        "highs": F.array(F.lit(_MAX_SCORE)),
    }
    top_positives = (
        index.search(anchors.withColumns(unbounded_window), positives, same_label=True)
        .groupBy("query")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias(
                "positives"
            )
        )
    )
    windows = {
        "lows": F.transform(
            "positives.score", lambda score: _scale_by_percent(score, window[0], F.ceil)
        ),
        "highs": F.transform(
            "positives.score",
            lambda score: _scale_by_percent(score, window[1], F.floor),
        ),
    }
    paired = materialize(anchors.join(top_positives, "query").withColumns(windows))
    return (
        index.search(paired, negatives, same_label=False)
        .join(paired.selectExpr("query", "vec_id AS anchor_id", "positives"), "query")
        .selectExpr(
            "anchor_id",
            "positives[window].vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "positives[window].score AS positive_score",
            "score AS negative_score",
        )
    )


def _scale_by_percent(score: Column, percent: int, round_fn) -> Column:
    return round_fn(score.cast("decimal(19)") * percent / 100).cast("long")
