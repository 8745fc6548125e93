"""PII detection and redaction.

Strict pattern matches (email, IPv4, Luhn-valid card numbers, international phone numbers) are
always redacted. Loose patterns generate additional candidate spans, which are scored by
gradient-boosted trees and kept if the calibrated probability meets the threshold for their kind.
All of this, including model inference, is a row-level expression that runs in the JVM with no
shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.llm.columns import (
    bind_once,
    with_derived_columns,
    with_pushdown_barrier,
    sanitize_text,
)
from tellscope.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    candidates,
    features,
    strict_matches,
)
from tellscope.llm.pii_model import Detector, default_detector
from tellscope.llm.spans import (
    SPANS_SCHEMA,
    as_span,
    sort_spans,
    mask_spans,
    empty_spans,
    remove_nested_spans,
)


def find_personal_data(
    documents: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Detect PII in `text` and add the `strict_spans`, `spans` and `redacted` columns.

    `spans` combines the strict matches with the detector's predictions, sorted by start offset and
    then kind. `redacted` is the text with those spans masked. Candidates nested in another selected
    span are dropped, and among candidates with identical offsets the most probable one is kept.
    Strict spans are always kept, even if they overlap. `detector` defaults to `default_detector`.

    Null or empty text has no spans and is copied to `redacted` unchanged. Long texts are never
    truncated. Duplicate rows get the same spans, other columns pass through, and empty input
    produces empty output.
    """
    detector = detector or default_detector(documents.sparkSession)
    matches_df, matches_col = with_pushdown_barrier(
        documents, bind_once(sanitize_text("text"), _find_candidate_spans)
    )
    strict_spans = F.col(matches_col)["strict"]
    proposals = F.col(matches_col)["proposals"]

    scored = F.zip_with(
        detector.probabilities(f"{matches_col}.proposals.x"),
        proposals["span"],
        lambda probability, span: F.struct(probability.alias("p"), span.alias("span")),
    )
    selected = F.filter(
        scored,
        lambda candidate: detector.selects(candidate["span"]["kind"], candidate["p"]),
    )
    ranked_spans = F.concat(strict_spans, F.sort_array(selected, asc=False)["span"])
    outermost_spans = F.transform(remove_nested_spans(ranked_spans), as_span)
    spans = bind_once(
        sort_spans(F.concat(strict_spans, outermost_spans), KINDS),
        _drop_adjacent_duplicates,
    )

    def build_columns(final_spans):
        masked_text = mask_spans(sanitize_text("text"), final_spans)
        return {
            "strict_spans": F.coalesce(strict_spans, empty_spans()),
            "spans": final_spans,
            "redacted": F.when(F.col("text").isNotNull(), masked_text),
        }

    return with_derived_columns(
        matches_df, F.coalesce(spans, empty_spans()), build_columns
    ).drop(matches_col)


def evaluate_detector(
    labeled_df: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """For a table of `text` and its true `spans`: each kind's counts, precision and recall.

    Only a span of the right kind, start and end is a hit; one within another found span does not
    count. A figure is null where it would be 0 / 0.
    """
    ground_truth = F.coalesce(F.col("spans").cast(SPANS_SCHEMA), empty_spans()).alias(
        "truth"
    )
    predictions = find_personal_data(labeled_df.select("text", ground_truth), detector)
    predictions = predictions.withColumn(
        "spans", F.transform(remove_nested_spans(F.col("spans")), as_span)
    )
    exploded_df = predictions.selectExpr(
        "truth", "spans", "explode(array_union(truth, spans)) AS span"
    )
    counts = exploded_df.groupBy("span.kind").agg(
        F.expr("count_if(array_contains(truth, span)) AS true_spans"),
        F.expr("count_if(array_contains(spans, span)) AS found_spans"),
        F.expr(
            "count_if(array_contains(truth, span) AND array_contains(spans, span)) AS hits"
        ),
    )
    return counts.selectExpr(
        "*",
        "try_divide(hits, found_spans) AS precision",
        "try_divide(hits, true_spans) AS recall",
    )


def _find_candidate_spans(text: Column) -> Column:
    def featurize(candidate):
        return F.struct(
            as_span(candidate).alias("span"), features(candidate).alias("x")
        )

    strict_spans = sort_spans(F.transform(strict_matches(text), as_span), KINDS)
    proposals = F.transform(candidates(text), featurize)
    return F.when(
        text.rlike(PREFILTER_PATTERN),
        F.struct(strict_spans.alias("strict"), proposals.alias("proposals")),
    )


def _drop_adjacent_duplicates(spans: Column) -> Column:
    return F.filter(
        spans, lambda span, index: ~span.eqNullSafe(F.get(spans, index - 1))
    )
