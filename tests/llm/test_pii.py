"""All personal data in these tests is synthetic."""

import hashlib
import re
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.llm import pii_model, queries
from tellscope.llm.pii import find_personal_data, evaluate_detector
from tellscope.llm.pii_candidates import KINDS, candidates, features
from tellscope.llm.pii_examples import generate_synthetic_examples
from tellscope.llm.pii_model import Detector, default_detector, fit_detector, margin_sql
from tellscope.llm.spans import SPANS_SCHEMA
from tellscope.runtime import materialize
from tests.compare import get_query_plan, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    prose,
    read_table_tuples,
    table,
    with_conflicting_columns,
)
from tests.llm.unseen_sentences import parse_labelled_sentences


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def strict_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def search(spark, texts):
    df = with_conflicting_columns(documents(spark, enumerate(texts))).repartition(4)
    rows = sorted(collect_dicts(find_personal_data(df)), key=lambda row: row["doc_id"])
    for row in rows:
        for column in ("spans", "strict_spans"):
            row[column] = [tuple(span.values()) for span in row[column]]
    return rows


def test_strict_spans_match_reference_and_are_always_retained(spark):
    rng = Random(7)
    fragments = [*"  .-+_@é😀(", "a@b.c", "1.2.3.4", "256", "007"]
    fragments += ["4111111111111111", "+1 555 010 9999", "x"]
    texts = [None, "", *("".join(rng.choices(fragments, k=12)) for _ in range(500))]
    for text, row in zip(texts * 2, search(spark, texts * 2), strict=True):
        assert row["strict_spans"] == strict_spans(text)
        assert set(row["strict_spans"]) <= set(row["spans"])
        assert len(set(row["spans"])) == len(row["spans"])
        redacted_offsets = {
            i for _, start, end in row["spans"] for i in range(start, end)
        }
        remaining_text = text and "".join(
            char for i, char in enumerate(text) if i not in redacted_offsets
        )
        assert (
            row["redacted"] and re.sub(r"\[[A-Z_]+\]", "", row["redacted"])
        ) == remaining_text
        assert row["x"] == "own x"


def test_model_distinguishes_pii_from_hard_negatives_in_unseen_sentences(spark):
    redactions = {
        "Please call me on (202) 555-0143 tomorrow.": "Please call me on [PHONE] tomorrow.",
        "My number is 2025550143": "My number is [PHONE]",
        "Write to josé.nuñez@example.org soon.": "Write to [EMAIL] soon.",
        "Mail kim [at] example [dot] org for more.": "Mail [EMAIL] for more.",
        "Their SSN is 000-12-3456.": "Their SSN is [NATIONAL_ID].",
        "Pay to DE00 1234 5678 9012 3456 78 by Friday.": "Pay to [IBAN] by Friday.",
        "Kim was born on 14.03.1985 in a town.": "Kim was born on [BIRTH_DATE] in a town.",
        "The card 4000 1234 5678 9011 was mistyped.": "The card [CARD] was mistyped.",
        "Seen at 2001:db8::7a3f today.": "Seen at [IP] today.",
        "\ufeff😀 a@b.cd\ufeff and 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff and [IP]",
    }
    negatives = [
        "Licensed under the Apache License, Version 2.0.",
        "Released on 2021-11-23 as version 3.10.4 at 12:30:45.",
        "Your order 5012345678901234 has shipped.",
        "From 1914-1918 about 8500000 people died.",
        "Pi is 3.14159265358979 or so; see ISBN 978-0-306-40615-7.",
        "Years 1990 1991 1992 1993",
        "Revenue rose to 1 234 567 890",
        "Patent US 2012/0123456",
        prose(1, 300),
    ]
    actual = search(spark, [*redactions, *negatives])
    assert [row["redacted"] for row in actual] == [*redactions.values(), *negatives]


def test_detects_every_pii_kind_in_handwritten_sentences(spark, record_property):
    labelled_df = table(
        spark, parse_labelled_sentences(), f"text string, spans {SPANS_SCHEMA}"
    )
    metrics = collect_sorted_tuples(
        evaluate_detector(labelled_df), "kind", "precision", "recall"
    )
    record_property("precision and recall", metrics)
    assert [kind for kind, *_ in metrics] == sorted(KINDS)
    assert all(
        min(precision, recall) >= 0.8 for _, precision, recall in metrics
    ), metrics


def test_detects_held_out_families_in_corpus_text(spark, record_property):
    corpus_df = documents(spark, [(n, prose(n, 30)) for n in range(50)] + [(50, None)])
    holdout_df = generate_synthetic_examples(spark, 6000, corpus_df).where(
        "pmod(xxhash64(family), 4) = 0"
    )
    metrics = collect_sorted_tuples(
        evaluate_detector(materialize(holdout_df)), "kind", "precision", "recall"
    )
    record_property("precision and recall", metrics)
    assert len(metrics) == len(KINDS)
    assert all(
        min(precision, recall) > 0.85 for _, precision, recall in metrics
    ), metrics


def test_compiled_tree_scores_match_spark_ml(spark):
    candidates_df = generate_synthetic_examples(spark, 600).select(
        F.explode(candidates(F.col("text"))).alias("c")
    )
    train_df = materialize(
        candidates_df.select(
            features(F.col("c")).alias("x"), (F.hash("c") % 3 == 0).alias("label")
        )
    ).select("x", array_to_vector("x").alias("features"), F.col("label").cast("double"))
    model = GBTClassifier(maxIter=3, maxDepth=5, seed=1).fit(train_df)
    score_columns = (
        F.expr(margin_sql(spark, model)),
        vector_to_array("rawPrediction")[1],
    )
    sql_scores, ml_scores = zip(
        *model.transform(train_df).select(*score_columns).collect()
    )
    assert len(set(ml_scores)) > 20
    assert sql_scores == pytest.approx(ml_scores, abs=1e-12)


def test_default_detector_is_fitted_once(spark, monkeypatch):
    detector = default_detector(spark)
    monkeypatch.setattr(pii_model, "fit_detector", None)
    assert default_detector(spark.newSession()) == detector


def test_handles_long_runs_and_many_matches(spark):
    many_emails = "é a@b.cd " * 8000
    long_runs = f"{'1 ' * 60_000}{'a' * 200_000} {'7' * 100_000} x@y{'.z' * 30_000}"
    many_emails_row, long_runs_row = search(spark, [many_emails, long_runs])
    assert many_emails_row["redacted"] == "é [EMAIL] " * 8000
    assert long_runs_row["strict_spans"] == [
        ("email", long_runs.index("x@y"), len(long_runs))
    ]
    assert find_personal_data(documents(spark, [])).count() == 0


def test_detector_round_trips_and_fitting_requires_both_classes(spark, output):
    default_detector(spark).save(spark, output)
    assert Detector.load(spark, output) == default_detector(spark)
    with pytest.raises(DataCheckError):
        fit_detector(generate_synthetic_examples(spark, 1))


def test_query_hashes_strict_spans_without_python_udfs_or_shuffles(spark, tables):
    expected = []
    for doc_id, text in read_table_tuples(tables("odd"), "documents", "doc_id", "text"):
        spans = strict_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result_df = queries.personal_data_spans(spark, tables("odd"))
    assert [row[:-1] for row in collect_sorted_tuples(result_df)] == sorted(expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(result_df))
