from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tellscope.llm.queries import PACKING_TOKENIZER
from tellscope.llm.secret_scan import scan_secrets
from tellscope.llm.tables import DOCUMENTS, get_tokenizer_path
from tellscope.runtime import materialize
from tellscope.sources.tables import load
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
)


def corpus(spark, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    return table(spark, rows, DOCUMENTS.schema)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, output
):
    clean = prose(1, 3000)
    original = prose(2, 300)
    passage = prose(3, 70)
    # The spam text, email address and password are synthetic test data.
    texts = {
        1: clean,
        2: original,
        3: replace_random_words(original, 1, 2),
        4: original,
        5: f"{prose(5, 90)}\n{passage}",
        6: f"{prose(6, 90)} {passage}",
        7: f"Home | News | Shop\n{prose(7, 50)} Write to kim@example.org today.",
        8: "BUY!! NOW!! " * 30,
        9: None,
        10: f"{prose(10, 50)} Use password=not-a-real-one there.",
    }
    corpus(spark, texts.items()).write.parquet(DOCUMENTS.path(tmp_path))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), output)

    tokens_by_doc = defaultdict(list)
    for doc_id, _, piece in collect_sorted_tuples(pieces_df, "doc_id", "start", "ids"):
        tokens_by_doc[doc_id] += np.frombuffer(piece, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER)))
    expected = {
        1: clean,
        2: original,
        5: texts[5],
        6: f"{prose(6, 90)} ",
        7: f"{prose(7, 50)} Write to [EMAIL] today.",
        10: f"{prose(10, 50)} Use [ASSIGN] there.",
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/pii")
    ) == collect_sorted_tuples(corpus(spark, expected.items()))


def test_redaction_removes_all_secrets(spark, tables, output):
    def count_docs_with_secrets(docs):
        return scan_secrets(docs, output).filter("size(spans) > 0").count()

    docs = load(spark, tables("sf0.1"), DOCUMENTS)
    assert count_docs_with_secrets(docs) > 50
    assert (
        count_docs_with_secrets(
            materialize(corpus_pipeline.redact_private_data(spark, docs, ""))
        )
        == 0
    )


def test_resumed_run_matches_uninterrupted_run(spark, tables, output, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error('stopped') IS NULL")

    data_dir = tables("sf0.001")
    stages = corpus_pipeline.STAGES
    expected = collect_sorted_tuples(corpus_pipeline.run(spark, data_dir))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], ("pii", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output)
    completed_stages = [(name, failing_stage) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[3:]])
    assert (
        collect_sorted_tuples(corpus_pipeline.run(spark, data_dir, output)) == expected
    )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", {None, 3}),
        ("jaccard_join", {None, 1, 2, 3}),
        ("suffix_dedup", {None, 1, 2, 3}),
        ("pii", {None, 1, 2, 3}),
        ("packing", {None, 1, 2, 3}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = prose(2, 30_000)
    edge_case_df = corpus(
        spark,
        [(1, None), (2, ""), (None, prose(1, 40)), (3, long_text), (3, long_text)],
    )
    result_df = stage(spark, with_conflicting_columns(edge_case_df), "")
    actual_ids = [doc_id for (doc_id,) in collect_sorted_tuples(result_df, "doc_id")]
    assert set(actual_ids) == ids
    if name != "packing":
        assert result_df.dtypes == edge_case_df.dtypes
        assert actual_ids.count(3) == (
            1 if name in ("jaccard_join", "suffix_dedup") else 2
        )
    assert stage(spark, corpus(spark, []), "").count() == 0
