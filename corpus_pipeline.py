"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage is a function of (spark, docs, sf_dir) and receives the previous stage's output, read
back from Parquet. Losing an executor therefore recomputes at most the current stage, and an
interrupted run can resume. Every stage except the last returns exactly the `documents` columns,
with n_chars recomputed where the text changed. Empty input produces empty output, and nulls in
columns other than the text pass through.
"""

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.llm import packing, quality
from tellscope.llm.columns import with_derived_columns, sanitize_text
from tellscope.llm.jaccard_join import drop_near_duplicates
from tellscope.llm.pii import find_personal_data
from tellscope.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from tellscope.llm.secret_scan import find_secret_spans
from tellscope.llm.spans import mask_spans
from tellscope.llm.stages import run_stage
from tellscope.llm.suffix_dedup import remove_duplicate_substrings
from tellscope.llm.tables import DOCUMENTS, get_tokenizer_path
from tellscope.runtime import build_session, new_scratch_path
from tellscope.sources.tables import load


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest.

    Null and empty texts are rejected. Duplicate rows are either all kept or all dropped.
    """
    return _replace_text(
        quality.evaluate_quality(docs).filter("kept"), F.col("clean_text")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest doc_id in each group.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Texts
    without words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns), words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, keeping the first occurrence.

    Documents that become empty, such as long duplicate rows, are dropped. Texts that were already
    null or empty pass through unchanged.
    """
    deduplicated_df = remove_duplicate_substrings(
        docs.select(*DOCUMENTS.columns), min_bytes=200
    )
    retained_df = deduplicated_df.filter("length(kept) > 0 OR size(removed) = 0")
    return _replace_text(retained_df, F.col("kept").cast("string"))


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, passwords and keys with placeholders such as [EMAIL].

    No rows are dropped, and null texts remain null.
    """
    sensitive_spans = F.concat("spans", find_secret_spans("text"))
    redacted_df = with_derived_columns(
        find_personal_data(docs.select(*DOCUMENTS.columns)),
        sensitive_spans,
        lambda spans: {"redacted": mask_spans(sanitize_text("text"), spans)},
    )
    return _replace_text(redacted_df, F.col("redacted"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. A null or empty text yields only the end-of-document token."""
    segments_df = packing.pack(
        docs, get_tokenizer_path(PACKING_TOKENIZER), end_id=END_OF_DOCUMENT
    )
    return segments_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "* EXCEPT (doc_id, start, length, ids)",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_of_each),
    ("suffix_dedup", cut_repeated_passages),
    ("pii", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir` and return the packed segments.

    Each stage is written under its name in `output`, which defaults to a new shared scratch
    directory. Stages that already completed there on the same input are skipped.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = run_stage(docs, partial(stage, spark, sf_dir=sf_dir), f"{output}/{name}")
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    is_changed = F.col("text") != text
    updated_columns = {
        "text": F.when(is_changed, text).otherwise(F.col("text")),
        "n_chars": F.when(is_changed, F.length(text)).otherwise(F.col("n_chars")),
    }
    return docs.withColumns(updated_columns).select(*DOCUMENTS.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the result of every stage; a rerun resumes"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
