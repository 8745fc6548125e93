"""Queries that run each operator on a full corpus table, all with the signature (spark, sf_dir).

When an operator returns full texts or token lists, its query returns hashes instead, so results
are cheap to store and compare across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.llm import bpe, html_extraction, packing, quality, top_k
from tellscope.llm.jaccard_join import jaccard_components
from tellscope.llm.lexical_search import rank_documents
from tellscope.llm.pii import find_personal_data
from tellscope.llm.pii_candidates import STRICT_PATTERNS
from tellscope.llm.secret_rules import GENERIC_RULES
from tellscope.llm.secret_scan import scan_secrets
from tellscope.llm.spans import format_spans
from tellscope.llm.suffix_dedup import remove_duplicate_substrings
from tellscope.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    PAGES,
    get_tokenizer_path,
)
from tellscope.llm.url_filter import apply_url_rules
from tellscope.runtime import create_literal_df, new_scratch_path
from tellscope.sources.tables import load

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 4-word shingles have Jaccard similarity >= 0.85."""
    components = jaccard_components(
        load(spark, sf_dir, DOCUMENTS), words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page. Pages matching no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(load(spark, sf_dir, PAGES), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of 512, 1024 or 2048 tokens."""
    documents = load(spark, sf_dir, DOCUMENTS)
    packed_df = packing.pack(
        documents, get_tokenizer_path(PACKING_TOKENIZER), end_id=END_OF_DOCUMENT
    )
    return packed_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content, without navigation, ads, comments or other boilerplate."""
    pages = load(spark, sf_dir, PAGES)
    weights = html_extraction.fit_extractor(
        html_extraction.generate_synthetic_pages(spark)
    )
    extracted_df = html_extraction.extract_main_text(pages, weights)
    return extracted_df.select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    documents = load(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    return quality.evaluate_quality(documents).drop("text", "clean_text", "line_faults")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the strict pattern matches."""
    spans_df = find_personal_data(load(spark, sf_dir, DOCUMENTS))
    return _build_span_report(spans_df, F.col("strict_spans"), list(STRICT_PATTERNS))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the generic rule matches."""
    documents = load(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    spans_df = scan_secrets(documents, new_scratch_path(spark, "secret-ledger"))
    kinds = [rule.kind for rule in GENERIC_RULES]
    return _build_span_report(
        spans_df, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product, using every 100th embedding as a query."""
    embeddings = load(spark, sf_dir, EMBEDDINGS)
    vectors = embeddings.withColumn("vector", top_k.quantize("embedding", 1024))
    return top_k.search(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token IDs and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    round_trip_df = bpe.round_trip(load(spark, sf_dir, DOCUMENTS), ranks)
    # Stripping the brackets from the JSON array leaves comma-separated decimal IDs.
    ids_csv = F.btrim(F.to_json("ids").cast("binary"), F.lit(b"[]"))
    return round_trip_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document stats after removing all copies of duplicated 200-byte substrings."""
    documents = load(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    deduplicated_df = remove_duplicate_substrings(
        documents, min_bytes=200, keep_first=False, whole_characters=False
    )
    removed_bytes_expr = (
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_expr} AS n_bytes",
        f"{removed_bytes_expr} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        load(spark, sf_dir, BENCHMARK), load(spark, sf_dir, DOCUMENTS), 10
    )


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind):
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
