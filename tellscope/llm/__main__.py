"""Run a corpus operator on a Parquet table and write the full result to a new table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tellscope.llm import bpe, html_extraction, packing, quality, top_k
from tellscope.llm.fingerprints import with_fingerprint
from tellscope.llm.hard_negatives import mine_hard_negatives
from tellscope.llm.jaccard_join import jaccard_components
from tellscope.llm.lexical_search import rank_documents
from tellscope.llm.pii import find_personal_data
from tellscope.llm.pii_examples import generate_synthetic_examples
from tellscope.llm.pii_model import NUM_SYNTHETIC_EXAMPLES, fit_detector
from tellscope.llm.secret_scan import scan_secrets
from tellscope.llm.suffix_dedup import remove_duplicate_substrings
from tellscope.llm.url_filter import apply_url_rules
from tellscope.runtime import build_session


def filter_urls(pages: DataFrame, rules: str, default: str = "allow") -> DataFrame:
    """Evaluate each URL against a CSV file of rules with host, path and verdict columns."""
    return apply_url_rules(
        pages, pages.sparkSession.read.csv(rules, header=True), default=default
    )


def extract_text(pages: DataFrame, labelled: str = "") -> DataFrame:
    """Extract each page's main text. `labelled` is a training table of html and main_text."""
    spark = pages.sparkSession
    train_df = (
        spark.read.parquet(labelled)
        if labelled
        else html_extraction.generate_synthetic_pages(spark)
    )
    weights = html_extraction.fit_extractor(train_df)
    return html_extraction.extract_main_text(pages, weights).drop("html")


def judge_quality(
    documents: DataFrame, max_loss: float = quality.MAX_LOSS
) -> DataFrame:
    """Remove non-prose lines and flag whether each document passes the quality rules."""
    return quality.evaluate_quality(documents, max_loss=max_loss)


def group_similar(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign each doc_id to its near-duplicate group."""
    return jaccard_components(documents, words=words, threshold=threshold)


def cut_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove long duplicate substrings from the texts, keeping the first occurrence."""
    deduplicated_df = remove_duplicate_substrings(documents, min_bytes=min_bytes)
    return deduplicated_df.withColumn(
        "text", deduplicated_df["kept"].cast("string")
    ).drop("kept")


def plant_examples(
    documents: DataFrame, count: int = NUM_SYNTHETIC_EXAMPLES
) -> DataFrame:
    """Inject synthetic PII and hard negatives into sampled texts as training data for `redact`."""
    return generate_synthetic_examples(documents.sparkSession, count, documents)


def redact(documents: DataFrame, labelled: str = "") -> DataFrame:
    """Redact PII in each text. `labelled` is a training table of text and spans."""
    detector = (
        fit_detector(documents.sparkSession.read.parquet(labelled))
        if labelled
        else None
    )
    pii_df = find_personal_data(documents, detector)
    return pii_df.withColumn("text", pii_df["redacted"]).drop("redacted")


def find_secrets(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan texts for secrets, skipping content already recorded in the `ledger` directory."""
    return scan_secrets(versions, ledger)


def tokenize(documents: DataFrame, ranks: str) -> DataFrame:
    """Tokenize each text using a local .tiktoken file."""
    return bpe.encode(documents, bpe.read_ranks(ranks)).drop("text")


def pack(
    documents: DataFrame, tokenizer: str, end_id: int, replicas: int = 8
) -> DataFrame:
    """Pack the texts into training sequences using a local `tokenizers` file."""
    return packing.assemble_sequences(
        packing.pack(documents, tokenizer, end_id=end_id, replicas=replicas)
    )


def search(
    embeddings: DataFrame, queries: str, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Find the top k matches for each row of `queries`. Both tables need vec_id and embedding."""
    vector = top_k.quantize("embedding", scale)
    queries_df = embeddings.sparkSession.read.parquet(queries).withColumn(
        "vector", vector
    )
    return top_k.search(queries_df, embeddings.withColumn("vector", vector), k)


def mine_negatives(embeddings: DataFrame, anchors: str, scale: int = 256) -> DataFrame:
    """Mine positives and hard negatives for `anchors`. Both tables need vec_id, embedding, label."""
    vector = top_k.quantize("embedding", scale)
    anchors_df = embeddings.sparkSession.read.parquet(anchors).withColumn(
        "vector", vector
    )
    return mine_hard_negatives(anchors_df, embeddings.withColumn("vector", vector))


def fingerprint(documents: DataFrame) -> DataFrame:
    """Replace each text with a fingerprint for measuring its overlap with other texts."""
    return with_fingerprint(documents).drop("text")


def rank(documents: DataFrame, items: str, k: int = 10) -> DataFrame:
    """Find the top k documents by BM25 for each row of `items`, a table of item_id and text."""
    return rank_documents(documents.sparkSession.read.parquet(items), documents, k)


JOBS = (
    filter_urls,
    extract_text,
    judge_quality,
    group_similar,
    cut_repeats,
    plant_examples,
    redact,
    find_secrets,
    tokenize,
    pack,
    search,
    mine_negatives,
    fingerprint,
    rank,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job.

    Each job parameter after the first becomes a CLI option, required unless it has a default.
    """
    parser = argparse.ArgumentParser("python -m tellscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="the Parquet table to read")
        subparser.add_argument("output", help="where to write; it must not exist yet")
        for param in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = {
                "required": param.default is param.empty,
                "default": param.default,
            }
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(flag, type=param.annotation, **kwargs)

    options = vars(parser.parse_args(argv))
    job, input_path, output_path = (
        options.pop(name) for name in ("job", "input", "output")
    )
    job(build_session().read.parquet(input_path), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
