"""Ranked search for many query items in a single scan, without indexing the documents.

The query terms are compiled into a `term_automaton`, which is broadcast and counts them directly
in each text. These counts yield the corpus statistics and then the scores. Each task keeps only its
top-k documents per item, so neither texts nor postings are ever shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.llm.arrays import flat_lists
from tellscope.llm.columns import lower_ascii, sanitize_text
from tellscope.llm.leaders import TopK
from tellscope.llm.term_automaton import (
    TERM_COUNTS_SCHEMA,
    SCAN_BYTES,
    TERM_PATTERN,
    TermAutomaton,
)
from tellscope.llm.udfs import map_texts
from tellscope.operators.ranking import rank_bucketed_rows, bucket_by_hash
from tellscope.runtime import materialize, new_scratch_path, union_all
from tellscope.sources.tables import write_table

# An automaton uses up to 50 bytes of memory per byte of terms.
BATCH_BYTES = 2 << 20

_TOP_K_SCHEMA = "item long, doc_id long, score long"


def rank_documents(
    items: DataFrame,
    documents: DataFrame,
    k: int = 10,
    *,
    k1: float = 0.8,
    b: float = 0.9,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the top `k` documents per item by BM25: item_id, 1-based rank, doc_id and score.

    `text` is ASCII-lowercased and tokenized into runs of ASCII letters, digits and non-ASCII
    characters. Each item's terms are deduplicated. Scores are integers, about 10^9 times the
    standard values, so they never depend on summation order; `k1` is rounded to tenths and `b` to
    hundredths. Only positive scores are returned, and ties go to the smaller doc_id.

    One automaton holds `batch_bytes` of terms plus at most one more item. Larger inputs are split
    into batches, each with its own scan; batching does not affect the result.

    Null or empty text has no terms: such items match nothing, and such documents are excluded from
    the corpus statistics. Documents with a null id are counted but never returned; a null item_id
    is treated like any other id. Duplicate documents are counted and ranked separately. Duplicate
    items are searched once, and distinct texts that share an id are searched separately. Texts are
    never truncated. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise UsageError("k must be at least 1, k1 at least 0, and b between 0 and 1")
    batched_items = materialize(_batch_items(items, batch_bytes))
    results = []
    for (batch,) in batched_items.select("batch").distinct().collect():
        queries = (
            batched_items.filter(F.col("batch") == batch)
            .select("item", "terms")
            .toArrow()
        )
        results.append(
            _top_k_per_task(queries, documents, k, round(10 * k1), round(100 * b))
        )
    rank_window = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        union_all(results or [items.sparkSession.createDataFrame([], _TOP_K_SCHEMA)])
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .join(batched_items.select("item", "item_id"), "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def _batch_items(items: DataFrame, batch_bytes: int) -> DataFrame:
    """Tokenize each item into distinct `terms` and assign it to a batch.

    `item` is the item's starting byte offset in the concatenation of all items' terms.
    """
    terms = F.array_distinct(
        F.regexp_extract_all(lower_ascii("text"), F.lit(TERM_PATTERN), 0)
    )
    tokenized = (
        items.select("item_id", sanitize_text("text").alias("text"))
        .distinct()
        .withColumns({"terms": terms, "draw": F.xxhash64("item_id", "text")})
        .filter("size(terms) > 0")
        .withColumn("bytes", F.octet_length(F.array_join("terms", " ")) + 1)
    )
    bucketed = bucket_by_hash(tokenized, "draw")
    order_cols = ["draw", "item_id", "text"]
    ranked = rank_bucketed_rows(
        bucketed, [], order_cols, weight="bytes", catalog_sized=True
    )
    return ranked.selectExpr(
        "item_id",
        "terms",
        "place - bytes AS item",
        f"(place - bytes) DIV {batch_bytes} AS batch",
    )


def _top_k_per_task(
    queries: pa.Table, documents: DataFrame, k: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    """Return each task's top `k` documents per item for one batch of items."""
    spark = documents.sparkSession
    compiled = TermAutomaton.of(queries["terms"].combine_chunks())
    # Broadcasts do not ship code, so broadcast the automaton's fields and rebuild it in each task.
    fields_bc = spark.sparkContext.broadcast(tuple(compiled))
    item_keys = queries["item"].to_numpy()

    def count_terms(texts):
        return TermAutomaton(*fields_bc.value).count(texts)

    counts_col = map_texts("text", count_terms, TERM_COUNTS_SCHEMA, SCAN_BYTES)
    scanned = documents.select(F.col("doc_id").cast("long"), counts_col.alias("found"))
    # Scoring needs corpus-wide statistics, so persist the term counts to avoid a second scan.
    term_counts = write_table(
        scanned.select("doc_id", "found.*"), new_scratch_path(spark, "term-counts")
    )
    num_docs, total_length = term_counts.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    idf = _compute_idf(term_counts, num_docs, len(compiled.machine))

    def score_partition(batches):
        automaton = TermAutomaton(*fields_bc.value)
        item_indices = np.arange(len(item_keys))
        top_k = TopK(np.ones_like(item_indices), k)
        for batch in batches:
            (terms, sizes), (tf, _) = flat_lists(batch["terms"]), flat_lists(
                batch["counts"]
            )
            tf = tf.astype(np.int64)
            norms = batch["norm"].to_numpy().repeat(sizes)
            term_scores = idf.take(terms) * (
                10**9 * tf // (1000 * tf + k1_tenths * norms)
            )
            ids = batch["doc_id"].to_numpy()
            for rows, scores in automaton.sums_by_item(terms, term_scores, sizes):
                top_k.offer(item_indices, ids[rows], scores)
        items, ids, scores = top_k.entries()
        yield pa.record_batch(
            [item_keys[items], ids, scores], ["item", "doc_id", "score"]
        )

    relative_length = (
        f"cast(length AS decimal(12)) * {b_percent * num_docs} DIV {total_length or 1}"
    )
    candidates = term_counts.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "terms", "counts", f"{100 - b_percent} + {relative_length} AS norm"
    )
    return candidates.mapInArrow(score_partition, _TOP_K_SCHEMA)


def _compute_idf(term_counts: DataFrame, num_docs: int, num_terms: int) -> np.ndarray:
    """Compute the inverse document frequency of each automaton term, scaled by 1000."""
    idf = F.expr(
        f"floor(1000 * ln({2 * num_docs + 2}D / (2 * count(*) + 1))) AS weight"
    )
    idf_table = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(idf)
        .toArrow()
    )
    weights = np.zeros(num_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights
