"""Extract the main text of web pages using a graphical model over each page's block tree.

The model (`tree_model`) is fitted on a bounded sample of labelled pages and has a few hundred
weights. Extraction is a map-only operation and requires no shuffle.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.llm.arrays import flat_lists, sizes_to_offsets
from tellscope.llm.columns import with_derived_columns, sanitize_text
from tellscope.llm.dom import Node, parse
from tellscope.llm.page_examples import made_up_page
from tellscope.llm.page_features import extract_node_features
from tellscope.llm.tree_model import (
    CLUTTER,
    CONTENT,
    FRAME,
    Forest,
    fit_weights,
    pair_marginals,
)
from tellscope.llm.udfs import map_texts

MAX_TRAINING_PAGES = 1000

_CHUNK_BYTES = 1 << 20
_EXAMPLE_SCHEMA = "draw long, parents array<int>, depths array<int>, features array<float>, states array<int>"


def extract_main_text(
    pages: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Add `text`, the main text of `html`, and `n_chars`, its length in code points.

    Blocks whose marginal probability of being content is at least `threshold` are joined with a
    single space, in document order. Character references are decoded, and each run of whitespace
    within a block is collapsed to one space.

    Null or empty html yields an empty string. Pages are parsed in full regardless of length or
    depth, and truncated pages up to the point where they end. Duplicate rows get the same text,
    other columns pass through, and empty input returns no rows.
    """

    def extract_batch(htmls):
        trees = [parse(html) for html in htmls.to_pylist()]
        parents, depths = np.array(
            [(node.parent, node.depth) for node in chain(*trees)]
        ).T
        forest = _build_forest(
            list(map(len, trees)), parents, depths, extract_node_features(trees)
        )
        marginals = pair_marginals(forest, weights)[:, CONTENT].sum(axis=0)
        is_content = iter((marginals >= threshold).tolist())
        texts = (
            " ".join(n.text for n in tree if next(is_content) and n.text)
            for tree in trees
        )
        return pa.array(texts, pa.string())

    text = map_texts("html", extract_batch, "string", _CHUNK_BYTES)
    return with_derived_columns(
        pages, text, lambda t: {"text": t, "n_chars": F.length(t).cast("long")}
    )


def fit_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> np.ndarray:
    """Fit model weights on a DataFrame of `html` and its `main_text`, given as one block per line.

    Training uses the `max_pages` distinct rows with the lowest hashes, regardless of size. Pages
    are parsed on the executors, and only node features are collected to the driver. Rows with a
    null `main_text` are treated as unlabelled and skipped.
    """

    def build_examples(batches):
        for page in chain.from_iterable(batch.to_pylist() for batch in batches):
            nodes = parse(page["html"])
            parents, depths = np.array(
                [(node.parent, node.depth) for node in nodes], np.int32
            ).T
            arrays = {
                "parents": parents,
                "depths": depths,
                "features": extract_node_features([nodes]).ravel(),
                "states": _label_node_states(nodes, page["main_text"]).astype(np.int32),
            }
            yield pa.record_batch(
                {"draw": [page["draw"]], **{n: [v] for n, v in arrays.items()}}
            )

    rows = labelled.filter(F.col("main_text").isNotNull()).select(
        sanitize_text("html").alias("html"),
        "main_text",
        F.xxhash64("html", "main_text").alias("draw"),
    )
    lowest_hashes = rows.select("draw").distinct().orderBy("draw").limit(max_pages)
    (hash_cutoff,) = lowest_hashes.agg(F.max("draw")).first()
    if hash_cutoff is None:
        raise DataCheckError("there is no labelled page to fit an extractor on")
    sample = rows.filter(F.col("draw") <= hash_cutoff).distinct()
    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    examples = (
        sample.repartition(num_partitions, "draw")
        .mapInArrow(build_examples, _EXAMPLE_SCHEMA)
        .toArrow()
    )
    (parents, sizes), (depths, _), (features, _), (states, _) = map(
        flat_lists, examples.sort_by("draw").columns[1:]
    )
    return fit_weights(
        _build_forest(sizes, parents, depths, features.reshape(len(parents), -1)),
        states,
    )


def generate_synthetic_pages(
    spark: SparkSession, count: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Generate labelled pages with varied layouts, as training data for an unlabelled corpus."""

    def generate_pages(batches):
        for batch in filter(len, batches):
            htmls, texts = zip(*map(made_up_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": htmls, "main_text": texts})

    return spark.range(count).mapInArrow(
        generate_pages, "html string, main_text string"
    )


def _build_forest(
    sizes, parents: np.ndarray, depths: np.ndarray, features: np.ndarray
) -> Forest:
    """Combine trees of the given sizes into one forest; `parents` holds tree-local indices."""
    tree_offsets = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    return Forest(np.where(parents < 0, -1, parents + tree_offsets), depths, features)


def _label_node_states(nodes: list[Node], main_text: str) -> np.ndarray:
    """Label each node as CONTENT, FRAME or CLUTTER.

    CONTENT starts at the deepest container holding all of the main text; its ancestors are FRAME.
    """
    main_blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    match_counts = np.array([node.text in main_blocks for node in nodes], int)
    for i in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[i].parent] += match_counts[i]
    states = np.where(match_counts > 0, CONTENT, CLUTTER)
    if match_counts[0]:
        common_ancestors = np.flatnonzero(match_counts == match_counts[0])
        containers = [
            i for i in common_ancestors if nodes[i].role not in ("text", "prose")
        ]
        states[containers[:-1]] = FRAME
    return states
