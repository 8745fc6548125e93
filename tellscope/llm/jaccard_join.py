"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Count shingles across the corpus and sort each set by ascending frequency. Prune sets with too
   many corpus-unique shingles to match anything, and deduplicate identical sets.
2. Apply prefix filtering: two sets can match only if their prefixes share a shingle. Each set is
   assigned to a partition (`cell`) by its largest posting list. Large lists are split across many
   cells, with the list's most central set replicated to each. `set_relations` joins each cell.
3. Resolve posting lists that still span several components. For each set outside its list's main
   component, send its bitmap, a few percent of its size, to every cell group (`ward`) that may
   contain a match. The full set is shuffled only where it passes the `bitmaps` filter.

Sets already known to be connected are not compared, so the cost of a large near-duplicate group is
roughly linear rather than quadratic. No edge that would merge two components is missed.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellscope.errors import UsageError
from tellscope.llm.arrays import (
    run_start_mask,
    flat_lists,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from tellscope.llm.bitmaps import Bitmaps, build_bitmaps, min_required_overlap
from tellscope.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    count_keys,
    partition_into_blocks,
    lookup_frequency_levels,
)
from tellscope.llm.set_relations import SetIndex, find_all_edges, propagate_labels
from tellscope.llm.shingles import hash_windows, split_words
from tellscope.operators.components import connected_components, truncate_lineage
from tellscope.operators.joins import join_salted

CELL_LOAD = 1 << 18

_CELLS_PER_GROUP = 32
_HOT_KEY_ROWS = 4000

# A set's load is its shingle count plus a fixed overhead, which caps the small sets per cell.
_LOAD_SQL = "size + 256"
_CORPUS_ORDER_SQL = "struct(doc_id IS NULL AS nameless, doc_id, text_hash)"


class JoinMetrics:
    """Accumulators that report the cost of a join after it has run."""

    def __init__(self, spark: SparkSession):
        self.shipped_bitmaps = spark.sparkContext.accumulator(0)
        self.shipped_sets = spark.sparkContext.accumulator(0)
        self.counted_pairs = spark.sparkContext.accumulator(0)


class _Corpus(NamedTuple):
    """Per-document profiles, distinct candidate sets and join settings."""

    profiles: DataFrame
    sets: DataFrame
    threshold: Fraction
    cells: int
    cell_load: int
    effort: JoinMetrics


def jaccard_components(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    cell_load: int = CELL_LOAD,
    effort: JoinMetrics | None = None,
) -> DataFrame:
    """Return one row per document: doc_id, n_shingles, component_id, is_first and text_hash.

    A document's set holds its distinct shingles of `words` words, ASCII-lowercased and compared
    by 64-bit hash; a shorter text is one shingle. Two documents match if intersection over union
    is at least `threshold` (inclusive). component_id is the smallest doc_id in the connected
    component, and is_first marks that document. `block_bytes` and `cell_load` control task size and
    do not affect the result. Join metrics are accumulated in `effort`.

    A text that is null or has no words has an empty set and matches nothing. Texts are never
    truncated. Duplicate rows and rows sharing an id are each evaluated on their own text. A null
    doc_id sorts last, so component_id is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    corpus = _build_corpus(documents, words, threshold, block_bytes, cell_load, effort)
    labelled = truncate_lineage(
        corpus.sets.join(_label_sets(corpus), "set_id", "left").selectExpr(
            "digest", "copies", "first", "coalesce(label, set_id) AS label"
        )
    )
    components = labelled.groupBy("label").agg(
        F.min("first").alias("first"), F.count("*").alias("n")
    )
    set_components = _skew_join(
        labelled.drop("first"), truncate_lineage(components), "label", "n"
    )
    grouped = _expand_to_documents(corpus, truncate_lineage(set_components))
    singletons = corpus.profiles.filter("digest IS NULL").withColumn(
        "first", F.expr(_CORPUS_ORDER_SQL)
    )
    return (
        singletons.select(*grouped.columns)
        .union(grouped)
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            f"first = {_CORPUS_ORDER_SQL} AS is_first",
            "text_hash",
        )
    )


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """Keep the first row of each component from `jaccard_components`, with all columns unchanged.

    Rows with the same doc_id and text are deduplicated even if they contain no words.
    """
    first_docs = jaccard_components(documents, **settings).filter("is_first")
    rows = documents.select(
        F.struct(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
        F.struct("*").alias("row"),
    )
    dedup_window = Window.partitionBy("key").orderBy("draw")
    return (
        rows.withColumn("draw", F.xxhash64(F.to_json(F.col("row").dropFields("text"))))
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .join(
            first_docs.select(F.struct("doc_id", "text_hash").alias("key")).distinct(),
            "key",
            "semi",
        )
        .select("row.*")
    )


def jaccard_links(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    cell_load: int = CELL_LOAD,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and a mapping from documents to their sets.

    A set is represented by its smallest doc_id. The first DataFrame has left_id, a larger right_id,
    `overlap` and `jaccard`; the second has doc_id and representative_id for every input row. Sets,
    matching and edge cases follow `jaccard_components`. A group of n distinct near-duplicates has
    up to n^2 / 2 pairs, so prefer that function when only the groups are needed.
    """
    corpus = _build_corpus(documents, words, threshold, block_bytes, cell_load)
    entries = _prefix_entries(corpus)
    assigned = entries.join(
        _assign_home_cells(entries, corpus).drop("centre"), "set_id"
    )
    assigned = truncate_lineage(assigned.withColumn("label", F.col("set_id")))

    def find_cell_edges(index, cell):
        matches = list(
            find_all_edges(index, cell["label"].to_numpy(), cell["probes"].to_numpy())
        )
        columns = [
            (np.full(len(others), row), others, shared)
            for row, others, shared in matches
        ]
        left, right, overlap = map(
            np.concatenate, zip([np.zeros(0, int)] * 3, *columns)
        )
        jaccard = overlap / (index.sizes[left] + index.sizes[right] - overlap)
        ids = [cell["doc_id"].take(rows) for rows in (left, right)]
        return pa.table(
            [*ids, overlap, jaccard], ["one", "other", "overlap", "jaccard"]
        )

    members = _route_probes(assigned, assigned, corpus, own_cell=True)
    schema = "one long, other long, overlap long, jaccard double"
    edges = _apply_per_cell(members, corpus, find_cell_edges, schema)
    ids = "array_sort(array(one, other))"
    grouped = _expand_to_documents(corpus, corpus.sets)
    singletons = corpus.profiles.filter("digest IS NULL").select("doc_id", "doc_id")
    return (
        edges.selectExpr(
            f"{ids}[0] AS left_id", f"{ids}[1] AS right_id", "overlap", "jaccard"
        ),
        grouped.selectExpr("doc_id", "first.doc_id AS representative_id").union(
            singletons
        ),
    )


def _build_corpus(
    documents: DataFrame,
    words: int,
    threshold: float,
    block_bytes: int,
    cell_load: int,
    effort: JoinMetrics | None = None,
) -> _Corpus:
    if words < 1 or not 0 < threshold <= 1:
        raise UsageError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
    blocks = partition_into_blocks(
        documents.select(F.col("doc_id").cast("long"), "text"), block_bytes
    )
    profiles = truncate_lineage(_build_profiles(blocks, words, threshold_fraction))
    sets = truncate_lineage(
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(F.expr(_CORPUS_ORDER_SQL)).alias("first"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "shared", "bitmap")),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    effort = effort or JoinMetrics(documents.sparkSession)
    return _Corpus(profiles, sets, threshold_fraction, blocks.count, cell_load, effort)


def _expand_to_documents(corpus: _Corpus, sets: DataFrame) -> DataFrame:
    """Join document profiles to `sets` on digest, adding each set's `first` column."""
    lookup = sets.select("digest", "copies", "first")
    candidates = corpus.profiles.filter("digest IS NOT NULL").drop("shared", "bitmap")
    return _skew_join(candidates, lookup, "digest", "copies").drop("copies")


def _skew_join(
    df: DataFrame, lookup: DataFrame, join_key: str, count_col: str
) -> DataFrame:
    """Join `df` to `lookup`, salting if the per-key row counts in `count_col` show a hot key."""
    if lookup.filter(F.col(count_col) > _HOT_KEY_ROWS).isEmpty():
        return df.join(lookup, join_key)
    return join_salted(df, lookup, [join_key], "inner")


def _shingle_sets(documents: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingles in one flat array, and the set sizes."""
    texts = pc.ascii_lower(documents["text"].combine_chunks())
    shingles, counts = hash_windows(*split_words(texts), words)
    for doc_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
        doc_shingles.sort()
    doc_indices = sizes_to_segment_ids(counts)
    distinct = run_start_mask(shingles) | run_start_mask(doc_indices)
    return shingles[distinct], np.bincount(doc_indices[distinct], minlength=len(counts))


def _build_profiles(blocks: Blocks, words: int, threshold: Fraction) -> DataFrame:
    """Compute each document's set size, plus a digest, shared shingles and bitmap for candidates."""

    def profile_block(_, documents, frequencies):
        shingles, sizes = _shingle_sets(documents, words)
        levels = lookup_frequency_levels(shingles, frequencies)
        offsets = sizes_to_offsets(sizes)
        counts = np.diff(sizes_to_offsets(levels > 0)[offsets])
        counts[counts < min_required_overlap(sizes, threshold)] = 0
        digests = [None] * len(sizes)
        shared = [shingles[:0]]
        for row in np.flatnonzero(counts):
            span = slice(offsets[row], offsets[row + 1])
            digests[row] = xxhash.xxh3_128_digest(shingles[span])
            shared.append(
                shingles[span][np.argsort(levels[span], kind="stable")[-counts[row] :]]
            )
        tokens = np.concatenate(shared).view(np.int64)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "text_hash": documents["text_hash"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": list_array(tokens, counts),
                "bitmap": list_array(*build_bitmaps(sizes, tokens, counts, threshold)),
            }
        )

    return blocks.apply_with(
        count_keys(blocks, lambda documents: _shingle_sets(documents, words)[0]),
        profile_block,
        "doc_id long, text_hash long, size long, digest binary,"
        " shared array<long>, bitmap array<long>",
    )


def _label_sets(corpus: _Corpus) -> DataFrame:
    """Return set_id and component `label` for every set with at least one candidate match."""
    entries = _prefix_entries(corpus)
    assignments = _assign_home_cells(entries, corpus)
    members = assignments.selectExpr(
        "cell", "explode(array(set_id, centre)) AS set_id"
    ).distinct()
    members = members.selectExpr("*", "0 AS shift", "set_id AS label", "true AS probes")
    assignments = truncate_lineage(
        _merge_labels(assignments.withColumn("label", F.col("set_id")), members, corpus)
    )

    unresolved = _unresolved_entries(entries.drop("centre"), assignments)
    if not unresolved.isEmpty():
        # Any pair that can still merge components has a set outside its list's main component.
        routed = _route_probes(
            unresolved.filter("label != main"), unresolved, corpus, own_cell=False
        )
        assignments = _merge_labels(assignments, routed, corpus)
    return assignments.select("set_id", "label")


def _prefix_entries(corpus: _Corpus) -> DataFrame:
    """Return the posting list entries that may have a match, with per-list statistics.

    `reach` is the size of the largest set that an entry's set can match if this token is the
    first they share. A list's `centre` is the set in which the token appears earliest.
    """
    numer, denom = corpus.threshold.as_integer_ratio()
    prefix = f"slice(shared, 1, int(size(shared) - (size * {numer} + {denom - 1}) div {denom} + 1))"
    entries = corpus.sets.selectExpr(
        "set_id",
        "size",
        "bigint(size(shared)) AS rest",
        f"posexplode({prefix}) AS (skipped, token)",
    ).selectExpr(
        "token",
        "set_id",
        "size",
        f"(rest - skipped) * {numer + denom} div {numer} - size AS reach",
    )
    token_stats = entries.groupBy("token").agg(
        F.expr("count(*) AS sets"),
        F.expr(f"sum({_LOAD_SQL}) AS load"),
        F.expr("min(size) AS smallest"),
        F.expr("max(reach) AS farthest"),
        F.expr("max_by(set_id, reach / size) AS centre"),
    )
    token_stats = truncate_lineage(
        token_stats.filter("sets > 1 AND smallest <= farthest")
    )
    with_stats = _skew_join(entries, token_stats, "token", "sets")
    candidates = with_stats.filter("smallest <= reach AND size <= farthest")
    return truncate_lineage(
        candidates.select("token", "set_id", "size", "reach", "load", "centre")
    )


def _assign_home_cells(entries: DataFrame, corpus: _Corpus) -> DataFrame:
    """Assign each set a `cell`, `ward` and `centre` based on its highest-load posting list.

    Large lists get dedicated cells, 32 per cell group (`ward`). Small lists are hashed into shared
    cells, each of which forms its own group.
    """
    num_parts = f"ceil(list.load / {corpus.cell_load})"
    part = f"pmod(xxhash64(set_id), {num_parts})"
    shared_cell = f"pmod(xxhash64(list.token), {corpus.cells})"
    cell_group = f"{part} DIV {_CELLS_PER_GROUP}"
    largest_lists = entries.groupBy("set_id").agg(
        F.expr("max(struct(load, token, centre)) AS list")
    )
    return truncate_lineage(
        largest_lists.selectExpr(
            "set_id",
            "list.centre",
            f"if({num_parts} > 1, xxhash64(list.token, {part}), {shared_cell}) AS cell",
            f"if({num_parts} > 1, xxhash64(list.token, {cell_group}), {shared_cell}) AS ward",
        )
    )


def _unresolved_entries(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return entries of posting lists spanning several components and cells, with a `main` label."""
    assigned = truncate_lineage(entries.join(assignments, "set_id"))
    token_stats = assigned.groupBy("token").agg(
        F.expr("count(*) AS sets"),
        F.expr("max_by(label, reach / size) AS main"),
        F.expr("min(label) < max(label) AND min(cell) < max(cell) AS divided"),
    )
    unresolved_tokens = truncate_lineage(token_stats.filter("divided").drop("divided"))
    return truncate_lineage(_skew_join(assigned, unresolved_tokens, "token", "sets"))


def _route_probes(
    probes: DataFrame, entries: DataFrame, corpus: _Corpus, own_cell: bool
) -> DataFrame:
    """Return cell members that co-locate the sets in `probes` with their candidates in `entries`.

    Set `own_cell` to also probe a set's own cell, which is needed only if that cell has not been
    joined yet. Cells and cell groups with many probes are salted.
    """
    targets = entries.groupBy("token", "load", F.col("ward").alias("host")).agg(
        F.expr("min(size) AS smallest"),
        F.expr("max(reach) AS farthest"),
        F.expr("if(min(label) = max(label), min(label), NULL) AS only_label"),
    )
    # Split each list into one part per cell; each joins all the list's cell groups in its own task.
    num_parts = f"ceil(load / {corpus.cell_load})"
    targets = targets.selectExpr(
        "* EXCEPT (load)", f"explode(sequence(0, {num_parts} - 1)) AS part"
    )
    routes = (
        probes.withColumn("part", F.expr(f"pmod(xxhash64(set_id), {num_parts})"))
        .join(targets, ["token", "part"])
        .filter(
            "smallest <= reach AND size <= farthest AND label IS DISTINCT FROM only_label"
        )
    )
    member_cols = "set_id", "size", "label", "cell"
    group_members = _salt_probes(
        routes.selectExpr("host AS ward", *member_cols),
        entries.select("ward", *member_cols),
        "ward",
        _CELLS_PER_GROUP * corpus.cell_load,
    )
    filtered = truncate_lineage(_filter_by_bitmap(group_members, corpus, own_cell))
    probe_side = filtered.filter("probes").select(*member_cols)
    build_side = filtered.filter("NOT probes").select(*member_cols)
    return _salt_probes(probe_side, build_side, "cell", corpus.cell_load).drop("size")


def _salt_probes(
    probe_side: DataFrame, build_side: DataFrame, key: str, target_load: int
) -> DataFrame:
    """Give each distinct probe row one salt (`shift`), and replicate build rows to every salt.

    The number of salts is computed per `key`. The `probes` column flags the probe rows.
    """
    probe_side = truncate_lineage(probe_side.distinct())
    salt_counts = probe_side.groupBy(key).agg(
        F.expr(f"ceil(sum({_LOAD_SQL}) / {target_load}) AS shifts")
    )
    salted_probes = probe_side.join(salt_counts, key).selectExpr(
        *probe_side.columns,
        "true AS probes",
        f"pmod(xxhash64({key}, set_id), shifts) AS shift",
    )
    build_rows = build_side.distinct().join(salt_counts, key)
    all_salts = "explode(sequence(0, shifts - 1)) AS shift"
    return salted_probes.union(
        build_rows.selectExpr(*probe_side.columns, "false AS probes", all_salts)
    )


def _filter_by_bitmap(members: DataFrame, corpus: _Corpus, own_cell: bool) -> DataFrame:
    """Apply the bitmap filter within each cell group.

    Returns the build rows that may match a probe, and each probe once per cell it may match in.
    """
    threshold = corpus.threshold
    bitmap_counter = corpus.effort.shipped_bitmaps

    def filter_group(group):
        bitmap_counter.add(len(group))
        sizes, counts, labels, cells, is_probe = (
            group[name].to_numpy()
            for name in ("size", "count", "label", "cell", "probes")
        )
        bitmaps = Bitmaps(sizes, counts, *flat_lists(group["bitmap"]), threshold)
        targets = np.unique(cells[~is_probe])
        cell_idx = np.searchsorted(targets, cells)
        routes = np.zeros((len(group), len(targets)), bool)
        for probe_rows, build_rows, mask in bitmaps.screen(
            np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
        ):
            left, right = (
                side[idx]
                for side, idx in zip((probe_rows, build_rows), np.nonzero(mask))
            )
            unresolved = (labels[left] != labels[right]) & (
                own_cell | (cells[left] != cells[right])
            )
            left, right = left[unresolved], right[unresolved]
            routes[left, cell_idx[right]] = routes[right, cell_idx[right]] = True
        row_idx, target_idx = np.nonzero(routes)
        selected = group.select(["set_id", "size", "label", "probes"]).take(row_idx)
        return selected.append_column("cell", pa.array(targets[target_idx]))

    bitmaps = corpus.sets.selectExpr(
        "set_id", "bigint(size(shared)) AS count", "bitmap"
    )
    groups = members.join(bitmaps, "set_id").groupBy("ward", "shift")
    return groups.applyInArrow(
        filter_group, "set_id long, size long, label long, probes boolean, cell long"
    )


def _apply_per_cell(
    members: DataFrame,
    corpus: _Corpus,
    func: Callable[[SetIndex, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Join `members` to their sets, index each cell, and call `func` with the index and rows."""
    threshold = corpus.threshold
    metrics = corpus.effort

    def process_cell(cell):
        index = SetIndex(
            cell["size"].to_numpy(), *flat_lists(cell["shared"]), threshold
        )
        result = func(index, cell)
        metrics.shipped_sets.add(len(cell))
        metrics.counted_pairs.add(index.counted)
        return result

    with_sets = members.join(
        corpus.sets.select("set_id", "first.doc_id", "size", "shared"), "set_id"
    )
    return with_sets.groupBy("cell", "shift").applyInArrow(process_cell, schema)


def _merge_labels(
    assignments: DataFrame, members: DataFrame, corpus: _Corpus
) -> DataFrame:
    """Merge labels connected within the cells of `members`. Each cell emits a spanning forest."""

    def build_spanning_forest(index, cell):
        labels = cell["label"].to_numpy()
        roots = propagate_labels(index, labels, cell["probes"].to_numpy())
        return pa.table({"node": labels, "root": roots}).filter(labels != roots)

    roots = connected_components(
        _apply_per_cell(members, corpus, build_spanning_forest, "node long, root long")
    )
    merged = assignments.join(roots.withColumnRenamed("node", "label"), "label", "left")
    return merged.selectExpr("set_id", "cell", "ward", "coalesce(root, label) AS label")
