"""Near-duplicate image detection by perceptual `hash`.

Images with identical hashes are grouped before comparison, so an image that was crawled a
million times costs no more to compare than one that was crawled once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellscope.operators.components import connected_components, spanning_edges
from tellscope.operators.hamming import find_near_pairs
from tellscope.operators.joins import join_lookup
from tellscope.operators.ranking import number_rows
from tellscope.runtime import materialize
from tellscope.study import SPLIT_COLUMNS

_SPLIT_BITS = {column: 1 << i for i, column in enumerate(sorted(SPLIT_COLUMNS))}

# A neighbour is packed into a bigint: its path's rank in this many low bits, its distance above.
_PLACE_BITS = 56


def with_near_duplicates(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Add statistics on each image's near duplicates: other rows within `max_distance` bits.

    `hashed_df` must have unique `image_path`s, `source_dataset`, `hash` and the split columns.
    Adds the counts `near_copies` and `other_source_copies`; `nearest_path` and `nearest_distance`,
    with ties broken by smallest path and null if there is no near duplicate; and `leaking_splits`,
    the split columns in which this image is held out while a near duplicate is in train.
    """
    numbered_df = materialize(number_rows(hashed_df, [], ["image_path"]))
    group_keys = ["hash", "source_dataset"]
    train_mask = " + ".join(
        f"if({column} = 'train', {bit}, 0)" for column, bit in _SPLIT_BITS.items()
    )
    hash_groups_df = materialize(
        numbered_df.groupBy(*group_keys).agg(
            F.count("*").alias("size"),
            F.expr(f"bit_or({train_mask}) AS trains"),
            F.min("place").alias("first"),
        )
    )
    # Spark limits each partition to two rows per group before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("place"))
    first_two_df = numbered_df.select(
        *group_keys, "place", row_number.alias("turn")
    ).filter("turn <= 2")
    first_two_df = first_two_df.groupBy(*group_keys).agg(
        F.min("place"), F.expr("max(if(turn = 2, place, NULL))")
    )

    packed_neighbour = f"shiftleft(bigint(distance), {_PLACE_BITS}) + other.first"
    is_other_source = "NOT one.source_dataset <=> other.source_dataset"
    neighbour_stats = find_near_pairs(hash_groups_df, max_distance).groupBy(
        "one.hash", "one.source_dataset"
    )
    neighbour_stats = neighbour_stats.agg(
        F.expr("sum(other.size) - 1 AS near_copies"),
        F.expr(f"sum(if({is_other_source}, other.size, 0)) AS other_source_copies"),
        F.expr("bit_or(other.trains) AS trains"),
        F.expr(
            f"min(if(one.first != other.first, {packed_neighbour}, NULL)) AS outside"
        ),
    ).join(first_two_df.toDF(*group_keys, "first", "second"), group_keys)

    packed_nearest = "least(outside, if(place = first, second, first))"
    leak_exprs = ", ".join(
        f"if({column} IN ('val', 'test') AND (trains & {bit}) != 0, '{column}', NULL)"
        for column, bit in _SPLIT_BITS.items()
    )
    count_columns = "near_copies", "other_source_copies"
    annotated_df = join_lookup(
        numbered_df, materialize(neighbour_stats), group_keys, "inner"
    ).selectExpr(
        *hashed_df.columns,
        *count_columns,
        f"{packed_nearest} & {(1 << _PLACE_BITS) - 1} AS place",
        f"int(shiftright({packed_nearest}, {_PLACE_BITS})) AS nearest_distance",
        f"array_compact(array({leak_exprs})) AS leaking_splits",
    )
    path_lookup_df = numbered_df.selectExpr("place", "image_path AS nearest_path")
    return join_lookup(annotated_df, path_lookup_df, ["place"], "left").select(
        *hashed_df.columns,
        *count_columns,
        "nearest_path",
        "nearest_distance",
        "leaking_splits",
    )


def leak_counts(annotated_df: DataFrame) -> DataFrame:
    """Count the `held_out` images per split column, and how many of them are `leaking`."""
    count_exprs = [
        f"struct('{column}' AS split_column, count_if({column} IN ('val', 'test')) AS held_out,"
        f" count_if(array_contains(leaking_splits, '{column}')) AS leaking)"
        for column in SPLIT_COLUMNS
    ]
    return annotated_df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        F.inline("counts")
    )


def with_duplicate_groups(hashed_df: DataFrame, max_distance: int) -> DataFrame:
    """Add each image's `group_size` and the `kept_path` of its group's canonical image.

    Groups are the connected components of the graph linking hashes within `max_distance` bits.
    The canonical image has the most `pixels`, with ties broken by smallest path.
    """
    best_image = F.expr("min(struct(-pixels AS fewness, image_path)) AS best")
    hash_groups_df = materialize(
        hashed_df.groupBy("hash").agg(F.count("*").alias("size"), best_image)
    )
    pairs_df = find_near_pairs(hash_groups_df.select("hash"), max_distance).filter(
        "one.hash > other.hash"
    )
    edges_df = spanning_edges(
        pairs_df.selectExpr("one.hash AS node", "other.hash AS root")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "hash")
    members_df = hash_groups_df.join(components_df, "hash", "left").withColumn(
        "root", F.coalesce("root", "hash")
    )
    groups_df = members_df.groupBy("root").agg(
        F.expr("min(best).image_path AS kept_path"), F.sum("size").alias("group_size")
    )
    group_lookup_df = join_lookup(
        members_df.select("hash", "root"), groups_df, ["root"], "inner"
    ).drop("root")
    return join_lookup(hashed_df, group_lookup_df, ["hash"], "inner")


def shared_groups(grouped_df: DataFrame) -> DataFrame:
    """Count the duplicate groups shared by each pair of sources with images in common."""
    return (
        grouped_df.filter("group_size > 1")
        .groupBy("kept_path")
        .agg(F.sort_array(F.collect_set("source_dataset")).alias("sources"))
        .groupBy("sources")
        .count()
        .select("*", F.explode("sources").alias("source_dataset"))
        .select("*", F.explode("sources").alias("other_source"))
        .filter("source_dataset < other_source")
        .groupBy("source_dataset", "other_source")
        .agg(F.sum("count").alias("shared_groups"))
    )
