"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StringType

from tellscope.functions.text import quoted
from tellscope.runtime import estimate_size_bytes, materialize, union_all

_ROWS_PER_SALT = 1000

# Size estimates are based on compressed files; rows in memory can be this many times larger.
_COMPRESSION_RATIO = 20


def broadcast_if_small(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return `df`, hinted for broadcast if it fits the session's threshold, and whether it fits.

    The optimizer cannot know that an aggregate of a huge table is tiny, and adaptive query
    execution (AQE) finds out only after shuffling the other side of the join. A table whose
    estimate exceeds the threshold is therefore materialized and measured.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    size_bytes = estimate_size_bytes(df) * _COMPRESSION_RATIO
    if size_bytes > threshold:
        df = materialize(df)
        row_bytes_sql = " + ".join(_field_bytes(field) for field in df.schema)
        size_bytes = df.selectExpr(f"sum(8 + {row_bytes_sql})").first()[0] or 0
    return (F.broadcast(df), True) if size_bytes <= threshold else (df, False)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table with unique keys: a broadcast join if it is small, else salted."""
    lookup_df, is_small = broadcast_if_small(lookup_df)
    return (
        df.join(lookup_df, list(keys), how)
        if is_small
        else join_salted(df, lookup_df, keys, how)
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table with unique keys, salting hot keys to spread them across tasks.

    With n tasks, only the n most frequent keys can exceed one task's share of the rows. So n
    bounds both the broadcast list of hot keys and the replicas of each hot key's lookup row.
    """
    keys = list(keys)
    num_tasks = shuffle_parallelism(df)
    hot_keys_df = F.broadcast(
        df.groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {_ROWS_PER_SALT}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(num_tasks)
        .withColumn("_salts", F.expr(f"least(_salts, {num_tasks})"))
    )
    # The content hash spreads distinct rows, and the input partition ID spreads duplicates.
    # Unlike a random salt, both are deterministic when a failed task is retried.
    hash_columns_sql = ", ".join(
        quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    row_hash_sql = f"bigint(hash({hash_columns_sql})) + spark_partition_id()"
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt_sql = (
        f"coalesce(pmod({row_hash_sql}, if({has_null_key}, {num_tasks}, _salts)), 0)"
    )
    all_salts_sql = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    left_df = df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"{salt_sql} AS _salt"
    )
    right_df = lookup_df.join(hot_keys_df, keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"{all_salts_sql} AS _salt"
    )
    return left_df.join(right_df.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_repartitioned(
    large_df: DataFrame, small_df: DataFrame, key: str, min_partitions: int = 1
) -> DataFrame:
    """Inner join on a nearly unique key, using at least `min_partitions` partitions.

    The partition count is a multiple of the core count. Use this for rows that are expensive to
    process downstream, where AQE would coalesce partitions by byte size. `large_df` is the
    streamed side of a shuffle hash join, so it is neither sorted nor spilled.
    """
    num_cores = large_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(
        max(min_partitions, shuffle_parallelism(large_df)) / num_cores
    )
    small_df = small_df.repartition(num_partitions, key).hint("shuffle_hash")
    return large_df.repartition(num_partitions, key).join(small_df, key)


def anti_join(df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `excluded_df`."""
    unmatched_df = join_lookup(
        df, excluded_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unmatched_df.select(*map(quoted, df.columns))


def upsert_by_key(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, replacing all existing rows for each matching key."""
    return union_all([anti_join(existing_df, updates_df, keys), updates_df])


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    version_column: str,
    key_filter_df: DataFrame | None = None,
) -> DataFrame:
    """Return each key's rows with the highest integer `version_column`; null ranks lowest.

    If `key_filter_df` is given, only its keys are checked and all other rows pass through. As long
    as it has few keys, `df` is not shuffled, regardless of its own key cardinality.
    """
    versioned_df = df.withColumn(
        "_version", F.coalesce(F.col(version_column), F.lit(-(1 << 63)))
    )
    candidates_df = versioned_df.select(*keys, "_version")
    keep_condition = "_version = _newest"
    if key_filter_df is not None:
        candidates_df = join_lookup(
            candidates_df, key_filter_df.select(*keys).distinct(), keys, "left_semi"
        )
        keep_condition += " OR _newest IS NULL"
    max_versions_df = candidates_df.groupBy(*keys).agg(
        F.max("_version").alias("_newest")
    )
    return (
        join_lookup(versioned_df, max_versions_df, keys, "left")
        .filter(keep_condition)
        .select(*map(quoted, df.columns))
    )


def shuffle_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = df.sparkSession
    return max(
        spark._jconf.numShufflePartitions(), spark.sparkContext.defaultParallelism
    )


def _field_bytes(field) -> str:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return "8"
    name = quoted(field.name)
    value_sql = (
        name
        if isinstance(field.dataType, (StringType, BinaryType))
        else f"string({name})"
    )
    return f"8 + coalesce(octet_length({value_sql}), 0)"
