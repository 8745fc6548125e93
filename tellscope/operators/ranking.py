"""Exact ranking within groups of any size.

A window over a group puts the whole group into one task. To avoid that, each group is split into
*buckets* that follow its sort order. Rows are ranked within their bucket, and a running total of
bucket sizes offsets that to their rank in the group. Only that total is a window over the whole
group, and it has one row per bucket, so it scales with cluster size rather than data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.operators.joins import broadcast_if_small, shuffle_parallelism
from tellscope.runtime import materialize

BUCKET_COLUMN = "_slice"


def bucket_by_hash(df: DataFrame, hash_column: str) -> DataFrame:
    """Bucket rows by the leading bits of a uniform 64-bit hash, without scanning the data."""
    bucket_bits = shuffle_parallelism(df).bit_length() + 3
    return df.withColumn(BUCKET_COLUMN, F.shiftright(hash_column, 64 - bucket_bits))


def bucket_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bucket rows by sampled range boundaries, which balances unevenly distributed values.

    Each evaluation resamples the boundaries, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*columns).withColumn(
        BUCKET_COLUMN, F.spark_partition_id()
    )


def rank_bucketed_rows(
    bucketed_df: DataFrame,
    group_keys: Sequence[str],
    order_columns: Sequence[str],
    *,
    weight: str = "1",
    wanted: Column | str = "true",
    catalog_sized: bool = False,
) -> DataFrame:
    """Add `place`, the inclusive running row count within the group, and the group's `total`.

    A row counts `weight` times and so covers the rank range (`before`, `place`]. `wanted` is a
    predicate on the group keys, `before`, `place` and `total` that tests whether such a range
    contains a rank of interest. It first prunes whole buckets, so only the rows of matching
    buckets are sorted.

    The bucket offsets are broadcast if they are measured to be small, or if `catalog_sized`
    declares only a few groups per catalog source, making their size independent of the data.
    """
    bucket_keys = ", ".join([*group_keys, BUCKET_COLUMN])
    join_key = f"struct({bucket_keys}) AS _cell"
    group_window = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    offsets_df = (
        bucketed_df.groupBy(*group_keys, BUCKET_COLUMN)
        .agg(F.expr(f"sum({weight}) AS size"))
        .selectExpr(
            "*",
            f"sum(size) OVER ({group_window} ORDER BY {BUCKET_COLUMN}) - size AS before",
            f"sum(size) OVER ({group_window}) AS total",
        )
        .selectExpr("*", "before + size AS place")
        .filter(wanted)
        .selectExpr(join_key, "before", "total")
    )
    offsets_df = (
        F.broadcast(offsets_df) if catalog_sized else broadcast_if_small(offsets_df)[0]
    )
    running_window = f"PARTITION BY {bucket_keys} ORDER BY {', '.join(order_columns)} ROWS UNBOUNDED PRECEDING"
    return (
        bucketed_df.selectExpr("*", join_key)
        .join(offsets_df, "_cell")
        .selectExpr(
            "* EXCEPT (before)",
            f"before + sum({weight}) OVER ({running_window}) AS place",
        )
        .selectExpr("*", f"place - {weight} AS before")
        .filter(wanted)
        .drop("_cell", BUCKET_COLUMN, "before")
    )


def number_rows(
    df: DataFrame, group_keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number `place` and the `total` per group. The order must have no ties."""
    return rank_bucketed_rows(
        materialize(bucket_by_range(df, [*group_keys, *order_columns])),
        group_keys,
        order_columns,
    )


def running_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    order_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Add each count column's group total (`_total`) and exclusive running sum (`_before`)."""
    bucketed_df = materialize(bucket_by_range(df, [*group_keys, order_column]))
    bucket_keys = [*group_keys, BUCKET_COLUMN]
    group_window, bucket_window = (
        f"PARTITION BY {', '.join(keys)}" for keys in (group_keys, bucket_keys)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*[F.sum(c).alias(c) for c in count_columns])
        .selectExpr(
            *bucket_keys,
            *[
                f"sum({c}) OVER ({group_window} ORDER BY {BUCKET_COLUMN}) - {c} AS {c}_before"
                for c in count_columns
            ],
            *[f"sum({c}) OVER ({group_window}) AS {c}_total" for c in count_columns],
        )
    )
    running_window = f"{bucket_window} ORDER BY {order_column} ROWS UNBOUNDED PRECEDING"
    running_sums = {
        f"{c}_before": F.expr(f"{c}_before + sum({c}) OVER ({running_window}) - {c}")
        for c in count_columns
    }
    return bucketed_df.join(offsets_df.hint("merge"), bucket_keys).withColumns(
        running_sums
    )


def exact_medians(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the count (`total`) and exact `median` of each group's non-null values."""
    counts_df = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*group_keys, value_column)
        .count()
    )
    # The midpoint falls within one value's rank range, or on the boundary between two values.
    middle_values_df = rank_bucketed_rows(
        materialize(bucket_by_range(counts_df, [*group_keys, value_column])),
        group_keys,
        [value_column],
        weight="count",
        wanted="total BETWEEN 2 * before AND 2 * place",
    )
    return middle_values_df.groupBy(*group_keys).agg(
        F.max("total").alias("total"), F.avg(value_column).alias("median")
    )
