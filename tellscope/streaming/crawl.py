"""Streaming jobs that process a crawler's file listing while a download is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellscope.operators.listing import (
    RECORD_COLUMNS,
    filter_image_entries,
    with_record_columns,
)
from tellscope.runtime import union_all
from tellscope.sources.catalog import Catalog
from tellscope.sources.keyed_table import KeyedTable
from tellscope.streaming.sinks import append_to_files, deduplicate_stream, update_table
from tellscope.study import IMAGES_PER_SOURCE

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(modified_at) / 86400)))"


def stream_records(
    listing_df: DataFrame,
    catalog: Catalog,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate listed images and append their parsed, labelled records to `manifest_records`."""
    records_df = with_record_columns(
        deduplicate_stream(filter_image_entries(listing_df, catalog)), catalog
    )
    return append_to_files(
        records_df.select(*RECORD_COLUMNS), f"{output_dir}/manifest_records", interval
    )


def stream_arrivals(
    listing_df: DataFrame,
    catalog: Catalog,
    output_dir: str,
    interval: str | None = None,
    target_count: int = IMAGES_PER_SOURCE,
) -> DataFrame:
    """Maintain new and cumulative image counts per source and UTC day in `source_arrivals`.

    An image's arrival date comes from its earliest `modified_at`, so late data can move it earlier.
    """
    key_cols = ["source_dataset", "arrival_date"]
    table = KeyedTable(
        listing_df.sparkSession, f"{output_dir}/source_arrivals", keys=key_cols
    )

    def compute_totals(deltas_df: DataFrame) -> DataFrame:
        running_total = (
            "sum(new_images) OVER (PARTITION BY source_dataset ORDER BY arrival_date)"
        )
        return (
            deltas_df.groupBy(*key_cols)
            .agg(F.expr("sum(new_images) AS new_images"))
            .filter("new_images > 0")
            .withColumn("total_images", F.expr(running_total))
            .withColumn("enough", F.col("total_images") >= target_count)
        )

    def write_batch(deltas_df: DataFrame, batch_id: int) -> None:
        table.overwrite(compute_totals(union_all([deltas_df, table.read()])), batch_id)

    deltas_df = _compute_daily_deltas(listing_df, catalog)
    table.declare(compute_totals(deltas_df).schema)
    update_table(deltas_df, table, write_batch, interval)
    return table.read()


def _compute_daily_deltas(listing_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Emit +1 for each image's current arrival date and -1 for its previous one, if any.

    The streaming state holds each image's distinct dates with the timestamp of the micro-batch
    that added them, so both dates can be derived without a lookup in a table of all images.
    """
    images_df = filter_image_entries(
        listing_df.filter("modified_at IS NOT NULL"), catalog, "modified_at"
    )
    image_days_df = images_df.selectExpr(
        "image_path", "source_dataset", f"{_UTC_DAY} AS day"
    )
    previous_days = "filter(days, d -> d.batch_time != current_timestamp())"
    return (
        deduplicate_stream(image_days_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("image_path", "source_dataset")
        .agg(F.expr("collect_list(struct(day, batch_time)) AS days"))
        .selectExpr(
            "source_dataset",
            f"stack(2, array_min(days.day), 1L, array_min({previous_days}.day), -1L)"
            " AS (arrival_date, new_images)",
        )
        .filter("arrival_date IS NOT NULL")
    )
