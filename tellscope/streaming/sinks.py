"""Streaming sinks with exactly-once writes across restarts."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tellscope.runtime import is_local
from tellscope.sources.files import qualify_path
from tellscope.sources.keyed_table import KeyedTable

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


def append_to_files(
    df: DataFrame, path: str, interval: str | None, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Append the stream to a Parquet table. The sink's metadata log ensures exactly-once writes."""
    writer = df.writeStream.format("parquet").option("path", path)
    _run_query(df.sparkSession, writer.partitionBy(*partition_by), path, interval)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def update_table(
    updates_df: DataFrame,
    table: KeyedTable,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> None:
    """Call `write_batch(batch_df, batch_id)` for each micro-batch not yet committed to `table`.

    The callback must make exactly one commit to `table` for that batch ID.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be consumed so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        write_if_uncommitted
    )
    _run_query(table.spark, writer, table.path, interval)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    A streaming `dropDuplicates` has no map-side combine, so millions of copies of a row would all
    be shuffled to one task. Deduplicating each Arrow batch first avoids that skew.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def _get_default_settings(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the streaming defaults, which apply unless the session overrides them."""
    # Without watermarks the state grows with the data, so keep it on disk rather than on the heap.
    settings = {
        f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if is_local(spark) and qualify_path(spark, path).startswith("file:"):
        # On a local disk the default manager spawns several processes for every file it commits.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = manager_class
    return settings


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = _get_default_settings(spark, path)
    # A query copies the session config on start, so the config can be restored right afterwards.
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        query = (
            writer.option("checkpointLocation", f"{path}.progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
