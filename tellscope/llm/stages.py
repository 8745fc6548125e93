"""Checkpoint pipeline stages so that an interrupted run can resume."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tellscope.sources import files
from tellscope.sources.tables import write_table


def run_stage(
    df: DataFrame, stage: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Return `stage(df)` from the Parquet checkpoint at `path`, computing it if missing or stale.

    `df` must be a plain file scan. A marker file, written last, stores a fingerprint of the input
    files' paths, sizes and modification times. Partially written output or changed input triggers
    a recompute, which in turn invalidates all downstream stages.
    """
    spark = df.sparkSession
    marker_path = f"{path}/_MADE_FROM"
    fingerprint = _describe_files(df).encode()
    if (
        files.exists(spark, marker_path)
        and files.read_bytes(spark, marker_path) == fingerprint
    ):
        return spark.read.parquet(path)
    result_df = write_table(stage(df), path)
    files.write_bytes(spark, marker_path, fingerprint)
    return result_df


def _describe_files(df: DataFrame) -> str:
    """Return the input file count and a checksum of file metadata, without reading data columns."""
    metadata_columns = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    file_hashes_df = df.selectExpr(f"xxhash64({metadata_columns}) AS file").distinct()
    count, checksum = file_hashes_df.selectExpr("count(*)", "bit_xor(file)").first()
    return f"{count} files, checksum {checksum}\n"
