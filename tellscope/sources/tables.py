"""Readers and writers for Parquet and CSV tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tellscope.functions.text import quoted
from tellscope.operators.ranking import number_rows
from tellscope.sources import files
from tellscope.sources.keyed_table import KeyedTable
from tellscope.sources.layouts import TableSchema

# Use RFC 4180 quoting and preserve whitespace and line endings within values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable: each file is read by a single task, so cap its size.
_CSV_ROWS_PER_FILE = 1_000_000


def resolve_table_path(
    spark: SparkSession, folder: str, table_schema: TableSchema
) -> str:
    """Resolve a table's path in a folder of study tables.

    Checks for the keyed table `<name>`, then `<name>.parquet`, then `<name>.csv`. Defaults to the
    Parquet path if none exists.
    """
    parquet_path = table_schema.path(folder)
    stem = parquet_path.removesuffix(".parquet")
    existing = (
        path
        for path in (stem, parquet_path, f"{stem}.csv")
        if files.exists(spark, path)
    )
    return next(existing, parquet_path)


def load(spark: SparkSession, folder: str, table_schema: TableSchema) -> DataFrame:
    """Load a study table's declared columns from `folder`. Plain Parquet is not validated."""
    path = resolve_table_path(spark, folder, table_schema)
    if not path.endswith(".parquet"):
        return read_table(spark, path, table_schema).to(
            StructType.fromDDL(table_schema.schema)
        )
    files.require_exists(spark, path, table_schema.made_by)
    return spark.read.schema(table_schema.schema).parquet(path)


def read_table(spark: SparkSession, path: str, table_schema: TableSchema) -> DataFrame:
    """Read a Parquet, keyed or CSV (`.csv` suffix) table and conform it to `table_schema`.

    Columns are matched by their trimmed names, and extra columns are preserved.
    """
    files.require_exists(spark, path, table_schema.made_by)
    if path.rstrip("/").lower().endswith(".csv"):
        df = _read_csv(spark, path, numbered="row_index" in table_schema.columns)
    elif (
        files.is_folder(spark, path)
        and (keyed_table := KeyedTable(spark, path)).exists()
    ):
        df = keyed_table.read()
    else:
        df = spark.read.parquet(path)
    return table_schema.conform(df)


def read_if_present(
    spark: SparkSession, path: str | None, table_schema: TableSchema
) -> DataFrame | None:
    """Call `read_table`, or return None if `path` is unset, missing or an empty folder."""
    if path and files.exists(spark, path) and not files.is_empty_folder(spark, path):
        return read_table(spark, path, table_schema)
    return None


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting any previous output, and return the table read back."""
    spark = frame.sparkSession
    _require_safe_overwrite(spark, path)
    frame.write.mode("overwrite").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV files, overwriting any previous output. Empty strings and nulls are equivalent."""
    _require_safe_overwrite(frame.sparkSession, path)
    writer = frame.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.options(quoteAll=True, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)


def _require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Refuse to overwrite data not written by Spark, to guard against mistyped paths."""
    spark_output_glob = "{_SUCCESS,_temporary,part-*}"
    if files.exists(spark, path) and not files.find_last_match(
        spark, path, spark_output_glob
    ):
        if not files.is_empty_folder(spark, path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )


def _read_csv(spark: SparkSession, path: str, numbered: bool) -> DataFrame:
    options = {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False}
    header = spark.read.options(**options).csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in header])
    df = spark.read.options(**options).schema(schema).csv(path)
    if not numbered or "row_index" in map(str.strip, header):
        return df
    indexed_df = df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_line": F.monotonically_increasing_id(),
        }
    )
    return number_rows(indexed_df, [], ["_file", "_line"]).selectExpr(
        "place - 1 AS row_index", *map(quoted, header)
    )
