"""Input table definitions: names, schemas and producers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.errors import DataCheckError
from tellscope.functions.text import strip_to_null
from tellscope.study import CONFUSION_COUNTS, METADATA_SPLITS, METRICS, SPLIT_COLUMNS


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and types. `optional` columns may be missing from its files."""

    name: str
    made_by: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def path(self, folder: str) -> str:
        """Return the table's Parquet path in a folder of study tables."""
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"

    def require_columns(self, df: DataFrame) -> None:
        """Raise `DataCheckError` if `df` is missing any required column."""
        missing = sorted(set(self.required) - set(df.columns))
        if missing:
            raise DataCheckError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Trim column names, check for required columns and cast to the declared types."""
        df = df.toDF(*[name.strip() for name in df.columns])
        self.require_columns(df)
        casts = {
            name: (
                _parse_column(name, target_type)
                if dtype == "string"
                else F.col(name).cast(target_type)
            )
            for name, dtype in df.dtypes
            if (target_type := self.columns.get(name, dtype)) != dtype
        }
        return df.withColumns(casts) if casts else df


def _parse_column(name: str, dtype: str) -> Column:
    """Cast a string column to `dtype`, returning null for invalid values.

    Integer types accept values such as "1.0", since spreadsheets export integers that way.
    """
    text = strip_to_null(name)
    if dtype in ("int", "bigint"):
        text = F.regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(dtype)


_LABELLED_IMAGE_COLUMNS = {
    "image_path": "string",
    "label": "int",
    "class_name": "string",
    "source_dataset": "string",
}
_RUN_COLUMNS = {"experiment": "string", "split_column": "string"}
_METRIC_COLUMNS = dict.fromkeys(METRICS, "double")

SOURCE_CATALOG = TableSchema(
    "source_catalog",
    "whoever sets up the study",
    {
        "source_dataset": "string",
        "folder": "string",
        "label": "int",
        "class_name": "string",
        "has_style_folders": "boolean",
        "trains_in": "string",
    },
)

FILE_LISTING = TableSchema(
    "file_listing",
    "a crawler or the list-files job",
    {
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
        "listed_at": "timestamp",
    },
    optional=("size_bytes", "modified_at", "listed_at"),
)

IMAGE_FILES = TableSchema(
    "image_files",
    "the ingest job",
    {"file_path": "string", "modified_at": "timestamp", "file_bytes": "binary"},
    optional=("modified_at",),
)

MANIFEST = TableSchema(
    "dataset_manifest",
    "the prepare-manifest job",
    {
        "row_index": "bigint",
        **_LABELLED_IMAGE_COLUMNS,
        **dict.fromkeys(SPLIT_COLUMNS, "string"),
    },
)

METADATA_FEATURES = TableSchema(
    "metadata_features",
    "the bias-check job",
    {
        **_LABELLED_IMAGE_COLUMNS,
        "dataset_version": "string",
        **dict.fromkeys(METADATA_SPLITS, "string"),
        "width": "int",
        "height": "int",
        "aspect_ratio": "double",
        "file_size_kb": "double",
        "log_file_size_kb": "double",
        "megapixels": "double",
        "channels": "int",
        "is_landscape": "int",
        "is_portrait": "int",
        "is_square": "int",
        "file_extension": "string",
    },
)

METADATA_RESULTS = TableSchema(
    "metadata_results",
    "the bias-check job",
    {
        "study_id": "bigint",
        "dataset_version": "string",
        **_RUN_COLUMNS,
        "target_name": "string",
        "model": "string",
        "train_size": "bigint",
        "test_size": "bigint",
        **_METRIC_COLUMNS,
        "importances": "array<struct<feature:string,importance:double>>",
    },
)

MODEL_SCORES = TableSchema(
    "model_scores",
    "an external trainer",
    {
        **_RUN_COLUMNS,
        "phase": "string",
        "epoch": "int",
        "image_path": "string",
        "label": "int",
        "logit": "float",
    },
)

SOURCE_SCORES = TableSchema(
    "source_scores",
    "a source classifier",
    {
        "image_path": "string",
        "study_id": "bigint",
        "dataset_version": "string",
        "source_dataset": "string",
        "probabilities": "array<double>",
    },
)

PREDICTIONS = TableSchema(
    "predictions",
    "the train job",
    {
        **_LABELLED_IMAGE_COLUMNS,
        **_RUN_COLUMNS,
        "y_true": "int",
        "y_pred": "int",
        "y_proba_art": "double",
    },
)

PREDICTION_BATCHES = TableSchema(
    "prediction_batches",
    "an external trainer",
    {**PREDICTIONS.columns, "batch_id": "bigint", "saved_at": "timestamp"},
)

EPOCH_HISTORY = TableSchema(
    "epoch_history",
    "the train job",
    {
        **_RUN_COLUMNS,
        "attempt": "int",
        "epoch": "int",
        "train_loss": "double",
        "val_loss": "double",
        **{f"val_{metric}": "double" for metric in METRICS},
    },
    optional=("attempt",),
)

EXPERIMENT_RESULTS = TableSchema(
    "experiment_results",
    "the train job",
    {
        "row_index": "bigint",
        "study_id": "bigint",
        **_RUN_COLUMNS,
        "model": "string",
        "image_size": "int",
        "batch_size": "int",
        "train_size": "bigint",
        "val_size": "bigint",
        "test_size": "bigint",
        "best_epoch": "int",
        "test_loss": "double",
        **_METRIC_COLUMNS,
        **dict.fromkeys(CONFUSION_COUNTS, "bigint"),
    },
    optional=(
        "row_index",
        "study_id",
        "model",
        "image_size",
        "batch_size",
        "train_size",
    ),
)
