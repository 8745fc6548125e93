"""Write preprocessed classifier inputs for training outside this library.

The tables store each crop losslessly in `pixels`; `operators.images.with_tensor` converts that
column to the normalised tensor.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellscope.operators import images
from tellscope.plans.dataset import write_readable
from tellscope.sources.layouts import IMAGE_FILES
from tellscope.sources.tables import read_table
from tellscope.study import SEED


def preprocess_images(spark: SparkSession, images_path: str, output: str) -> DataFrame:
    """Write each image's center crop to `evaluation_views.parquet` and return the crops."""
    files = read_table(spark, images_path, IMAGE_FILES).select(
        "file_path", "file_bytes"
    )
    return write_readable(images.evaluation_views(files), output, "evaluation_views")


def augment_images(
    spark: SparkSession,
    images_path: str,
    output: str,
    epochs: Sequence[int],
    seed: int = SEED,
) -> DataFrame:
    """Write one crop per image and epoch to `augmented_views.parquet` and return the crops."""
    files = read_table(spark, images_path, IMAGE_FILES).select(
        "file_path", "file_bytes"
    )
    return write_readable(
        images.augmented_views(files, epochs, seed), output, "augmented_views"
    )
