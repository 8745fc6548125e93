"""Derive features from technical image metadata, encode them for models, and profile them."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellscope.functions import paths
from tellscope.functions.numeric import all_finite, finite_or_null
from tellscope.functions.text import translate
from tellscope.operators.ranking import exact_medians, number_rows
from tellscope.runtime import collect_bounded, create_literal_df, union_all
from tellscope.study import NUMERIC_FEATURES, VERSIONS

FEATURE_COLUMNS = (*NUMERIC_FEATURES, "file_extension")
FLAG_PREFIX = "file_extension_"

# Each extension adds a column to the feature matrix. More than this indicates corrupt data.
MAX_EXTENSIONS = 10_000

_PROFILE_KEYS = ["dataset_version", "source_dataset", "class_name"]
_PROFILED_COLUMNS = ("width", "height", "aspect_ratio", "file_size_kb", "megapixels")

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_RANK_ACCURACY = 1000


def with_features(df: DataFrame, path_col: str) -> DataFrame:
    """Derive `FEATURE_COLUMNS` from `width`, `height`, `channels`, `size_bytes` and a path."""
    formulas = {
        "aspect_ratio": "width / height",
        "file_size_kb": "size_bytes / 1024",
        "log_file_size_kb": "log1p(size_bytes / 1024)",
        "megapixels": "bigint(width) * height / 1000000",
        "is_landscape": "int(width > height)",
        "is_portrait": "int(width < height)",
        "is_square": "int(width = height)",
    }
    derived_cols = {name: F.expr(formula) for name, formula in formulas.items()}
    return df.withColumns({**derived_cols, "file_extension": paths.extension(path_col)})


def filter_finite_rows(features: DataFrame) -> DataFrame:
    """Keep only rows in which every numeric feature is finite."""
    return features.filter(all_finite(*NUMERIC_FEATURES))


def distinct_finite_rows(features: DataFrame, *columns: str) -> DataFrame:
    """Select the image path, version and `columns` from `filter_finite_rows` and deduplicate."""
    return (
        filter_finite_rows(features)
        .select("image_path", "dataset_version", *columns)
        .distinct()
    )


def extensions_by_version(features: DataFrame) -> dict[str, list[str]]:
    """Return each dataset version's non-null file extensions in ascending order."""
    pairs_df = features.select("dataset_version", "file_extension").distinct()
    extensions = defaultdict(set)
    for version, extension in collect_bounded(
        pairs_df, MAX_EXTENSIONS, "file extensions"
    ):
        extensions[version].add(extension)
    return {
        version: sorted(extensions[version] - {None}) for version in sorted(extensions)
    }


def model_inputs(extensions: Sequence[str]) -> dict[str, Column]:
    """Return model input columns by name: numeric features first, then one-hot extension flags."""
    extension = F.col("file_extension")
    return {
        **{name: F.expr(f"double({name})") for name in NUMERIC_FEATURES},
        **{FLAG_PREFIX + e: extension.eqNullSafe(e).cast("double") for e in extensions},
    }


def with_feature_matrix(
    features: DataFrame, extensions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a `features` array column with each version's `feature_names` in its metadata."""
    inputs = {version: model_inputs(values) for version, values in extensions.items()}
    arrays = {
        version: F.array(*columns.values()) for version, columns in inputs.items()
    }
    metadata = {
        "feature_names": {version: list(columns) for version, columns in inputs.items()}
    }
    matrix = translate(F.col("dataset_version"), arrays).cast("array<double>")
    return features.select("*", matrix.alias("features", metadata=metadata))


def feature_names(features: DataFrame) -> DataFrame:
    """Return the feature name at each 0-based `position` of each version's `features` array."""
    pairs_df = features.select("dataset_version", "file_extension").distinct()
    numeric_features = F.posexplode(F.lit(list(NUMERIC_FEATURES))).alias(
        "position", "feature"
    )
    extensions_df = pairs_df.filter("file_extension IS NOT NULL")
    flags_df = number_rows(
        extensions_df, ["dataset_version"], ["file_extension"]
    ).selectExpr(
        "dataset_version",
        f"int(place + {len(NUMERIC_FEATURES) - 1}) AS position",
        f"concat('{FLAG_PREFIX}', file_extension) AS feature",
    )
    versions_df = pairs_df.select("dataset_version").distinct()
    return versions_df.select("dataset_version", numeric_features).unionByName(flags_df)


def source_profile(features: DataFrame) -> DataFrame:
    """Compute the image count and exact medians of five measures per version, source and class."""
    # Every image gets the dummy measure `image`, so its total is the image count.
    images_df = (
        _profiled_rows(features, "image_path")
        .distinct()
        .withColumn("image", F.lit(0.0))
    )
    values_df = images_df.unpivot(
        _PROFILE_KEYS, ["image", *_PROFILED_COLUMNS], "measure", "value"
    )
    medians_df = exact_medians(values_df, [*_PROFILE_KEYS, "measure"], "value")
    return medians_df.groupBy(*_PROFILE_KEYS).agg(
        F.expr("max(total) AS image_count"),
        *[
            F.expr(f"max(if(measure = '{m}', median, NULL)) AS median_{m}")
            for m in _PROFILED_COLUMNS
        ],
    )


def estimate_source_profile(features: DataFrame) -> DataFrame:
    """Approximate the `source_profile` medians in a single scan, without deduplicating rows."""
    median_exprs = [
        F.expr(f"percentile_approx({name}, 0.5, {_RANK_ACCURACY}) AS median_{name}")
        for name in _PROFILED_COLUMNS
    ]
    groups = _profiled_rows(features).groupBy(*_PROFILE_KEYS)
    return groups.agg(F.expr("count(*) AS row_count"), *median_exprs)


def standardization_effect(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's range and distinct count before and after standardization."""
    values_df = (
        filter_finite_rows(features)
        .filter(F.col("dataset_version").isin(*VERSIONS))
        .unpivot(["dataset_version"], list(NUMERIC_FEATURES), "feature", "value")
        .distinct()
    )
    all_features_df = create_literal_df(
        features.sparkSession, [(name,) for name in NUMERIC_FEATURES], "feature string"
    )
    agg_exprs = [
        F.expr(
            f"{function}(if(dataset_version = '{version}', value, NULL)) AS {version}_{name}"
        )
        for version in VERSIONS
        for name, function in {"min": "min", "max": "max", "values": "count"}.items()
    ]
    return (
        union_all([values_df, all_features_df])
        .groupBy("feature")
        .agg(*agg_exprs)
        .withColumn(
            "made_constant", F.expr("original_values > 1 AND standardized_values = 1")
        )
    )


def _profiled_rows(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    measures = [finite_or_null(name).alias(name) for name in _PROFILED_COLUMNS]
    labeled_df = features.filter(
        "source_dataset IS NOT NULL AND class_name IS NOT NULL"
    )
    return labeled_df.select(*passthrough_cols, *_PROFILE_KEYS, *measures)
