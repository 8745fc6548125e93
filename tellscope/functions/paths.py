"""Column expressions for parsing and building image paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellscope.functions.text import strip_to_null
from tellscope.study import IMAGE_EXTENSIONS

# Output path of a standardized image, formatted with its source and manifest row index.
STANDARDIZED_PATH_FORMAT = "data/standardized/%s/%05d.jpg"
STANDARDIZED_FOLDER = STANDARDIZED_PATH_FORMAT.partition("%")[0]


def file_name(path: Column | str) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def extension(path: Column | str) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    name = file_name(path)
    return F.when(
        name.contains("."), F.lower(F.substring_index(name, ".", -1))
    ).otherwise("")


def has_image_extension(path: Column | str) -> Column:
    """Check whether the path has an image extension, ignoring case."""
    suffix = F.lower(F.substring_index(path, ".", -1))
    return suffix.isin(*IMAGE_EXTENSIONS) & F.contains(path, F.lit("."))


def artist(path: Column | str) -> Column:
    """Extract the lowercase artist from a file named `<artist>_<title>.<suffix>`.

    Falls back to the file stem if there is no artist part, so the row still has a grouping key.
    """
    stem = F.regexp_replace(F.lower(file_name(path)), r"\.[^.]*\z", "")
    return F.coalesce(strip_to_null(F.substring_index(stem, "_", 1)), stem)


def extract_split_and_style(path: Column | str) -> tuple[Column, Column]:
    """Extract (split, style) from `train/<style>`, falling back to `test/<style>`, then nulls."""
    components = F.split(F.lower(path), "/")
    split = F.when(F.array_contains(components, "train"), "train").when(
        F.array_contains(components, "test"), "test"
    )
    return split, F.get(components, F.array_position(components, split).cast("int"))


def to_absolute_path(path: Column, root: str) -> Column:
    """Resolve `path` against `root`, leaving absolute paths unchanged."""
    prefix = F.lit(root.rstrip("/") + "/")
    return F.when(path.startswith("/"), path).otherwise(F.concat(prefix, path))


def to_relative_path(path: Column, root: str) -> Column:
    """Strip the `root` prefix from `path`, if present."""
    prefix = root.rstrip("/") + "/"
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)


def standardized_path(source: Column, row_index: Column) -> Column:
    """Return the standardized image path for a manifest row, or null if `source` is null."""
    return F.when(
        source.isNotNull(), F.format_string(STANDARDIZED_PATH_FORMAT, source, row_index)
    )
