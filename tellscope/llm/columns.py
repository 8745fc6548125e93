"""Column expressions shared by several operators."""

import uuid
from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is reused or nested in lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_pushdown_barrier(df: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """Add an expensive `value` as a temporary column that is evaluated once per row.

    Returns the DataFrame and the column's unique name. The value is wrapped in a generator because
    predicate pushdown would inline a plain projection into every downstream filter on it.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, F.inline(F.array(F.struct(value.alias(temp_col))))),
        temp_col,
    )


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from `derive_columns(value)` to `df`, evaluating `value` once per row."""
    barrier_df, temp_col = with_pushdown_barrier(df, value)
    return barrier_df.withColumns(dict(derive_columns(F.col(temp_col)))).drop(temp_col)
