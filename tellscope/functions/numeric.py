"""Helpers for numeric columns that may contain null, NaN or infinite values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(*col_names: str) -> Column:
    """Return true if no column is null, NaN or infinite, otherwise false or null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.expr(
        " AND ".join(f"abs(double({name})) < double('inf')" for name in col_names)
    )


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.when(all_finite(col_name), F.expr(f"double({col_name})"))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.expr(f"nanvl({col_name}, NULL)")


def round_columns(col_names: Iterable[str], decimals: int) -> dict[str, Column]:
    """Return a `withColumns` mapping that rounds each column half to even."""
    return {name: F.bround(name, decimals) for name in col_names}
