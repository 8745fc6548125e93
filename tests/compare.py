"""Helpers for comparing tables, ignoring row order and small floating-point differences."""

import math
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(sql).arrow())


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, optionally selecting `columns` first."""
    rows = collect_dicts(df.selectExpr(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same tuples, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_query_plan(df) -> str:
    """Return the query plan as printed by `explain("formatted")`."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as the SQL query result."""
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert_same_rows(*rows)


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive/negative pair."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def hamming_distance(left: int, right: int) -> int:
    """Return the number of bits that differ between two signed 64-bit integers."""
    return ((left ^ right) % 2**64).bit_count()


def brute_force_hash_groups(hashes: dict, max_distance: int) -> dict:
    """Map each name to its connected component, linking hashes within `max_distance` bits."""
    groups = {name: {name} for name in hashes}
    for left, right in combinations(hashes, 2):
        if (
            right not in groups[left]
            and hamming_distance(hashes[left], hashes[right]) <= max_distance
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 9))
    return (0, 0) if value is None else (2, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
