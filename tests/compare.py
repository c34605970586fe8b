"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(capture: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``capture``."""
    connection = duckdb.connect()
    for table in Path(capture).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as plain tuples."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column of ``df`` in ascending order."""
    return sorted(value for (value,) in collect_rows(df.select(column)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    left = Counter(map(_to_hashable, actual))
    right = Counter(map(_to_hashable, expected))
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (left - right, right - left)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra rows: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def collect_sql_rows(capture: str, sql: str) -> list[tuple]:
    """Run ``sql`` against ``capture`` in DuckDB and return the rows."""
    with connect(capture) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, capture: str, sql: str) -> None:
    """Assert that ``sql`` over ``capture`` returns a non-empty result with the same schema and rows as ``df``."""
    with connect(capture) as connection:
        relation = connection.sql(sql)
        types = [DUCKDB_TYPES[str(type_)] for type_ in relation.types]
        expected = relation.fetchall()
        assert df.dtypes == list(zip(relation.columns, types, strict=True))
    assert expected, "an empty result would prove nothing"
    assert_same_rows(collect_rows(df), expected)


def _to_hashable(row: tuple) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(one: object, other: object) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else one == other
    )
