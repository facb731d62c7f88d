"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql).arrow())


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return a Counter of row tuples, with floats rounded to nine decimal places."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = (
        Counter(expected) if isinstance(expected, list) else to_multiset(expected)
    )
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows such as {unexpected[:3]}, {len(missing)} missing such as {missing[:3]}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]
