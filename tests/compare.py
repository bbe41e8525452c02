"""Helpers for comparing Spark results with DuckDB query results."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertide.sources import feeds


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the feeds in ``data_dir``."""
    with duckdb.connect() as connection:
        for feed in feeds.SCHEMAS:
            path = Path(feeds.feed_path(data_dir, feed))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(feed)
        return connection.sql(statement).to_arrow_table()


def collect_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, including row order if it is sorted."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _columns(actual) == _columns(expected)
    is_sorted = re.search(r"^ORDER BY .*\n(LIMIT \d+\n)?\Z", statement, re.MULTILINE)
    assert_same_rows(collect_rows(actual), collect_rows(expected), bool(is_sorted))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-7)
    return got == wanted
