"""Helpers for comparing query results as multisets of rows."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(statement: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB on the tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            if table_path.stem in statement:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and small float differences."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert rows_match, f"found {found!r:.600}\nwanted {wanted!r:.600}"
    assert len(actual) == len(expected)


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-8)
    return type(found) is type(wanted) and found == wanted
