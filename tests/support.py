"""Shared test helpers for collecting results, comparing rows and inspecting query plans."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.operators.frames import create_local_dataframe


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps normalized to UTC."""
    return _normalize_value(df.toArrow().to_pylist())


def collect_sorted_tuples(df: DataFrame, *names: str) -> list[tuple]:
    """Collect the named columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*names) if names else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression on a ``value`` column of the inputs, returning results in input order."""
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(2)
    return [
        result for _, result in collect_sorted_tuples(df.select("position", expression))
    ]


def run_duckdb_sql(data_dir: str | Path, statement: str) -> list[dict]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return _normalize_value(connection.sql(statement).to_arrow_table().to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(got, wanted), f"{got} differs from {wanted}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (True, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (True, float(f"{value:.9g}"))
    return (value is not None, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _is_close(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
