"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_QUERIES = 6


@contextmanager
def started_together(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Callable],
    spark: SparkSession,
    data_dir: str,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the queries matching the ``name`` parameters of the module's selected tests and yield their futures.

    Queries run concurrently because a single query leaves most cores idle.
    """
    module_items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    selected_names = {item.callspec.params.get("name") for item in module_items}
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    try:
        yield {
            name: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
            for name, query in queries.items()
            if name in selected_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(actual.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, normalized types and rows match, ignoring column and row order.

    Floating-point values are compared with a tolerance; all other values must match exactly.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert _normalized_types(actual) == _normalized_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns),
        _sorted_rows(expected, sort_columns),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} instead of {expected_row}"


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _normalized_types(rows: pa.Table) -> dict[str, str]:
    """Return column types without integer width or decimal precision, which Spark and DuckDB infer differently."""

    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype):
            return f"exact with {getattr(dtype, 'scale', 0)} decimals"
        return (
            f"list of {normalize_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return {field.name: normalize_type(field.type) for field in rows.schema}


def _sorted_rows(rows: pa.Table, columns: list[str]) -> list[tuple]:
    return sorted(
        zip(*(rows[name].to_pylist() for name in columns), strict=True), key=_sort_key
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
