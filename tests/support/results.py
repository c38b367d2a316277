"""Helpers to collect and compare results as Python tuples, with timestamps as naive UTC."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from electorate.plans.definitions import load_sql_definition
from electorate.sources.extract import table_path
from electorate.sources.schemas import RAW_SCHEMAS


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows, sorted with nulls first. Floats are excluded from the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True),
        key=lambda row: [
            (cell is not None, cell) for cell in row if not isinstance(cell, float)
        ],
    )


def values(df: DataFrame, column: str = "user_id") -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in collect_sorted(df.select(column))]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in RAW_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(query).to_arrow_table()


def query_sql_definition(
    data_dir: str, name: str, query: str = "FROM defined"
) -> list[tuple]:
    """Return the sorted rows of ``query``, with the named SQL definition as the CTE ``defined``."""
    return collect_sorted(
        run_sql(data_dir, f"WITH defined AS ({load_sql_definition(name)}) {query}")
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    assert actual == [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in expected
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``query`` run over ``data_dir``."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted(df), collect_sorted(expected))
