"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = pa.Table | DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, exposing each Parquet table in `data_dir` as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a scan-and-filter query and return the number of rows output by its file scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def collect_records(rows: Rows) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return _to_utc_table(rows).to_pylist()


def count_row_occurrences(rows: Rows, *columns: str) -> Counter[tuple]:
    """Count occurrences of each distinct row, using only `columns` if any are given."""
    return Counter(
        tuple(row[name] for name in columns or row) for row in collect_records(rows)
    )


def assert_same_table(actual: Rows, expected: Rows, ordered: bool = False) -> None:
    """Assert that column names, types and rows match, comparing doubles to about nine digits."""
    actual_table = _to_utc_table(actual)
    expected_table = _to_utc_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"got\n{actual_table.schema}\nbut wanted\n{expected_table.schema}"
    actual_rows = _to_comparable_rows(actual_table, ordered)
    expected_rows = _to_comparable_rows(expected_table, ordered)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (left, right)
            for name, left, right in zip(
                actual_table.column_names, actual_row, expected_row
            )
            if not _values_equal(left, right)
        }
        assert (
            not mismatches
        ), f"got and wanted differ in {mismatches} of row {expected_row[:4]}"


def _to_utc_table(rows: Rows) -> pa.Table:
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_comparable_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    is_double = [pa.types.is_floating(field.type) for field in table.schema]
    indices_doubles_last = sorted(range(len(is_double)), key=is_double.__getitem__)

    def sort_key(row: tuple) -> list:
        return [(row[i] is not None, row[i]) for i in indices_doubles_last]

    return rows if ordered else sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
