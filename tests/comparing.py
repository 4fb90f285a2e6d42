"""Helpers for reading and comparing test results."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "**/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order within float tolerance."""
    actual, expected = (
        _sort_rows(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            non_null_values = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                *non_null_values, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[name] for row in df.orderBy(*order_by or [name]).collect()]


def read_csv_records(folder: str | Path) -> list[dict]:
    """Read the records of a CSV table from its part files in name order."""
    records = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_parquet_size(folder: str | Path) -> int:
    """Return the total size in bytes of the Parquet part files in a folder and its subfolders."""
    return sum(file.stat().st_size for file in Path(folder).rglob("part-*.parquet"))


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
