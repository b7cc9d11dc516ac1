"""Helpers for comparing Spark results against DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source: Path) -> pa.Table:
    """Run a DuckDB query with each Parquet file or directory in `source` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(source).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point summation error."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs:\n{actual_row}\n!=\n{expected_row}"
            )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort by all columns, with floating-point keys last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    naive_timestamp = pa.timestamp("us")
    fields = [
        pa.field(
            field.name,
            naive_timestamp if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
