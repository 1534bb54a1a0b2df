"""Helpers for comparing Spark and DuckDB results over the same archive, and for inspecting Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, archive: str) -> pa.Table:
    """Run SQL in DuckDB with each table of the archive registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(archive).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the columns that are compared exactly, and then by the quantized float64 columns.

    Bucket boundaries are offset from round decimal values, so that floating-point noise does not reorder rows.
    """
    exact_keys = {
        name: column
        for name, column in zip(table.column_names, table.columns)
        if column.type != pa.float64()
    }
    quantized_keys = {
        name: pc.floor(pc.add(pc.multiply(table[name], 1e6), 0.318))
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table({**exact_keys, **quantized_keys})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
