"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tastemate.plans.inputs_sql import latest

TOLERANCE = 1e-8


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def get_latest_ratings(
    data_dir: str, table: str = "ratings"
) -> list[tuple[int, int, float]]:
    """Return the latest rating per user and movie, computed with DuckDB independently of Spark."""
    rows = run_sql(f"SELECT user_id, movie_id, rating FROM {latest(table)}", data_dir)
    return [tuple(row.values()) for row in rows.to_pylist()]


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_nested(field.type)
        ]
    )


def assert_tables_equal(
    result: DataFrame, expected: pa.Table | DataFrame, tolerance: float = TOLERANCE
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _sort_table(result.toArrow())
    expected = _sort_table(
        expected if isinstance(expected, pa.Table) else expected.toArrow()
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype == float:
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-10,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def assert_rows_equal(
    result: DataFrame, expected_rows: Iterable[Sequence], tolerance: float = TOLERANCE
) -> None:
    schema = to_arrow_schema(result.schema.toNullable())
    records = [dict(zip(schema.names, row, strict=True)) for row in expected_rows]
    assert_tables_equal(result, pa.Table.from_pylist(records, schema), tolerance)


def run_subtests(subtests: pytest.Subtests, check: Callable, cases: Iterable) -> None:
    """Run independent cases in a thread pool and report each as a subtest."""
    with ThreadPoolExecutor(4) as pool:
        for case, future in [(case, pool.submit(check, case)) for case in cases]:
            with subtests.test(getattr(case, "__name__", case)):
                future.result()
