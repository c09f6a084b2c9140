"""Helpers for comparing results against reference SQL or held-out values."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.rows import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort rows by non-float columns first, so that rounding errors cannot reorder them."""
    sort_cols = sorted(
        table.schema.names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_cols])
    return sorted_table.to_pandas(integer_object_nulls=True, date_as_object=False)


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-11, atol=1e-10
    )


def total_absolute_error(result: pd.DataFrame, column: str) -> float:
    """Sum a column's absolute error against ``actual_mwh``, skipping rows with any null."""
    complete_rows = result.dropna()
    return (complete_rows[column] - complete_rows.actual_mwh).abs().sum()
