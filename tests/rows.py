"""Test data helpers. Rows may use strings for dates, strings or numbers for decimals, and omit trailing nulls."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, DateType, DecimalType, StructType

from fleetgen import schemas
from fleetgen.plans.catalog import get_all_queries
from fleetgen.sources.dataset import Dataset

SCHEMAS = {
    "readings": schemas.READINGS_SCHEMA,
    "feed_rows": schemas.FEED_ROWS_SCHEMA,
    "fetch_attempts": schemas.FETCH_ATTEMPTS_SCHEMA,
    "fetch_log": schemas.FETCH_LOG_SCHEMA,
    "history_lines": schemas.HISTORY_LINES_SCHEMA,
    "plants": schemas.PLANTS_SCHEMA,
    "annual_reports": schemas.ANNUAL_REPORTS_SCHEMA,
    "plant_id_changes": schemas.PLANT_ID_CHANGES_SCHEMA,
}

ALL_COLUMNS = ("date", "hour", "powerPlantName", "total")


def _coerce_to_type(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _coerce_to_type(v, field.dataType)
            for field, v in zip_longest(data_type, value)
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_to_type(element, data_type.elementType) for element in value]
    if isinstance(data_type, DateType):
        return date.fromisoformat(str(value))
    return Decimal(str(value)) if isinstance(data_type, DecimalType) else value


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [_coerce_to_type(row, schema) for row in rows], to_arrow_schema(schema)
    )


def make_df(schema: StructType, rows: Iterable[Sequence] = ()) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables to ``data_dir`` as Parquet files and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat() if isinstance(value, date) else value


def to_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting decimals to floats and dates to ISO strings."""
    return [
        tuple(map(_normalize_value, row))
        for row in df.select(*columns or "*").collect()
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the result of ``to_tuples``, sorted with nulls last."""
    return sorted(
        to_tuples(df, *columns), key=lambda row: [(v is None, v) for v in row]
    )


def run_named_query(
    query_name: str, *columns: str, **tables: Iterable[Sequence]
) -> list[tuple]:
    """Run a named query on the given tables and return sorted tuples. Omitted tables are empty."""
    spark = SparkSession.active()
    input_dfs = {
        name: make_df(schema, tables.get(name, ())) for name, schema in SCHEMAS.items()
    }
    return to_sorted_tuples(
        get_all_queries()[query_name](spark, Dataset(spark, "", input_dfs)), *columns
    )


def iter_dates(start_date: str, n_days: int) -> Iterator[str]:
    return (
        str(date.fromisoformat(start_date) + timedelta(days=n)) for n in range(n_days)
    )


def make_hourly_readings(
    plant_id: int, first_day: str, values: Iterable, first_hour: int = 0
) -> list[tuple]:
    """Build readings for consecutive hours, skipping hours whose value is None."""
    start_date = date.fromisoformat(first_day)
    return [
        (str(start_date + timedelta(days=n // 24)), n % 24, plant_id, value)
        for n, value in enumerate(values, start=first_hour)
        if value is not None
    ]


def monthly(plant_id: int, mwh_by_month: Mapping[str, float]) -> list[tuple]:
    """Build one reading on the 15th of each month, given as yyyy-MM."""
    return [(f"{month}-15", 0, plant_id, mwh) for month, mwh in mwh_by_month.items()]


def registry(*plant_ids: int) -> list[tuple]:
    return [
        (plant_id, f"Plant {plant_id}", "Wind", 10, None, None, 1)
        for plant_id in plant_ids
    ]


def attempt(day: str, number: int = 1, error=None, columns=ALL_COLUMNS) -> tuple:
    return (day, number, error, columns)


def make_response_rows(
    day: str,
    plant_id: int,
    n_rows: int = 24,
    number: int = 1,
    total="1",
    dated: str | None = None,
) -> list[tuple]:
    """Build one plant's response rows for a fetch attempt."""
    timestamp = f"{dated or day}T00:00:00+03:00"
    plant_name = f"UNIT-40W-{plant_id}"
    return [
        (day, number, timestamp, f"{n % 24:02}:00", plant_name, total)
        for n in range(n_rows)
    ]
