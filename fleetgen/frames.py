"""Small helpers for building and presenting DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

import fleetgen

TableFunction = Callable[[pa.Table], Mapping[str, Sequence]]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python worker is needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def as_scalar_subquery(df: DataFrame) -> Column:
    """Return the single row of ``df`` as a struct-valued scalar subquery, or null if empty."""
    return df.select(struct("*")).scalar()


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters and joins do not recompute it.

    The optimiser otherwise inlines the expression into every predicate that it pushes down.
    """
    return explode(array(expr))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_cols})


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, for a compute-heavy step.

    Adaptive query execution sizes partitions by input size and would coalesce them into a few.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def apply_per_group(
    df: DataFrame, keys: Sequence[str], func: TableFunction, schema: StructType
) -> DataFrame:
    """Apply the NumPy function ``func`` to each group. Groups must be of bounded size.

    ``func`` returns the columns of ``schema``, with NaN for null. The group ``keys`` are prepended.
    """
    result_schema = StructType([*df.select(*keys).schema, *schema])
    compute_columns = _wrap_table_function(func, schema)

    def process_group(group: pa.Table) -> pa.Table:
        columns = compute_columns(group)
        repeated_keys = [pa.repeat(group[key][0], len(columns[0])) for key in keys]
        return pa.table([*repeated_keys, *columns], names=result_schema.names)

    return df.groupBy(*keys).applyInArrow(process_group, result_schema)


def apply_per_batch(
    df: DataFrame, keep_cols: Sequence[str], func: TableFunction, schema: StructType
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and prepend ``keep_cols`` to its output.

    ``func`` returns the columns of ``schema``, with one row per input row and NaN for null.
    """
    result_schema = StructType([*df.select(*keep_cols).schema, *schema]).toNullable()
    compute = _wrap_table_function(func, schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                *batch.select(keep_cols).columns,
                *compute(pa.Table.from_batches([batch])),
            ]
            yield pa.record_batch(columns, names=result_schema.names)

    return df.mapInArrow(process_batches, result_schema)


def _wrap_table_function(
    func: TableFunction, schema: StructType
) -> Callable[[pa.Table], list]:
    # Pickle the package by value so it does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(fleetgen)
    fields = to_arrow_schema(schema)

    def compute_columns(table: pa.Table) -> list[pa.Array]:
        columns = func(table)
        return [
            pa.array(columns[field.name], field.type, from_pandas=True)
            for field in fields
        ]

    return compute_columns
