"""Helpers for running NumPy code on text inside Spark tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

import fleetgen

# Small enough that arrays with one entry per byte of a slice fit in the CPU cache.
SLICE_BYTES = 1 << 18
ROWS_PER_BATCH = 256

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Spark's default suits short rows. An executor holds several off-heap copies of a batch per task.
    The setting does not affect results and should be applied by entry points.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def ship_with_package(func: Callable) -> Callable:
    """Pickle this package by value along with ``func``, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(fleetgen)
    return func


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    text_col: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text_col`` in an Arrow UDF, producing one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(ship_with_package(apply), result_type)(text_col)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``slice_bytes`` bytes each, never splitting a text."""
    offsets = get_bytes_and_offsets(texts)[1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets[:-1] // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and the offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per offset-delimited segment of ``values``."""
    buffers = [
        None,
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    buffers[1:] = map(pa.py_buffer, buffers[1:])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each offset-delimited segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, streaming output rows to bound memory."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(batches)
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(ship_with_package(apply), schema)
