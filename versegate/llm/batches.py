"""Helpers for applying NumPy and Arrow functions to a column in size-limited batches."""

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from versegate.operators.layout import with_column_computed_once

BATCH_BYTES = 4 * 1024 * 1024
MEMO_BYTES = 16 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VALUES_PER_CHUNK = 10_000

BatchFunction = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already configures a size.

    Spark's default is 64 MB, and text expands to several times its size during processing.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def apply_batch_udf(
    func: BatchFunction, values: Column | str, return_type: str | StructType
) -> Column:
    """Apply ``func`` to each batch of ``values`` as an Arrow UDF."""

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(values)


def with_batch_fields(
    rows: DataFrame, func: BatchFunction, values: Column, fields: str
) -> DataFrame:
    """Evaluate ``func`` once per batch and add the resulting struct ``fields`` as columns."""
    schema = StructType.fromDDL(fields)
    temp_col = f"result_{uuid.uuid4().hex}"
    result_df = with_column_computed_once(
        rows, temp_col, apply_batch_udf(func, values, schema)
    )
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def with_row_fields(
    rows: DataFrame, func: Callable[..., tuple], values: Column, fields: str
) -> DataFrame:
    """Apply ``func`` to each value and add the resulting tuple's ``fields`` as columns."""
    arrow_type = to_arrow_type(StructType.fromDDL(fields))

    def apply_per_row(batch: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in batch.to_pylist()], arrow_type)

    return with_batch_fields(rows, apply_per_row, values, fields)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def lists_from_offsets(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(offsets: np.ndarray, lists: pa.ListArray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return lists_from_offsets(list_offsets(lists)[offsets], lists.flatten())


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and raw bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def cut(
    offsets: np.ndarray, values: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split each row's values into segments, starting a new one wherever ``start_mask`` is true.

    Returns each row's offset into the segments, and the segments as a zero-copy binary view of
    ``values``. Binary is used because Arrow can hash binary values but not lists.
    """
    is_boundary = np.append(start_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries * values.itemsize), pa.py_buffer(values)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return np.searchsorted(boundaries, offsets), segments


class MemoizedBatchFunction:
    """A batch function that is evaluated once per distinct value, such as a word.

    Results are cached across the batches of a task until the cache reaches ``MEMO_BYTES``, by which
    point it already holds the frequent values.
    """

    def __init__(self, func: BatchFunction):
        self._compute = func
        self._values = self._results = None

    def __call__(self, values: pa.Array) -> pa.Array:
        if self._values is None:
            self._values = pa.array([], values.type)
            self._results = self._compute(self._values)
        encoded = pc.dictionary_encode(values)
        cache_indices = (
            pc.index_in(encoded.dictionary, self._values)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._values) + np.arange(len(cache_misses))
        new_values = encoded.dictionary.take(cache_misses)
        chunk_starts = range(0, len(cache_misses), _VALUES_PER_CHUNK)
        new_results = [
            self._compute(new_values.slice(start, _VALUES_PER_CHUNK))
            for start in chunk_starts
        ]
        results = pa.concat_arrays([self._results, *new_results])
        if self._values.nbytes + new_values.nbytes + results.nbytes <= MEMO_BYTES:
            self._values, self._results = (
                pa.concat_arrays([self._values, new_values]),
                results,
            )
        return results.take(cache_indices[encoded.indices.to_numpy()])
