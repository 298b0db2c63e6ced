"""Helpers for vectors stored as array columns, including NumPy conversion on executors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    arrays_zip,
    arrow_udf,
    lit,
    unwrap_udt,
)

EMBEDDING_DIMENSION = 512

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_valid_vector(
    vector: Column | str, dimension: int = EMBEDDING_DIMENSION
) -> Column:
    """Return true if an array has exactly ``dimension`` finite values, otherwise false or null.

    ``array_contains`` returns null instead of false for an array with a null element.
    """
    return (
        (array_size(vector) == dimension)
        & is_finite(array_max(vector))
        & ~array_contains(vector, lit(float("-inf")).cast("float"))
    )


def sparse_entries(vector: Column | str) -> Column:
    """Return a sparse MLlib vector's stored entries as structs of ``indices`` and ``values``."""
    unwrapped = unwrap_udt(vector)
    return arrays_zip(
        unwrapped["indices"].alias("indices"), unwrapped["values"].alias("values")
    )


def map_vectors(vector: Column | str, func: MatrixFunction) -> Column:
    """Apply a NumPy function to non-null vectors, passing each batch as a single matrix."""

    @arrow_udf("array<double>")
    def transform_batch(vectors: pa.Array) -> pa.Array:
        return to_list_array(func(to_matrix(vectors).astype(np.float64)))

    return transform_batch(vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. Binary values unpack to +1 or -1 per bit."""
    if not len(vectors):
        return np.zeros((0, 0))
    if isinstance(vectors[0], pa.BinaryScalar):
        bits = np.unpackbits(np.frombuffer(b"".join(vectors.to_pylist()), np.uint8))
        values = 2 * bits.view(np.int8) - 1
    else:
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def to_list_array(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, inserting a null wherever ``valid_mask`` is false."""
    if valid_mask is None:
        valid_mask = np.ones(len(matrix), dtype=bool)
    offsets = np.concatenate([[0], np.cumsum(valid_mask)]) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.array(matrix.ravel()),
        mask=pa.array(~valid_mask),
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows become NaN."""
    with np.errstate(invalid="ignore"):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) element-wise without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax without overflow."""
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
