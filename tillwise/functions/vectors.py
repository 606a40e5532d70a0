"""Vector arithmetic on array columns, and conversion between Arrow and NumPy on executors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    forall,
    lit,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from tillwise.functions.columns import Col, or_zero


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(a: Col, b: Col) -> Column:
    return _array_sum(zip_with(a, b, lambda x, y: x * y))


def norm(vector: Col) -> Column:
    return sqrt(dot(vector, vector))


def cosine(a: Col, b: Col) -> Column:
    """Return the cosine similarity, or 0 if either input is a zero vector."""
    return or_zero(try_divide(dot(a, b), norm(a) * norm(b)))


def l1_distance(a: Col, b: Col) -> Column:
    return _array_sum(zip_with(a, b, lambda x, y: F.abs(x - y)))


def l2_distance(a: Col, b: Col) -> Column:
    return sqrt(_array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y))))


def l2_normalize(vector: Col) -> Column:
    """Scale to unit L2 norm. A zero vector is left unchanged."""
    norms = array_repeat(norm(vector), size(vector))
    return zip_with(vector, norms, lambda x, l2_norm: or_zero(try_divide(x, l2_norm)))


def constant_vector(value: float, dimension: int) -> Column:
    return array_repeat(lit(float(value)), dimension)


def is_valid_vector(vector: Col, dimension: int) -> Column:
    """Check that the array has exactly `dimension` elements, all non-null and finite."""
    return (size(vector) == dimension) & forall(
        vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )


def vector_sum(vector: str, dimension: int, weight: str = "1") -> Column:
    """Aggregate function: return the weighted element-wise sum, with partial aggregation before the shuffle."""
    return expr(
        "array({})".format(
            ", ".join(f"sum({vector}[{i}] * {weight})" for i in range(dimension))
        )
    )


def vector_mean(vector: str, dimension: int, weight: str = "1") -> Column:
    """Aggregate function: return the weighted element-wise mean."""
    weights = array_repeat(expr(f"sum({weight})"), dimension)
    return zip_with(vector_sum(vector, dimension, weight), weights, try_divide)


def to_ragged(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Convert an Arrow list column to its flattened values and row offsets."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a writable matrix."""
    values, _ = to_ragged(column)
    return values.to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, pa.array(matrix.ravel())
    )
