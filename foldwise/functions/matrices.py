"""Executor-side conversions between `array<double>` columns in Arrow batches and NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from foldwise.functions.columns import ColumnOrName, column


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert each Arrow list to a matrix row. Null elements become NaN and short lists are right-padded with NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0)) if width is None else width
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.full((len(lists), width), np.nan)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray], features: ColumnOrName, return_type: str
) -> Column:
    """Apply a vectorized function to an array column, returning a `double` or an `array<double>` per row."""

    def transform_batch(lists: pa.Array) -> pa.Array:
        result = func(to_matrix(lists))
        return matrix_to_list_array(result) if result.ndim == 2 else pa.array(result)

    return arrow_udf(transform_batch, return_type)(column(features))
