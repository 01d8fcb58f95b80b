"""Columns of vectors as matrices of whole numbers, the same rules for all operators on vectors.

Vectors that are null or hold a null, NaN or infinite component take no part.
Shorter vectors are filled up with zeros, and components count as at most
``LARGEST`` in size, so that sums of products stay exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 14


def finite_vectors(rows: DataFrame, vector_col: str, carried: dict[str, str | Column]) -> DataFrame:
    """The rows with a usable vector: the columns in ``carried`` under the names given there, then ``vector``."""
    there = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    columns = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in carried.items()]
    return rows.where(there).select(*columns, F.col(vector_col).cast("array<double>").alias("vector"))


def longest(vectors: DataFrame) -> int:
    """The number of components of the longest vector, 0 for an empty table."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def whole_numbers(vectors: pa.Array | pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * component) of every vector as an int64 matrix with ``width`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * np.clip(filled, -LARGEST, LARGEST)).astype(np.int64)


def as_lists(numbers: np.ndarray) -> pa.Array:
    """A matrix as a column of ``array<int>``."""
    offsets = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(numbers.ravel().astype(np.int32)))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column written by ``as_lists`` as an int64 matrix again."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width).astype(np.int64)
