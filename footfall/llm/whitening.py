"""Embeddings whitened along the leading principal components.

Spark gathers the means and covariances of the distinct vectors in whole numbers,
so that the result doesn't depend on how the rows are spread; the driver only sees
a matrix of dimensions by dimensions, whose leading components are found by contour
integration. Rows are projected where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from footfall.llm.contour_eigen import largest_eigenpairs
from footfall.llm.tables import stored
from footfall.llm.vectors import as_lists, as_matrix, finite_vectors, longest, whole_numbers

SCALE = 64


@dataclass(frozen=True)
class Whitening:
    """A linear map to uncorrelated components of unit variance, learned from ``n`` distinct vectors with these sums."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    total_variance: float

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        # The whole part of the mean goes first, so that large values lose no digits.
        whole = self.sums // max(self.n, 1)
        rest = (self.sums - whole * self.n) / max(self.n, 1)
        return ((numbers - whole) - rest) @ (self.components / np.sqrt(self.values))

    def deviations(self, numbers: np.ndarray) -> pa.Array:
        """Sum of (n * x - sum of x)^2 over the dimensions, exact; null where a long can't hold it."""
        apart = self.n * numbers - self.sums
        # Whole numbers wrap around, which leaves every sum right that fits in the end.
        size = ((self.n * numbers.astype(float) - self.sums) ** 2).sum(axis=1)
        return pa.array((apart**2).sum(axis=1), mask=size >= 2.0**63 * (1 - 1e-9))


def _whole(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([as_lists(whole_numbers(batch.column("vector"), width, SCALE))], ["numbers"])

    return run


def _sums(width: int):
    """(place, total): the number of vectors (place -1) and the sum of each dimension, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(width + 1, dtype=np.int64)
        for batch in batches:
            totals += np.append(as_matrix(batch.column("numbers"), width).sum(axis=0), len(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(width), -1)), pa.array(totals)], ["place", "total"])

    return run


def _products(width: int, centre: np.ndarray):
    """(i, j, total): sums of products of centred dimensions i <= j, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((width, width), dtype=np.int64)
        for batch in batches:
            away = as_matrix(batch.column("numbers"), width) - centre
            # Doubles multiply faster and are exact here: below 2 ** 53 for all but absurd values.
            totals += (away.T.astype(float) @ away.astype(float)).astype(np.int64)
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(totals[i, j])], ["i", "j", "total"])

    return run


def _spread(whitening: Whitening, width: int):
    """(i, j, total): sums of the whitened components (j = -1) and of their products, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(whitening.values)
        totals = np.zeros((count, count + 1))
        for batch in batches:
            white = whitening.apply(as_matrix(batch.column("numbers"), width))
            totals += np.column_stack([white.T @ white, white.sum(axis=0)])
        i, j = np.indices(totals.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(totals.ravel())], ["i", "j", "total"])

    return run


def fit(distinct: DataFrame, width: int, count: int) -> Whitening:
    """The whitening along the ``count`` leading components of distinct whole-number vectors (column ``numbers``)."""
    sums = np.zeros(width + 1, dtype=np.int64)
    for place, total in distinct.mapInArrow(_sums(width), "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    n, sums = int(sums[-1]), sums[:-1]
    centre = np.rint(sums / max(n, 1)).astype(np.int64)
    products = np.zeros((width, width))
    tallies = distinct.mapInArrow(_products(width, centre), "i long, j long, total long")
    for i, j, total in tallies.groupBy("i", "j").agg(F.sum("total")).collect():
        products[i, j] = products[j, i] = total
    left = (sums - n * centre) / max(n, 1)
    covariance = products / max(n, 1) - np.outer(left, left)
    values, components = largest_eigenpairs(covariance, count)
    return Whitening(n, sums, components, values, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity, measured on all of them."""
    count, width = len(whitening.values), len(whitening.sums)
    totals = np.zeros((count, count + 1))
    tallies = distinct.mapInArrow(_spread(whitening, width), "i long, j long, total double")
    for i, j, total in tallies.groupBy("i", "j").agg(F.sum("total")).collect():
        totals[i, j] = total
    means = totals[:, -1] / max(whitening.n, 1)
    return float(np.abs(totals[:, :-1] / max(whitening.n, 1) - np.outer(means, means) - np.eye(count)).max(initial=0))


def whiten(vectors: DataFrame, count: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: id, component (from 1), n, deviation, whitened, explained, identity_error.

    Components count as floor(64 * component); the model is learned from each
    distinct vector once. An offset common to all vectors cancels out everywhere.
    ``deviation`` is the exact sum of (n * x - sum of x)^2 over the dimensions, null
    where it exceeds a long. Directions without variance can't be whitened and are
    left out, so equal vectors, like an empty table, give no rows.
    """
    usable = finite_vectors(vectors, vector_col, {"id": id_col})
    width = longest(usable)
    distinct = stored(usable.select("vector").mapInArrow(_whole(width), "numbers array<int>").distinct(), "distinct-vectors")
    whitening = fit(distinct, width, count)
    error = identity_error(distinct, whitening)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column("vector"), width, SCALE)
            white = whitening.apply(numbers)
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), whitening.deviations(numbers), lists], ["id", "deviation", "white"])

    schema = StructType([usable.schema["id"]]).add("deviation", LongType()).add("white", ArrayType(DoubleType()))
    shares = F.array(*[F.lit(float(v / whitening.total_variance)) for v in whitening.values]).cast("array<double>")
    rows = usable.mapInArrow(run, schema).select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return rows.select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
