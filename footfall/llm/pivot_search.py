"""Exact search for the highest inner products, by distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it. A query visits
the vectors in annuli around the pivots, the most promising first. The triangle
inequality bounds how close a vector of an annulus can be, and so how high its
inner product; annuli that can't reach a query's best ones so far are skipped. The
result equals that of comparing everything, and where the vectors form no clusters
at all, nearly everything is compared, as matrix products of bounded blocks.

Queries are grouped into cells of neighbouring keys. A cell first searches the
vectors of its own key range, dealt into slices of bounded size, and then those of
other cells that its bounds leave open. Nothing is broadcast that grows with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from footfall.llm.tables import stored
from footfall.llm.vectors import as_lists, as_matrix, finite_vectors, longest, whole_numbers

SCALE = 256
PIVOTS = 32
#: Rows among which pivots are looked for. They only affect speed, never results.
PIVOT_SAMPLE = 4096
#: Queries of a cell, about; a slice of candidates has as many rows as its cell has queries, within these bounds.
CELL, SMALL_SLICE = 32768, 4096
#: Rows of an annulus.
ANNULUS = 512


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def _pivots(usable: DataFrame, width: int) -> np.ndarray:
    """Rows of a sample, each the farthest from those before it."""
    sample = usable.orderBy(F.xxhash64("id", "vector"), "vector").limit(PIVOT_SAMPLE).select("vector").toArrow()
    rows = whole_numbers(sample["vector"], width, SCALE).astype(float)
    chosen, away = [0], _distances(rows, rows[:1])[:, 0]
    while len(chosen) < PIVOTS and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


def _keyed(width: int, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column("vector"), width, SCALE)
            away = _distances(numbers.astype(float), pivots)
            nearest = away.argmin(axis=1)
            columns = [as_lists(numbers), pa.array(nearest), pa.array(away.min(axis=1)), pa.array((numbers**2).sum(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "vector", "pivot", "away", "square"])

    return run


def _searched(k: int, pivots: np.ndarray):
    """The best candidates of one slice for each query of its cell, as far as they reach the query's ``floor``."""

    def named(asked: pa.Table, rows: pa.Table, query: np.ndarray, at: np.ndarray, score: np.ndarray) -> pa.Table:
        columns = [asked["row"].take(pa.array(query)), asked["id"].take(pa.array(query)), rows["id"].take(pa.array(at)), pa.array(score)]
        return pa.table(columns, names=["row", "query", "id", "score"])

    def run(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not asked.num_rows or not rows.num_rows:
            return named(asked, rows, *np.zeros((3, 0), dtype=np.int64))
        rows = rows.sort_by([("pivot", "ascending"), ("away", "ascending")])
        queries, vectors = (as_matrix(t["vector"], pivots.shape[1]).astype(float) for t in (asked, rows))
        pivot, away, square = (rows[c].to_numpy() for c in ("pivot", "away", "square"))
        new = np.flatnonzero(np.diff(pivot, prepend=-1))
        edges = np.unique(np.concatenate([np.arange(a, b, ANNULUS) for a, b in zip(new, [*new[1:], len(pivot)], strict=True)]))
        ends = np.append(edges[1:], len(pivot))

        # q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, and |q - x| is at least the distance to the annulus.
        to_pivot = _distances(queries, pivots)[:, pivot[edges]]
        outside = np.maximum(np.maximum(to_pivot - away[ends - 1], away[edges] - to_pivot), 0)
        reach = ((queries**2).sum(axis=1)[:, None] + np.maximum.reduceat(square, edges) - outside**2) / 2 + 1

        place = np.empty(len(pivot), dtype=np.int64)
        place[pc.sort_indices(rows["id"], null_placement="at_end").to_numpy()] = np.arange(len(pivot))
        own = {row: i for i, row in enumerate(rows["row"].to_pylist())}
        own = np.array([own.get(row, -1) for row in asked["row"].to_pylist()])
        floor = asked["floor"].to_numpy().copy()
        best = np.zeros((3, 0))
        for ring in np.argsort(-reach.max(axis=0)):
            open_ = np.flatnonzero(reach[:, ring] >= floor)
            if not len(open_):
                continue
            start, end = edges[ring], ends[ring]
            scores = queries[open_] @ vectors[start:end].T
            inside = np.flatnonzero((own[open_] >= start) & (own[open_] < end))
            scores[inside, own[open_][inside] - start] = -np.inf
            needed = floor[open_]
            if np.isneginf(needed).any() and end - start > k:
                needed = np.maximum(needed, np.partition(scores, -k, axis=1)[:, -k])
            query, at = np.nonzero((scores >= needed[:, None]) & (scores > -np.inf))
            found = np.stack([open_[query], scores[query, at], at + start])
            best = np.concatenate([best, found], axis=1)
            best = best[:, np.lexsort((place[best[2].astype(int)], -best[1], best[0]))]
            first = np.searchsorted(best[0], best[0])
            rank = np.arange(best.shape[1]) - first
            best, last = best[:, rank < k], best[:, rank == k - 1]
            floor[last[0].astype(int)] = np.maximum(floor[last[0].astype(int)], last[1])
        query, score, at = best.astype(np.int64)
        return named(asked, rows, query, at, score)

    return run


def _found(asked: DataFrame, rows: DataFrame, k: int, pivots: np.ndarray) -> DataFrame:
    """Search the candidates of each cell for its queries; a cell's candidates are dealt into slices of bounded size."""
    asks = asked.groupBy("cell").agg(F.count(F.lit(1)).alias("asks"))
    size = F.greatest(F.least("asks", F.lit(CELL)), F.lit(SMALL_SLICE))
    counts = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("rows")).join(asks, "cell")
    # One row per cell of some CELL queries.
    slices = F.broadcast(stored(counts.select("cell", F.ceil(F.col("rows") / size).alias("slices")), "search-slices"))
    left = asked.join(slices, "cell").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    right = rows.join(slices, "cell").withColumn("slice", F.pmod(F.xxhash64("row"), F.col("slices")))
    id_type = asked.schema["id"].dataType
    schema = StructType([StructField("row", LongType()), StructField("query", id_type), StructField("id", id_type), StructField("score", LongType())])
    # New names for the columns tell the two sides apart, as both come from the index.
    left = left.select(*[F.col(c).alias(c) for c in ("cell", "slice", "row", "id", "floor", "vector")]).groupBy("cell", "slice")
    right = right.select("cell", "slice", "row", "id", "pivot", "away", "square", "vector").groupBy("cell", "slice")
    return left.cogroup(right).applyInArrow(_searched(k, pivots), schema)


def _open_ranges(asked: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(target, near, low, high, short): per cell and pivot, the queries' distances to it and the most room any query leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, cells = as_matrix(batch.column("vector"), pivots.shape[1]).astype(float), batch.column("cell").to_numpy()
            away, room = _distances(queries, pivots), (queries**2).sum(axis=1) - 2 * batch.column("floor").to_numpy()
            for cell in np.unique(cells):
                own = cells == cell
                columns = [np.full(len(pivots), cell), np.arange(len(pivots)), away[own].min(axis=0), away[own].max(axis=0), np.full(len(pivots), room[own].max())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["target", "near", "low", "high", "room"])

    parts = asked.select("cell", "floor", "vector").mapInArrow(run, "target int, near long, low double, high double, room double")
    return parts.groupBy("target", "near").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("room").alias("room"))


def top_matches(vectors: DataFrame, asked: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", cell: int = CELL) -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row that ``asked`` selects.

    Components count as floor(256 * component). Returns query_id, rank (from 1),
    the id of the match and the score; ties go to the smaller id, nulls last. Rows
    with equal ids are different rows: each is searched for, and may find the other.
    Fewer than k other rows give fewer ranks; an empty table gives none.
    """
    usable = finite_vectors(vectors, vector_col, {"id": id_col, "asked": F.coalesce(asked, F.lit(False))})
    width, id_type = longest(usable), usable.schema["id"].dataType
    result = [F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"]
    if not width:
        nothing = StructType([StructField("query", id_type), StructField("id", id_type), StructField("score", LongType())])
        return vectors.sparkSession.createDataFrame([], nothing).withColumn("rank", F.lit(1)).select(*result)
    pivots = _pivots(usable, width)
    schema = StructType(usable.schema.fields[:-1]).add("vector", ArrayType(IntegerType()))
    schema = schema.add("pivot", LongType()).add("away", DoubleType()).add("square", LongType())
    keyed = usable.mapInArrow(_keyed(width, pivots), schema).withColumn("row", F.monotonically_increasing_id())
    # Keys in one dimension: the pivot, then the distance. Equal keys are spread a little, so that they can be parted.
    spread = F.col("away") / (F.col("away") + 1) + F.pmod(F.xxhash64("row"), F.lit(1000)) / 1e6
    index = stored(keyed.withColumn("spot", F.col("pivot") + spread), "pivot-index")

    queries = index.where("asked").withColumn("floor", F.lit(float("-inf")).cast(DoubleType()))
    cells = math.ceil(queries.count() / cell)
    edges = queries.approxQuantile("spot", [i / cells for i in range(1, cells)], 1 / (4 * cells)) if cells > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= F.col("spot")))
    queries, rows = queries.withColumn("cell", place), index.withColumn("cell", place)
    found = _found(queries, rows, k, pivots)
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    if edges:
        near = stored(found, "near-matches")
        floors = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select("row", F.col("score").cast("double").alias("least"))
        queries = queries.join(floors, "row", "left").withColumn("floor", F.coalesce("least", "floor")).drop("least")
        queries = stored(queries, "search-floors")
        ranges = stored(_open_ranges(queries, pivots), "search-ranges")
        outside = F.greatest(F.col("low") - F.col("away"), F.col("away") - F.col("high"), F.lit(0.0))
        reached = (F.col("pivot") == F.col("near")) & (F.col("cell") != F.col("target")) & (outside * outside <= F.col("room") + F.col("square") + 2)
        far = rows.join(ranges, reached).drop("cell").withColumnRenamed("target", "cell")
        found = near.unionByName(_found(queries, far, k, pivots))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(*result)
