"""Vectors compressed to a few bytes by product quantisation.

Vectors are cut into equal parts. Each part has a codebook, and a vector's code
names the nearest entry for each of its parts. All arithmetic is on whole numbers,
so that results don't depend on how rows are spread over tasks.

The nearest entries of a batch are found on a trie over its distinct parts: a node
stands for the parts that begin with the same components and holds the squared
distances from this beginning to all entries, so that these are added up once for
all parts below. The traversal goes depth first, a bounded block of siblings at a
time; a node with a single part below takes its remaining components at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from footfall.llm.tables import stored
from footfall.llm.vectors import finite_vectors, longest, whole_numbers

SCALE = 1024
#: Trie nodes whose distances are held at once for each level.
SIBLINGS = 1024


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part, as one matrix of whole numbers per part."""

    entries: list[np.ndarray]
    scale: int = SCALE

    @property
    def width(self) -> int:
        return sum(e.shape[1] for e in self.entries)

    def cut(self, vectors: pa.Array) -> list[np.ndarray]:
        """The parts of a column of vectors."""
        return np.split(whole_numbers(vectors, self.width, self.scale), len(self.entries), axis=1)

    def sha256(self) -> str:
        """Digest of all components by part, entry and position, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()

    def restored(self, code: str) -> np.ndarray:
        """The vector that a code stands for."""
        chosen = [int(code[i : i + 2], 16) for i in range(0, len(code), 2)]
        return np.concatenate([e[i] for e, i in zip(self.entries, chosen, strict=True)]) / self.scale


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct, shared, which): distinct rows in lexicographic order, how many leading
    components each shares with the row before, and which of them each input row is."""
    width = parts.shape[1]
    order = np.lexsort(parts.T[::-1]) if width else np.arange(len(parts))
    rows = parts[order]
    shared = np.zeros(len(rows), dtype=np.int64)
    shared[1:] = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    new = shared < width
    new[:1] = True
    which = np.empty(len(rows), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return rows[new], shared[new], which


def nearest_entries(rows: np.ndarray, shared: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each distinct row and its squared distance; ties go to the lower index."""
    width = entries.shape[1]
    largest = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles hold whole numbers below 2 ** 53 exactly and multiply much faster.
    kind = np.float64 if 4 * width * int(largest) ** 2 < 1 << 53 else np.int64
    rows, entries = rows.astype(kind), entries.astype(kind)
    best, least = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)

    def descend(first: np.ndarray, last: np.ndarray, depth: int, summed: np.ndarray) -> None:
        """Visit the nodes over rows first to last (exclusive), whose first ``depth`` components are summed up."""
        single = last - first == 1
        leaves, rest = first[single], entries[:, depth:]
        tails = rows[leaves, depth:]
        total = summed[single] + (tails**2).sum(axis=1)[:, None] - 2 * (tails @ rest.T) + (rest**2).sum(axis=1)
        best[leaves], least[leaves] = total.argmin(axis=1), total.min(axis=1)

        first, last, summed = first[~single], last[~single], summed[~single]
        if not len(first):
            return
        inside = np.arange(first[0], last[-1])
        parent = np.searchsorted(first, inside, side="right") - 1
        begins = (inside < last[parent]) & ((shared[inside] <= depth) | (inside == first[parent]))
        children, parent = inside[begins], parent[begins]
        ends = np.append(children[1:], last[-1])
        ends = np.minimum(ends, last[parent])
        for i in range(0, len(children), SIBLINGS):
            block = slice(i, i + SIBLINGS)
            step = (rows[children[block], depth][:, None] - entries[:, depth]) ** 2
            descend(children[block], ends[block], depth + 1, summed[parent[block]] + step)

    if len(rows):
        descend(np.array([0]), np.array([len(rows)]), 0, np.zeros((1, len(entries)), dtype=kind))
    return best, least


def _tallies(books: Codebooks):
    """(part, entry, place, total): per task, how many parts each entry takes (place 0) and the sums of their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(e), 1 + e.shape[1]), dtype=np.int64) for e in books.entries]
        for batch in batches:
            for total, parts, entries in zip(totals, books.cut(batch.column("vector")), books.entries, strict=True):
                rows, shared, which = distinct_parts(parts)
                best, _ = nearest_entries(rows, shared, entries)
                copies = np.bincount(which, minlength=len(rows))
                weighted = np.column_stack([copies, rows * copies[:, None]])
                order = np.argsort(best, kind="stable")
                taken, starts = np.unique(best[order], return_index=True)
                if len(taken):
                    total[taken] += np.add.reduceat(weighted[order], starts, axis=0)
        for part, total in enumerate(totals):
            entry, place = np.nonzero(total)
            columns = [np.full(len(entry), part), entry, place, total[entry, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total"])

    return run


def train(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks that start as the parts of the vectors with the ``size`` smallest ids (nulls last) and follow the means.

    In each round, every part goes to its nearest entry, and each entry moves to
    the mean of its parts, rounded down; unused entries stay. What reaches the
    driver is one row per component of a codebook.
    """
    if not 1 <= size <= 256:
        raise ValueError("a code has two hex digits per part, so a codebook holds 1 to 256 entries")
    usable = finite_vectors(vectors, vector_col, {"id": id_col})
    width = -(-longest(usable) // parts) * parts
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).select("vector").toArrow()
    books = Codebooks(np.split(whole_numbers(first["vector"], width, SCALE), parts, axis=1))
    for _ in range(rounds if len(first) else 0):
        tallies = usable.select("vector").mapInArrow(_tallies(books), "part long, entry long, place long, total long")
        sums = [np.zeros((len(e), 1 + e.shape[1]), dtype=np.int64) for e in books.entries]
        for part, entry, place, total in tallies.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
            sums[part][entry, place] = total
        moved = [s[:, 1:] // np.maximum(s[:, :1], 1) for s in sums]
        books = Codebooks([np.where(s[:, :1] > 0, m, e) for s, m, e in zip(sums, moved, books.entries, strict=True)])
    return books


def encode(vectors: DataFrame, books: Codebooks, carried: dict[str, str | Column], vector_col: str = "embedding") -> DataFrame:
    """The columns in ``carried`` of every usable vector, its ``code`` (two hex digits per part) and its squared ``error``."""
    usable = finite_vectors(vectors, vector_col, carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((len(batch), len(books.entries)), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for i, (parts, entries) in enumerate(zip(books.cut(batch.column("vector")), books.entries, strict=True)):
                rows, shared, which = distinct_parts(parts)
                best, least = nearest_entries(rows, shared, entries)
                codes[:, i] = best[which]
                error += least[which]
            columns = [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "code", "error"])

    schema = StructType(usable.schema.fields[:-1]).add("code", StringType()).add("error", LongType())
    return usable.mapInArrow(run, schema)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per usable vector: id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``label_error`` is the error summed over all vectors with the same label;
    vectors without a label count together. Vectors with equal ids each get their
    row. An empty table gives no rows.
    """
    books = train(vectors, id_col, vector_col)
    coded = stored(encode(vectors, books, {"id": id_col, "label": label_col}, vector_col), "vector-codes")
    # The sums are stored so that Spark knows their size when it picks the join.
    sums = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    rows = coded.join(sums, F.col("label").eqNullSafe(F.col("of")))
    return rows.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
