"""Vectors compressed to short codes by product quantisation in whole numbers.

Components become integers, a vector is cut into equal parts, and each part is
replaced by the number of the nearest entry in the codebook of its position.
The codebooks come from a few rounds of k-means over all vectors.

Finding the nearest entry uses fixed pivots.  The distances of every part to
the pivots of its position never change, so they are computed once and stored.
In each round only the distances between pivots and entries are new.  By the
triangle inequality, the difference of the two is a lower bound for the distance
between part and entry.  Entries are tried in order of their bounds, and exactly
evaluated only while the bound does not exceed the best distance so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pennant.llm.stored import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Fixed points of each part position that all distances are measured to.
PIVOTS = 4


def integer_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """``(vector, part, component)`` integers of vectors of one length without nulls."""
    flat = np.asarray(vectors.flatten(), np.float64)
    cells = np.floor(flat * scale)
    made = cells.reshape(len(vectors), parts, -1) if len(vectors) else cells.reshape(0, parts, 1)
    # Squared distances must fit 64 bits.
    if made.size and 4 * np.abs(made).max() ** 2 * made.shape[2] >= 2.0**62:
        raise ValueError("vector components are too large for distances in 64 bits")
    return made.astype(np.int64)


def choose_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """``(part, pivot, component)``: entries far from one another, of the given ``(part, entry, component)``."""
    chosen = np.zeros((len(entries), min(count, entries.shape[1])), np.int64)
    nearest = np.full(entries.shape[:2], np.inf)
    for k in range(1, chosen.shape[1]):
        last = np.take_along_axis(entries, chosen[:, k - 1, None, None], 1)
        nearest = np.minimum(nearest, ((entries - last) ** 2).sum(2))
        chosen[:, k] = nearest.argmax(1)
    return np.take_along_axis(entries, chosen[:, :, None], 1)


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """``(vector, part, pivot)`` distances, rounded down."""
    squares = [((parts - pivots[None, :, k]) ** 2).sum(2) for k in range(pivots.shape[1])]
    return np.sqrt(np.stack(squares, 2)).astype(np.int32)


@dataclass
class Codebooks:
    """``entries[part, entry, component]``, and the fixed pivots of each part."""

    entries: np.ndarray
    pivots: np.ndarray

    def nearest(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each ``(vector, part)``, ties to the lower number, and its squared distance."""
        index, error = np.zeros(parts.shape[:2], np.int64), np.zeros(parts.shape[:2], np.int64)
        numbers = np.arange(self.entries.shape[1])
        for p, entries in enumerate(self.entries):
            own = parts[:, p]
            between = np.sqrt(((entries[None] - self.pivots[p][:, None]) ** 2).sum(2))
            bounds = np.zeros((len(own), len(entries)))
            for k, distances in enumerate(between):
                np.maximum(bounds, np.abs(to_pivots[:, p, k, None] + 0.5 - distances), out=bounds)
            # Stored distances are rounded down: half a unit off the middle, and some room for the square roots.
            floors = np.maximum(bounds - 0.51, 0).astype(np.int64)
            order = np.sort(floors * len(numbers) + numbers, axis=1)
            best = np.full(len(own), np.iinfo(np.int64).max)
            found = np.zeros(len(own), np.int64)
            open_rows = np.arange(len(own))
            for turn in range(len(numbers)):
                bound, entry = np.divmod(order[open_rows, turn], len(numbers))
                near = bound * bound <= best[open_rows]  # all later bounds are at least as large
                open_rows, entry = open_rows[near], entry[near]
                if not len(open_rows):
                    break
                exact = ((own[open_rows] - entries[entry]) ** 2).sum(1)
                better = (exact < best[open_rows]) | ((exact == best[open_rows]) & (entry < found[open_rows]))
                best[open_rows[better]], found[open_rows[better]] = exact[better], entry[better]
            index[:, p], error[:, p] = found, best
        return index, error

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _stored_arrays(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray]:
    def read(name: str) -> np.ndarray:
        column = batch.column(name)
        return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), parts, -1)

    return read("cells").astype(np.int64), read("to_pivots")


def _updated(data: DataFrame, books: Codebooks) -> np.ndarray:
    """Entries after one round: the mean of the parts assigned to each, rounded down.

    Every task adds up its parts first, so the shuffle and the driver see only
    totals, whose number depends on the size of the codebooks alone.
    """
    parts, entries, width = books.entries.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            cells, to_pivots = _stored_arrays(batch, parts)
            group = (books.nearest(cells, to_pivots)[0] + np.arange(parts) * entries).ravel()
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            rows = cells.reshape(-1, width)[order]
            sums[group[order][starts], :width] += np.add.reduceat(rows, starts) if len(starts) else 0
            sums[:, width] += np.bincount(group, minlength=len(sums))
        filled = np.flatnonzero(sums.any(1))
        cell = (filled[:, None] * (width + 1) + np.arange(width + 1)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums[filled].ravel())], names=["cell", "total"])

    added = data.select("cells", "to_pivots").mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    sums = np.zeros((parts * entries * (width + 1)), np.int64)
    for cell, total in added.collect():
        sums[cell] = total
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, -1:] > 0
    return np.where(used, sums[:, :, :-1] // np.maximum(sums[:, :, -1:], 1), books.entries)


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> DataFrame:
    """``id, label, code, error, codebooks_sha256`` of every vector; the code has one byte for each part.

    ``error`` is the squared distance between a vector and what its code
    stands for.  Vectors that are null or hold a null, NaN or infinite component
    are left out, as are those whose length differs from that of the vector
    with the smallest id.  Rows without an id get codes but start no codebook;
    repeated rows count as often as they appear.  A table without vectors gives
    no rows.  The length must be a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    schema = kept.select("id", "label").schema.add("code", "binary").add("error", "long")
    if not first or not first[0].vector:
        return spark.createDataFrame([], schema.add("codebooks_sha256", "string"))
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = integer_parts(pa.array([r.vector for r in first if r.id is not None and len(r.vector) == length] or [first[0].vector]), parts, scale)
    books = Codebooks(start.transpose(1, 0, 2), choose_pivots(start.transpose(1, 0, 2), PIVOTS))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = integer_parts(batch.column("vector"), parts, scale)
            bytes_of = lambda values: pa.array([row.tobytes() for row in values.astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), bytes_of(cells), bytes_of(pivot_distances(cells, books.pivots))],
                names=["id", "label", "cells", "to_pivots"])

    measured = kept.select("id", "label").schema.add("cells", "binary").add("to_pivots", "binary")
    data = stored(kept.where(F.size("vector") == length).mapInArrow(measure, measured), "vector-parts")
    for _ in range(rounds):
        books = Codebooks(_updated(data, books), books.pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, error = books.nearest(*_stored_arrays(batch, parts))
            codes = pa.array([row.tobytes() for row in index.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), codes, pa.array(error.sum(1))], names=["id", "label", "code", "error"])

    return data.mapInArrow(encode, schema).withColumn("codebooks_sha256", F.lit(books.sha256()))


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error summed over all rows of the same label; null labels count as one."""
    coded = stored(coded, "vector-codes")
    # Written out, so that the planner knows the size of the label table and no label's rows are gathered.
    sums = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    by_label = coded.alias("c").join(sums.alias("s"), F.col("c.label").eqNullSafe(F.col("s.label")), "left")
    return by_label.select("c.*", "s.label_error")
