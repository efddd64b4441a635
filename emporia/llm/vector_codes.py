"""Compressing vectors to one byte for each part of them, by codebooks that are refined over all vectors.

A part is replaced by the nearest entry of its position's codebook, in exact
integer arithmetic. The distances from every part to a few fixed pivots are
computed once and kept with it. In each round, they and the distances from the
entries to the pivots bound the distance of a part to an entry from below by the
triangle inequality: entries are tried in the order of these bounds, until no
bound is as small as the best distance found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import saved

SCALE = 256
# Components are held to this size after scaling, so that squared distances fit 64 bits.
LARGEST = 2 ** 24
PIVOTS = 4


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of `a` to all rows of `b`, in integers."""
    total = np.zeros((len(a), len(b)), np.int64)
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y[None, :]) ** 2
    return total


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far apart: the first one, then each time the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(squared_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each part the index of its nearest entry, the lowest of equally near ones, and the squared distance.

    `to_pivots` holds the squared distances of the parts to the pivots. The third
    value is the number of distances that had to be evaluated.
    """
    bounds = np.zeros((len(parts), len(entries)))
    for near, far in zip(np.sqrt(to_pivots.T), np.sqrt(squared_distances(pivots, entries))):
        # The small share taken off outweighs the rounding of the roots.
        np.maximum(bounds, np.abs(near[:, None] - far) - 1e-9 * (near[:, None] + far), out=bounds)
    bounds *= bounds
    index, best = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    rows, evaluated = np.arange(len(parts)), 0
    while len(rows):
        entry = bounds.argmin(axis=1)
        due = bounds[np.arange(len(rows)), entry] <= best[rows]
        rows, entry, bounds = rows[due], entry[due], bounds[due]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | (distance == best[rows]) & (entry < index[rows])
        index[rows[better]], best[rows[better]] = entry[better], distance[better]
        bounds[np.arange(len(rows)), entry] = np.inf
        evaluated += len(rows)
    return index, best, evaluated


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position the parts, their entries and their squared distances."""
    values, near = (_matrix(batch.column(name), batch.num_rows) for name in ("values", "to_pivots"))
    width, count = books.shape[2], pivots.shape[1]
    for k, (book, fixed) in enumerate(zip(books, pivots)):
        parts = values[:, k * width:(k + 1) * width]
        yield parts, *nearest_entries(parts, near[:, k * count:(k + 1) * count], book, fixed)[:2]


def _with_pivot_distances(pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = pivots.shape[2]
        for batch in batches:
            values = _matrix(batch.column("values"), batch.num_rows)
            near = np.hstack([squared_distances(values[:, k * width:(k + 1) * width], fixed) for k, fixed in enumerate(pivots)])
            yield batch.append_column("to_pivots", pa.array(list(near), pa.list_(pa.int64())))
    return run


def _entry_sums(books: np.ndarray, pivots: np.ndarray) -> Callable:
    """The sums of the parts of each entry that a task has seen, by component, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros_like(books)
        for batch in batches:
            for k, (parts, index, _) in enumerate(_assigned(batch, books, pivots)):
                np.add.at(sums[k], index, parts)
                np.add.at(counts[k], index, 1)
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, sums.ravel()[place], counts.ravel()[place])],
                                         names=["place", "total", "n"])
    return run


def _codes(books: np.ndarray, pivots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(index, distance) for _, index, distance in _assigned(batch, books, pivots)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield (batch.drop_columns(["values", "to_pivots"])
                   .append_column("code", pa.array([code.tobytes() for code in codes], pa.binary()))
                   .append_column("error", pa.array(np.sum([distance for _, distance in found], axis=0))))
    return run


def _whole_numbers(vector: Column) -> Column:
    held = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), F.floor(SCALE * x.cast("double"))))
    return F.transform(vector, lambda x: held(x).cast("int"))


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that decode them.

    Components become integers, floor(256 x). The codebook of each of `parts`
    equal parts starts with that part of the vectors with the `entries` smallest
    ids (256 at most), and `rounds` times every entry moves to the floored mean of
    the parts nearest to it; entries without parts stay. Returns a row for every
    usable vector, repeated ones too, with its id, the columns named in `keep`,
    code (binary, a byte for each part) and error (the squared distance to the
    decoded vector), and the codebooks as an array by part, entry and component.

    Vectors that are null or hold null or non-finite components are left out.
    Vectors are filled up with zeros to the longest one's size, and that to a
    multiple of `parts`. Null ids come last. Components beyond 65,536 count as
    that. Only the codebooks and their sums reach the driver.
    """
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    named = [F.col(name).alias(f"kept_{k}") for k, name in enumerate(keep)]
    usable = vectors.where(F.forall(vector_col, finite)).select(
        F.col(id_col).alias("id"), *named, _whole_numbers(F.col(vector_col)).alias("values"))
    width = max(1, -(-(usable.agg(F.max(F.size("values"))).first()[0] or 0) // parts))
    usable = usable.withColumn("values", F.concat("values", F.array_repeat(F.lit(0), width * parts - F.size("values"))))
    start = usable.select("id", "values").orderBy(F.col("id").asc_nulls_last(), "values").limit(min(entries, 256)).collect()
    books = np.array([row["values"] for row in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    if start:
        pivots = np.stack([choose_pivots(book) for book in books])
    else:
        pivots = books
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.drop("values").schema)
    table = saved(usable.mapInArrow(_with_pivot_distances(pivots), f"{fields}, values array<int>, to_pivots array<bigint>"),
                  "vector_parts")
    for _ in range(rounds if start else 0):
        moved = (table.select("values", "to_pivots").mapInArrow(_entry_sums(books, pivots), "place long, total long, n long")
                 .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
        books = books.copy()
        books.ravel()[moved.place.to_numpy()] = moved.total.to_numpy() // moved.n.to_numpy()
    codes = saved(table.mapInArrow(_codes(books, pivots), f"{fields}, code binary, error long"), "vector_codes")
    return codes.select(F.col("id").alias(id_col), *[F.col(f"kept_{k}").alias(name) for k, name in enumerate(keep)],
                        "code", "error"), books


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(codebooks, code)]) / SCALE
