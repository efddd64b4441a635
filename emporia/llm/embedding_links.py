"""Near-duplicate embeddings by cross-polytope hashing.

Fast Hadamard rotations turn a vector, and the nearest signed axes after each name
its bucket. The more vectors there are, the more rotations make up a name, so that
buckets stay small. Several such tables, each also probed at the runner-up axes,
bring close vectors together; cosines in double precision decide. Links found in the buckets
give groups, and links are then counted among all members of a group. Large
buckets and groups are compared block by block in separate tasks, and only a
spanning forest of the links is ever written, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.components import connected_components
from emporia.llm.shingles import FACTOR, mix
from emporia.llm.storage import saved

# Tables for each rotation in a bucket's name, and the vectors that a bucket may hold on average.
TABLES_PER_ROTATION = 4
VECTORS_PER_BUCKET = 10
BLOCK = 1024
ROWS_PER_TASK = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    count, size = rows.shape
    step = 1
    while step < size:
        rows = rows.reshape(count, -1, 2, step)
        rows = np.stack([rows[:, :, 0] + rows[:, :, 1], rows[:, :, 0] - rows[:, :, 1]], axis=2)
        step *= 2
    return rows.reshape(count, size)


def rotations_for(count: int, size: int) -> int:
    """How many rotations name the buckets of `count` vectors of `size` components, two at least."""
    return max(2, math.ceil(math.log(max(1, count / VECTORS_PER_BUCKET)) / math.log(2 * _padded(size))))


def _padded(size: int) -> int:
    return 1 << max(1, math.ceil(math.log2(size)))


def cross_polytope_buckets(vectors: np.ndarray, rotations: int = 2, seed: int = 0) -> np.ndarray:
    """Buckets of each vector: in each table that of all nearest signed axes, and those with one of them replaced by its runner-up."""
    size = _padded(vectors.shape[1])
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    rng, found = np.random.default_rng(seed), []
    for table in range(TABLES_PER_ROTATION * rotations):
        axes = []
        for _ in range(rotations):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], size)) / np.sqrt(size)
            best = np.argsort(-np.abs(turned), axis=1)[:, :2]
            axes.append((2 * best + (np.take_along_axis(turned, best, 1) < 0)).astype(np.uint64))
        for replaced in range(rotations + 1):
            name = np.full(len(vectors), table, np.uint64)
            for k, axis in enumerate(axes):
                name = mix(name * FACTOR + axis[:, int(k == replaced)])
            found.append(name)
    return np.stack(found, axis=1)


def _bucketed(count: int):
    """A row for every vector and bucket; vectors of different sizes never share one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)
                buckets = cross_polytope_buckets(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), rotations_for(count, size))
                rows = part.take(pa.array(np.repeat(np.arange(len(buckets)), buckets.shape[1])))
                places = mix(buckets.ravel() + np.uint64(size)).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), rows.column(2), pa.array(places)],
                                                 names=["id", "vector", "copies", "place"])
    return run


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Deal rows that share a `place` into cells of at most about two blocks, so that every two rows meet in one cell.

    A cell holds one block (whole) or two, told apart by `second`.
    """
    sizes = rows.groupBy("place").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.col("other")
    dealt = (rows.join(sizes, "place").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return dealt.select("id", "vector", "copies", F.xxhash64("place", F.least("own", other), F.greatest("own", other))
                        .alias("cell"), (F.col("own") == other).alias("whole"), (F.col("own") > other).alias("second"))


def _cells(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For every cell its ids, copies, and unit vectors with a mask of the comparisons that are due."""
    rows = rows.sort_values(["cell", "id"], kind="stable")
    cells = rows.cell.to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    ids, copies, second, whole = (rows[c].to_numpy() for c in ("id", "copies", "second", "whole"))
    vectors = rows.vector.to_numpy()
    for first, end in zip(edges[:-1], edges[1:]):
        if end - first < 2:
            continue
        block = np.stack(vectors[first:end]).astype(float)
        block /= np.linalg.norm(block, axis=1, keepdims=True)
        part = second[first:end]
        due = part[:, None] != part[None, :] if not whole[first] else ~np.eye(end - first, dtype=bool)
        yield ids[first:end], copies[first:end], block, due


def _forest(threshold: float):
    """Ties every row of a cell to the smallest row that links within the cell reach."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for ids, _, vectors, due in _cells(rows):
            linked = (vectors @ vectors.T >= threshold) & due
            label = np.arange(len(ids))
            while linked.any():
                lower = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1))
                if (lower == label).all():
                    break
                label = lower
            tied = label != np.arange(len(ids))
            found.append(np.stack([ids[label[tied]], ids[tied]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["a", "b"])
    return run


def _link_counts(threshold: float):
    """For every row of a cell the number of vectors it links with there."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [(ids, ((vectors @ vectors.T >= threshold) & due) @ copies) for ids, copies, vectors, due in _cells(rows)]
        return pd.DataFrame({"id": np.concatenate([np.empty(0, np.int64), *[x for x, _ in found]]),
                             "links": np.concatenate([np.empty(0, np.int64), *[x for _, x in found]])})
    return run


def _by_task(cells: DataFrame) -> Column:
    """Many small cells go to one task together, in proportion to the number of rows."""
    return F.pmod("cell", F.lit(1 + cells.count() // ROWS_PER_TASK)).alias("task")


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, none missing, and not all zero."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of `threshold` or more.

    Returns one row per row of `vectors`: its id, n_links (other vectors linked
    directly), component_id (the smallest id that links reach, itself included)
    and kept (whether it is that one). Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, nor do vectors of different
    sizes. Other columns are ignored. Pairs just above the threshold that share
    no bucket, directly or through others, can be missed; no pair below it links.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    same = saved(rows.where(_usable("vector") & F.col("id").isNotNull()).groupBy("vector")
                 .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct_vectors").select("id", "vector", "copies")
    kind = same.schema["vector"].dataType.simpleString()
    bucketed = same.mapInArrow(_bucketed(same.count()), f"id long, vector {kind}, copies long, place long")
    cells = saved(_in_blocks(bucketed), "bucket_cells")
    forest = cells.groupBy(_by_task(cells)).applyInPandas(_forest(threshold), "a long, b long")
    groups = saved(connected_components(forest), "vector_groups")
    cells = saved(_in_blocks(same.join(groups, F.col("id") == F.col("node")).withColumnRenamed("component", "place")),
                  "group_cells")
    counts = (cells.groupBy(_by_task(cells)).applyInPandas(_link_counts(threshold), "id long, links long")
              .groupBy("id").agg(F.sum("links").alias("links")))
    found = (same.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    joined = rows.join(found, "vector", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))
