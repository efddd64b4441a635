"""Quantiles of columns, exact or approximate, in a fixed number of passes for any number of columns.

Exact quantiles start from a sketch of every column, taken in one pass. It gives
a narrow range of values around each wanted rank. A second pass over (column,
value) rows counts the rows between these ranges, and the rows of each distinct
value inside them, so only values near the wanted ranks are ever shuffled. Edges
are interpolated linearly between order statistics. Only the sketches' values and
those at the wanted ranks reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# A sketch misses a rank by at most the number of rows divided by this.
ACCURACY = 20_000
# Values of a bucket differ by about the inverse of this, as a share of their size.
BUCKETS = 200


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], *, exact: bool = True,
              relative_error: float = 1e-4) -> dict[str, list[float | None]]:
    """Quantiles of each column at each probability; NULLs are ignored.

    With `exact=False` the edges come from `percentile_approx`, whose rank
    error is at most `relative_error` times the count. A column without
    values gives None for every probability.
    """
    probs = [float(p) for p in probs]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    if exact:
        return _exact(values, columns, probs)
    accuracy = max(1, math.ceil(1.0 / relative_error))
    row = values.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}


def _ranges(edges: Sequence[float]) -> list[tuple[float, float]]:
    """Merge overlapping ranges, given as their ends in turn, in order."""
    merged = []
    for low, high in sorted(zip(edges[::2], edges[1::2])):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


def _placed(column: str, ranges: Sequence[tuple[float, float]]) -> Column:
    """The place of a value among the ranges, odd inside one, and the value itself if it is inside."""
    value = F.col(column)
    place = reduce(Column.__add__, [(value >= low).cast("int") + (value > high).cast("int") for low, high in ranges])
    return F.struct(F.lit(column).alias("column"), place.alias("place"), F.when(place % 2 == 1, value).alias("value"))


def _at_ranks(values: DataFrame, ranges: dict[str, list], ranks: dict[str, list[int]]) -> list[Row]:
    """The values at the wanted ranks of each column, null where the ranges miss a rank."""
    wanted = F.create_map(*[x for c in ranks for x in (F.lit(c), F.array(*map(F.lit, ranks[c])))])[F.col("column")]
    counts = (values.select(F.explode(F.array(*[_placed(c, ranges[c]) for c in ranks])).alias("at")).where("at.place IS NOT NULL")
              .groupBy("at.column", "at.place", "at.value").agg(F.count("*").alias("n")))
    upper = F.sum("n").over(Window.partitionBy("column").orderBy("place", "value"))
    return (counts.withColumn("upper", upper)
            .select("column", "value", F.explode(F.filter(wanted, lambda rank: (
                (rank < F.col("upper")) & (rank >= F.col("upper") - F.col("n"))))).alias("rank")).collect())


def _exact(values: DataFrame, columns: Sequence[str], probs: list[float]) -> dict[str, list[float | None]]:
    margin = 4 / ACCURACY
    while True:
        grid = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
        row = values.agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(c, grid, ACCURACY).alias("edges")).alias(c)
                           for c in columns]).first()
        sizes = {c: row[c].n for c in columns if row[c].n}
        if not sizes:
            return {c: [None] * len(probs) for c in columns}
        # Few rows fit one range, from the smallest to the largest value.
        ranges = {c: [(-math.inf, math.nan)] if n * margin < 4 else _ranges(row[c].edges) for c, n in sizes.items()}
        positions = {c: [(n - 1) * p for p in probs] for c, n in sizes.items()}
        ranks = {c: sorted({r for h in positions[c] for r in (math.floor(h), math.ceil(h))}) for c in sizes}
        at = {(r["column"], r["rank"]): r["value"] for r in _at_ranks(values, ranges, ranks)}
        if None not in at.values():
            break
        margin *= 8

    return {c: [_edge(at[c, math.floor(h)], at[c, math.ceil(h)], h) for h in positions[c]] if c in sizes
            else [None] * len(probs) for c in columns}


def _edge(low: float, high: float, position: float) -> float:
    """The value at a position between two neighbours in order."""
    return low + (position - math.floor(position)) * (high - low) if low != high else low


def quantiles_by(df: DataFrame, key: str, columns: Sequence[str], probs: Sequence[float]) -> dict[object, dict[str, list[float]]]:
    """Exact quantiles of each column within every group of rows; NULLs are ignored.

    All groups take the same two passes. The first counts the rows of each bucket
    of close values, the second the distinct values of the buckets that hold a
    wanted rank. Only values at the wanted ranks reach the driver, so the groups
    may have any size but should be few. Groups without values are left out.
    """
    probs = [float(p) for p in probs]
    bucket = F.floor(F.signum("value") * F.log1p(F.abs("value")) * BUCKETS)
    values = (df.select(F.col(key).alias("key"), F.posexplode(F.array(*[F.col(c).cast("double") for c in columns]))
                        .alias("column", "value")).where("value IS NOT NULL").withColumn("bucket", bucket))
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(h), F.ceil(h)) for h in [(F.col("size") - 1) * p for p in probs]])))
    inside = F.filter(wanted, lambda rank: (rank < F.col("upper")) & (rank >= F.col("upper") - F.col("n")))
    group = Window.partitionBy("key", "column")
    buckets = (values.groupBy("key", "column", "bucket").agg(F.count("*").alias("n"))
               .withColumns({"size": F.sum("n").over(group), "upper": F.sum("n").over(group.orderBy("bucket"))})
               .where(F.size(inside) > 0).select("key", "column", "bucket", "size", (F.col("upper") - F.col("n")).alias("below")))
    counts = (values.join(F.broadcast(buckets), ["key", "column", "bucket"])
              .groupBy("key", "column", "size", "below", "value").agg(F.count("*").alias("n")))
    upper = F.col("below") + F.sum("n").over(Window.partitionBy("key", "column", "below").orderBy("value"))
    rows = counts.withColumn("upper", upper).select("key", "column", "size", "value", F.explode(inside).alias("rank")).collect()
    at = {(r["key"], r["column"], r["rank"]): r["value"] for r in rows}
    edges = {}
    for k, i, size in {(r["key"], r["column"], r["size"]) for r in rows}:
        edges.setdefault(k, {c: [None] * len(probs) for c in columns})[columns[i]] = [
            _edge(at[k, i, math.floor(h)], at[k, i, math.ceil(h)], h) for h in [(size - 1) * p for p in probs]]
    return edges
