"""Ranks, order statistics and previous rows without gathering a group in one task.

Rows are dealt into buckets by their own values only, so every recomputation of
a plan deals them the same way. Equal values are counted before they are
shuffled, so ties never pile up, and only one count per bucket is combined
across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 200


def value_bucket(distinct: DataFrame, value: str) -> Column:
    """A bucket number that grows with `value`, from cut points between the distinct values; NULL is in the lowest.

    The cut points are computed here and become constants of the expression.
    """
    grid = [k / BUCKETS for k in range(1, BUCKETS)]
    cuts = distinct.agg(F.percentile_approx(value, grid, 100 * BUCKETS)).first()[0]
    if not cuts:
        return F.lit(0)
    kind = distinct.schema[value].dataType
    return F.coalesce(F.size(F.filter(F.array(*[F.lit(c).cast(kind) for c in sorted(set(cuts))]),
                                      lambda cut: cut <= F.col(value))), F.lit(0)) + F.col(value).isNotNull().cast("int")


def rank_within(df: DataFrame, group: str, value: str, out: str = "rank") -> DataFrame:
    """Add `out`: 1 + the number of rows in the same group with a strictly larger `value`.

    Equal values share a rank and leave gaps, as SQL RANK() does. NULL values
    rank last, as in a descending sort, and a NULL group is a group of its own.
    """
    counts = df.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bucket", value_bucket(counts, "_value"))
    higher = Window.partitionBy("_group").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("_group", "_bucket").agg(F.sum("_n").alias("_total"))
               .select(F.col("_group").alias("_o_group"), F.col("_bucket").alias("_o_bucket"),
                       F.coalesce(F.sum("_total").over(higher), F.lit(0)).alias("_offset")))
    inside = (Window.partitionBy("_group", "_bucket").orderBy(F.desc("_value"))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (counts.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
             .join(offsets, F.col("_group").eqNullSafe(F.col("_o_group")) & (F.col("_bucket") == F.col("_o_bucket")))
             .select("_group", "_value", (F.col("_offset") + F.col("_local") + 1).cast("int").alias(out)))
    return (df.join(ranks, F.col(group).eqNullSafe(F.col("_group")) & F.col(value).eqNullSafe(F.col("_value")))
            .drop("_group", "_value"))


def previous_within(df: DataFrame, group: str, order: str, span: Column, out: str = "previous") -> DataFrame:
    """Add `out`: the `order` value of the preceding row of the same group, NULL for the first.

    `span` is an expression that grows with `order`, such as its month. A group
    is sorted one span at a time; the first row of a span takes the last value
    of the group's nearest earlier span. Rows with equal group and order get each
    other as previous in any order, which gives them a gap of zero.
    """
    rows = df.withColumn("_span", span)
    last = rows.groupBy(F.col(group).alias("_group"), F.col("_span").alias("_of")).agg(F.max(order).alias("_last"))
    carried = last.withColumn("_carried", F.lag("_last").over(Window.partitionBy("_group").orderBy("_of"))).drop("_last")
    local = F.lag(order).over(Window.partitionBy(group, "_span").orderBy(order))
    return (rows.withColumn("_local", local)
            .join(carried, F.col(group).eqNullSafe(F.col("_group")) & F.col("_span").eqNullSafe(F.col("_of")))
            .withColumn(out, F.coalesce("_local", "_carried")).drop("_span", "_group", "_of", "_local", "_carried"))
