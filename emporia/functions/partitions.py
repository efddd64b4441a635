"""Parts of a table small enough for one task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """`df` dealt by the keys into as many parts as the session's shuffles have.

    Adaptive execution merges the parts of other shuffles up to a size on disk;
    order lines compress so well that such a part takes gigabytes in memory once
    it is sorted and grouped. It leaves these parts alone, so their number and
    with it a task's memory follow spark.sql.shuffle.partitions.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
