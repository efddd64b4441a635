"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.sources.stages import saved


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour, itself included."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("root"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("high"), F.least("root", "node").alias("low")).distinct())


def _to_smallest_lower(links: DataFrame) -> DataFrame:
    """Tie every node and its lower neighbours to the smallest of these neighbours."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    return (smallest.select("high", F.col("root").alias("low"))
            .union(links.join(smallest, "high").where("low > root").select("low", "root")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    `links` has two columns of one sortable type, the ends of each link in any order;
    repeated links and links of a node to itself do no harm. Returns node and
    component; nodes without links do not appear. The two steps keep the
    components and turn them into stars in a logarithmic number of rounds. They
    group with partial aggregates only, so a node with very many links is never
    gathered in one task. Each round is saved in the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                  "links")
    seen = None
    while True:
        links = saved(_to_smallest_lower(_to_smallest_neighbour(links)), "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == seen:
            break
        seen = state
    roots = links.select("low").distinct()
    return (links.union(roots.select("low", "low")).toDF("node", "component"))
