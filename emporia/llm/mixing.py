"""Mixing document sources to target weights.

Each source gets a share of a word budget by its weight, but no more than its
own words times a maximum number of epochs; what it cannot take is shared out
again among the others by weight. A source's share is then filled with whole
passes over its documents and one partial pass over documents in a seeded
random order, whose last document is cut so that the share is met exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def water_filled_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target` to sources (source, weight, source_size), one row per source.

    Sources fill in proportion to their weights until each stands at its cap; a
    source is at its cap when filling all others to its level stays within the
    budget. `budget` is a multiple of all words.
    """
    everything = Window.partitionBy()
    level = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight"))
    up_to = Window.orderBy(level.asc_nulls_last(), F.col("source")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sources.withColumn("cap", F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0.0))
        .withColumn("words", budget * F.sum("source_size").over(everything))
        .withColumn("filled", F.sum("cap").over(up_to)
                    + level * (F.sum("weight").over(everything) - F.sum("weight").over(up_to)))
        .withColumn("full", F.coalesce(F.col("filled") <= F.col("words"), F.lit(True)))
        .withColumn("left", F.col("words") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap"))
                    .otherwise(F.least("cap", F.col("left") * F.col("weight") / F.col("open"))))
        .select("source", "source_size", "target"))


def cycling_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources in code point order, null last, the weights in turn, starting over at the end."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], budget: float = 1.0, max_epochs: float = 4.0,
                seed: int = 0) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    `docs` has doc_id, text and source; other columns are ignored. Returns one
    row per document: doc_id, size (its words), source_size and target (of its
    source) and taken. taken is the size times the whole passes, plus, if the
    partial pass reaches the document, its size or its first words. A document
    without words takes part with size 0; a null source is a source of its own.
    Draws depend on seed and doc_id only, so reruns agree; repeated rows count
    as documents of their own. Only one row per source, and a 4096th of a
    source's documents, is ever ordered in one task.
    """
    ticket = F.xxhash64(F.lit(seed), "doc_id")
    sized = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                              .alias("size"), ticket.alias("ticket"), F.pmod(ticket, F.lit(BINS)).alias("bin")), "sized")
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    sources = cycling_weights(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights)
    plan = (water_filled_targets(sources, budget, max_epochs)
            .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("part", F.greatest(F.lit(0), F.round("target").cast("long") - F.col("passes") * F.col("source_size")))
            .withColumnRenamed("source", "planned"))
    same_source = F.col("source").eqNullSafe(F.col("planned"))
    before = F.coalesce(F.sum("bin_size").over(
        Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edges = (bins.withColumn("before", before).join(plan, same_source)
             .where("before < part AND part <= before + bin_size").select("planned", "bin", "before"))
    plan = saved(plan.alias("p").join(edges.alias("e"), F.col("p.planned").eqNullSafe(F.col("e.planned")), "left")
                 .select("p.*", F.coalesce("e.bin", F.lit(-1)).alias("edge"), "before"), "plan")
    planned = sized.join(plan, same_source)
    earlier = F.coalesce(F.sum("size").over(
        Window.partitionBy("source").orderBy("ticket", "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    at_edge = planned.where("bin = edge").withColumn(
        "last_pass", F.greatest(F.lit(0), F.least("size", F.col("part") - F.col("before") - earlier)))
    others = planned.where("bin <> edge").withColumn("last_pass", F.when(F.col("bin") < F.col("edge"), F.col("size"))
                                                     .otherwise(0))
    return at_edge.unionByName(others).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("last_pass")).alias("taken"))


def repeated_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: every document once for each pass that takes it, numbered by `repetition` from 1.

    The last repetition of a document that a partial pass cuts holds only its
    first words. Documents that the mix leaves out, or that have no words, are
    absent, and so are those without a doc_id; each doc_id must stand once. `mix`
    comes from mix_sources over the same documents.
    """
    taken = mix.where("taken > 0").select("doc_id", "size", "taken")
    rows = docs.select("doc_id", F.struct("*").alias("doc")).join(taken, "doc_id").withColumn(
        "repetition", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least("size", F.col("taken") - (F.col("repetition") - 1) * F.col("size"))
    pieces = F.regexp_extract_all("doc.text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    text = F.when(words < F.col("size"), F.array_join(F.slice(pieces, 1, words.cast("int")), "")).otherwise(F.col("doc.text"))
    doc = F.col("doc").withField("text", text).withField("repetition", F.col("repetition"))
    return rows.select(doc.alias("doc")).select("doc.*")
