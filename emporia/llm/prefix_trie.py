"""The trie of conversations by their first turns, with the tokens that shared openings save.

The trie is peeled from its deepest level up. On each level, conversations that
end there meet the nodes left over from the level below; equal ones merge into
one node, the last turn is taken off every node, and what is left is grouped
again. A node's figures come from the rows it merges, so one pass finds the nodes
and sums up their subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.joins import join_frequent
from emporia.llm.mixing import WORD
from emporia.llm.storage import saved
from emporia.sources.workspace import fresh_dir

# Conversations longer than this leave turns that they share with no other conversation out of the peeling.
LONG = 64
IDS_PER_PIECE = 10_000
FIGURES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation a step for no turn, one turn, two turns, ...: a hash of these turns, and their words."""
    for batch in batches:
        found = []
        for turns in batch.column("turns").to_pylist():
            steps = [{"node": b"", "words": 0}]
            for turn in turns or ():
                steps.append({"node": hashlib.blake2b(steps[-1]["node"] + turn["turn_hash"], digest_size=16).digest(),
                              "words": steps[-1]["words"] + turn["words"]})
            found.append(steps)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(found, pa.list_(pa.struct({"node": pa.binary(), "words": pa.int64()})))],
            names=["conv_id", "steps"])


def _without_lone_tails(ended: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut long conversations where nothing else shares their turns any more; returns them and the nodes cut off.

    A conversation is compared with the others after 64, 128, 256, ... turns and
    cut at the first of these places where it is alone. Without others, the
    figures of a node follow from the conversation itself.
    """
    places = F.filter(F.array(*[F.lit(LONG << k) for k in range(24)]), lambda place: place <= F.col("depth"))
    marks = (ended.where(F.col("depth") >= LONG).select(F.col("node").alias("long"), F.explode(F.transform(
        places, lambda place: F.struct(place.alias("cut"), F.get("steps", place).node.alias("at")))).alias("mark"))
        .groupBy("mark.at").agg(F.count("*").alias("sharing"), F.min("long").alias("long"), F.min("mark.cut").alias("cut"))
        .where("sharing = 1").groupBy("long").agg(F.min("cut").alias("cut")))
    ended = saved(ended.join(marks, (F.col("node") == F.col("long")) & (F.col("cut") < F.col("depth")), "left")
                  .drop("long", "node"), "ended")
    lone = F.transform(F.slice("steps", F.col("cut") + 2, F.col("depth") - F.col("cut")), lambda step, k: F.struct(
        step.node.alias("node"), (F.col("cut") + k + 1).alias("depth"), F.get("steps", F.col("cut") + k).words.alias("before")))
    total = F.element_at("steps", -1).words
    tails = (ended.where("cut IS NOT NULL").select("conv_id", "n_convs", F.col("depth").alias("end"), total.alias("total"),
                                                   F.explode(lone).alias("at"))
             .select("at.node", "at.depth", F.col("conv_id").alias("parent_conv_id"), "conv_id", "n_convs",
                     (F.col("at.depth") < F.col("end")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * (F.col("total") - F.col("at.before"))).alias("saved_tokens")))
    left = F.col("cut").isNotNull().cast("long")
    cut = ended.select(
        F.coalesce("cut", "depth").alias("depth"), F.when(F.col("cut").isNotNull(), F.slice("steps", 1, F.col("cut") + 1))
        .otherwise(F.col("steps")).alias("steps"), "conv_id", "n_convs", left.alias("n_children"), left.alias("n_leaves"),
        F.coalesce((F.col("n_convs") - 1) * (total - F.get("steps", F.col("cut")).words), F.lit(0)).alias("saved_tokens"))
    return cut, tails


def _merged(rows: DataFrame) -> DataFrame:
    """One node for all rows with the same turns, with the words of its last turn counted for all but one conversation."""
    last = F.element_at("steps", -1)
    words = last.words - F.coalesce(F.get("steps", F.size("steps") - 2).words, F.lit(0))
    return (rows.groupBy(last.node.alias("node")).agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in FIGURES[1:]], F.any_value("steps").alias("steps"))
        .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * words))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where each conversation ends.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by turn, null first; a null role or text counts as empty, and
    repeated rows are turns of their own. `conversations` may name conv_ids
    without turns, which end at the root. Rows without a conv_id are left out.

    A node stands for a distinct sequence of first turns: the first `depth` turns
    of conversation `conv_id`, its smallest member. Other columns: node (a 128-bit
    hash), parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, the node included) and saved_tokens
    (over the subtree, words that members repeat). The second table has conv_id and
    node. Without conversations both are empty.

    Each level is one job, saved in the shared folder; their number is that of the
    most turns two different conversations share, at most doubled, or 64 if that is
    more. The hashes of one conversation's turns must fit a task, their texts need not.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_hash = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    by_conversation = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(
            "turn", turn_hash.alias("turn_hash"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("t"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        by_conversation = by_conversation.unionByName(named, allowMissingColumns=True)
    by_conversation = by_conversation.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    chains = saved(by_conversation.mapInArrow(_steps, "conv_id long, steps array<struct<node: binary, words: bigint>>"), "steps")
    last = F.element_at("steps", -1).node
    ended = chains.groupBy(last.alias("node")).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                   F.any_value("steps").alias("steps")).withColumn("depth", F.size("steps") - 1)
    entering, tails = _without_lone_tails(ended)
    spark, folder = turns.sparkSession, fresh_dir(turns.sparkSession, "corpus", "entering")
    entering.write.partitionBy("depth").parquet(folder)
    entering = spark.read.schema(entering.schema).parquet(folder)
    depth, level, levels = entering.agg(F.max("depth")).first()[0], None, fresh_dir(spark, "corpus", "levels")
    for depth in range(-1 if depth is None else depth, -1, -1):
        rows = entering.where(F.col("depth") == depth).drop("depth")
        if level is not None:
            rows = rows.unionByName(level.select(F.slice("steps", 1, depth + 1).alias("steps"), "conv_id", "n_convs",
                                                 F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens"))
        merged = _merged(rows)
        merged.write.parquet(f"{levels}/depth={depth}")
        level = spark.read.schema(merged.schema).parquet(f"{levels}/depth={depth}")
    if level is None:
        return tails, chains.select("conv_id", last.alias("node"))
    nodes = spark.read.schema(level.withColumn("depth", F.lit(0)).schema).parquet(levels)
    parent = F.get("steps", F.col("depth") - 1).node
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("matches"))
    peeled = join_frequent(nodes.select("node", "depth", parent.alias("parent"), *FIGURES), parents, "parent", "matches", "left")
    return peeled.drop("parent").unionByName(tails), chains.select("conv_id", last.alias("node"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node, which follow each other."""
    node, running, done = None, None, []

    def finished() -> pa.RecordBatch:
        result = pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                            names=["node", "ends_sha256"])
        done.clear()
        return result

    for batch in batches:
        for at, piece in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at == node:
                running.update(b"," + piece.encode())
                continue
            if running is not None:
                done.append((node, running.hexdigest()))
            node, running = at, hashlib.sha256(piece.encode())
        yield finished()
    if running is not None:
        done.append((node, running.hexdigest()))
    yield finished()


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Two tries with equal digests hold the same conversations. Ids are joined in
    pieces of up to 10,000, so a node with very many copies of one conversation
    fills no task; the pieces then run through its hash one after another.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / F.lit(IDS_PER_PIECE)).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return (pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))
