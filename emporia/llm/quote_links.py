"""Rebuilding conversations from messages that quote each other.

Lines that begin with > are quotes, one level for each >. Every quoted passage,
and each of its paragraphs and lines, is normalized, hashed and looked up among
the messages' own passages. The message that was answered is an earlier one that
holds more than half of a quoted passage; lines that many messages share, such as
greetings and signatures, count for nothing. Following these links gives each
conversation its messages in reply order, without the quotes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import saved

MARKS = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
# The line that mail programs put before a quote.
ATTRIBUTION = re.compile(r"\b(wrote|schrieb|a écrit|escribió)\b.*:\s*$")
SPAN = 65_536
# Paragraphs and lines that more messages hold than this don't tell which one was quoted.
COMMON = 10


def quote_levels(text: str) -> list[tuple[int, str]]:
    """The passages of a message in order: how many > stand before their lines, and the lines without them."""
    lines = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        lines.append((marks[1].count(">"), line[marks.end():]) if marks else (0, line))
    return [(level, "\n".join(line for _, line in run)) for level, run in groupby(lines, key=lambda x: x[0])]


def own_text(passages: list[tuple[int, str]]) -> str:
    """The unquoted passages, without the lines that announce a quote."""
    kept = []
    for place, (level, passage) in enumerate(passages):
        if level == 0:
            lines = passage.rstrip().split("\n")
            if place + 1 < len(passages) and ATTRIBUTION.search(lines[-1]):
                lines.pop()
            kept.append("\n".join(lines).strip())
    return "\n".join(x for x in kept if x)


def passage_hash(passage: str) -> int | None:
    """The same for passages that differ in case, white space and line breaks only; None for an empty one."""
    words = passage.casefold().split()
    return xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")) - 2 ** 63 if words else None


def whole_hash(text: str) -> int | None:
    """A hash of a message as a whole, apart from those of the passages within messages."""
    found = passage_hash(text)
    return None if found is None else ~found


def passage_parts(passage: str) -> Iterator[tuple[int, str]]:
    """A passage as a whole (1), its paragraphs (2) and its lines (3)."""
    yield 1, passage
    yield from ((2, part) for part in re.split(r"\n\s*\n", passage))
    yield from ((3, part) for part in passage.split("\n"))


def quoted_parts(passages: list[tuple[int, str]]) -> list[dict]:
    """The parts of every quoted passage with their hashes and sizes, and the size of the passage.

    Sizes leave out white space. A whole passage is looked up as a whole message (kind 0) and as a part of one.
    """
    found = []
    for place, (level, passage) in enumerate(passages):
        total, parts = len("".join(passage.split())), Counter()
        for kind, part in passage_parts(passage) if level else ():
            if (h := passage_hash(part)) is not None:
                parts[kind, h] += len("".join(part.split()))
                if kind == 1:
                    parts[0, whole_hash(part)] = total
        found += [{"level": level, "place": place, "kind": kind, "passage": h, "size": size, "total": total}
                  for (kind, h), size in parts.items()]
    return found


PARTS = "array<struct<level: int, place: int, kind: int, passage: long, size: int, total: int>>"


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own text, hashes of own passages, and the parts of quotes."""
    kind = pa.list_(pa.struct([(name, pa.int64() if name == "passage" else pa.int32())
                               for name in ("level", "place", "kind", "passage", "size", "total")]))
    for batch in batches:
        own, passages, quotes = [], [], []
        for text in batch.column(1).to_pylist():
            found = quote_levels(text or "")
            own.append(own_text(found))
            passages.append(sorted({passage_hash(part) for _, part in passage_parts(own[-1])} - {None} | {whole_hash(own[-1])} - {None}))
            quotes.append(quoted_parts(found))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.string()), pa.array(passages, pa.list_(pa.int64())),
                                          pa.array(quotes, kind)], names=["id", "own", "passages", "quotes"])


def _latest_earlier(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Add to quotes (id, passage, q) the largest smaller id of an original (passage, id) with that passage.

    `holders` counts the originals with the passage. Ids are cut into spans; a
    passage is ordered within one span at a time, and across spans by one row for
    each span, so that a passage of very many messages is spread over many tasks.
    """
    rows = quotes.withColumn("original", F.lit(None).cast("long")).unionByName(
        originals.withColumns({"q": F.lit(None).cast(quotes.schema["q"].dataType), "original": F.col("id")}))
    rows = rows.withColumn("span", F.floor(F.col("id") / SPAN))
    until = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy("passage", "span").agg(F.max("original").alias("last"), F.count("original").alias("n"))
             .withColumn("before", F.max("last").over(until(Window.partitionBy("passage").orderBy("span"))))
             .withColumn("holders", F.sum("n").over(Window.partitionBy("passage"))).drop("last", "n"))
    inside = F.max("original").over(Window.partitionBy("passage", "span").orderBy("id").rangeBetween(
        Window.unboundedPreceding, -1))
    return (rows.withColumn("inside", inside).where("q IS NOT NULL").join(spans, ["passage", "span"])
            .select("id", "passage", "q", F.coalesce("inside", "before").alias("original"), "holders"))


def linked_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Every message with its place in a conversation.

    Message ids are integers that grow with time. Returns the id, parent_id (the
    answered message, null if none is found), conversation_id (the first message
    that links lead back to), depth (number of links to it, which orders the
    conversation) and text without quotes, empty for null. A message answers an
    earlier one that holds more than half of a passage it quotes: by the lowest level
    of quotes, then the most text found, then the latest. Each part of a quote counts
    for the latest earlier message with it; paragraphs and lines of more than ten
    messages count only where a whole message is quoted.
    Quotes of unknown messages are dropped from the text but link nothing. Rows
    that repeat an id count once; rows without an id are left out; other columns
    are ignored.
    """
    rows = messages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                            F.col(text_col).alias("text"))
    parsed = saved(rows.groupBy("id").agg(F.max("text").alias("text")).mapInArrow(
        _parsed, f"id long, own string, passages array<long>, quotes {PARTS}"), "parsed")
    quotes = parsed.select("id", F.explode("quotes").alias("q")).select("id", "q.passage", "q")
    originals = parsed.select("id", F.explode("passages").alias("passage"))
    telling = (F.col("holders") <= COMMON) | (F.col("q.kind") == 0)
    found = (_latest_earlier(quotes, originals).where(F.col("original").isNotNull() & telling)
             .groupBy("id", "original", "q.level", "q.place", "q.kind", "q.total").agg(F.sum("q.size").alias("size"))
             .where(2 * F.col("size") > F.col("total")))
    parents = found.groupBy("id").agg(F.max_by("original", F.struct(-F.col("level"), "size", "original")).alias("parent"))
    # Each round doubles the distance that open messages look back; those that see a start are settled and rest.
    answers = saved(parsed.select("id").join(parents, "id", "left").select(
        "id", F.col("parent").alias("parent_id"), F.coalesce("parent", "id").alias("root"),
        F.col("parent").isNotNull().cast("long").alias("depth"), F.col("parent").isNull().alias("settled")), "answers")
    settled, unsettled = answers.where("settled"), answers.where("NOT settled")
    while not unsettled.isEmpty():
        above = settled.union(unsettled).select(F.col("id").alias("root"), F.col("root").alias("next"),
                                                F.col("depth").alias("more"), "settled")
        answers = saved(unsettled.drop("settled").join(above, "root").select(
            "id", "parent_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "settled"), "answers")
        settled, unsettled = settled.union(answers.where("settled")), answers.where("NOT settled")
    return settled.join(parsed, "id").select(F.col("id").alias(id_col), "parent_id", F.col("root").alias("conversation_id"),
                                          "depth", F.col("own").alias("text"))
