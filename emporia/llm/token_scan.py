"""Counting the tokens of each document in flat token files that have no index.

A file holds nothing but token ids of a fixed width, with an end-of-document id
after each document. Spark's text reader cuts files of any size into splits and
reads them from any store it knows; its lines, put together again, are the bytes
of a split. These are searched for end-of-document ids with one vectorized
comparison a batch. Prefix scans over the splits give the place of each split in
its file, and the first token of the documents that splits cut apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.storage import saved

# The text reader leaves these bytes out at the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
FOUND = pa.schema([("split", pa.int64()), ("first", pa.int64()), ("ends", pa.list_(pa.int64())),
                   ("part_at", pa.int64()), ("part", pa.binary())])


def _separators(end_id: int, width: int):
    """The places of the end-of-document ids in lines of splits, and the parts of tokens that splits cut apart.

    A row has the first token searched and the places found, or the bytes of one
    token from `part_at` on. Places count tokens from the start of the file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, position, rest = None, 0, b""

        def cut(data: bytes) -> tuple:
            return split, position // width, [], position, data

        for batch in batches:
            splits, rows = batch.column(0).to_numpy(), []
            edges = [0, *(np.flatnonzero(np.diff(splits)) + 1), len(splits)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                lines = batch.column(3).slice(first, last - first).to_pylist()
                if splits[first] != split:
                    if rest:
                        rows.append(cut(rest))
                    split, position, rest = int(splits[first]), batch.column(1)[first].as_py(), b""
                    if position == len(BYTE_ORDER_MARK) and batch.column(4)[first].as_py():
                        position, rest = 0, BYTE_ORDER_MARK
                # The last line may have no line feed in the file.
                data = (rest + b"\n".join(lines) + b"\n")[:batch.column(2)[first].as_py() - position]
                rest, head = b"", -position % width
                if head:
                    rows.append(cut(data[:head]))
                    position += len(data[:head])
                    data = data[head:]
                tokens = np.frombuffer(data, f"<u{width}", len(data) // width)
                if len(tokens):
                    start = position // width
                    rows.append((split, start, np.flatnonzero(tokens == end_id) + start, None, None))
                    position += len(tokens) * width
                rest = data[len(tokens) * width:]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], field.type)
                                              for k, field in enumerate(FOUND)], schema=FOUND)
        if rest:
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(cut(rest), FOUND)],
                                             schema=FOUND)
    return run


def _splits(lines: DataFrame, width: int) -> DataFrame:
    """Every split with lines: its number, file, the file's size and tokens, and the place of its first byte."""
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    marked = F.sum("bytes").over(Window.partitionBy("path")) < F.col("size")
    whole = F.assert_true(F.col("size") % width == 0, F.lit("a token file ends within a token"))
    return saved(lines.groupBy("path", "size", "block").agg(F.sum(F.length("data") + F.lit(1).cast("long")).alias("bytes"))
                 .withColumn("marked", marked)
                 .withColumn("start", F.coalesce(F.sum("bytes").over(earlier), F.lit(0))
                             + F.when(F.col("marked"), len(BYTE_ORDER_MARK)).otherwise(0))
                 .withColumn("split", F.monotonically_increasing_id()).withColumn("checked", whole)
                 .where("checked IS NULL").drop("checked"), "token_splits")


def document_token_counts(spark: SparkSession, folder: str, end_id: int, width: int = 4) -> DataFrame:
    """One row per document of every file in `folder`: file (its name), document (from 0), start and n_tokens.

    start is the position of the document's first token, and n_tokens leaves out
    the separator; two neighbouring separators enclose an empty document. Tokens
    after the last separator form one more document. Ids are unsigned and
    little-endian, `width` bytes each; a file that is no multiple of it is an
    error. Files may have any size and are read twice, first for the lengths of
    their splits. The list of splits, one row for each
    `spark.sql.files.maxPartitionBytes` of input, goes to all tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("data"))
    splits = _splits(lines, width)
    # A broadcast keeps the lines of a split together and in order.
    found = saved(lines.drop("size").join(F.broadcast(splits), ["path", "block"])
                  .select("split", "start", "size", "data", "marked")
                  .mapInArrow(_separators(end_id, width), "split long, first long, ends array<long>, part_at long, part binary")
                  .join(F.broadcast(splits.select("split", "path", (F.col("size") / width).cast("long").alias("tokens"))),
                        "split"), "token_ends")
    token = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part_at", F.hex("part").alias("hex")))),
                                     lambda part: part["hex"]), "")
    cut = (found.where("part IS NOT NULL").groupBy("path", "tokens", "first").agg(token.alias("token"))
           .where(F.col("token") == end_id.to_bytes(width, "little").hex().upper())
           .select("path", "tokens", "first", F.array("first").alias("ends")))
    blocks = found.where("part IS NULL").select("path", "tokens", "first", "ends").unionByName(cut)
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    marked = blocks.withColumns({
        "last": F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)),
        "documents": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0))})
    file = F.element_at(F.split("path", "/"), -1).alias("file")
    inside = (marked.select("*", F.posexplode("ends").alias("place", "end"))
              .withColumn("start", F.coalesce(F.get("ends", F.col("place") - 1), "last") + 1)
              .select(file, (F.col("documents") + F.col("place")).alias("document"), "start",
                      (F.col("end") - F.col("start")).alias("n_tokens")))
    ends = blocks.groupBy("path").agg(F.max(F.array_max("ends")).alias("last"), F.sum(F.size("ends")).alias("document"))
    final = (splits.select("path", (F.col("size") / width).cast("long").alias("tokens")).distinct().join(ends, "path", "left")
             .select(file, F.coalesce("document", F.lit(0)).alias("document"),
                     (F.coalesce("last", F.lit(-1)) + 1).alias("start"), "tokens").where("start < tokens")
             .select("file", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens")))
    return inside.union(final)
