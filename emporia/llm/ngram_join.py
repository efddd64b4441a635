"""Exact similarity join of documents on their sets of word shingles.

Two sets are linked when their Jaccard similarity reaches a threshold. Sets of
a size band that are so similar differ in at most `d` shingles. The universe of
shingles is cut by hash into `d + 1` segments, so two such sets agree in at
least one segment, and an index of segment subsets finds every pair. Subsets
that nothing distinguishes (empty ones) would pair up everything, so each set
leaves them out and pays for it in a few flexible segments, where its subset is
also indexed with any one shingle deleted and thus found when it differs by
one. Candidates are checked on their whole texts.

Groups of near copies are never paired in full: every member of an index entry
is first checked against the entry's smallest document, linked documents are
merged into components, and only documents that still lie in different
components of one entry are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.components import connected_components
from emporia.llm.shingles import WordHashes, mix, shingle_set
from emporia.llm.storage import saved

BAND_GROWTH = 1.25
SKETCH_WORDS = 16
SKETCH = [f"sketch_{k}" for k in range(SKETCH_WORDS)]
CACHED_SETS = 256


def band_bounds(percent: int, largest: int) -> list[int]:
    """Smallest set size of each band, up to the band that holds `largest`.

    Smaller sets than the first bound link only with equal sets.
    """
    bounds = [-(-percent // (100 - percent))]
    while bounds[-1] <= largest:
        bounds.append(int(np.ceil(bounds[-1] * max(BAND_GROWTH, 100 / percent))))
    return bounds


def flexible_segments(size: int, segments: int) -> int:
    """In how many segments to index subsets with one deletion too.

    Each such segment pays for one empty subset that a set leaves out. They cost
    an entry per shingle, so there are just enough for nearly all sets of `size`:
    the expected number of empty subsets, three standard deviations, and what
    flexible segments with less than two shingles lose again.
    """
    mean = size / segments
    empty = segments * np.exp(-mean)
    return min(segments, int(np.ceil((1 + empty + 3 * np.sqrt(empty)) / (1 - (1 + mean) * np.exp(-mean)))))


def index_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of one set.

    Two sets that differ but reach the similarity share at least one entry. A
    set is indexed in its own band, and in the band below if a set of that band
    can be similar to it.
    """
    size, found = len(shingles), []
    bounds = band_bounds(percent, size)
    for band in range(max(0, len(bounds) - 3), len(bounds) - 1):
        first, end = bounds[band], bounds[band + 1]
        if size >= end and size * percent > 100 * (end - 1):
            continue
        differences = (100 - percent) * (end - 1) // percent
        segments = differences + 1
        flexible = flexible_segments(first, segments)
        segment = ((shingles >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, segment, shingles)
        counts = np.bincount(segment, minlength=segments)
        salts = mix(mix(np.full(segments, band + 1, np.uint64)) + np.arange(segments, dtype=np.uint64))
        within = segment < flexible
        lost = (counts == 0).sum() + (counts[:flexible] == 0).sum() + (counts[:flexible] == 1).sum()
        if lost <= flexible:
            kept = counts > 0
            within &= counts[segment] > 1
        else:
            kept = np.ones(segments, bool)
        at = segment[within]
        found += [mix(sums + salts)[kept], mix(sums[at] - shingles[within] + salts[at])]
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _profiles(words: int):
    """Set size, two hashes of the whole set and a parity sketch of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            keys, sketches = np.zeros((batch.num_rows, 3), np.int64), np.zeros((batch.num_rows, SKETCH_WORDS), np.int64)
            for row, text in enumerate(batch.column(1)):
                shingles = shingle_set(text.as_py(), words, known)
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                keys[row] = len(shingles), *np.frombuffer(digest, np.int64)
                odd = np.bincount((shingles & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64),
                                  minlength=64 * SKETCH_WORDS) & 1
                sketches[row] = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, keys.T), *map(pa.array, sketches.T)],
                names=["id", "size", "key_1", "key_2", *SKETCH])
    return run


def _entries(words: int, percent: int):
    """One row for each index entry of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [index_entries(shingle_set(text.as_py(), words, known), percent) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)),
                 pa.array(np.repeat(ids, [len(x) for x in found]))], names=["entry", "id"])
    return run


def _checked(words: int, percent: int):
    """The pairs whose whole texts reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sets = WordHashes(), {}

        def shingles(key: int, text: pa.Scalar) -> np.ndarray:
            if key not in sets:
                if len(sets) >= CACHED_SETS:
                    sets.clear()
                sets[key] = shingle_set(text.as_py(), words, known)
            return sets[key]

        for batch in batches:
            first, second = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            similar = np.zeros(batch.num_rows, bool)
            for row, (a, b) in enumerate(zip(first, second)):
                x, y = shingles(a, batch.column(2)[row]), shingles(b, batch.column(3)[row])
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar[row] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select([0, 1]).filter(pa.array(similar))
    return run


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The links among candidate `pairs` (first, second)."""
    both = (pairs.join(texts.toDF("first", "first_text"), "first").join(texts.toDF("second", "second_text"), "second")
            .select("first", "second", "first_text", "second_text"))
    return saved(both.mapInArrow(_checked(words, percent), "first long, second long"), "verified")


def _can_be_similar(percent: int) -> Column:
    """Whether sizes and parity sketches of a pair (a, b) allow the similarity.

    Each shingle toggles one bit of its set's sketch, so sketches differ in no
    more bits than the sets in shingles; no linked pair is refused.
    """
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    bits = reduce(Column.__add__, [F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH])
    return (100 * small >= percent * large) & (bits * (100 + percent) <= (100 - percent) * (small + large))


def _remaining_pairs(members: DataFrame, components: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of one index entry that lie in different components and were not yet compared."""
    rest = saved(members.where("id <> head").join(components, F.col("id") == F.col("node"), "left")
                 .select("entry", "id", F.coalesce("component", "id").alias("component")), "rest")
    split = (rest.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("entry"))
    open_rows = rest.join(split, "entry")
    main = (open_rows.groupBy("entry", "component").count()
            .groupBy("entry").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    rows = saved(open_rows.join(main, "entry").join(sketches, "id"), "open")
    a, b = rows.where("component <> main").alias("a"), rows.alias("b")
    return (a.join(b, (F.col("a.entry") == F.col("b.entry")) & (F.col("a.component") != F.col("b.component"))
                   & ((F.col("b.component") == F.col("b.main")) | (F.col("a.id") < F.col("b.id")))
                   & _can_be_similar(percent))
            .select(F.least("a.id", "b.id").alias("first"), F.greatest("a.id", "b.id").alias("second")).distinct())


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Group documents by links of Jaccard similarity `percent` or more on shingles of `words` words.

    Returns one row per row of `docs`: the id under its own name, n_shingles
    (size of the shingle set) and component_id, the smallest id that links
    reach, the document itself included. Texts without words, null ones too,
    have no shingles and link with nothing. Documents with equal sets, repeated
    rows too, are linked; a row without an id keeps a null component. Other
    columns of `docs` are ignored. Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shape = ", ".join(f"{c} long" for c in ["id", "size", "key_1", "key_2", *SKETCH])
    profiles = saved(texts.mapInArrow(_profiles(words), shape), "profiles")
    known = profiles.where("size > 0 AND id IS NOT NULL")
    keys = ["size", "key_1", "key_2"]
    groups = known.groupBy(*keys).agg(F.min("id").alias("same"), F.max("id").alias("last")).where("same < last")
    copies = saved(known.select("id", *keys).join(groups, keys).where("id > same").select("id", "same").distinct(),
                   "copies")
    single = texts.where("id IS NOT NULL AND text IS NOT NULL").join(copies.select("id"), "id", "left_anti")

    # An entry holds a document at most once, and documents have dozens of entries, so the entry of even a huge group
    # is a small part of all rows.
    entry = Window.partitionBy("entry")
    members = saved(single.mapInArrow(_entries(words, percent), "entry long, id long")
                    .select("entry", "id", F.min("id").over(entry).alias("head"), F.max("id").over(entry).alias("last"))
                    .where("head < last").drop("last"), "members")
    first_pairs = members.where("id <> head").select(F.col("head").alias("first"), F.col("id").alias("second")).distinct()
    sketches = profiles.select("id", "size", *SKETCH).dropDuplicates(["id"])
    a, b = sketches.alias("a"), sketches.alias("b")
    first_pairs = (first_pairs.join(a, F.col("first") == F.col("a.id")).join(b, F.col("second") == F.col("b.id"))
                   .where(_can_be_similar(percent)).select("first", "second"))
    links = _verified(first_pairs, single, words, percent)
    components = saved(connected_components(links), "components")
    more = _verified(_remaining_pairs(members, components, sketches, percent), single, words, percent)
    components = connected_components(links.union(more).union(copies))
    return (profiles.select("id", "size").join(components.toDF("id", "component_id"), "id", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
