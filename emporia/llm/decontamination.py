"""Finding benchmark items inside documents by greedy string tiling.

Documents and items are compared in full if the runs of a few words that they
share could cover enough of the item: the longest run of words that both still have unmarked is found with Karp-Rabin
hashes and marked in both, again and again, until only short runs are left. The
marked share of an item then shows how much of it a document gives away, in
whatever order its passages come.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.shingles import FACTOR, WordHashes, mix, window_hashes

WORD = re.compile(r"\w+")
BLOCK_CHARS = 50_000_000


def content_words(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of the letters-and-digits words of `text`, lower-cased, so that punctuation does not matter."""
    words = WORD.findall(text.lower()) if text else []
    return np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))


def _powers(factor: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, factor, np.uint64)]), dtype=np.uint64)


class RollingHash:
    """Karp-Rabin hashes of all runs of any length of one word sequence, modulo 2**64."""

    INVERSE = np.uint64(pow(int(FACTOR), -1, 2 ** 64))

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(FACTOR, len(words))[:-1],
                                                                      dtype=np.uint64)])
        self.shifts = _powers(self.INVERSE, len(words))

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of `length` words that hold no marked word."""
        marks = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marks[length:] == marks[:len(marks) - length])
        return starts, mix((self.sums[starts + length] - self.sums[starts]) * self.shifts[starts])


def tiled_words(document: np.ndarray, item: np.ndarray, shortest: int) -> int:
    """How many words of `item` non-overlapping common runs of at least `shortest` words cover."""
    a, b = RollingHash(document), RollingHash(item)
    longest = min(len(document), len(item))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            common = np.isin(b.free_runs(middle)[1], a.free_runs(middle)[1]).any()
            low, high = (middle, high) if common else (low, middle - 1)
        longest = low
        if longest < shortest:
            break
        starts, hashes = a.free_runs(longest)
        order = np.argsort(hashes, kind="stable")
        for start, value in zip(*b.free_runs(longest)):
            if b.marked[start:start + longest].any():
                continue
            at = np.searchsorted(hashes, value, sorter=order)
            while at < len(order) and hashes[order[at]] == value:
                place = starts[order[at]]
                if not a.marked[place:place + longest].any():
                    a.marked[place:place + longest] = b.marked[start:start + longest] = True
                    break
                at += 1
    return int(b.marked.sum())


class Seeds:
    """The runs of `size` words of items, looked up together."""

    def __init__(self, items: dict[int, np.ndarray], size: int):
        self.size, self.lengths = size, {k: len(words) for k, words in items.items()}
        self.runs = {k: window_hashes(words, size) for k, words in items.items()}
        values = np.concatenate(list(self.runs.values()))
        owners = np.repeat(list(self.runs), [len(x) for x in self.runs.values()])
        places = np.concatenate([np.arange(len(x)) for x in self.runs.values()])
        order = np.argsort(values, kind="stable")
        self.values, self.owners, self.places = values[order], owners[order], places[order]

    def within_reach(self, runs: np.ndarray, coverage: float) -> list[int]:
        """The items of which the text's `runs` cover at least `coverage`, which tiling can't exceed."""
        distinct = np.unique(runs)
        first = np.searchsorted(self.values, distinct, "left")
        counts = np.searchsorted(self.values, distinct, "right") - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        if not len(at):
            return []
        at = at[np.lexsort((self.places[at], self.owners[at]))]
        owners, places = self.owners[at], self.places[at]
        covered = np.full(len(at), self.size)
        same = owners[1:] == owners[:-1]
        covered[:-1][same] = np.minimum(np.diff(places)[same], self.size)
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        return [int(k) for k, words in zip(owners[starts], np.add.reduceat(covered, starts))
                if words / self.lengths[k] >= coverage]


def _matches(items: list[tuple[int, str]], seed_words: int, coverage: float):
    """For every text the items of which it covers at least `coverage`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        item_words = [content_words(text, known) for _, text in items]
        seeds = [Seeds({k: words for k, words in enumerate(item_words) if min(seed_words, len(words)) == size}, size)
                 for size in {min(seed_words, len(words)) for words in item_words} - {0}]

        def found(text: str | None) -> list[tuple[int, float]]:
            words, result = content_words(text, known), []
            for seed in seeds:
                runs = window_hashes(words, seed.size)
                for owner in seed.within_reach(runs, coverage):
                    shared, at = np.zeros(len(words) + 1, bool), np.flatnonzero(np.isin(runs, seed.runs[owner]))
                    for k in range(seed.size):
                        shared[at + k] = True
                    kept = shared[:-1] | shared[1:]
                    tokens = np.where(shared[:-1], words, np.uint64(0))[kept]
                    share = tiled_words(tokens, item_words[owner], seed.size) / len(item_words[owner])
                    if share >= coverage:
                        result.append((items[owner][0], share))
            return sorted(result)

        for batch in batches:
            rows = [found(text.as_py()) for text in batch.column(1)]
            lengths = [len(x) for x in rows]
            flat = [x for row in rows for x in row]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), lengths))),
                 pa.array([x[0] for x in flat], pa.int64()), pa.array([x[1] for x in flat], pa.float64())],
                names=["doc_id", "item_id", "coverage"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of whose words it holds at least the share `coverage`.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are
    ignored. Returns doc_id, item_id and coverage. Only common runs of
    `seed_words` words count; a shorter item counts as one run. Texts or items
    that are null or without words match nothing; repeated rows repeat their
    matches. Items travel to the tasks in blocks of about 50 million characters,
    each compared with all documents, so memory does not grow with the benchmark.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    found = None
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        matches = docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
            _matches(sorted(rows), seed_words, coverage), "doc_id long, item_id long, coverage double")
        found = matches if found is None else found.union(matches)
    return found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, coverage: float = 0.8) -> DataFrame:
    """One row per document that gives away benchmark items: doc_id, item_ids and its highest coverage."""
    return (benchmark_matches(docs, benchmark, seed_words, coverage).groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage")))
