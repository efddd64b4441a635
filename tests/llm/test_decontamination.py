"""Benchmark items in made-up documents: whole, reordered, partial and absent."""

import random

import numpy as np

from emporia.llm.decontamination import Seeds, benchmark_matches, contaminated_documents, tiled_words
from emporia.llm.shingles import window_hashes


def tiles(a, b, shortest):
    """Greedy string tiling by comparing every pair of positions."""
    a, b, used_a, used_b = list(a), list(b), set(), set()
    while True:
        best, found = shortest - 1, []
        for j in range(len(b)):
            for i in range(len(a)):
                k = 0
                while (i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in used_a
                       and j + k not in used_b):
                    k += 1
                if k > best:
                    best, found = k, [(i, j)]
                elif k == best and k >= shortest:
                    found.append((i, j))
        if best < shortest:
            return len(used_b)
        for i, j in found:
            if not used_a & set(range(i, i + best)) and not used_b & set(range(j, j + best)):
                used_a |= set(range(i, i + best))
                used_b |= set(range(j, j + best))


def test_tiling_matches_comparison_of_all_positions():
    rng = random.Random(5)
    for _ in range(150):
        item = [rng.randrange(1, 12) for _ in range(rng.randrange(1, 25))]
        text = [rng.randrange(1, 12) for _ in range(rng.randrange(1, 40))]
        for _ in range(2):
            at, size = rng.randrange(len(item)), rng.randrange(2, 9)
            text[rng.randrange(len(text)):0] = item[at:at + size]
        assert tiled_words(np.array(text, np.uint64), np.array(item, np.uint64), 3) == tiles(text, item, 3)


def test_documents(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    words = item.split()
    benchmark = spark.createDataFrame([(1, item), (2, "tiny Item"), (3, None), (4, ""), (None, item), (5, "a b c d e f")],
                                      "item_id long, text string")
    filler = " ".join(f"x{k}" for k in range(3000))
    docs = spark.createDataFrame([
        (10, f"{filler} {item.upper()} {filler}"),
        (11, " ".join(words[6:] + ["and"] + words[:6])),
        (12, " ".join(words[:6])),
        (13, "ONE!! two | three, four five; six seven eight nine ten eleven."),
        (14, "some tiny item here"), (15, None), (16, ""), (17, filler), (14, "some tiny item here"),
    ], "doc_id long, text string").selectExpr("*", "1 AS item_id", "0 AS coverage")
    found = sorted((r.doc_id, r.item_id, round(r.coverage, 2)) for r in benchmark_matches(docs, benchmark).collect())
    assert found == [(10, 1, 1.0), (11, 1, 1.0), (13, 1, 0.92), (14, 2, 1.0), (14, 2, 1.0)]
    assert sorted(r.doc_id for r in contaminated_documents(docs, benchmark).collect()) == [10, 11, 13, 14]
    assert benchmark_matches(docs.limit(0), benchmark).collect() == []
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == []


def test_a_phrase_of_many_items_starts_no_tiling():
    items = {k: np.array([1, 2, 3, 4, 5, *range(100 * k, 100 * k + 20)], np.uint64) for k in range(1, 2000)}
    seeds = Seeds(items, 5)
    text = np.concatenate([np.array([9, 1, 2, 3, 4, 5, 9], np.uint64), items[7][3:], items[8][:12]])
    assert seeds.within_reach(window_hashes(text, 5), 0.8) == [7]
    assert seeds.within_reach(window_hashes(text, 5), 0.2) == list(range(1, 2000))
    assert seeds.within_reach(window_hashes(text[:3], 5), 0.2) == []
