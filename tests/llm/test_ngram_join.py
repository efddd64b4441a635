"""The similarity join against a comparison of all pairs, on small made-up texts."""

import random

import pytest

from emporia.functions.components import connected_components
from emporia.llm.ngram_join import index_entries, similar_documents
from emporia.llm.shingles import WordHashes, shingle_set


def brute_force(rows, words, percent):
    sets = {}
    for key, text in rows:
        tokens = (text or "").encode().lower().split()
        sets[key] = {tuple(tokens[k:k + words]) for k in range(len(tokens) - words + 1)} or ({tuple(tokens)} - {()})
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {key: (len(sets[key]), find(key)) for key in sets}


def edited(rng, words, share):
    return [f"new{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in words]


def made_up_texts(seed):
    """Unrelated texts of many sizes, chains of near copies around the threshold, exact copies and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t\n", "one", "One", "two words", "two  WORDS\n", "   ", "É é É é É é", "a b c d", "a b c d e"]
    for size in (5, 8, 9, 12, 14, 20, 33, 60, 90, 200, 700):
        base = [rng.choice(vocabulary) for _ in range(size)]
        texts.append(" ".join(base))
        for _ in range(12):
            base = edited(rng, base, rng.choice([0, 1.2, 2, 5]) / size if size < 60 else rng.choice([0, .01, .02, .05]))
            texts.append(" ".join(base if rng.random() < .8 else base[:-1]))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(20_000)))
    keys = rng.sample(range(10_000), len(texts))
    return list(zip(keys, texts))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rows = made_up_texts(words)
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, size int, head string")
    result = similar_documents(docs, words=words, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result.collect()} == brute_force(rows, words, percent)


def test_similar_sets_share_an_index_entry():
    rng, known = random.Random(3), WordHashes()
    for size in range(6, 400, 7):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(size + 3)]
        for edits in range(1, 1 + size // 20):
            other = list(words)
            for _ in range(edits):
                other[rng.randrange(len(other))] = "edit"
            x, y = shingle_set(" ".join(words), 4, known), shingle_set(" ".join(other), 4, known)
            shared = len(set(x) & set(y))
            if 100 * shared >= 85 * (len(x) + len(y) - shared):
                assert set(index_entries(x, 85)) & set(index_entries(y, 85))


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (3, "A B c d e f")],
                                 "doc_id long, text string")
    rows = sorted(similar_documents(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id) for r in rows] == [(3, 3), (7, 3), (7, 3), (None, None)]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(10, 60)] + [(70, 70), (81, 80), (80, 81)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {k: 100 for k in range(100, 161)} | {k: 5 for k in [5, *range(10, 60)]} | {80: 80, 81: 80}
    assert found == expected
