"""Vector codes against plain assignment to all entries, on made-up vectors."""

import numpy as np

from emporia.llm.vector_codes import choose_pivots, compress_vectors, decoded, nearest_entries, squared_distances


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks from whole distance tables; rows are (id, vector) without gaps."""
    rows = sorted(rows)
    values = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)
    books = values[:, :entries].copy()
    for step in range(rounds + 1):
        distances = [((part[:, None] - book[None]) ** 2).sum(axis=2) for part, book in zip(values, books)]
        found = np.array([d.argmin(axis=1) for d in distances])
        if step < rounds:
            for k in range(parts):
                for entry in set(found[k]):
                    mine = values[k][found[k] == entry]
                    books[k, entry] = mine.sum(axis=0) // len(mine)
    errors = np.sum([d.min(axis=1) for d in distances], axis=0)
    return {i: (bytes(found[:, n].tolist()), int(errors[n])) for n, (i, _) in enumerate(rows)}, books


def test_nearest_entries_are_exact_and_skip_most():
    rng = np.random.default_rng(0)
    parts, entries = rng.integers(-60, 60, (3000, 4)), rng.integers(-60, 60, (64, 4))
    entries[40] = entries[3]
    pivots = choose_pivots(entries)
    assert len({tuple(p) for p in pivots}) == len(pivots) == 4
    index, distance, evaluated = nearest_entries(parts, squared_distances(parts, pivots), entries, pivots)
    table = squared_distances(parts, entries)
    assert (index == table.argmin(axis=1)).all() and (distance == table.min(axis=1)).all()
    assert evaluated < table.size / 3


def test_matches_plain_assignment(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(400, 12)) * 0.2, 2).astype(np.float32)
    vectors[50:60] = vectors[3]
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(1000)[:400] - 100, vectors)]
    odd = [(-900, None), (-901, [None] * 12), (-902, [float("nan")] * 12), (-903, [float("inf")] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, i % 3, 1) for i, v in rows + odd],
                                  "vec_id long, embedding array<float>, label int, values int").repartition(5)
    codes, books = compress_vectors(table, keep=("label",), parts=4, entries=16)
    expected, plain_books = plain_codes(rows, 4, 16, 2)
    found = {r.vec_id: r for r in codes.collect()}
    assert {i: (bytes(r.code), r.error) for i, r in found.items()} == expected and (books == plain_books).all()
    assert all(r.label == i % 3 for i, r in found.items())
    i, vector = rows[7]
    gap = np.floor(256 * np.array(vector)) - 256 * decoded(found[i].code, books)
    assert (gap ** 2).sum() == found[i].error


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<double>"
    assert compress_vectors(spark.createDataFrame([], kind))[0].collect() == []
    assert compress_vectors(spark.createDataFrame([(1, None)], kind))[0].collect() == []
    rows = [(1, [0.5, 0.25, 1.0]), (1, [0.5, 0.25, 1.0]), (2, []), (None, [1e300, -1e300, 0.0]), (3, [0.5])]
    codes, books = compress_vectors(spark.createDataFrame(rows, kind), parts=2)
    assert books.shape == (2, 5, 2) and books.max() == 2 ** 24
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 0)]
