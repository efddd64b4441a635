"""Shares of sources and the documents that fill them, on small made-up tables."""

import pytest

from emporia.llm.mixing import mix_sources, repeated_documents


def shares(sizes, weights, budget, most):
    """Clamp and share out again until nothing is above its cap."""
    left, open_, target = budget * sum(sizes.values()), dict(weights), {}
    while open_:
        over = {s for s in open_ if left * open_[s] / sum(open_.values()) >= most * sizes[s]}
        if not over:
            return target | {s: left * w / sum(open_.values()) for s, w in open_.items()}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_[s]
    return target


def made_up(spark, counts):
    rows = [(f"{s}{k}", s, " ".join(["w"] * (1 + k * 7 % 50))) for s, n in counts.items() for k in range(n)]
    return spark.createDataFrame([(i, s, t, 1) for i, (_, s, t) in enumerate(rows)],
                                 "doc_id long, source string, text string, size int")


@pytest.mark.parametrize("budget, most", [(1.5, 2.0), (0.4, 3.0), (1.0, 1.0), (5.0, 2.0)])
def test_targets_and_taken_words(spark, budget, most):
    docs = made_up(spark, {"b": 300, "a": 40, "é": 7, "z": 200, None: 90})
    mix = mix_sources(docs, (5, 2, 1), budget, most).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sizes = {s if s == s else None: n for s, n in mix.groupby("source", dropna=False)["size"].sum().items()}
    expected = shares(sizes, {"a": 5, "b": 2, "z": 1, "é": 5, None: 2}, budget, most)
    assert len(mix) == 637
    for source, rows in mix.groupby("source", dropna=False):
        source = source if source == source else None
        assert rows.source_size.eq(sizes[source]).all()
        assert rows.target.to_numpy() == pytest.approx(expected[source])
        assert rows.taken.sum() == pytest.approx(expected[source], abs=1)
    assert (mix.taken <= most * mix["size"] + 1e-9).all()


def test_repetitions_hold_the_taken_words(spark):
    docs = made_up(spark, {"a": 50, "b": 20, "c": 60})
    mix = mix_sources(docs, (5, 2, 1), 1.5, 2.0)
    repeated = repeated_documents(docs, mix).toPandas()
    words = repeated.text.str.split().str.len().groupby(repeated.doc_id).sum()
    taken = mix.where("taken > 0").toPandas().set_index("doc_id").taken
    assert words.to_dict() == taken.to_dict()
    assert mix.orderBy("doc_id").collect() == mix_sources(docs, (5, 2, 1), 1.5, 2.0).orderBy("doc_id").collect()


def test_odd_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, "a", ""), (3, "b", " \n"), (4, "c", "x\u00a0y z")],
                                 "doc_id long, source string, text string")
    assert {(r.doc_id, r["size"], r.taken) for r in mix_sources(docs, (5, 2, 1), 1.5, 2.0).collect()} == {
        (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 2, 3)}
    assert mix_sources(docs.limit(0), (5, 2, 1)).collect() == []
