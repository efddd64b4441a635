"""Held-out accuracy of language identification on made-up languages, and odd texts."""

import random

from emporia.llm.language_id import fit_language_model, predict_language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tor", "en"], "bb": ["sch", "ung", "ei", "ver", "en"], "cc": ["дом", "ка", "лес"]}


def sentence(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randrange(3, 40)))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(150)]
    train = spark.createDataFrame(rows + [(None, "aa"), ("", "bb"), ("123", "cc"), ("la", None)], "text string, lang string")
    model = fit_language_model(train, sample_per_language=100)
    assert model.languages == ("aa", "bb", "cc")
    assert (model.weights == 0).mean() > 0.5
    tests = [(k, sentence(rng, lang), lang) for k, lang in enumerate(list(SYLLABLES) * 60)]
    odd = [(1000, None), (1001, ""), (1002, "12 + 3 = ²"), (1003, "дом"), (1004, sentence(rng, "aa") * 2000)]
    docs = spark.createDataFrame([t[:2] for t in tests] + odd, "doc_id long, text string").selectExpr("*", "2 AS score")
    found = {r.doc_id: r for r in predict_language(docs, model).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in tests) >= 0.97 * len(tests)
    assert [(found[k].lang_pred, found[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert found[1003].lang_pred == "cc" and found[1004].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn(spark):
    model = fit_language_model(spark.createDataFrame([(None, "en")], "text string, lang string"))
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert [tuple(r) for r in predict_language(docs, model).collect()] == [(1, "und", 0.0)]
    assert predict_language(docs.limit(0), model).collect() == []
