"""Secrets and look-alikes in made-up texts; every credential here is made up for the test."""

import pytest

from emporia.llm.secret_scan import candidates, example_findings, find_secrets, fit_secret_forest, redact, with_features

KEY, OTHER = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "AKz81mQ0xT5LpW7cVb2N"


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(example_findings(spark))


def test_held_out_accuracy(spark, forest):
    from emporia.llm.secret_scan import _assembled
    scored = forest.transform(_assembled(example_findings(spark, 2000, seed=9)))
    assert scored.where("prediction = label").count() >= 0.95 * 2000


def test_findings_and_redaction(spark, forest):
    texts = {1: f'x token = "{KEY}" y', 2: f"see commit {KEY} and then", 3: None, 4: "", 5: f"token={KEY} api_key: {OTHER}\nend",
             6: "w " * 50_000 + f"password: {OTHER}", 7: "plain words only", 8: f'token = "{KEY}"!! token = "{KEY}"',
             9: "https://example.com/article/summary-of-2021/page-1"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("doc_id", "text", "'v' AS value",
                                                                                             "0 AS start")
    for r in candidates(docs).collect():
        assert texts[r.doc_id][r.start:r.start + len(r.value)] == r.value
    secrets = find_secrets(docs, forest)
    assert sorted((r.doc_id, r.value) for r in secrets.collect()) == sorted(
        [(1, KEY), (5, KEY), (5, OTHER), (6, OTHER), (8, KEY), (8, KEY)])
    clean = {r.doc_id: r for r in redact(docs, secrets).collect()}
    assert clean[1].text == 'x token = "[SECRET]" y' and clean[1].value == "v"
    assert clean[5].text == "token=[SECRET] api_key: [SECRET]\nend"
    assert all(clean[k].text == texts[k] for k in (2, 3, 4, 7, 9))
    assert find_secrets(docs.limit(0), forest).collect() == []


def test_short_passwords_and_keys_without_digits(spark, forest):
    texts = {1: 'password = "Tr0ub4dor&3"', 2: "api_key: kqzvwxjhpltrnmbdqwrt, ok", 3: "PWD=hX7!pq2\n", 4: "password: required",
             5: "the token = None and secret: string", 6: "password = getpass()", 7: "my secret: I like tea", None: "passwd: Kw9#plm2"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    secrets = find_secrets(docs, forest)
    assert {r.doc_id: r.value for r in secrets.collect()} == {
        1: "Tr0ub4dor&3", 2: "kqzvwxjhpltrnmbdqwrt", 3: "hX7!pq2", None: "Kw9#plm2"}
    masked = {r.doc_id: r.text for r in redact(docs, secrets).collect()}
    assert masked == texts | {1: 'password = "[SECRET]"', 2: "api_key: [SECRET], ok", 3: "PWD=[SECRET]\n", None: "passwd: [SECRET]"}


def test_distance_to_a_credential_word_crosses_lines(spark):
    rows = spark.createDataFrame([("x", "token or token\nis kept here: ", ""), ("x", "token is kept here: ", "")],
                                 "value string, before string, after string")
    assert [r.credential_distance for r in with_features(rows).collect()] == [15, 15]
