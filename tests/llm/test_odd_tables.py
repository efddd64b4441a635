"""Every corpus operator and pipeline stage on made-up tables with nulls, repeated rows, long texts and clashing columns."""
import pytest
from pyspark.sql import functions as F

from emporia.llm import (decontamination, embedding_links, language_id, main_text, mixing, ngram_join, quote_links,
                         secret_scan, url_filter)

# Names that the operators use for columns of their own.
CLASHING = ["id", "size", "doc", "found", "taken", "target", "repetition", "component_id", "component", "value", "start",
            "entry", "score", "lang_pred", "usable", "ticket", "host", "path", "rule", "blocked", "prediction", "features",
            "vector", "copies", "place", "n_links", "kept", "own", "level", "depth", "parent_id", "item_id", "coverage",
            "planned", "bin", "part", "node", "label", "kinds", "groups", "n_shingles", "pieces", "before", "after"]


def with_clashes(df):
    return df.select("*", *[F.lit("x").alias(c) for c in CLASHING if c not in df.columns])


def words(start, count):
    return " ".join(f"term{(start * 991 + k * k) % 7919}a" for k in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, words(k, 50), "en" if k % 2 else None, f"s{k % 2}") for k in range(12)]
    rows += [(20, words(20, 150_000), "en", "s0"), (21, words(3, 50), "de", None), (21, words(3, 50), "de", None),
             (22, None, None, None), (23, "", "en", "s1"), (24, " \t\n", "en", "s1"), (None, words(30, 50), "en", "s1"),
             (None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return with_clashes(df.withColumn("n_chars", F.length("text").cast("long")))


def test_documents_by_operator(spark, docs):
    total = docs.count()
    groups = ngram_join.similar_documents(docs)
    assert groups.count() == total
    assert {r.component_id for r in groups.where("doc_id IN (3, 21)").collect()} == {3}
    assert language_id.predict_language(docs, language_id.fit_language_model(docs)).count() == total
    assert mixing.mix_sources(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2.0).count() == total
    items = with_clashes(spark.createDataFrame([(1, words(20, 30)), (1, words(20, 30)), (2, None), (None, "a b")],
                                               "item_id long, text string"))
    assert [tuple(r)[:2] for r in decontamination.contaminated_documents(docs, items).collect()] == [(20, [1])]
    forest = secret_scan.fit_secret_forest(secret_scan.example_findings(spark, 500))
    assert secret_scan.find_secrets(docs, forest).count() == 0
    assert secret_scan.redact(docs, secret_scan.find_secrets(docs, forest)).columns == docs.columns


def test_pages_vectors_and_messages(spark):
    pages = with_clashes(spark.createDataFrame(
        [(1, "http://a.com/x", "<article>One <b>text</b></article>"), (1, "http://a.com/x", "<article>One <b>text</b></article>"),
         (2, None, None), (3, "", "<p>" + "long " * 200_000), (None, "http://a.com", "plain")],
        "page_id long, url string, html string"))
    assert sorted((r.page_id or 0, r.n_chars) for r in main_text.main_text(pages).collect()) == [
        (0, 5), (1, 8), (1, 8), (2, 0), (3, 999_999)]
    trees, statistics = url_filter.fit_url_trees(pages.withColumn("blocked", F.lit(None).cast("int")))
    judged = url_filter.judge_urls(pages, {"com/": "block"}, trees, statistics)
    assert sorted(r.verdict for r in judged.collect()) == ["allow", "allow", "allow", "block", "block"]
    vectors = with_clashes(spark.createDataFrame(
        [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [None, 1.0]), (None, [1.0, 0.0])],
        "vec_id long, embedding array<float>"))
    assert embedding_links.near_duplicate_vectors(vectors).count() == 7
    messages = with_clashes(spark.createDataFrame(
        [(1, "Hello there"), (1, "Hello there"), (2, "> Hello there\nHi"), (3, None), (4, ""), (None, "> x")],
        "message_id long, text string"))
    linked = {r.message_id: (r.parent_id, r.text) for r in quote_links.linked_conversations(messages).collect()}
    assert linked == {1: (None, "Hello there"), 2: (1, "Hi"), 3: (None, ""), 4: (None, "")}
