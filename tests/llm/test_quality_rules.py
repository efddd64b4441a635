"""Text measures against plain Python, the verdicts of single rules and the order of the cascade, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from emporia.llm.quality_rules import RULES, cheapest_first, judge_quality, plan_cascade

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"plain{k % 97}word{k}" for k in range(40))


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def judged(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS words", "1 AS kept")
    return {r.doc_id: r for r in judge_quality(docs, **options).collect()}


def test_measures_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a b c d e", "a b c d e f", "a a a a a a", "a a a a a a a a a a", "x\n\nx\n x\nx ", "\x0b\x0c\r|a|<b>",
             "é 😀    ", "a b c d e " * 30_000]
    texts += ["".join(rng.choice(["a", "b", "#c", " ", " ", "\n", "\t", "ü"]) for _ in range(rng.randrange(400))) for _ in range(150)]
    found = judged(spark, texts, order=list(RULES))
    assert [tuple(found[k])[1:6] for k in range(len(texts))] == [measures(text) for text in texts]
    for r in found.values():
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.kept and r.base_failed)


@pytest.mark.parametrize("rule, text", [
    ("symbols", " ".join(f"{w}$" for w in PROSE.split())), ("word_length", " ".join("abcdefghijklmnop" + w for w in PROSE.split())),
    ("repeated_lines", "\n".join([*["well"] * 4, *(f"line {k}" for k in range(5))])),
    ("few_letters", " ".join(f"{k}{k + 7}51x" for k in range(40))), ("capitals", PROSE.upper()),
    ("stacked_marks", " ".join(f"{w}!!" for w in PROSE.split())), ("cut_lines", "\n".join(f"{w} goes on..." for w in PROSE.split())),
    ("list_items", "\n".join(f"- {w} item" for w in PROSE.split())), ("placeholder", PROSE + " Lorem Ipsum dolor")])
def test_each_rule_rejects(spark, rule, text):
    found = judged(spark, [text, PROSE], rules={rule: RULES[rule]}, order=[rule])
    assert not found[0].base_failed and not found[0].kept and found[1].kept


def test_order_follows_rejections_per_second():
    outcomes = [({"slow", "wide"}, 60), ({"wide"}, 10), ({"quick"}, 20), (set(), 10)]
    assert cheapest_first({"slow": 1.0, "wide": 2.0, "quick": 0.1}, outcomes) == ["quick", "slow", "wide"]
    assert cheapest_first({"slow": 9.0, "wide": 2.0, "quick": 9.0}, outcomes) == ["wide", "quick", "slow"]


def test_rejected_texts_skip_later_rules(spark):
    rules = {"short": "n_words < 30", "fails": "raise_error('reached') IS NULL"}
    assert not judged(spark, [" ".join(PROSE.split()[:20])], rules=rules, order=["short", "fails"])[0].kept
    with pytest.raises(Exception, match="reached"):
        judged(spark, [PROSE], rules=rules, order=["short", "fails"])


def test_sampled_order_keeps_the_verdict(spark):
    texts = [PROSE, PROSE.upper(), " ".join(f"{w}$" for w in PROSE.split()), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(plan_cascade(docs)) == sorted(RULES)
    assert {k: r.kept for k, r in judged(spark, texts).items()} == {
        k: r.kept for k, r in judged(spark, texts, order=list(RULES)).items()} == {0: True, 1: False, 2: False, 3: False}
    assert judge_quality(docs.limit(0)).count() == 0
    assert judged(spark, [PROSE], rules={})[0].kept
