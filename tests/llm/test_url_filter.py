"""Rules and trees on made-up URLs."""

import random

from emporia.llm.url_filter import fit_url_trees, judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def made_up_urls(rng, count):
    """Blocked ones have long hyphenated hosts with digits and many parameters."""
    rows = []
    for _ in range(count):
        bad = rng.random() < 0.4
        host = f"win-{rng.randrange(10 ** 6)}-now.{rng.choice(['biz', 'org'])}" if bad else f"{rng.choice('abcdefgh')}st.org"
        rows.append((f"http://{host}/x/{rng.randrange(99)}" + ("?a=1&b=2&c=3" if bad else ""), int(bad)))
    return rows


def test_trees_on_held_out_urls(spark):
    rng = random.Random(2)
    trees, statistics = fit_url_trees(spark.createDataFrame(made_up_urls(rng, 1500), "url string, blocked int"))
    tests = made_up_urls(rng, 300)
    pages = spark.createDataFrame([(k, u) for k, (u, _) in enumerate(tests)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, RULES, trees, statistics).collect()}
    assert sum((found[k] == "block") == bool(bad) for k, (_, bad) in enumerate(tests)) >= 290


def test_rules_hosts_and_paths(spark):
    cases = [("http://Example.COM/en/1", "example.com", "/en/1", "example.com/en/", "block"),
             ("https://www.example.com/en/?q=1", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("https://a.www.example.com/en/x#t", "a.www.example.com", "/en/x", "www.example.com/en/", "allow"),
             ("https://notexample.com/en/x", "notexample.com", "/en/x", "com/", "allow"),
             ("https://x.example.com/EN/", "x.example.com", "/EN/", "com/", "allow"),
             ("https://example.com", "example.com", "", None, "allow"), ("x://b.net/es/a", "b.net", "/es/a", "net/es/", "block"),
             ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
             ("http://a.org?u=http://example.com/en/", "a.org", "", None, "allow")]
    pages = spark.createDataFrame([(k, c[0], "r") for k, c in enumerate(cases)], "page_id long, url string, rule string")
    trees, statistics = fit_url_trees(spark.createDataFrame([("http://a.b/", 1), (None, 0)], "url string, blocked int"))
    assert trees is None
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES, trees, statistics).collect()}
    assert found == {k: c[1:] for k, c in enumerate(cases)}
