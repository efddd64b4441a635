"""Page parsing, repeated runs against a plain search, and whole pages, all made up."""

import random

import pytest
from pyspark.sql import functions as F

from emporia.llm.main_text import common_runs, main_text, page_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{a:b}</style><script>var t="</p>";</script></head>
<body class="no-sidebar"><nav><ul><li>Home</li></ul></nav><!-- <p>x</p> --><div class="ad">Buy</div><article><h1>A &amp; B</h1>
<p>One<br>two&nbsp;<b>th</b>ree\n four <a href="a>b">link</a><p>a &lt; b<div id="comments"><p>Nice!</p></div></article>
<footer>&copy; x</footer></body></html>"""


def test_blocks():
    assert page_blocks(PAGE) == [(1, "A & B"), (1, "One two three four link"), (1, "a < b")]
    assert page_blocks("just text & more") == [(0, "just text & more")]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p><nav>never closed <p>menu") == []


def test_class_words_keep_the_main_article():
    text = "The article itself is longer than all the rest."
    for page in (f'<div class="layout with-sidebar"><p>{text}</div>', f'<div class="widget"><article>{text}</article></div>',
                 f'<article class="post category-social">{text}</article>', f'<main><article class="social">{text}</article></main>',
                 f'<div class="sidebar"><p>{text}</div>', f'<svg class="icon" d="a>b"/><p>{text}',
                 f'<article>{text}</article><div class="related"><article>Read this</article></div>',
                 f'<p>{text}<div class="site-footer">Imprint</div><svg><path d="M0"/></svg>'):
        assert [words for _, words in page_blocks(page)] == [text], page


def test_wrappers_and_stray_quotes():
    text = "The article itself is longer than all the rest."
    for page in (f'<form action="/"><nav>Menu</nav><p>{text}</p></form><p>tiny', f"<p title=it's>{text}</p>", f'<p class="a" ">{text}</p>',
                 f'<p>{text}<form><label>Your mail</label></form>', f'<form><article>{text}</article><form>Sign up</form></form>'):
        assert text in [words for _, words in page_blocks(page)], page
        assert not any("<" in words or "mail" in words or "Menu" in words for _, words in page_blocks(page)), page
    assert (1, text) in page_blocks(f'<article><div class="widget">{text}</div></article><p>short</p>')
    assert page_blocks("<p " + 'a="b" ' * 50_000) and page_blocks("<" * 50_000)


def test_runs_match_plain_search(spark):
    """Pages of few words, so that runs repeat by chance within and across blocks, on two hosts, some pages copied."""
    rng = random.Random(4)
    pages = [(f"http://h{k % 2}.org/", [[rng.choice("abc") for _ in range(rng.randrange(1, 16))] for _ in range(3)]) for k in range(60)]
    pages += pages[:5] * 3
    runs = {}
    for url, blocks in pages:
        words = [w for block in blocks for w in block]
        for k in range(len(words) - 7):
            runs.setdefault((url, *words[k:k + 8]), set()).add(tuple(words))
    expected = []
    for url, blocks in pages:
        words = [w for block in blocks for w in block]
        hit = {k + j for k in range(len(words) - 7) if len(runs[(url, *words[k:k + 8])]) >= 3 for j in range(8)}
        kept, at = [], 0
        for block in blocks:
            if sum(at + j in hit for j in range(len(block))) < 0.8 * len(block):
                kept.append(" ".join(block))
            at += len(block)
        expected.append("\n".join(kept or map(" ".join, blocks)))
    rows = [(k, url, "".join(f"<p>{' '.join(block)}</p>" for block in blocks)) for k, (url, blocks) in enumerate(pages)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(len(pages))] == expected and len(set(expected)) > 30


@pytest.mark.parametrize("size", [240, 6000])
def test_a_notice_goes_whatever_the_size_of_the_host(spark, size):
    notice = F.lit("<p>We changed our terms of use last week and ask you to read them</p>")
    body = F.concat(F.lit("<p>"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20)), lambda k: F.concat(
        F.lit("w"), F.col("id").cast("string"), F.lit("x"), k.cast("string"))), " "), F.lit("</p>"))
    pages = spark.range(size).select(F.col("id").alias("page_id"), F.lit("http://h.org/").alias("url"),
                                     F.when(F.col("id") < 12, F.concat(notice, body)).otherwise(body).alias("html"))
    assert main_text(pages).where("text LIKE '%terms%' OR text NOT LIKE 'w%'").count() == 0


def test_suffix_array_finds_runs_across_its_parts(spark):
    """A run on most pages fills several sorted parts; runs of two pages, or of two hosts, are not common."""
    run, rare = bytes(31) + b"\x01", bytes(31) + b"\x02"
    rows = [(1, run, k) for k in range(3000)] * 2 + [(1, rare, 1), (1, rare, 2), (1, rare, 2), (2, rare, 3), (2, run, 1)]
    suffixes = spark.createDataFrame(rows, "host long, words binary, content long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert [tuple(r) for r in common_runs(suffixes).collect()] == [(1, run, 6000)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pages(spark):
    menu = "<div>Home News Sport Weather Travel Shop Contact</div><div>All about us and more</div>"
    pages = [(k, f"http://h.org/{k}", f"{menu}<p>{' '.join(f'w{k}x{i}' for i in range(30))}</p>") for k in range(5)]
    rows = pages + [(10, "http://h.org/a", PAGE), (11, None, None), (12, "", ""), (10, "http://h.org/a", PAGE)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS host")
    found = [tuple(r) for r in main_text(docs).collect()]
    article = "A & B\nOne two three four link\na < b"
    expected = [(k, u, t := " ".join(f"w{k}x{i}" for i in range(30)), len(t)) for k, u, _ in pages]
    expected += [(10, "http://h.org/a", article, len(article))] * 2 + [(11, None, "", 0), (12, "", "", 0)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert main_text(docs.limit(0)).collect() == []
