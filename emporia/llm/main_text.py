"""The main text of web pages, without menus, notices and other boilerplate.

Markup that names its role is taken at its word: articles are kept, and
navigation, footers, forms, adverts and comments are dropped. All other text is
judged by a suffix array of each host's pages: runs of words that come back on
several pages are boilerplate, and what is unique to a page stays. Spark sorts the
suffixes in ranges of their first words, so suffixes that share a run are
neighbours however many pages a host has, and a run on very many pages is spread
over tasks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.joins import join_frequent
from emporia.llm.shingles import WordHashes, split_words, window_hashes, word_hashes
from emporia.llm.storage import saved
from emporia.llm.url_filter import url_host

RUN_WORDS = 8
RUN_PAGES = 3
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>|"
                    r"<(script|style|template|noscript|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
# A quote opens a value only after an equals sign; a stray one belongs to the tag and does not hide its end.
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>")
ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements without an end, and elements whose end may be left out.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LOOSE = frozenset("p li dt dd tr td th option tbody thead tfoot".split())
# Elements within a line of text; all others start a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small
                      span strike strong sub sup time tt u var wbr""".split())
MAIN = frozenset(["article", "main"])
DROPPED = frozenset("nav header footer aside menu dialog button select textarea".split())
# Whole classes, ids and roles of page parts that are no article text.
DROPPED_ROLES = re.compile(r"(?<!\S)(?:(?:site|page|main|top|bottom|global|cookie|consent|share|social|ad)[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
                           r"disqus|footer|gdpr|header|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|"
                           r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?!\S)", re.I)
FREE, ARTICLE = 0, 1


def page_blocks(page: str | None) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with its kind, without the parts whose markup rules them out.

    White space within a block, no-break spaces too, becomes one space. A form is
    dropped unless it holds more than half of the text, as one around a whole page
    does. Classes, ids and roles never rule out the main article: the article or
    main element with more text than all that they leave, or all text if they
    leave none. In an article where they leave nothing, they rule out nothing.
    """
    page = UNSEEN.sub(" ", page or "")
    blocks, text, open_tags, at, articles = [], [], [], 0, 0

    def finish() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words and not any(tag[1] for tag in open_tags):
            inner = max((k for k, tag in enumerate(open_tags) if tag[0] in MAIN), default=-1)
            around, within = (any(tag[2] for tag in part) for part in (open_tags[:inner + 1], open_tags[inner + 1:]))
            blocks.append((words, open_tags[inner][3] if inner >= 0 else 0, around, within,
                           [tag[4] for tag in open_tags if tag[0] == "form"]))

    for tag in TAG.finditer(page):
        text.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        finish()
        if tag[1]:
            place = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if place is not None:
                del open_tags[place:]
        elif name not in VOID and name not in LOOSE and not tag[3].endswith("/"):
            within = any(x[0] in MAIN for x in open_tags)
            roles = " ".join(x.strip("\"'") for x in ROLE.findall(tag[3]))
            articles += name in MAIN
            open_tags.append((name, name in DROPPED and not (name == "header" and within),
                              name not in ("html", "body") and bool(DROPPED_ROLES.search(roles)), articles, at))
    text.append(page[at:])
    finish()
    forms = Counter()
    for words, *_, inside in blocks:
        forms.update(dict.fromkeys(inside, len(words)))
    half = sum(len(words) for words, *_ in blocks) / 2
    blocks = [block for block in blocks if all(forms[form] > half for form in block[4])]
    left, clean, whole = Counter(), Counter(), Counter()
    for words, article, around, within, _ in blocks:
        left[article] += len(words) if not around and not within else 0
        clean[article] += len(words) if not within else 0
        whole[article] += len(words)
    sizes = Counter({article: clean[article] or size for article, size in whole.items() if article})
    main = next((article for article, size in sizes.most_common(1) if size > left.total() - left[article]), None)
    return [(ARTICLE if article else FREE, words) for words, article, around, within, _ in blocks
            if (not around and not within) or (article and article == main and (not within or not clean[article]))
            or (not left.total() and main is None)]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kinds and texts of the blocks of every page."""
    for batch in batches:
        blocks = [page_blocks(page) for page in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([[k for k, _ in b] for b in blocks], pa.list_(pa.int32())),
             pa.array([[t for _, t in b] for b in blocks], pa.list_(pa.string()))],
            names=["page_id", "url", "host", "kinds", "texts"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every word of the unmarked text of a page from which RUN_WORDS words follow, with these as sort key.

    A word takes four bytes of its hash in the key; later words don't change which
    runs are shared, so they are left out. `content` tells pages with different
    unmarked text apart, so that copies of a page count as one.
    """
    known = WordHashes()
    for batch in batches:
        rows, runs, places, contents = [], [np.empty((0, RUN_WORDS), ">u4")], [], []
        for k, texts in enumerate(batch.column("free").to_pylist()):
            words = np.concatenate([np.empty(0, np.uint64), *[word_hashes(text, known) for text in texts]])
            count = max(0, len(words) - RUN_WORDS + 1)
            if count:
                runs.append(np.lib.stride_tricks.sliding_window_view((words >> np.uint64(32)).astype(">u4"), RUN_WORDS))
            rows.append(np.full(count, k))
            places.append(np.arange(count))
            contents.append(np.full(count, window_hashes(words, len(words))[0] if count else 0, np.uint64))
        at = pa.array(np.concatenate(rows))
        keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * RUN_WORDS), len(at), [None, pa.py_buffer(np.concatenate(runs).tobytes())])
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(name).take(at) for name in ("row", "host", "marked")], keys.cast(pa.binary()),
             *[pa.array(np.concatenate(x).view(np.int64)) for x in (contents, places)]],
            names=["row", "host", "marked", "words", "content", "start"])


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that enough neighbours in a sorted part of the suffix array begin with, with their pages and suffixes.

    The first and last run of a batch may go on in the next one, so they are given whatever their pages.
    """
    for batch in batches:
        if not len(batch):
            continue
        hosts, words = batch.column("host").to_numpy(), batch.column("words")
        keys = np.frombuffer(b"".join(words.to_pylist()), ">u4").reshape(-1, RUN_WORDS)
        new = np.flatnonzero(np.append(True, (hosts[1:] != hosts[:-1]) | (keys[1:] != keys[:-1]).any(axis=1)))
        pages, matches = np.diff(np.append(new, len(keys))), np.add.reduceat(batch.column("n").to_numpy(), new)
        given = pages >= RUN_PAGES
        given[[0, -1]] = True
        at = pa.array(new[given])
        yield pa.RecordBatch.from_arrays([batch.column("host").take(at), words.take(at), pa.array(pages[given]), pa.array(matches[given])],
                                         names=["host", "words", "pages", "matches"])


def common_runs(suffixes: DataFrame) -> DataFrame:
    """The runs of RUN_WORDS words that stand on RUN_PAGES different pages of a host or more, by a suffix array.

    `suffixes` has host, words and content; the result has host, words and
    `matches`, the number of suffixes that begin with the run.
    """
    array = (suffixes.groupBy("host", "words", "content").agg(F.count("*").alias("n"))
             .repartitionByRange("host", "words", "content").sortWithinPartitions("host", "words", "content"))
    return (array.mapInArrow(_shared_runs, "host long, words binary, pages long, matches long").groupBy("host", "words")
            .agg(F.sum("pages").alias("pages"), F.sum("matches").alias("matches")).where(F.col("pages") >= RUN_PAGES).drop("pages"))


def _unique_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the blocks of each page that repeated runs do not cover; a page without any keeps all."""
    for batch in batches:
        found = []
        for texts, starts in zip(batch.column("texts").to_pylist(), batch.column("starts").to_pylist()):
            sizes = [len(split_words(text)) for text in texts]
            covered = np.zeros(sum(sizes), bool)
            for k in range(RUN_WORDS):
                covered[np.array(starts or [], np.int64) + k] = True
            shares = [part.mean() if len(part) else 0 for part in np.split(covered, np.cumsum(sizes)[:-1])]
            found.append("\n".join([text for text, share in zip(texts, shares) if share < 0.8] or texts))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                         names=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, its number of characters.

    `pages` has page_id, url and html; other columns are ignored. Blocks are
    joined by line breaks in page order. A null or empty page has an empty text,
    and repeated rows are pages of their own. On a page without a marked article, a
    block is left out if four fifths of its words lie in runs of eight words or more
    that stand on three pages of the host or more, copies of a page counted once.
    """
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", url_host().alias("host"), "html").mapInArrow(
        _parsed, "page_id long, url string, host string, kinds array<int>, texts array<string>")
    parsed = saved(parsed.withColumn("row", F.monotonically_increasing_id()), "page_blocks")
    marked = F.array_contains("kinds", ARTICLE)
    free = F.filter("texts", lambda _, k: F.get("kinds", k) == FREE)
    suffixes = saved(parsed.where(F.array_contains("kinds", FREE)).select(
        "row", F.xxhash64(F.coalesce("host", F.lit(""))).alias("host"), marked.alias("marked"), free.alias("free")).mapInArrow(
        _suffixes, "row long, host long, marked boolean, words binary, content long, start long"), "suffixes")
    run = F.xxhash64("host", "words").alias("run")
    repeated = saved(common_runs(suffixes).select(run, "matches"), "runs")
    covered = (join_frequent(suffixes.where(~F.col("marked")).select("row", run, "start"), repeated, "run", "matches")
               .groupBy("row").agg(F.collect_list("start").alias("starts")))
    plain = parsed.where(~marked).join(covered, "row", "left").select("page_id", "url", "texts", "starts").mapInArrow(
        _unique_text, "page_id long, url string, text string")
    article = F.array_join(F.filter("texts", lambda _, k: F.get("kinds", k) == ARTICLE), "\n")
    return (parsed.where(marked).select("page_id", "url", article.alias("text")).unionByName(plain)
            .withColumn("n_chars", F.length("text").cast("long")))
