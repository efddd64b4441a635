"""Quality rules on documents, applied as a short-circuit cascade.

Every text is measured once, and texts that are too short or repeat themselves
fail at once. The others go through a list of rejecting rules, and a text that
one rule rejects never reaches the next. Which rule comes first is decided on a
sample: the one that rejects most of the texts still left for the time it takes.
The order changes the work, never the verdict. All of it runs as native Spark
expressions.
"""

from __future__ import annotations

from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import saved

SPACES = "\t\n\x0b\f\r"
WINDOW = 5
SAMPLE_ROWS = 5_000
# Conditions that reject a text, on the text and its measures.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * (regexp_count(text, '\\n') + 1)",
    "few_letters": "10 * length(regexp_replace(text, '[^\\\\p{L}\\\\p{M}]+', '')) < 6 * word_chars",
    "capitals": "2 * length(regexp_replace(text, '\\\\P{Lu}+', '')) > word_chars",
    "stacked_marks": "10 * regexp_count(text, '[!?]{2,}') > n_words",
    "cut_lines": "10 * regexp_count(text, '(?m)(\\\\.\\\\.\\\\.|…)$') > 3 * (regexp_count(text, '\\n') + 1)",
    "list_items": "10 * regexp_count(text, '(?m)^[ \\t]*[-*•]') > 9 * (regexp_count(text, '\\n') + 1)",
    "placeholder": "lower(text) LIKE '%lorem ipsum%'",
}


def _repeated_words(starts: str) -> Column:
    """Words covered by windows that start at the given places, in ascending order."""
    first = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, first, lambda done, at: F.struct(
        (done.words + F.least(F.lit(WINDOW), at - done.last)).alias("words"), at.alias("last")), lambda done: done.words)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text and the measures of each text; a null text counts as empty.

    n_words: runs of characters other than white space; word_chars: their
    characters; n_symbols: characters of #*$%&|<>; n_dup_lines: lines with a word
    that equal an earlier line; n_repeat_words: words in windows of five that
    stand twice or more in the text, the first included. Words and windows are
    compared by 64-bit hashes, and only texts with equal windows are sorted. Save or persist the
    result before filtering it, or Spark moves the filter into every step.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, SPACES, " " * len(SPACES))
    words = F.transform(F.array_remove(F.split(plain, " "), ""), lambda word: F.xxhash64(word))
    windows = F.slice(F.transform("words", lambda word, at: F.xxhash64(
        word, *[F.get("words", at + k) for k in range(1, WINDOW)])), 1, F.size("words") - (WINDOW - 1))
    places = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    same = lambda place, at, step: place.window == F.get("places", at + step).window
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"),
                    F.length(F.replace(plain, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
                    (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
        .withColumn("windows", F.when(F.size("words") > WINDOW, windows))
        .withColumn("places", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), places))
        .withColumn("starts", F.sort_array(F.transform(F.filter("places", lambda place, at: (
            same(place, at, -1) | same(place, at, 1))), lambda place: place.at)))
        .select("doc_id", "text", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(_repeated_words("starts"), F.lit(0)).cast("long").alias("n_repeat_words"))
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")))


def cheapest_first(seconds: dict[str, float], outcomes: list[tuple[set[str], int]]) -> list[str]:
    """Order rules by texts rejected for the time taken, each counted among the texts that earlier ones leave.

    `outcomes` lists sets of rejecting rules with the number of texts that
    exactly these reject. Rules that reject nothing more come last, cheapest first.
    """
    order, left = [], list(outcomes)
    while len(order) < len(seconds):
        rejected = {rule: sum(n for rules, n in left if rule in rules) for rule in seconds if rule not in order}
        order.append(min(rejected, key=lambda rule: (-rejected[rule] / seconds[rule], seconds[rule], rule)))
        left = [(rules, n) for rules, n in left if order[-1] not in rules]
    return order


def plan_cascade(docs: DataFrame, rules: dict[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The names of `rules` in the order to apply them, by their time and rejections on about `sample_rows` texts."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    texts = measured(docs.sample(share, seed=0)).persist()
    sample = texts.where("NOT base_failed")
    try:
        def timed(condition: str) -> float:
            start = perf_counter()
            sample.agg(F.count_if(F.expr(condition))).collect()
            return perf_counter() - start

        timed("text IS NULL")
        idle = timed("text IS NULL")
        seconds = {name: max(1e-3, timed(condition) - idle) for name, condition in rules.items()}
        rejecting = F.array_compact(F.array(*[F.when(F.expr(condition), name) for name, condition in rules.items()]))
        outcomes = sample.groupBy(rejecting.alias("rules")).count().collect()
        return cheapest_first(seconds, [(set(row[0]), row[1]) for row in outcomes])
    finally:
        texts.unpersist()


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES, order: list[str] | None = None) -> DataFrame:
    """Measure every document and say whether it is kept.

    `docs` has doc_id and text; other columns are ignored. Returns one row per
    row of `docs`, repeated ones too: doc_id, the measures, base_failed (fewer than
    ten words, or more than a fifth of them in repeated windows) and kept (false
    if base_failed or if any rule rejects the text). Without an `order`, a sample
    gives one. A null or empty text fails; a null doc_id stays null. The measures
    are saved in the shared folder.
    """
    verdict = F.when(F.col("base_failed"), False)
    for name in (order if order is not None else plan_cascade(docs, rules)) if rules else []:
        verdict = verdict.when(F.expr(rules[name]), False)
    return saved(measured(docs).withColumn("kept", verdict.otherwise(True)).drop("text"), "quality")
