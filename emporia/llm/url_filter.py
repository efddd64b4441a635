"""Filtering URLs by host and path rules and by gradient-boosted trees.

Rules decide first, the longest one that fits. All other URLs go to trees that
look at the letters of the URL only: length, path depth, share of digits,
entropy, number of parameters, and how often hosts of the same suffix were
blocked among the labelled URLs. Built-in column functions and Spark's own tree
models do all of the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SUFFIX_LABELS = (2, 3, 4)
FEATURES = ("url_chars", "host_chars", "host_labels", "path_depth", "digit_ratio", "hyphens", "entropy", "parameters",
            *[f"{what}_{n}" for n in SUFFIX_LABELS for what in ("suffix_seen", "suffix_blocked")])


def url_host(url: str = "url") -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to the next ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null.

    A rule is a host and the start of a path, such as example.com/en/; it also
    fits all subdomains of its host.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))
        found = F.when(fits & F.startswith("path", F.lit(slash + path)), F.lit(rule)).otherwise(found)
    return found


def _suffix(labels: int) -> Column:
    """The last `labels` labels of the host."""
    return F.substring_index("host", ".", -labels)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    share = lambda char: (size - F.length(F.replace(text, char, F.lit("")))) / size
    return F.aggregate(F.filter(F.array_distinct(F.split(text, "")), lambda c: c != ""), F.lit(0.0),
                       lambda total, char: total - share(char) * F.log2(share(char)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add host, path and the features that need nothing but the URL itself; a null URL counts as empty."""
    url = F.coalesce("url", F.lit(""))
    rows = urls.withColumns({"host": url_host(), "path": url_path()})
    columns = {
        "url_chars": F.length(url), "host_chars": F.length("host"), "host_labels": F.regexp_count("host", F.lit("[^.]+")),
        "path_depth": F.regexp_count("path", F.lit("/[^/]+")), "hyphens": F.regexp_count("host", F.lit("-")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url), "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
    }
    return rows.withColumns({k: v.cast("double") for k, v in columns.items()})


def suffix_statistics(labelled: DataFrame) -> dict[int, DataFrame]:
    """For each number of host labels: how many labelled URLs each suffix has (seen) and how many of them are blocked."""
    hosts = labelled.select(url_host().alias("host"), "blocked")
    return {n: hosts.groupBy(_suffix(n).alias("suffix")).agg(F.count("*").alias("seen"), F.sum("blocked").alias("hits"))
            for n in SUFFIX_LABELS}


def _with_suffixes(rows: DataFrame, statistics: dict[int, DataFrame], own: Column) -> DataFrame:
    """Add smoothed suffix features; `own` (0 or 1) labelled rows do not count themselves."""
    for n, table in statistics.items():
        table = table.toDF(f"suffix_{n}", f"seen_{n}", f"hits_{n}")
        seen = F.coalesce(F.col(f"seen_{n}"), F.lit(0)) - own
        hits = F.coalesce(F.col(f"hits_{n}"), F.lit(0)) - own * F.coalesce("blocked", F.lit(0))
        rows = (rows.join(table, _suffix(n) == F.col(f"suffix_{n}"), "left")
                .withColumns({f"suffix_seen_{n}": F.log1p(seen.cast("double")), f"suffix_blocked_{n}": (hits + 0.5) / (seen + 1)})
                .drop(*table.columns))
    return rows


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def fit_url_trees(labelled: DataFrame, sample: int = 20_000, trees: int = 15, depth: int = 4,
                  seed: int = 0) -> tuple[GBTClassificationModel | None, dict[int, DataFrame]]:
    """Train on labelled URLs: url and blocked, 1 or 0. Returns the trees and the suffix statistics they use.

    Suffix statistics cover all labelled URLs, the trees a seeded random sample of
    about `sample` of them. Rows with a null are ignored; without both kinds of
    labels there are no trees.
    """
    labelled = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select("url", F.col("blocked").cast("int"))
    statistics = suffix_statistics(labelled)
    count, kinds = labelled.agg(F.count("*"), F.count_distinct("blocked")).first()
    if kinds < 2:
        return None, statistics
    part = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / count)
    rows = _with_suffixes(lexical_features(labelled.where(part)), statistics, F.lit(1))
    boosted = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed)
    return boosted.fit(_assembled(rows).select("features", "blocked")), statistics


def judge_urls(pages: DataFrame, rules: dict[str, str], trees: GBTClassificationModel | None,
               statistics: dict[int, DataFrame], id_col: str = "page_id") -> DataFrame:
    """A verdict on every URL: the id, host, path, rule (null if none fits) and verdict, allow or block.

    `rules` maps rules to verdicts. Only id and url are read; null URLs and those
    without :// have an empty host and path and are judged by the trees. Without
    trees, URLs that no rule fits are allowed.
    """
    rows = pages.select(id_col, "url").withColumn("blocked", F.lit(0))
    rows = lexical_features(rows).withColumn("rule", matching_rule(rules))
    if trees is None:
        rows = rows.withColumn("prediction", F.lit(0.0))
    else:
        rows = trees.transform(_assembled(_with_suffixes(rows, statistics, F.lit(0))))
    verdict = reduce(lambda rest, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(rest), rules,
                     F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return rows.select(id_col, "host", "path", "rule", verdict.alias("verdict"))
