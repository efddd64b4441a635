"""Language identification from character n-grams.

A multinomial logistic regression on hashed character n-grams weighted by TF-IDF.
Follow-the-regularized-leader with L1 and L2 penalties trains it, so most
weights are exactly zero; a temperature fitted on texts kept aside makes its
scores match how often it is right.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.shingles import mix

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
# First and last letters of scripts, and other characters, that texts in no language are drawn from.
SCRIPTS = ["az", "az", "az", "az", "àÿ", "αω", "ая", "את", "ءي", "अह", "กฮ", "ぁん", "一龥", "가힣"]
OTHER_CHARACTERS = ["0123456789", "0123456789abcdef", "#$%&*()=+-_/|<>[]{}~^.,:;!?"]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and weights per bucket and language with IDF and temperature worked in."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray


def ngram_buckets(text: str) -> np.ndarray:
    """The hash bucket of every character n-gram of the whole text, lower-cased."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found = []
    for size in LENGTHS:
        count = len(codes) - size + 1
        if count > 0:
            packed = np.full(count, size, np.uint64)
            for k in range(size):
                packed = (packed << np.uint64(20)) ^ codes[k:k + count]
            found.append(mix(packed) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; bucket -1 counts the texts."""
    counts = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for text in batch.column(0):
            seen = np.zeros(BUCKETS + 1, bool)
            seen[ngram_buckets(text.as_py())] = seen[BUCKETS] = True
            counts += seen
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(counts)], names=["bucket", "texts"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text and their shares."""
    for batch in batches:
        rows = [np.unique(ngram_buckets(text.as_py()), return_counts=True) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array([b.astype(np.int32) for b, _ in rows], pa.list_(pa.int32())),
             pa.array([(n / n.sum()).astype(np.float32) for _, n in rows], pa.list_(pa.float32()))],
            names=["lang", "ticket", "buckets", "shares"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def text_in_no_language(rng: random.Random) -> str:
    """Words of random characters: an alphabet of its own from one script, digits or signs, and now and then a letter."""
    pool = rng.choice([*SCRIPTS, *OTHER_CHARACTERS * 2])
    if len(pool) == 2:
        pool = [chr(k) for k in range(ord(pool[0]), ord(pool[1]) + 1)]
    alphabet, longest = rng.choices(pool, k=rng.randrange(8, 80)), rng.choice([6, 10, 40])
    words = ["".join(rng.choices(alphabet, k=rng.randrange(1, longest))) for _ in range(rng.choice([3, 20, 150]))]
    return " ".join([*words, rng.choice("abcdefghijklmnopqrstuvwxyz")])


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, count: int, epochs: int = 4,
                      rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of `count` classes by FTRL-proximal over sparse rows of buckets and values."""
    z, n = np.zeros((BUCKETS + 1, count)), np.zeros((BUCKETS + 1, count))

    def current(at: np.ndarray) -> np.ndarray:
        free = np.where(at == BUCKETS, 0.0, 1.0)[:, None]
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * free, 0)
        return -shrunk / ((1.0 + np.sqrt(n[at])) / rate + l2 * free)

    for _ in range(epochs):
        for (buckets, values), right in zip(rows, classes):
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            weights = current(at)
            error = _softmax(x @ weights)
            error[right] -= 1.0
            gradient = x[:, None] * error
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * weights
            n[at] = grown
    weights = current(np.arange(BUCKETS + 1))
    return weights[:-1], weights[-1]


def _temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits that makes the right classes of the texts kept aside most likely."""
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_language_model(texts: DataFrame, sample_per_language: int = 500, seed: int = 0,
                       with_unknown: bool = False) -> LanguageModel:
    """Fit a model on labelled texts (text, lang); rows with a null in either, or without a letter, are ignored.

    Document frequencies cover all texts. The regression is fitted on a seeded
    random sample of about `sample_per_language` texts of each language, drawn
    on the executors, a fifth of which only sets the temperature. `with_unknown`
    adds 'und' as a language, learned from random texts, about as many as a
    language has in the sample; without it every text with a letter gets the
    language it is least unlike.
    """
    usable = texts.where(F.col("lang").isNotNull() & has_letter("text")).select("text", "lang")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    found = (usable.select("text").mapInArrow(_document_counts, "bucket long, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas().set_index("bucket").texts.sort_index())
    idf = np.log((1 + found[BUCKETS]) / (1 + found.to_numpy()[:-1])) + 1
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_per_language / n))])
    ticket = F.xxhash64(F.lit(seed), "text")
    sample = (usable.withColumn("ticket", ticket)
              .where(F.pmod("ticket", F.lit(1_000_000)) < 1_000_000 * F.element_at(share, F.col("lang")))
              .select("lang", "text", "ticket")
              .mapInArrow(_frequencies, "lang string, ticket long, buckets array<int>, shares array<float>").toPandas()
              .sort_values(["ticket", "lang"]))
    languages = tuple(sorted(counts))
    classes = np.array([languages.index(x) for x in sample.lang])
    rows = [(np.asarray(b), np.asarray(s) * idf[b]) for b, s in zip(sample.buckets, sample.shares)]
    if with_unknown:
        rng = random.Random(seed)
        drawn = [np.unique(ngram_buckets(text_in_no_language(rng)), return_counts=True)
                 for _ in range(-(-len(rows) // len(languages)))]
        rows += [(b, n / n.sum() * idf[b]) for b, n in drawn]
        classes = np.append(classes, np.full(len(drawn), len(languages)))
        languages += (UNKNOWN,)
        order = np.random.default_rng(seed).permutation(len(rows))
        rows, classes = [rows[k] for k in order], classes[order]
    aside = np.arange(len(rows)) % 5 == 4
    weights, bias = follow_the_leader([r for r, out in zip(rows, aside) if not out], classes[~aside], len(languages))
    temperature = 1.0
    if aside.any():
        temperature = _temperature(np.array([x @ weights[b] + bias for (b, x), out in zip(rows, aside) if out]),
                                   classes[aside])
    return LanguageModel(languages, weights * idf[:, None] / temperature, bias / temperature)


def has_letter(text_col: str) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _predictions(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.zeros((batch.num_rows, len(model.languages)))
            usable = batch.column(2).to_numpy(zero_copy_only=False) & bool(model.languages)
            for row in np.flatnonzero(usable):
                at = ngram_buckets(batch.column(1)[row].as_py())
                logits[row] = model.weights[at].mean(axis=0) + model.bias
            scores = _softmax(logits) if model.languages else np.zeros((batch.num_rows, 1))
            names = np.array([*model.languages, UNKNOWN], dtype=object)
            best = np.where(usable, scores.argmax(axis=1), len(names) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.where(usable, scores.max(axis=1), 0.0))],
                names=["doc_id", "lang_pred", "score"])
    return run


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most likely language of every whole text: doc_id, lang_pred and score, its probability.

    `docs` has doc_id and text; other columns are ignored. A null text, or one
    without a letter, gets lang_pred 'und' and score 0, and so does every text
    if the model knows no language.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter("text").alias("usable"))
            .mapInArrow(_predictions(model), "doc_id long, lang_pred string, score double"))
