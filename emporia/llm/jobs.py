"""One entry point per corpus report, taking a session and a folder of corpus tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (decontamination, embedding_links, language_id, main_text, mixing, ngram_join, quality_rules,
                         secret_scan, url_filter, vector_codes)
from emporia.llm.storage import read_table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by shared four-word shingles, similarity 0.85 or more, copies and chains included."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def judge_urls(labelled: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's URL by the site rules, else by trees trained on the labelled URLs."""
    trees, statistics = url_filter.fit_url_trees(labelled)
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES, trees, statistics)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give away four fifths or more of a benchmark item's words."""
    return decontamination.contaminated_documents(read_table(spark, folder, "documents"),
                                                  read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the corpus's words, its sources weighing 5, 2 and 1 in turn, two epochs at most."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), budget=1.5, max_epochs=2.0)


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    held_out marks the quarter whose languages the model never sees.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in all documents, after a forest has removed the false positives."""
    forest = secret_scan.fit_secret_forest(secret_scan.example_findings(spark))
    return secret_scan.find_secrets(read_table(spark, folder, "documents"), forest)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(read_table(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by links of cosine 0.95 or more."""
    return embedding_links.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether it passes the quality rules."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A sixteen-byte code for every embedding, with its error, that of its label and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"), keep=("label",))
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
