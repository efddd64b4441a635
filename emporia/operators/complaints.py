"""Words of bad reviews against those of good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import ratio

WORD = r"[\p{L}\p{M}]+"


def complaint_terms(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and word, the share of bad reviews (1-2 stars) and of good ones (4-5) that hold the word.

    Every review also counts once under no word, which gives the totals in the same
    pass. Words are counted per product before categories are looked up, so a product
    with a large share of all reviews is combined map-side.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(WORD), F.lit(0)))
    judged = (reviews.where("review_text IS NOT NULL AND rating IN (1, 2, 4, 5)")
              .select("review_id", "product_id", "rating", "review_text").dropDuplicates(["review_id"]))
    per_product = (judged.select("product_id", "rating", F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
                   .groupBy("product_id", "word").agg(F.count_if(F.col("rating") <= 2).alias("bad"),
                                                      F.count_if(F.col("rating") >= 4).alias("good")))
    counts = (per_product.join(products.select("product_id", "category"), "product_id").groupBy("category", "word")
              .agg(F.sum("bad").alias("bad_reviews"), F.sum("good").alias("good_reviews")))
    totals = counts.where("word = ''").select(
        "category", F.col("bad_reviews").alias("all_bad"), F.col("good_reviews").alias("all_good"))
    return (counts.where("word <> ''").join(totals, "category")
            .withColumn("bad_share", ratio(F.col("bad_reviews"), F.col("all_bad")))
            .withColumn("good_share", ratio(F.col("good_reviews"), F.col("all_good")))
            .select("category", "word", "bad_reviews", "good_reviews", "bad_share", "good_share",
                    (F.col("bad_share") - F.col("good_share")).alias("excess")))


COMPLAINT_TERMS_SQL = r"""
WITH r AS (SELECT DISTINCT r.review_id, p.category, r.rating <= 2 AS bad, r.review_text
           FROM reviews r JOIN products p USING (product_id)
           WHERE r.review_text IS NOT NULL AND r.rating IN (1, 2, 4, 5)),
t AS (SELECT category, COUNT(*) FILTER (bad) AS bad, COUNT(*) FILTER (NOT bad) AS good FROM r GROUP BY category),
w AS (SELECT category, bad, UNNEST(list_distinct(regexp_extract_all(lower(review_text), '[\p{L}\p{M}]+'))) AS word FROM r),
c AS (SELECT category, word, COUNT(*) FILTER (bad) AS bad_reviews, COUNT(*) FILTER (NOT bad) AS good_reviews
      FROM w GROUP BY category, word)
SELECT category, word, bad_reviews, good_reviews, bad_reviews / nullif(bad, 0) AS bad_share,
       good_reviews / nullif(good, 0) AS good_share,
       bad_reviews / nullif(bad, 0) - good_reviews / nullif(good, 0) AS excess
FROM c JOIN t USING (category)
"""
