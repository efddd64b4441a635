"""Popular products, the customer-product purchase matrix, cosine similarity and recommendations.

Similarity and scoring are block matrix products. The purchase matrix is cut into
blocks of whole customers, and the products into runs of columns; a task
multiplies one block by one run with numpy, in pieces of bounded size for any
number of products. It emits partial dot products (for similarity) or n rows per
customer and run (for recommendations), never the pairs of products inside a
customer's basket, so a customer who bought everything costs no more than any
other. Similarities travel to the customers' blocks through a shuffle, not
through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.timeseries import _SALES

# Values of the largest dense block that a task holds; more products are multiplied in more blocks.
BLOCK_VALUES = 4_000_000
# Rows of the purchase matrix in a block of customers.
ROWS_PER_BLOCK = 50_000


def popular_products(sales: DataFrame, k: int = 80) -> DataFrame:
    """The k products on the most sales lines (lines, not units), ties by product id."""
    return (
        sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.desc("line_count"), "product_id")
        .limit(k)
    )


POPULAR_PRODUCTS_SQL = f"""
WITH s AS ({_SALES})
SELECT product_id, COUNT(*) AS line_count FROM s GROUP BY product_id ORDER BY line_count DESC, product_id LIMIT 80
"""


def purchase_matrix(sales: DataFrame, popular: DataFrame) -> DataFrame:
    """Units bought per customer and popular product; absent pairs are zeros and not stored.

    The popular list has at most k rows, so it is broadcast.
    """
    return (
        sales.join(F.broadcast(popular.select("product_id")), "product_id", "left_semi")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


PURCHASE_MATRIX_SQL = f"""
WITH s AS ({_SALES}), p AS ({POPULAR_PRODUCTS_SQL})
SELECT customer_id, product_id, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM s WHERE product_id IN (SELECT product_id FROM p) GROUP BY customer_id, product_id
"""


def _indexed(matrix: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """The matrix with a dense `place` for each product, the products' places, and the numbers of products and of customer blocks."""
    products = matrix.select("product_id").distinct().withColumn(
        "place", (F.row_number().over(Window.orderBy("product_id")) - 1).cast("long"))
    size = matrix.agg(F.count_distinct("product_id").alias("products"), F.count("*").alias("rows")).first()
    return matrix.join(products, "product_id"), products, size["products"], 1 + size["rows"] // ROWS_PER_BLOCK


def _cells(indexed: DataFrame, blocks: int, runs: int) -> DataFrame:
    """Rows of the matrix by block of whole customers, once for each run of product columns."""
    return indexed.select("customer_id", "place", F.col("quantity").cast("double").alias("quantity"),
                          F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))


def _run_width(products: int) -> int:
    """The number of product columns in a run, at most all of them, so that all products x one run fit BLOCK_VALUES."""
    return max(1, min(products, BLOCK_VALUES // max(1, products)))


def product_similarity(matrix: DataFrame) -> DataFrame:
    """Cosine between products' customer vectors, for ordered pairs with a common customer.

    A task multiplies one block of customers by one run of product columns, over
    only the products that these customers bought; partial dot products are added
    by an aggregate. The diagonal gives the squared vector lengths. Quantities are
    integers, so the dot products are exact in double precision.
    """
    indexed, products, count, blocks = _indexed(matrix)
    width, limit = _run_width(count), BLOCK_VALUES

    def dot_products(rows: pd.DataFrame) -> pd.DataFrame:
        run = rows["run"].iloc[0]
        buyers = rows["customer_id"][rows["place"] // width == run]
        rows = rows[rows["customer_id"].isin(buyers)]
        used, column = np.unique(rows["place"].to_numpy(), return_inverse=True)
        who, row = np.unique(rows["customer_id"].to_numpy(), return_inverse=True)
        mine, quantity = np.flatnonzero(used // width == run), rows["quantity"].to_numpy()
        dots, height = np.zeros((len(used), len(mine))), max(1, limit // max(1, len(used)))
        for first in range(0, len(who), height):
            here = (row >= first) & (row < first + height)
            x = np.zeros((len(who[first:first + height]), len(used)))
            np.add.at(x, (row[here] - first, column[here]), quantity[here])
            dots += x.T @ x[:, mine]
        a, b = np.nonzero(dots)
        return pd.DataFrame({"a": used[a], "b": used[mine][b], "dot": dots[a, b]})

    dots = (_cells(indexed, blocks, -(-count // width) or 1).groupBy("block", "run")
            .applyInPandas(dot_products, "a long, b long, dot double").groupBy("a", "b").agg(F.sum("dot").alias("dot")))
    norms = dots.where("a = b").select(F.col("a").alias("place"), F.sqrt("dot").alias("norm")).join(products, "place")
    na, nb = (norms.select(F.col("place").alias(side), F.col("product_id").alias(f"product_{side}"),
                           F.col("norm").alias(f"norm_{side}")) for side in "ab")
    return dots.where("a <> b").join(na, "a").join(nb, "b").select(
        "product_a", "product_b", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("cosine"))


PRODUCT_SIMILARITY_SQL = f"""
WITH m AS ({PURCHASE_MATRIX_SQL}),
n AS (SELECT product_id, sqrt(SUM(quantity * quantity)) AS norm FROM m GROUP BY product_id),
d AS (SELECT a.product_id AS product_a, b.product_id AS product_b, SUM(a.quantity * b.quantity) AS dot
      FROM m a JOIN m b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT d.product_a, d.product_b, d.dot / (na.norm * nb.norm) AS cosine
FROM d JOIN n na ON d.product_a = na.product_id JOIN n nb ON d.product_b = nb.product_id
"""


def recommend_products(matrix: DataFrame, similarity: DataFrame, n: int = 3,
                       customers: DataFrame | None = None) -> DataFrame:
    """Up to n unowned popular products per customer, by summed similarity x owned quantity.

    Each block of customers meets each run of similarity columns in one task,
    which leaves out owned products, keeps positive scores rounded to 9 places and
    passes on each customer's n best; the best of all runs are ranked at the end,
    ties by product id. Every customer in the matrix is scored unless `customers`
    (a frame with a customer_id column) restricts the run.
    """
    indexed, products, count, blocks = _indexed(matrix)
    if customers is not None:
        indexed = indexed.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    width, limit = _run_width(count), BLOCK_VALUES
    pa, pb = (products.select(F.col("product_id").alias(f"product_{side}"), F.col("place").alias(side)) for side in "ab")
    weights = (
        similarity.join(pa, "product_a").join(pb, "product_b")
        .groupBy(F.floor(F.col("b") / width).cast("int").alias("run")).agg(F.collect_list(F.struct("a", "b", "cosine")).alias("w"))
        .select("run", "w.a", "w.b", "w.cosine", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))

    def best(rows: pd.DataFrame, run: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"customer_id": np.empty(0, np.int64), "place": np.empty(0, np.int64), "score": np.empty(0)})]
        if len(rows) and len(run):
            start = run["run"].iloc[0] * width
            a, b, cosine = (np.asarray(run[c].iloc[0]) for c in ("a", "b", "cosine"))
            owned = rows[(rows["place"] // width == run["run"].iloc[0]) & (rows["quantity"] > 0)]
            rows = rows[rows["place"].isin(a)]
            used, column = np.unique(rows["place"].to_numpy(), return_inverse=True)
            who, row = np.unique(rows["customer_id"].to_numpy(), return_inverse=True)
            owned, quantity = owned[owned["customer_id"].isin(who)], rows["quantity"].to_numpy()
            owner, item = np.searchsorted(who, owned["customer_id"]), owned["place"].to_numpy() - start
            known, w = np.isin(a, used), np.zeros((len(used), width))
            w[np.searchsorted(used, a[known]), b[known] - start] = cosine[known]
            height = max(1, limit // max(1, len(used), width))
            for first in range(0, len(who), height):
                here, theirs = ((k >= first) & (k < first + height) for k in (row, owner))
                x = np.zeros((len(who[first:first + height]), len(used)))
                np.add.at(x, (row[here] - first, column[here]), quantity[here])
                scores = np.round(x @ w, 9)
                scores[owner[theirs] - first, item[theirs]] = 0
                r, c = np.nonzero(scores > 0)
                order = np.lexsort((c, -scores[r, c], r))
                r, c = r[order], c[order]
                top = np.arange(len(r)) - np.searchsorted(r, r) < n
                r, c = r[top], c[top]
                found.append(pd.DataFrame({"customer_id": who[first + r], "place": start + c, "score": scores[r, c]}))
        return pd.concat(found)

    found = (_cells(indexed, blocks, -(-count // width) or 1).groupBy("block", "run").cogroup(weights.groupBy("block", "run"))
             .applyInPandas(best, "customer_id long, place long, score double"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).join(products, "place")
            .select("customer_id", "rank", "product_id", "score"))


RECOMMEND_PRODUCTS_SQL = f"""
WITH m AS ({PURCHASE_MATRIX_SQL}), s AS ({PRODUCT_SIMILARITY_SQL}),
sc AS (SELECT m.customer_id, s.product_a AS product_id, ROUND(SUM(s.cosine * m.quantity), 9) AS score
       FROM m JOIN s ON s.product_b = m.product_id GROUP BY 1, 2),
c AS (SELECT * FROM sc WHERE score > 0
      AND NOT EXISTS (SELECT 1 FROM m WHERE m.customer_id = sc.customer_id AND m.product_id = sc.product_id)),
r AS (SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER)
             AS rank, product_id, score FROM c)
SELECT * FROM r WHERE rank <= 3
"""
