"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import ratio
from emporia.operators.cleaning import SALES_LINES_SQL


def frequently_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products found in one order, with its count, confidences and lift.

    Baskets are paired with themselves by order_id, the key that sales lines are
    already partitioned by, and pairs are counted map-side before they are
    shuffled, so a product in a large share of all orders gathers no rows.
    """
    baskets = sales.select("order_id", "product_id").distinct()
    a, b = baskets.toDF("order_id", "product_a"), baskets.toDF("order_id", "product_b")
    pairs = (a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("orders_together")))
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = sales.agg(F.count_distinct("order_id")).scalar()
    together, in_a, in_b = F.col("orders_together"), F.col("orders_a"), F.col("orders_b")
    return (pairs.join(holding.toDF("product_a", "orders_a"), "product_a")
            .join(holding.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", ratio(together, in_a).alias("confidence_a_to_b"),
                    ratio(together, in_b).alias("confidence_b_to_a"),
                    (together.cast("double") * total / (in_a.cast("double") * in_b)).alias("lift")))


FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({SALES_LINES_SQL})),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, together AS orders_together, together / na.n AS confidence_a_to_b,
       together / nb.n AS confidence_b_to_a,
       CAST(together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
