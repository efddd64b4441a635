"""Quarantine of order lines that cannot be used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.partitions import dealt


def quarantine_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines failing a check, each with its first failing reason.

    unknown_order: the order is not in shop_orders; else unknown_product: the
    product is not listed; else no_quantity: quantity is NULL or 0. Returns
    with a known order and product pass. Key sets are reduced to distinct ids
    before the joins.
    """
    known_orders = orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_product", F.lit(True))
    flagged = dealt(items, "order_id").join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    reason = (
        F.when(F.col("_order").isNull(), "unknown_order")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(F.col("quantity").isNull() | (F.col("quantity") == 0), "no_quantity")
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*items.columns, "reason")


QUARANTINE_ORDER_LINES_SQL = """
SELECT i.*, CASE WHEN i.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'unknown_order'
                 WHEN i.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                 ELSE 'no_quantity' END AS reason
FROM order_items i
WHERE i.order_id NOT IN (SELECT order_id FROM shop_orders) OR i.product_id NOT IN (SELECT product_id FROM products)
   OR i.quantity IS NULL OR i.quantity = 0
"""
