"""Reconciliation of the shop's product list with the supplier's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.cleaning import FLAG_PRICE_OUTLIERS_SQL, flag_price_outliers


def catalog_coverage(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ids on each side, in both, and on one side only, as one row.

    One full outer join of the two distinct key sets; every count comes from
    the same pass.
    """
    shop = products.select("product_id").distinct().withColumn("_shop", F.lit(True))
    supplier = catalog.select("product_id").distinct().withColumn("_cat", F.lit(True))
    both = shop.join(supplier, "product_id", "full_outer")
    s, c = F.col("_shop").isNotNull(), F.col("_cat").isNotNull()
    return both.agg(
        F.count_if(s).alias("shop_ids"),
        F.count_if(c).alias("catalog_ids"),
        F.count_if(s & c).alias("in_both"),
        F.count_if(s & ~c).alias("shop_only"),
        F.count_if(c & ~s).alias("catalog_only"),
    )


CATALOG_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT product_id FROM products), c AS (SELECT DISTINCT product_id FROM supplier_catalog)
SELECT (SELECT COUNT(*) FROM s) AS shop_ids, (SELECT COUNT(*) FROM c) AS catalog_ids,
       (SELECT COUNT(*) FROM s JOIN c USING (product_id)) AS in_both,
       (SELECT COUNT(*) FROM s WHERE product_id NOT IN (SELECT product_id FROM c)) AS shop_only,
       (SELECT COUNT(*) FROM c WHERE product_id NOT IN (SELECT product_id FROM s)) AS catalog_only
"""


def enrich_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every product with the supplier's price, cost and stock, and in_supplier_catalog.

    A product the supplier lists twice appears twice, once per catalog row.
    """
    offer = catalog.select("product_id", "catalog_price", "catalog_cost", "stock_units",
                           F.lit(True).alias("_listed"))
    return products.join(offer, "product_id", "left").withColumn(
        "in_supplier_catalog", F.col("_listed").isNotNull()).drop("_listed")


ENRICH_PRODUCTS_SQL = """
SELECT p.*, c.catalog_price, c.catalog_cost, c.stock_units, c.product_id IS NOT NULL AS in_supplier_catalog
FROM products p LEFT JOIN supplier_catalog c ON p.product_id = c.product_id
"""


def clean_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every product with its price-outlier flag and the supplier's offer.

    The fences come from the shop's products alone, so products that the supplier
    lists twice do not move them.
    """
    return enrich_products(flag_price_outliers(products), catalog)


CLEAN_PRODUCTS_SQL = f"""
SELECT p.*, c.catalog_price, c.catalog_cost, c.stock_units, c.product_id IS NOT NULL AS in_supplier_catalog
FROM ({FLAG_PRICE_OUTLIERS_SQL}) p LEFT JOIN supplier_catalog c ON p.product_id = c.product_id
"""


def supplier_only_skus(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog rows whose SKU the shop never listed; repeated rows stay repeated."""
    return catalog.join(products.select("product_id"), "product_id", "left_anti")


SUPPLIER_ONLY_SKUS_SQL = """
SELECT * FROM supplier_catalog WHERE product_id NOT IN (SELECT product_id FROM products)
"""
