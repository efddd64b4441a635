"""Declared schemas of the shop's tables.

Loading checks every table against these. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("email", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("cost", T.DoubleType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_date", T.TimestampNTZType()),
    T.StructField("review_text", T.StringType()),
])

WEB_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("session_date", T.TimestampNTZType()),
    T.StructField("device", T.StringType()),
    T.StructField("duration_minutes", T.DoubleType()),
    T.StructField("pages_viewed", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

LEGACY_CUSTOMERS = T.StructType([
    T.StructField("name_raw", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date_raw", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("marketing_segment", T.StringType()),
])

SUPPLIER_CATALOG = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("catalog_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("catalog_price", T.DoubleType()),
    T.StructField("catalog_cost", T.DoubleType()),
    T.StructField("stock_units", T.IntegerType()),
])

# The six operational tables, then the two external feeds.
OPERATIONAL = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "reviews": REVIEWS,
    "web_sessions": WEB_SESSIONS,
}
EXTERNAL = {
    "legacy_customers": LEGACY_CUSTOMERS,
    "supplier_catalog": SUPPLIER_CATALOG,
}
ALL_TABLES = {**OPERATIONAL, **EXTERNAL}

# Columns that identify one order line; repeated deliveries agree on all five.
LINE_KEY = ["order_id", "product_id", "quantity", "unit_price", "discount"]
