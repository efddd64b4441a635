"""The cleaning audit: one long table of figures describing what cleaning found and changed.

Each table contributes one aggregate pass whose single row is unpivoted to
(table, metric, value); ratings outside 1 to 5 add one row for each value found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.dates import parse_mixed_dates, week_sunday
from emporia.functions.partitions import dealt
from emporia.operators.catalog import catalog_coverage
from emporia.operators.cleaning import dedupe_order_items, invalid_rating_values, price_fences
from emporia.operators.contacts import clean_legacy_customers, drop_junk_customers
from emporia.schemas import LINE_KEY


def _long(table: str, one_row: DataFrame) -> DataFrame:
    cols = one_row.columns
    wide = one_row.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], cols, "metric", "value").select(F.lit(table).alias("table"), "metric", "value")


def cleaning_audit(tables, clean_items: DataFrame | None = None) -> DataFrame:
    """Shapes, repeats, returns, bad ratings, fences, outliers, filled values, junk rows and unparsed dates.

    `clean_items` are the order lines without repeats, if a job has already saved them.
    """
    items = tables.order_items
    if clean_items is None:
        clean_items = dedupe_order_items(items.select(*LINE_KEY, "loaded_at"))
    parts = [
        _long("order_items", items.agg(
            F.count(F.lit(1)).alias("rows_raw"),
            F.count_if(F.col("quantity") < 0).alias("return_lines_raw"),
            F.count_if(F.col("quantity").isNull() | (F.col("quantity") == 0)).alias("zero_or_null_quantity"),
            F.count_if(F.col("discount").isNull()).alias("null_discount"))),
        _long("order_items", clean_items.agg(
            F.count(F.lit(1)).alias("rows_clean"),
            F.count_if(F.col("quantity") < 0).alias("return_lines_clean"))),
        _long("order_items", dealt(items.select("order_id"), "order_id").join(
            tables.shop_orders.select("order_id"), "order_id", "left_anti").agg(
            F.count(F.lit(1)).alias("lines_of_unknown_orders"))),
        _long("reviews", tables.reviews.agg(
            F.count(F.lit(1)).alias("rows_raw"),
            F.count_if(~F.coalesce(F.col("rating").between(1, 5), F.lit(False))).alias("bad_or_null_ratings"),
            F.count_if(F.col("rating").between(1, 5)).alias("rows_clean"),
            F.count_if(F.col("rating").between(1, 5) & F.col("review_text").isNull()).alias("valid_without_text"))),
        invalid_rating_values(tables.reviews).select(
            F.lit("reviews").alias("table"),
            F.concat(F.lit("ratings_of_"), F.coalesce(F.col("rating").cast("string"), F.lit("null"))).alias("metric"),
            F.col("review_rows").cast("double").alias("value")),
        _long("customers", tables.customers.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("city").isNull()).alias("city_filled"),
            F.count_if(F.col("gender").isNull()).alias("gender_filled"),
            F.count_if(F.col("age").isNull()).alias("age_missing"))),
        _long("web_sessions", tables.web_sessions.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count(F.lit(1)) - F.count_distinct("session_id")).alias("repeated_rows"))),
        _long("shop_orders", tables.shop_orders.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.months_between(F.trunc(F.max("order_date"), "month"), F.trunc(F.min("order_date"), "month")) + 1)
            .alias("months_in_range"),
            (F.datediff(week_sunday(F.max("order_date")), week_sunday(F.min("order_date"))) / 7 + 1)
            .alias("weeks_in_range"))),
    ]
    q1, q3, low, high = price_fences(tables.products)
    outside = ~F.coalesce(F.col("unit_price").between(F.lit(low), F.lit(high)), F.lit(False))
    parts.append(_long("products", tables.products.agg(
        F.count(F.lit(1)).alias("rows"), F.lit(q1).alias("price_q1"), F.lit(q3).alias("price_q3"),
        F.lit(low).alias("lower_fence"), F.lit(high).alias("upper_fence"),
        F.count_if(outside).alias("price_outliers"))))
    if tables.legacy_customers is not None:
        legacy = tables.legacy_customers
        kept = drop_junk_customers(legacy)
        parsed = kept.select(F.col("signup_date_raw"), parse_mixed_dates("signup_date_raw").alias("d"))
        parts += [
            _long("legacy_customers", legacy.agg(F.count(F.lit(1)).alias("rows_raw"))),
            _long("legacy_customers", kept.agg(F.count(F.lit(1)).alias("rows_after_junk"))),
            _long("legacy_customers", parsed.agg(
                F.count_if(F.col("signup_date_raw").isNotNull() & F.col("d").isNull()).alias("unparsed_dates"))),
            _long("legacy_customers", clean_legacy_customers(legacy).agg(F.count(F.lit(1)).alias("rows_clean"))),
        ]
    if tables.supplier_catalog is not None:
        parts.append(_long("supplier_catalog", catalog_coverage(tables.products, tables.supplier_catalog)))
    return reduce(DataFrame.unionByName, parts)
