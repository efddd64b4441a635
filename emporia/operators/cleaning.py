"""Cleaning of order lines, reviews, products and customers, and the sales fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import line_amount, money, ratio
from emporia.functions.partitions import dealt
from emporia.functions.quantiles import quantiles
from emporia.operators.reports import amount_sql, category_return_rate
from emporia.schemas import LINE_KEY


def dedupe_order_items(items: DataFrame, order_by: str | None = "loaded_at") -> DataFrame:
    """Keep one row per repeated delivery of an order line: the first by `order_by`.

    Repeats agree on order_id, product_id, quantity, unit_price and discount,
    NULL equal to NULL. By default the earliest loaded row survives. With no
    column besides order_by this is a hash aggregate, combined map-side;
    otherwise the first row is the minimum of (order_by, other columns). A hot
    product does not matter because order_id is part of the key. With
    order_by=None any one row of each group survives.
    """
    others = [c for c in items.columns if c not in LINE_KEY]
    if order_by is None or not others:
        return items.dropDuplicates(LINE_KEY)
    if others == [order_by]:
        return items.groupBy(*LINE_KEY).agg(F.min(order_by).alias(order_by)).select(*items.columns)
    ordered = [order_by] + [c for c in others if c != order_by]
    first = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first")
    return items.groupBy(*LINE_KEY).agg(first).select(
        *[F.col(c) if c in LINE_KEY else F.col(f"_first.{c}").alias(c) for c in items.columns])


DEDUPE_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, quantity, unit_price, discount, MIN(loaded_at) AS loaded_at
FROM order_items GROUP BY order_id, product_id, quantity, unit_price, discount
"""


def flag_returns(items: DataFrame) -> DataFrame:
    """Add is_return (quantity < 0; NULL and zero are not returns) and signed line_amount."""
    return items.withColumns({
        "is_return": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        "line_amount": money(line_amount(), None),
    })


FLAG_RETURNS_SQL = f"""
SELECT *, COALESCE(quantity < 0, false) AS is_return, CAST({amount_sql()} AS DOUBLE) AS line_amount
FROM order_items
"""


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into one row, without a join.

    Each frame becomes one struct column of a union; a global max per column
    picks the only non-NULL struct.
    """
    types = [f.select(F.struct(*f.columns)).schema[0].dataType for f in frames]
    parts = [
        f.select(*[
            (F.struct(*f.columns) if j == i else F.lit(None).cast(types[j])).alias(f"_s{j}")
            for j in range(len(frames))
        ])
        for i, f in enumerate(frames)
    ]
    union = reduce(DataFrame.unionByName, parts)
    merged = union.agg(*[F.max(f"_s{i}").alias(f"_s{i}") for i in range(len(frames))])
    return merged.select(*[F.col(f"_s{i}.{c}").alias(c) for i, f in enumerate(frames) for c in f.columns])


def return_rate_crosscheck(items: DataFrame, products: DataFrame) -> DataFrame:
    """Overall return rate of raw lines (from the category report) against deduplicated lines."""
    raw = category_return_rate(items, products).agg(
        ratio(F.sum("return_line_items"), F.sum("total_line_items"), 4).alias("raw_return_rate"))
    clean = dedupe_order_items(items.select(*LINE_KEY, "loaded_at")).agg(
        ratio(F.count_if(F.col("quantity") < 0), F.count(F.lit(1)), 4).alias("clean_return_rate"))
    return side_by_side(raw, clean)


RETURN_RATE_CROSSCHECK_SQL = """
SELECT
  (SELECT ROUND(CAST(COUNT(*) FILTER (WHERE i.quantity < 0) AS DOUBLE) / COUNT(*), 4)
     FROM order_items i JOIN products p ON i.product_id = p.product_id) AS raw_return_rate,
  (SELECT ROUND(CAST(COUNT(*) FILTER (WHERE quantity < 0) AS DOUBLE) / COUNT(*), 4)
     FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items)) AS clean_return_rate
"""


def clean_reviews(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Drop NULL and out-of-range ratings (never clamped); add has_text."""
    return reviews.where(F.col("rating").between(lo, hi)).withColumn(
        "has_text", F.col("review_text").isNotNull())


CLEAN_REVIEWS_SQL = """
SELECT *, review_text IS NOT NULL AS has_text FROM reviews WHERE rating BETWEEN 1 AND 5
"""


def invalid_rating_values(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """The ratings that clean_reviews drops, NULL among them, with the number of rows of each."""
    valid = F.coalesce(F.col("rating").between(lo, hi), F.lit(False))
    return reviews.where(~valid).groupBy("rating").agg(F.count(F.lit(1)).alias("review_rows"))


INVALID_RATING_VALUES_SQL = """
SELECT rating, COUNT(*) AS review_rows FROM reviews WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5 GROUP BY rating
"""


def price_fences(products: DataFrame, k: float = 1.5, exact: bool = True) -> tuple[float, float, float, float]:
    """Quartiles and Tukey fences of non-NULL unit prices: (q1, q3, low, high)."""
    q1, q3 = quantiles(products, ["unit_price"], [0.25, 0.75], exact=exact)["unit_price"]
    if q1 is None:
        return None, None, None, None
    iqr = q3 - q1
    return q1, q3, q1 - k * iqr, q3 + k * iqr


def flag_price_outliers(products: DataFrame, k: float = 1.5) -> DataFrame:
    """Add price_outlier: outside the Tukey fences of all prices, or NULL. Keeps every row.

    The quartiles are exact and interpolated; they are the only values that
    reach the driver.
    """
    _, _, low, high = price_fences(products, k)
    inside = F.col("unit_price").between(F.lit(low), F.lit(high)) if low is not None else F.lit(None)
    return products.withColumn("price_outlier", ~F.coalesce(inside, F.lit(False)))


FLAG_PRICE_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3 FROM products)
SELECT p.*, NOT COALESCE(p.unit_price BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1), false)
  AS price_outlier
FROM products p, q
"""


def approx_price_outliers(products: DataFrame, k: float = 1.5, relative_error: float = 1e-3) -> DataFrame:
    """Price outliers from approximate quartiles, for catalogs too large for exact ones.

    percentile_approx keeps a bounded sketch whose rank error is at most
    relative_error times the count. The quartiles are returned on every row.
    """
    q1, q3 = quantiles(products, ["unit_price"], [0.25, 0.75], exact=False,
                       relative_error=relative_error)["unit_price"]
    if q1 is None:
        inside = F.lit(None)
    else:
        inside = F.col("unit_price").between(F.lit(q1 - k * (q3 - q1)), F.lit(q3 + k * (q3 - q1)))
    return products.select(
        "product_id", "unit_price", F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"),
        (~F.coalesce(inside, F.lit(False))).alias("price_outlier"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """NULL city becomes Unknown, NULL gender Not specified; age_missing flags NULL age."""
    return customers.fillna({"city": "Unknown", "gender": "Not specified"}).withColumn(
        "age_missing", F.col("age").isNull())


CLEAN_CUSTOMERS_SQL = """
SELECT customer_id, name, COALESCE(city, 'Unknown') AS city, country, signup_date, age,
       COALESCE(gender, 'Not specified') AS gender, email, age IS NULL AS age_missing
FROM customers
"""


def sales_lines(items: DataFrame, orders: DataFrame, gross: bool = True) -> DataFrame:
    """The shared fact table: deduplicated lines joined to their order's customer and time.

    With gross=True only lines with quantity > 0 are kept. Lines of unknown
    orders are dropped. line_amount is the exact amount as a double. The
    lines are hash-partitioned by order_id once; the deduplication and the
    join to orders both reuse that partitioning, so the largest table is
    shuffled a single time.
    """
    lines = items.select(*LINE_KEY, "loaded_at")
    if gross:
        lines = lines.where(F.col("quantity") > 0)
    lines = dedupe_order_items(dealt(lines, "order_id"))
    return lines.join(orders.select("order_id", "customer_id", "order_date"), "order_id").select(
        "order_id", "product_id", "customer_id", "order_date", "quantity", "unit_price", "discount",
        money(line_amount(), None).alias("line_amount"))


# Sales lines in DuckDB, for the statements of later operators.
SALES_LINES_SQL = f"""
SELECT i.order_id, i.product_id, o.customer_id, o.order_date, i.quantity, i.unit_price, i.discount,
       CAST({amount_sql('i')} AS DOUBLE) AS line_amount
FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items) i
JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.quantity > 0
"""
