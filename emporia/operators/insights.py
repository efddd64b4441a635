"""Insight tables behind the shop's charts, their headline findings, and scorecards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.dates import elapsed_seconds
from emporia.functions.money import line_amount, line_cost, money, ratio
from emporia.functions.ranking import previous_within
from emporia.operators.cleaning import dedupe_order_items
from emporia.operators.reports import (CATEGORY_RETURN_RATE_SQL, CATEGORY_REVENUE_SQL, amount_sql,
                                       product_revenue_ranks)
from emporia.operators.segments import RFM_SEGMENTS_SQL
from emporia.operators.timeseries import _SALES
from emporia.schemas import LINE_KEY


def segment_revenue(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue (sum of monetary), customer count and mean non-NULL age per segment."""
    return (
        rfm.select("customer_id", "segment", "monetary")
        .join(customers.select("customer_id", "age"), "customer_id", "left")
        .groupBy("segment")
        .agg(F.sum("monetary").alias("revenue"), F.count(F.lit(1)).alias("customers"),
             F.avg("age").alias("mean_age"))
        .orderBy(F.desc("revenue"), "segment")
    )


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicated lines of known orders, returns included; one shuffle of the lines, by order_id."""
    return dedupe_order_items(items.select(*LINE_KEY, "loaded_at").repartition("order_id")).join(
        orders.select("order_id", "customer_id", "order_date"), "order_id")


def category_margin(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Net revenue, net cost and (revenue - cost) / revenue per category; returns reverse both.

    Amounts and units are summed per product before the join (cost is units
    times the product's unit cost), so a hot product is combined map-side.
    """
    per_product = lines.groupBy("product_id").agg(
        F.sum(line_amount()).alias("rev"), F.sum("quantity").cast("decimal(28,0)").alias("units"))
    joined = per_product.join(products.select("product_id", "category", "cost"), "product_id")
    agg = joined.groupBy("category").agg(
        F.sum("rev").alias("rev"), F.sum(line_cost("units", "cost")).alias("cost"))
    return agg.select(
        "category", money("rev", None).alias("net_revenue"), money("cost", None).alias("net_cost"),
        ratio(F.col("rev") - F.col("cost"), F.col("rev")).alias("effective_margin_pct"),
    ).orderBy(F.desc_nulls_last("effective_margin_pct"), "category")


_LINES = f"""
SELECT i.*, o.customer_id, o.order_date, {amount_sql('i')} AS amount
FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items) i
JOIN shop_orders o ON i.order_id = o.order_id
"""

CATEGORY_MARGIN_SQL = f"""
WITH l AS ({_LINES}),
g AS (SELECT p.category, SUM(l.amount) AS rev,
             SUM(CAST(CAST(l.quantity AS DECIMAL(10,0)) * CAST(p.cost AS DECIMAL(18,6)) AS DECIMAL(28,8))) AS cost
      FROM l JOIN products p ON l.product_id = p.product_id GROUP BY p.category)
SELECT category, CAST(rev AS DOUBLE) AS net_revenue, CAST(cost AS DOUBLE) AS net_cost,
       CASE WHEN rev <> 0 THEN CAST(rev - cost AS DOUBLE) / CAST(rev AS DOUBLE) END AS effective_margin_pct
FROM g
"""


def returns_impact(lines: DataFrame) -> DataFrame:
    """Gross revenue, net revenue and (gross - net) / gross over deduplicated lines."""
    amount = line_amount()
    agg = lines.agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, amount)), F.lit(0)).alias("gross"),
        F.sum(F.when(F.col("quantity") < 0, amount)).alias("ret"),
    )
    net = F.col("gross") + F.coalesce(F.col("ret"), F.lit(0))
    return agg.select(
        money("gross", None).alias("gross_revenue"), money(net, None).alias("net_revenue"),
        ratio(F.col("gross") - net, F.col("gross")).alias("overstatement"))


RETURNS_IMPACT_SQL = f"""
WITH l AS ({_LINES}),
g AS (SELECT COALESCE(SUM(amount) FILTER (WHERE quantity > 0), 0) AS gross,
             SUM(amount) FILTER (WHERE quantity < 0) AS ret FROM l)
SELECT CAST(gross AS DOUBLE) AS gross_revenue, CAST(gross + COALESCE(ret, 0) AS DOUBLE) AS net_revenue,
       CASE WHEN gross <> 0 THEN CAST(-COALESCE(ret, 0) AS DOUBLE) / CAST(gross AS DOUBLE) END AS overstatement
FROM g
"""


def rating_repeat_correlation(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Pearson r between a customer's mean valid rating and distinct orders, with the fitted line.

    r is NULL (not an error) when either side is constant or there are fewer
    than two customers; strength is weak below 0.3, moderate below 0.6.
    """
    orders_per = sales.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n_orders"))
    ratings = reviews.where(F.col("rating").between(1, 5)).groupBy("customer_id").agg(
        F.avg("rating").alias("avg_rating"))
    both = orders_per.join(ratings, "customer_id")
    x, y = F.col("avg_rating"), F.col("n_orders").cast("double")
    stats = both.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp(x, y).alias("cov"), F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("sxx"),
    )
    r = F.when((F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.col("cov") / (F.col("sx") * F.col("sy")))
    strength = (F.when(F.abs(F.col("r")) < 0.3, "weak").when(F.abs(F.col("r")) < 0.6, "moderate")
                .when(F.col("r").isNotNull(), "strong"))
    return stats.select("pairs", r.alias("r"), F.when(F.col("sxx") > 0, F.col("slope")).alias("slope"),
                        F.when(F.col("sxx") > 0, F.col("intercept")).alias("intercept")) \
        .select("pairs", "r", strength.alias("strength"), "slope", "intercept")


RATING_REPEAT_CORRELATION_SQL = f"""
WITH s AS ({_SALES}),
o AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n_orders FROM s GROUP BY 1),
r AS (SELECT customer_id, AVG(rating) AS avg_rating FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1),
b AS (SELECT o.customer_id, CAST(n_orders AS DOUBLE) AS y, avg_rating AS x FROM o JOIN r ON o.customer_id = r.customer_id),
st AS (SELECT COUNT(*) AS pairs, covar_samp(x, y) AS cov, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
              regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM b),
c AS (SELECT pairs, CASE WHEN pairs >= 2 AND sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS r, slope, intercept FROM st)
SELECT pairs, r, CASE WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.6 THEN 'moderate' WHEN r IS NOT NULL THEN 'strong' END
  AS strength, slope, intercept FROM c
"""


def session_conversion(sessions: DataFrame, customers: DataFrame, sales: DataFrame, wide: bool = False) -> DataFrame:
    """Per country and device, the share of sessions whose customer ever bought; is_best marks the top cell.

    Sessions are first counted per (customer, device), so the joins carry one
    row per pair. NULL countries and devices are dropped. With wide=True the
    rates are pivoted to one column per device, empty cells NULL.
    """
    per_customer = sessions.where(F.col("device").isNotNull()).groupBy("customer_id", "device").agg(
        F.count(F.lit(1)).alias("n"))
    buyers = sales.select("customer_id").distinct().withColumn("_buyer", F.lit(1))
    located = per_customer.join(customers.where(F.col("country").isNotNull()).select("customer_id", "country"),
                                "customer_id")
    flagged = located.join(buyers, "customer_id", "left")
    cells = flagged.groupBy("country", "device").agg(
        F.sum("n").alias("sessions"), F.sum(F.when(F.col("_buyer").isNotNull(), F.col("n")).otherwise(0)).alias("conv"))
    out = cells.select(
        "country", "device", F.col("sessions").cast("bigint").alias("sessions"),
        ratio(F.col("conv"), F.col("sessions")).alias("conversion_rate"))
    best = F.row_number().over(Window.orderBy(F.desc("conversion_rate"), "country", "device")) == 1
    out = out.withColumn("is_best", best)
    if wide:
        return out.groupBy("country").pivot("device").agg(F.first("conversion_rate"))
    return out.orderBy("country", "device")


SESSION_CONVERSION_SQL = f"""
WITH s AS ({_SALES}),
b AS (SELECT DISTINCT customer_id FROM s),
w AS (SELECT c.country, ws.device, ws.customer_id IN (SELECT customer_id FROM b) AS conv
      FROM web_sessions ws JOIN customers c ON ws.customer_id = c.customer_id
      WHERE c.country IS NOT NULL AND ws.device IS NOT NULL),
g AS (SELECT country, device, COUNT(*) AS sessions, AVG(CAST(conv AS DOUBLE)) AS conversion_rate FROM w GROUP BY 1, 2)
SELECT *, ROW_NUMBER() OVER (ORDER BY conversion_rate DESC, country, device) = 1 AS is_best FROM g
"""


def top_stockout_risks(risk: DataFrame, reorder: DataFrame, n: int = 5) -> DataFrame:
    """The n highest stockout probabilities with reorder points, ties by product id."""
    return (
        risk.select("product_id", "p_stockout")
        .join(reorder.select("product_id", "recommended_reorder_point"), "product_id")
        .orderBy(F.desc("p_stockout"), "product_id")
        .limit(n)
    )


def category_scorecard(revenue: DataFrame, return_rate: DataFrame, margin: DataFrame) -> DataFrame:
    """One row per category in any source: revenue, order count, return rate and margin."""
    return (
        revenue.select("category", "total_revenue", "order_count")
        .join(return_rate.select("category", "return_rate"), "category", "full_outer")
        .join(margin.select("category", "effective_margin_pct"), "category", "full_outer")
        .select("category", "total_revenue", "order_count", "return_rate", "effective_margin_pct")
        .orderBy("category")
    )


def product_scorecard(products: DataFrame, items: DataFrame, reviews: DataFrame, outliers: DataFrame,
                      catalog: DataFrame, risk: DataFrame, reorder: DataFrame) -> DataFrame:
    """One row per product: revenue rank, valid rating, price flag, supplier listing and stock risk."""
    ranks = product_revenue_ranks(items, products, whole_categories=True).select(
        "product_id", money("revenue").alias("revenue"), F.col("revenue_rank").cast("int").alias("revenue_rank"))
    rated = reviews.where(F.col("rating").between(1, 5)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.round(F.avg("rating"), 2).alias("avg_rating"))
    listed = catalog.select("product_id").distinct().withColumn("in_supplier_catalog", F.lit(True))
    return (
        products.select("product_id", "category")
        .join(ranks, "product_id", "left")
        .join(rated, "product_id", "left")
        .join(outliers.select("product_id", "price_outlier"), "product_id", "left")
        .join(listed, "product_id", "left")
        .join(risk.select("product_id", "p_stockout"), "product_id", "left")
        .join(reorder.select("product_id", "recommended_reorder_point"), "product_id", "left")
        .select(
            "product_id", "category", "revenue", "revenue_rank",
            F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"), "avg_rating",
            "price_outlier", F.coalesce("in_supplier_catalog", F.lit(False)).alias("in_supplier_catalog"),
            "p_stockout", "recommended_reorder_point",
        )
    )


def _finding(df: DataFrame, question: str, subject, metric: str, value, order=None) -> DataFrame:
    top = df.orderBy(*order).limit(1) if order else df
    return top.select(F.lit(question).alias("question"), subject.cast("string").alias("subject"),
                      F.lit(metric).alias("metric"), value.cast("double").alias("value"))


def headline_findings(segments: DataFrame, seasonality: DataFrame, margin: DataFrame, correlation: DataFrame,
                      conversion: DataFrame, trend_fit: DataFrame, risks: DataFrame,
                      returns: DataFrame) -> DataFrame:
    """The winning row or figure of each insight table, as question, subject, metric, value."""
    parts = [
        _finding(segments, "Which segment brings the most revenue?", F.col("segment"), "revenue",
                 F.col("revenue"), [F.desc("revenue"), "segment"]),
        _finding(segments.where(F.col("segment") == "Champions"), "How old are the champions on average?",
                 F.col("segment"), "mean_age", F.col("mean_age")),
        _finding(seasonality.where("is_peak"), "Which calendar month sells most?", F.col("month"),
                 "mean_revenue", F.col("mean_revenue")),
        _finding(margin, "Which category has the best margin?", F.col("category"), "effective_margin_pct",
                 F.col("effective_margin_pct"), [F.desc_nulls_last("effective_margin_pct"), "category"]),
        _finding(correlation, "Do satisfied customers order more often?", F.col("strength"), "r", F.col("r")),
        _finding(conversion.where("is_best"), "Which country and device convert best?",
                 F.concat_ws(" / ", "country", "device"), "conversion_rate", F.col("conversion_rate")),
        _finding(trend_fit, "Is monthly revenue growing?", F.lit("trend"), "slope_per_month", F.col("slope")),
        _finding(risks, "Which product is most likely to run out?", F.col("product_id"), "p_stockout",
                 F.col("p_stockout"), [F.desc("p_stockout"), "product_id"]),
        _finding(returns, "How much do returns reduce revenue?", F.lit("all orders"), "overstatement",
                 F.col("overstatement")),
    ]
    return reduce(DataFrame.unionByName, parts)


SEGMENT_REVENUE_SQL = f"""
WITH r AS ({RFM_SEGMENTS_SQL})
SELECT r.segment, SUM(r.monetary) AS revenue, COUNT(*) AS customers, AVG(c.age) AS mean_age
FROM r LEFT JOIN customers c ON r.customer_id = c.customer_id GROUP BY r.segment
"""


CATEGORY_SCORECARD_SQL = f"""
WITH rv AS ({CATEGORY_REVENUE_SQL}), rr AS ({CATEGORY_RETURN_RATE_SQL}), mg AS ({CATEGORY_MARGIN_SQL})
SELECT COALESCE(rv.category, rr.category, mg.category) AS category, rv.total_revenue, rv.order_count,
       rr.return_rate, mg.effective_margin_pct
FROM rv FULL OUTER JOIN rr ON rv.category = rr.category
FULL OUTER JOIN mg ON COALESCE(rv.category, rr.category) = mg.category
"""


def segment_distribution_by_country(rfm: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per country and segment, with the segment's share of the country's customers.

    For regional marketing plans. Customers without a country form their own
    group (NULL country). Segments are counted per country first, so the
    share window runs over one row per (country, segment).
    """
    counts = rfm.select("customer_id", "segment").join(
        customers.select("customer_id", "country"), "customer_id", "left").groupBy("country", "segment").agg(
        F.count(F.lit(1)).alias("customers"))
    share = ratio(F.col("customers"), F.sum("customers").over(Window.partitionBy("country")), 4)
    return counts.select("country", "segment", "customers", share.alias("share_of_country")).orderBy(
        F.asc_nulls_last("country"), F.desc("customers"), "segment")


SEGMENT_DISTRIBUTION_BY_COUNTRY_SQL = f"""
WITH r AS ({RFM_SEGMENTS_SQL}),
g AS (SELECT c.country, r.segment, COUNT(*) AS customers
      FROM r LEFT JOIN customers c ON r.customer_id = c.customer_id GROUP BY c.country, r.segment)
SELECT country, segment, customers,
       ROUND(CAST(customers AS DOUBLE) / SUM(customers) OVER (PARTITION BY country), 4) AS share_of_country
FROM g
"""


def repeat_purchase_interval(rfm: DataFrame, orders: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """Days between a customer's consecutive orders, per customer segment.

    Each order is paired with the same customer's previous order without
    sorting any customer's orders in one task (emporia.functions.ranking), so
    a guest account holding a large share of orders is spread over many
    tasks. Per segment: customers with at least one repeat order, the number
    of gaps, their mean, and their median from a mergeable quantile sketch
    whose rank error is at most relative_error times the number of gaps.
    Orders of customers outside the segment table are left out.
    """
    timed = orders.select("customer_id", "order_date").where(F.col("customer_id").isNotNull())
    paired = previous_within(timed, "customer_id", "order_date", F.trunc("order_date", "month"), "previous_order").where(
        F.col("previous_order").isNotNull())
    gaps = paired.select("customer_id", (elapsed_seconds("previous_order", "order_date") / 86400.0).alias("gap"))
    accuracy = max(1, int(round(1 / relative_error)))
    return (
        gaps.join(rfm.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(F.count_distinct("customer_id").alias("repeat_customers"), F.count(F.lit(1)).alias("gaps"),
             F.avg("gap").alias("mean_gap_days"), F.percentile_approx("gap", 0.5, accuracy).alias("median_gap_days"))
        .orderBy("segment")
    )
