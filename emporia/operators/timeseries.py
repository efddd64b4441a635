"""Time series of sales: pivots, weekly actives, rolling means, monthly trend and forecast.

Fact rows are always aggregated to days, weeks or months first; the windows
that follow are unpartitioned but run over one row per period, a number that
grows with the time span, not with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.dates import week_sunday, year_month
from emporia.functions.money import line_amount, money
from emporia.operators.reports import amount_sql
from emporia.schemas import LINE_KEY


def _all_rows():
    """A window over every row: used only on tables of one row per period."""
    return Window.partitionBy()


def _month_labels(first, last) -> list[str]:
    """Every yyyy-MM label from the first to the last date."""
    count = 12 * (last.year - first.year) + last.month - first.month + 1
    months = [12 * first.year + first.month - 1 + k for k in range(count)]
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in months]


def category_month_pivot(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross revenue per category with one column per yyyy-MM month, in order; empty cells 0.

    Columns run from the first to the last month with sales. The sales are read
    once: their sums per category and month, a table as small as the result,
    come to the driver, which needs the range of months to name the columns.
    """
    per_product = sales.groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum(line_amount()).alias("amount"))
    known = products.select("product_id", "category", F.lit(True).alias("known"))
    monthly = per_product.join(known, "product_id", "left").groupBy("known", "category", "month").agg(
        F.sum("amount").alias("amount"))
    rows = monthly.collect()
    months = [r.month for r in rows if r.month is not None]
    labels = _month_labels(min(months), max(months)) if months else []
    wide = (sales.sparkSession.createDataFrame(rows, monthly.schema).where("known")
            .select("category", year_month("month").alias("year_month"), "amount")
            .groupBy("category").pivot("year_month", labels).agg(F.sum("amount")))
    return wide.select("category", *[money(F.coalesce(F.col(f"`{m}`"), F.lit(0))).alias(m) for m in labels]) \
        .orderBy("category")


def weekly_active_customers(orders: DataFrame) -> DataFrame:
    """Distinct ordering customers per Monday-Sunday week, labelled by Sunday; empty weeks 0.

    The calendar of weeks is generated on an executor from the min and max
    week, then joined to the counts.
    """
    weekly = orders.select(week_sunday("order_date").alias("order_date"), "customer_id")
    counts = weekly.groupBy("order_date").agg(F.count_distinct("customer_id").alias("active_customers"))
    calendar = weekly.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("order_date"))
    return calendar.join(counts, "order_date", "left").select(
        "order_date", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers")
    ).orderBy("order_date")


def approx_weekly_active_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As weekly_active_customers, counting customers with HyperLogLog++ sketches.

    Sketches are merged map-side, so a week's distinct customers never have
    to be shuffled to one task.
    """
    weekly = orders.select(week_sunday("order_date").alias("order_date"), "customer_id")
    counts = weekly.groupBy("order_date").agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
    calendar = weekly.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("order_date"))
    return calendar.join(counts, "order_date", "left").select(
        "order_date", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers")
    ).orderBy("order_date")


WEEKLY_ACTIVE_CUSTOMERS_SQL = """
WITH w AS (
  SELECT CAST(order_date AS DATE) + CAST((7 - isodow(order_date)) AS INTEGER) AS order_date, customer_id
  FROM shop_orders
), cal AS (
  SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 7 DAY)) AS DATE) AS order_date FROM w
)
SELECT cal.order_date, COUNT(DISTINCT w.customer_id) AS active_customers
FROM cal LEFT JOIN w ON w.order_date = cal.order_date
GROUP BY cal.order_date
"""


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Exact gross revenue per calendar date with sales (decimal)."""
    return sales.groupBy(F.to_date("order_date").alias("sale_date")).agg(
        F.coalesce(F.sum(line_amount()), F.lit(0)).alias("revenue"))


def daily_revenue_rolling(sales: DataFrame, window: int = 30) -> DataFrame:
    """Daily revenue and its mean over the last `window` days with sales (not calendar days).

    The first window - 1 rows have a NULL mean.
    """
    w = Window.orderBy("sale_date").rowsBetween(-(window - 1), 0)
    daily = daily_revenue(sales)
    return daily.select(
        "sale_date",
        money("revenue", None).alias("revenue"),
        F.when(F.count(F.lit(1)).over(w) == window, F.avg("revenue").over(w)).cast("double").alias("rolling_mean"),
    ).orderBy("sale_date")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Gross revenue per month with sales, numbered from 0 in time order; empty months skipped."""
    monthly = sales.groupBy(year_month("order_date").alias("year_month")).agg(
        F.coalesce(F.sum(line_amount()), F.lit(0)).alias("revenue"))
    return monthly.select(
        "year_month",
        (F.row_number().over(Window.orderBy("year_month")) - 1).cast("int").alias("month_index"),
        money("revenue", None).alias("revenue"),
    ).orderBy("year_month")


def _fit_columns(y: str = "revenue", x: str = "month_index") -> dict:
    """Least-squares aggregates of y on x; SSres = Syy - Sxy^2 / Sxx."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    ss_res = F.when(sxx > 0, syy - sxy * sxy / sxx).otherwise(syy)
    n = F.regr_count(y, x)
    return {
        "intercept": F.regr_intercept(y, x),
        "slope": F.when(sxx > 0, F.regr_slope(y, x)),
        "r_squared": F.when(syy > 0, F.lit(1.0) - ss_res / syy),
        "resid_std": F.sqrt(F.greatest(ss_res, F.lit(0.0)) / F.greatest(n - 2, F.lit(1))),
        "n": n,
    }


def fit_revenue_trend(monthly: DataFrame) -> DataFrame:
    """Straight-line fit of revenue on month_index: intercept, slope, r_squared, resid_std, n.

    r_squared is NULL when every revenue is equal; resid_std divides by max(n - 2, 1).
    """
    cols = _fit_columns()
    return monthly.agg(*[c.alias(k) for k, c in cols.items()]).select(
        "intercept", "slope", "r_squared", "resid_std", F.col("n").cast("bigint").alias("n"))


def revenue_forecast(monthly: DataFrame, horizon: int = 2, z: float = 1.96) -> DataFrame:
    """Forecast for month indexes n .. n + horizon - 1 with a constant band of +- z x resid_std."""
    cols = _fit_columns()
    fit = monthly.agg(*[c.alias(k) for k, c in cols.items()], F.max("year_month").alias("last_month"))
    steps = fit.select("*", F.explode(F.sequence(F.col("n").cast("int"), (F.col("n") + horizon - 1).cast("int")))
                       .alias("month_index"))
    forecast = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("month_index")
    month = F.date_format(
        F.add_months(F.to_date(F.concat("last_month", F.lit("-01"))), F.col("month_index") - F.col("n") + 1),
        "yyyy-MM")
    return steps.select(
        F.col("month_index").cast("int").alias("month_index"),
        month.alias("year_month"),
        forecast.alias("forecast"),
        (forecast - z * F.col("resid_std")).alias("lower"),
        (forecast + z * F.col("resid_std")).alias("upper"),
    ).orderBy("month_index")


def trend_series(monthly: DataFrame, horizon: int = 2, z: float = 1.96) -> DataFrame:
    """Actual and fitted revenue per month, followed by the forecast rows with their band.

    The fit is evaluated as a window over all month rows, so no join is needed
    to put it beside each month.
    """
    w = _all_rows()
    fitted = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("month_index")
    slope = F.when(F.regr_sxx("revenue", "month_index").over(w) > 0,
                   F.regr_slope("revenue", "month_index").over(w))
    actual = monthly.select("*", F.regr_intercept("revenue", "month_index").over(w).alias("intercept"),
                            slope.alias("slope")).select(
        F.lit("actual").alias("kind"), F.col("month_index").cast("int").alias("month_index"), "year_month",
        F.col("revenue").alias("actual"), fitted.alias("fitted"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    ahead = revenue_forecast(monthly, horizon, z).select(
        F.lit("forecast").alias("kind"), "month_index", "year_month", F.lit(None).cast("double").alias("actual"),
        F.col("forecast").alias("fitted"), "lower", "upper")
    return actual.unionByName(ahead).orderBy("month_index")


def revenue_seasonality(sales: DataFrame) -> DataFrame:
    """Mean monthly revenue per calendar month (1-12), empty months in range counted as 0.

    is_peak marks the largest mean, the lowest month number on ties.
    """
    monthly = sales.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.coalesce(F.sum(line_amount()), F.lit(0)).alias("revenue"))
    calendar = monthly.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    filled = calendar.join(monthly, "m", "left").select(
        F.month("m").alias("month"), F.coalesce("revenue", F.lit(0)).alias("revenue"))
    per_month = filled.groupBy("month").agg(
        F.avg("revenue").cast("double").alias("mean_revenue"), F.count(F.lit(1)).alias("months_counted"))
    peak = F.row_number().over(Window.orderBy(F.desc("mean_revenue"), "month")) == 1
    return per_month.select("month", "mean_revenue", "months_counted", peak.alias("is_peak")).orderBy("month")


# Sales lines with the exact amount, shared by the DuckDB statements below.
_SALES = f"""
SELECT o.customer_id, o.order_date, i.order_id, i.product_id, i.quantity, {amount_sql('i')} AS amount
FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount FROM order_items) i
JOIN shop_orders o ON i.order_id = o.order_id WHERE i.quantity > 0
"""

MONTHLY_REVENUE_SQL = f"""
WITH s AS ({_SALES})
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CAST(ROW_NUMBER() OVER (ORDER BY strftime(order_date, '%Y-%m')) - 1 AS INTEGER) AS month_index,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS revenue
FROM s GROUP BY 1
"""

DAILY_REVENUE_ROLLING_SQL = f"""
WITH s AS ({_SALES}), d AS (SELECT CAST(order_date AS DATE) AS sale_date, COALESCE(SUM(amount), 0) AS revenue FROM s GROUP BY 1)
SELECT sale_date, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN COUNT(*) OVER w = 30 THEN CAST(AVG(revenue) OVER w AS DOUBLE) END AS rolling_mean
FROM d WINDOW w AS (ORDER BY sale_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

REVENUE_SEASONALITY_SQL = f"""
WITH s AS ({_SALES}),
m AS (SELECT date_trunc('month', order_date) AS m, SUM(amount) AS revenue FROM s GROUP BY 1),
cal AS (SELECT unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS m FROM m),
f AS (SELECT CAST(month(cal.m) AS INTEGER) AS month, COALESCE(m.revenue, 0) AS revenue FROM cal LEFT JOIN m ON cal.m = m.m),
g AS (SELECT month, CAST(AVG(revenue) AS DOUBLE) AS mean_revenue, COUNT(*) AS months_counted FROM f GROUP BY month)
SELECT month, mean_revenue, months_counted,
       ROW_NUMBER() OVER (ORDER BY mean_revenue DESC, month) = 1 AS is_peak
FROM g
"""

FIT_REVENUE_TREND_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
f AS (SELECT regr_intercept(revenue, month_index) AS a, regr_slope(revenue, month_index) AS b,
             regr_syy(revenue, month_index) AS syy, regr_sxx(revenue, month_index) AS sxx,
             regr_sxy(revenue, month_index) AS sxy, regr_count(revenue, month_index) AS n FROM m)
SELECT a AS intercept, b AS slope,
       CASE WHEN syy > 0 THEN 1 - (syy - sxy * sxy / sxx) / syy END AS r_squared,
       sqrt(greatest(syy - sxy * sxy / sxx, 0) / greatest(n - 2, 1)) AS resid_std, CAST(n AS BIGINT) AS n
FROM f
"""

_FIT_CTE = f"""
m AS ({MONTHLY_REVENUE_SQL}),
f AS (SELECT regr_intercept(revenue, month_index) AS a,
             CASE WHEN regr_sxx(revenue, month_index) > 0 THEN regr_slope(revenue, month_index) END AS b,
             sqrt(greatest(CASE WHEN regr_sxx(revenue, month_index) > 0
                                THEN regr_syy(revenue, month_index) - regr_sxy(revenue, month_index) ^ 2
                                     / regr_sxx(revenue, month_index)
                                ELSE regr_syy(revenue, month_index) END, 0)
                  / greatest(regr_count(revenue, month_index) - 2, 1)) AS sd,
             regr_count(revenue, month_index) AS n, MAX(year_month) AS last_month FROM m)
"""

REVENUE_FORECAST_SQL = f"""
WITH {_FIT_CTE}
SELECT CAST(n + k AS INTEGER) AS month_index,
       strftime(CAST(last_month || '-01' AS DATE) + to_months(CAST(k + 1 AS INTEGER)), '%Y-%m') AS year_month,
       a + COALESCE(b, 0) * (n + k) AS forecast,
       a + COALESCE(b, 0) * (n + k) - 1.96 * sd AS lower,
       a + COALESCE(b, 0) * (n + k) + 1.96 * sd AS upper
FROM f, range(0, 2) t(k)
"""

TREND_SERIES_SQL = f"""
WITH {_FIT_CTE}
SELECT 'actual' AS kind, m.month_index, m.year_month, m.revenue AS actual,
       f.a + COALESCE(f.b, 0) * m.month_index AS fitted, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM m, f
UNION ALL
SELECT 'forecast', CAST(n + k AS INTEGER),
       strftime(CAST(last_month || '-01' AS DATE) + to_months(CAST(k + 1 AS INTEGER)), '%Y-%m'), NULL,
       a + COALESCE(b, 0) * (n + k), a + COALESCE(b, 0) * (n + k) - 1.96 * sd, a + COALESCE(b, 0) * (n + k) + 1.96 * sd
FROM f, range(0, 2) t(k)
"""


def revenue_restatement(items: DataFrame, orders: DataFrame) -> DataFrame:
    """How each sales month's net revenue grows and shrinks as late orders, late lines and returns arrive.

    A line is known from the later of its first load and its order's load. Lines
    are added up per sales month and month of knowledge; the running total then
    works on these few rows.
    """
    lines = items.repartition("order_id").groupBy(*LINE_KEY).agg(F.min("loaded_at").alias("line_loaded"))
    known = F.greatest("line_loaded", "order_loaded")
    changes = (lines.join(orders.select("order_id", "order_date", F.col("loaded_at").alias("order_loaded")), "order_id")
               .groupBy(year_month("order_date").alias("sales_month"), year_month(known).alias("known_month"))
               .agg(F.coalesce(F.sum(line_amount()), F.lit(0)).alias("change")))
    so_far = Window.partitionBy("sales_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("sales_month", "known_month", money("change", None).alias("change"),
                          money(F.sum("change").over(so_far), None).alias("net_revenue"))


REVENUE_RESTATEMENT_SQL = f"""
WITH l AS (SELECT order_id, product_id, quantity, unit_price, discount, MIN(loaded_at) AS loaded_at
           FROM order_items GROUP BY ALL),
c AS (SELECT strftime(o.order_date, '%Y-%m') AS sales_month,
             strftime(greatest(o.loaded_at, i.loaded_at), '%Y-%m') AS known_month,
             COALESCE(SUM({amount_sql('i')}), 0) AS change
      FROM l i JOIN shop_orders o ON o.order_id = i.order_id GROUP BY ALL)
SELECT sales_month, known_month, CAST(change AS DOUBLE) AS change,
       CAST(SUM(change) OVER (PARTITION BY sales_month ORDER BY known_month) AS DOUBLE) AS net_revenue
FROM c
"""
