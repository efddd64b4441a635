"""The three stages of the shop's batch pipeline and the run that chains them.

clean:  raw tables -> raw-data reports, clean and reconciled tables, audit
model:  clean tables -> segments, recommendations, revenue trend, stockout risk
report: clean and model tables -> insight tables and headline findings

Every stage reads its inputs from tables and writes its outputs as named
stage tables, overwriting earlier output of the same name. Tables that do
not depend on each other are written by a few concurrent Spark jobs, so small
tables do not wait behind large ones and the cluster stays busy. Writing and
reading back cuts the lineage between stages, so a lost executor only
recomputes work of the stage it belongs to, and a later stage can be rerun on
its own from the saved tables with identical results.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia import schemas
from emporia.functions.partitions import dealt
from emporia.operators import (audit, catalog, cleaning, contacts, insights, inventory, quality, recommend, reports, segments,
                               timeseries)
from emporia.sources.stages import read_stage, write_stage
from emporia.sources.tables import ShopTables

# Independent tables of a stage are written by this many concurrent Spark jobs.
PARALLEL_WRITES = 4

ORDER_LINES = T.StructType(schemas.ORDER_ITEMS.fields + [
    T.StructField("is_return", T.BooleanType()), T.StructField("line_amount", T.DoubleType())])

# Lines that count as sales, among those with their order.
SOLD = "quantity > 0"


def _run_all(tasks: list[Callable[[], object]]) -> list:
    """Run independent write steps as concurrent Spark jobs; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _write_all(frames: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    names = list(frames)
    paths = _run_all([lambda n=n: write_stage(frames[n], out_dir, n) for n in names])
    return dict(zip(names, paths))


def sql_report_batch(tables: ShopTables, out_dir: str) -> dict[str, str]:
    """Write the four raw-data reports, each as its own table; returns name -> path."""
    outputs = {
        "category_revenue": reports.category_revenue(tables.order_items, tables.products, tables.shop_orders),
        "top_customers": reports.top_customers(tables.customers, tables.shop_orders, tables.order_items),
        "category_return_rate": reports.category_return_rate(tables.order_items, tables.products),
        "payment_mix_by_country": reports.payment_mix_by_country(tables.shop_orders, tables.customers),
    }
    return _write_all(outputs, out_dir)


def clean_stage(spark: SparkSession, tables: ShopTables, out_dir: str) -> DataFrame:
    """Stage one: raw reports, clean tables, reconciliation, pivots and the audit.

    Returns the clean order lines as written: repeats removed (earliest
    delivery kept), returns flagged, signed amounts.
    """
    sql_report_batch(tables, out_dir)
    _write_all({"order_lines": cleaning.flag_returns(cleaning.dedupe_order_items(dealt(tables.order_items, "order_id"))),
                "shop_orders": tables.shop_orders}, out_dir)
    orders = read_stage(spark, out_dir, "shop_orders", schemas.SHOP_ORDERS)
    lines = read_stage(spark, out_dir, "order_lines", ORDER_LINES)
    write_stage(placed_lines(lines, orders), out_dir, "placed_lines")
    placed = read_stage(spark, out_dir, "placed_lines")
    outputs = {
        "quarantined_order_lines": quality.quarantine_order_lines(tables.order_items, tables.shop_orders, tables.products),
        "reviews": cleaning.clean_reviews(tables.reviews),
        "products": cleaning.flag_price_outliers(tables.products),
        "customers": cleaning.clean_customers(tables.customers),
        "web_sessions": tables.web_sessions,
        "category_month_pivot": timeseries.category_month_pivot(placed.where(SOLD), tables.products),
        "weekly_active_customers": timeseries.weekly_active_customers(orders),
        "cleaning_audit": audit.cleaning_audit(tables, lines),
    }
    if tables.legacy_customers is not None:
        outputs["legacy_customers"] = contacts.clean_legacy_customers(tables.legacy_customers)
    if tables.supplier_catalog is not None:
        outputs["supplier_catalog"] = tables.supplier_catalog
        outputs["enriched_products"] = catalog.clean_products(tables.products, tables.supplier_catalog)
        outputs["supplier_only_skus"] = catalog.supplier_only_skus(tables.supplier_catalog, tables.products)
    _write_all(outputs, out_dir)
    return lines


# The clean order lines in DuckDB: repeats removed (earliest load kept), returns flagged.
CLEAN_STAGE_SQL = """
SELECT order_id, product_id, quantity, unit_price, discount, MIN(loaded_at) AS loaded_at,
       COALESCE(quantity < 0, false) AS is_return,
       CAST(CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,6))
         * CAST(1 - discount AS DECIMAL(9,6)) AS DECIMAL(28,8)) AS DOUBLE) AS line_amount
FROM order_items GROUP BY order_id, product_id, quantity, unit_price, discount
"""


def placed_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean order lines with the customer and time of their order; lines of unknown orders are dropped.

    Most tables of the later stages start from these rows, so the two largest
    tables are joined once and saved. Should an order id occur more than once,
    its lines are repeated for each, and `first_match` is true for one of them.
    """
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("order_date", "customer_id")) == 1
    placed = orders.select("order_id", "customer_id", "order_date", first.alias("first_match"))
    return dealt(lines.select(*schemas.LINE_KEY), "order_id").join(placed, "order_id")


def _clean_inputs(spark: SparkSession, stage_dir: str) -> dict[str, DataFrame]:
    return {
        "lines": read_stage(spark, stage_dir, "placed_lines"),
        "orders": read_stage(spark, stage_dir, "shop_orders", schemas.SHOP_ORDERS),
        "customers": read_stage(spark, stage_dir, "customers"),
        "products": read_stage(spark, stage_dir, "products"),
        "catalog": read_stage(spark, stage_dir, "supplier_catalog", schemas.SUPPLIER_CATALOG),
    }


def model_stage(spark: SparkSession, stage_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage two, from the clean stage's saved tables only. Returns the customer segments written."""
    out_dir = out_dir or stage_dir
    t = _clean_inputs(spark, stage_dir)
    sales = t["lines"].where(SOLD)

    def customer_segments() -> None:
        metrics = segments.rfm_metrics(t["customers"], t["orders"], sales)
        write_stage(segments.rfm_segments(metrics), out_dir, "customer_segments")
        metrics.unpersist()

    def recommendations() -> None:
        write_stage(recommend.purchase_matrix(sales, recommend.popular_products(sales)), out_dir, "purchase_matrix")
        matrix = read_stage(spark, out_dir, "purchase_matrix")
        write_stage(recommend.product_similarity(matrix), out_dir, "product_similarity")
        similarity = read_stage(spark, out_dir, "product_similarity")
        write_stage(recommend.recommend_products(matrix, similarity), out_dir, "recommendations")

    def revenue_trend() -> None:
        write_stage(timeseries.monthly_revenue(sales), out_dir, "monthly_revenue")
        monthly = read_stage(spark, out_dir, "monthly_revenue")
        _write_all({"revenue_trend": timeseries.fit_revenue_trend(monthly),
                    "revenue_forecast": timeseries.revenue_forecast(monthly)}, out_dir)

    def stockout() -> None:
        candidates = inventory.stock_candidates(inventory.demand_stats(sales), t["products"], t["catalog"])
        write_stage(candidates, out_dir, "stock_candidates")
        candidates = read_stage(spark, out_dir, "stock_candidates")
        risk = inventory.stockout_risk(candidates).join(
            inventory.reorder_points(candidates).select("product_id", "recommended_reorder_point"), "product_id")
        write_stage(risk, out_dir, "stockout_risk")

    _run_all([customer_segments, recommendations, revenue_trend, stockout])
    return read_stage(spark, out_dir, "customer_segments")


def report_stage(spark: SparkSession, stage_dir: str, model_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Stage three: insight tables behind the charts, and the headline findings. Returns the findings."""
    model_dir = model_dir or stage_dir
    out_dir = out_dir or model_dir
    t = _clean_inputs(spark, stage_dir)
    reviews = read_stage(spark, stage_dir, "reviews")
    sessions = read_stage(spark, stage_dir, "web_sessions", schemas.WEB_SESSIONS)
    sales, lines = t["lines"].where(SOLD), t["lines"].where("first_match")
    rfm = read_stage(spark, model_dir, "customer_segments")
    risk = read_stage(spark, model_dir, "stockout_risk")
    monthly = read_stage(spark, model_dir, "monthly_revenue")

    tables = {
        "segment_revenue": insights.segment_revenue(rfm, t["customers"]),
        "daily_revenue_rolling": timeseries.daily_revenue_rolling(sales),
        "revenue_seasonality": timeseries.revenue_seasonality(sales),
        "category_margin": insights.category_margin(lines, t["products"]),
        "rating_repeat_correlation": insights.rating_repeat_correlation(sales, reviews),
        "session_conversion": insights.session_conversion(sessions, t["customers"], sales),
        "trend_series": timeseries.trend_series(monthly),
        "top_stockout_risks": insights.top_stockout_risks(risk, risk),
        "returns_impact": insights.returns_impact(lines),
    }
    _write_all(tables, out_dir)
    saved = {name: read_stage(spark, out_dir, name) for name in tables}
    findings = insights.headline_findings(
        saved["segment_revenue"], saved["revenue_seasonality"], saved["category_margin"],
        saved["rating_repeat_correlation"], saved["session_conversion"],
        read_stage(spark, model_dir, "revenue_trend"), saved["top_stockout_risks"], saved["returns_impact"])
    write_stage(findings, out_dir, "headline_findings")
    return read_stage(spark, out_dir, "headline_findings")


def full_run(spark: SparkSession, tables: ShopTables, out_dir: str) -> DataFrame:
    """Clean, model and report stages in order; returns every written table with its row count."""
    clean_stage(spark, tables, out_dir)
    model_stage(spark, out_dir)
    report_stage(spark, out_dir)
    names = ["category_revenue", "top_customers", "category_return_rate", "payment_mix_by_country",
             "order_lines", "reviews", "products", "customers", "category_month_pivot", "weekly_active_customers",
             "cleaning_audit", "customer_segments", "recommendations", "revenue_trend", "revenue_forecast",
             "stockout_risk", "segment_revenue", "revenue_seasonality", "category_margin", "session_conversion",
             "trend_series", "top_stockout_risks", "returns_impact", "headline_findings"]
    if tables.legacy_customers is not None:
        names.append("legacy_customers")
    if tables.supplier_catalog is not None:
        names += ["enriched_products", "supplier_only_skus"]
    counts = [read_stage(spark, out_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
