"""One job per report or operator, each taking a session and a table source.

A job reads the tables it needs from `source` (a folder of Parquet tables by
default) and returns the operator's lazy result. These are the entry points a
scheduler or notebook calls; the operators themselves take DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import (audit, baskets, catalog, cleaning, complaints, contacts, customers, demand, insights,
                               inventory, migration, quality, recommend, repeat_buyers, reports, segments, timeseries, traffic)
from emporia.plans import stages
from emporia.sources import sql, tables, workspace
from emporia.sources.stages import read_stage, write_stage
from emporia.sources.tables import TableSource


def category_revenue(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.category_revenue(t.order_items, t.products, t.shop_orders)


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.top_customers(t.customers, t.shop_orders, t.order_items)


def monthly_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.monthly_revenue_trend(t.shop_orders, t.order_items)


def category_return_rate(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.category_return_rate(t.order_items, t.products)


def customers_active_every_quarter(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.customers_active_every_quarter(t.shop_orders)


def top_rated_products(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.top_rated_products(t.products, t.reviews)


def device_engagement(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.device_engagement(t.web_sessions, t.shop_orders)


def product_rank_in_category(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.product_rank_in_category(t.order_items, t.products)


def payment_mix_by_country(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.payment_mix_by_country(t.shop_orders, t.customers)


def city_revenue_per_customer(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return reports.city_revenue_per_customer(t.customers, t.shop_orders, t.order_items)


# Cleaning and reconciliation.

def dedupe_order_items(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.dedupe_order_items(TableSource(spark, source).order_items)


def flag_returns(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.flag_returns(TableSource(spark, source).order_items)


def return_rate_crosscheck(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return cleaning.return_rate_crosscheck(t.order_items, t.products)


def clean_reviews(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.clean_reviews(TableSource(spark, source).reviews)


def flag_price_outliers(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.flag_price_outliers(TableSource(spark, source).products)


def approx_price_outliers(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.approx_price_outliers(TableSource(spark, source).products)


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.clean_customers(TableSource(spark, source).customers)


def sales_lines(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return cleaning.sales_lines(t.order_items, t.shop_orders)


def catalog_coverage(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return catalog.catalog_coverage(t.products, t.supplier_catalog)


def enrich_products(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return catalog.enrich_products(t.products, t.supplier_catalog)


def supplier_only_skus(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return catalog.supplier_only_skus(t.supplier_catalog, t.products)


# The old CRM export.

def drop_junk_customers(spark: SparkSession, source: str) -> DataFrame:
    return contacts.drop_junk_customers(TableSource(spark, source).legacy_customers)


def normalize_contacts(spark: SparkSession, source: str) -> DataFrame:
    return contacts.normalize_contacts(TableSource(spark, source).legacy_customers)


def standardize_dates(spark: SparkSession, source: str) -> DataFrame:
    return contacts.standardize_dates(TableSource(spark, source).legacy_customers)


def _prepared_legacy(spark: SparkSession, source: str) -> DataFrame:
    legacy = TableSource(spark, source).legacy_customers
    return (legacy.transform(contacts.drop_junk_customers).transform(contacts.normalize_contacts)
            .transform(contacts.standardize_dates))


def dedupe_by_email(spark: SparkSession, source: str) -> DataFrame:
    return contacts.dedupe_by_email(_prepared_legacy(spark, source))


def dedupe_by_name_city(spark: SparkSession, source: str) -> DataFrame:
    return contacts.dedupe_by_name_city(contacts.dedupe_by_email(_prepared_legacy(spark, source)))


def clean_legacy_customers(spark: SparkSession, source: str) -> DataFrame:
    return contacts.clean_legacy_customers(TableSource(spark, source).legacy_customers)


# Time series.

def _sales(t: TableSource) -> DataFrame:
    return cleaning.sales_lines(t.order_items, t.shop_orders)


def category_month_pivot(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return timeseries.category_month_pivot(_sales(t), t.products)


def weekly_active_customers(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.weekly_active_customers(TableSource(spark, source).shop_orders)


def approx_weekly_active_customers(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.approx_weekly_active_customers(TableSource(spark, source).shop_orders)


def daily_revenue_rolling(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.daily_revenue_rolling(_sales(TableSource(spark, source)))


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.monthly_revenue(_sales(TableSource(spark, source)))


def fit_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.fit_revenue_trend(timeseries.monthly_revenue(_sales(TableSource(spark, source))))


def revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.revenue_forecast(timeseries.monthly_revenue(_sales(TableSource(spark, source))))


def trend_series(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.trend_series(timeseries.monthly_revenue(_sales(TableSource(spark, source))))


def revenue_seasonality(spark: SparkSession, source: str) -> DataFrame:
    return timeseries.revenue_seasonality(_sales(TableSource(spark, source)))


# Segments.

def _metrics(t: TableSource) -> DataFrame:
    return segments.rfm_metrics(t.customers, t.shop_orders, _sales(t))


def rfm_metrics(spark: SparkSession, source: str) -> DataFrame:
    return _metrics(TableSource(spark, source))


def quantile_score(spark: SparkSession, source: str) -> DataFrame:
    return segments.quantile_score(_metrics(TableSource(spark, source)), "monetary")


def rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    return segments.rfm_segments(_metrics(TableSource(spark, source)))


def approx_rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    return segments.approx_rfm_segments(_metrics(TableSource(spark, source)))


def rfm_distribution(spark: SparkSession, source: str) -> DataFrame:
    return segments.rfm_distribution(segments.rfm_segments(_metrics(TableSource(spark, source))))


def segment_revenue(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.segment_revenue(segments.rfm_segments(_metrics(t)), t.customers)


# Recommendations.

def popular_products(spark: SparkSession, source: str) -> DataFrame:
    return recommend.popular_products(_sales(TableSource(spark, source)))


def _matrix(t: TableSource) -> DataFrame:
    # The matrix feeds the product list, the similarity and the scoring passes.
    sales = _sales(t)
    return recommend.purchase_matrix(sales, recommend.popular_products(sales)).persist(StorageLevel.MEMORY_AND_DISK)


def purchase_matrix(spark: SparkSession, source: str) -> DataFrame:
    return _matrix(TableSource(spark, source))


def product_similarity(spark: SparkSession, source: str) -> DataFrame:
    return recommend.product_similarity(_matrix(TableSource(spark, source)))


def recommend_products(spark: SparkSession, source: str) -> DataFrame:
    matrix = _matrix(TableSource(spark, source))
    return recommend.recommend_products(matrix, recommend.product_similarity(matrix))


# Inventory.

def demand_stats(spark: SparkSession, source: str) -> DataFrame:
    return inventory.demand_stats(_sales(TableSource(spark, source)))


def _candidates(t: TableSource) -> DataFrame:
    return inventory.stock_candidates(inventory.demand_stats(_sales(t)), t.products, t.supplier_catalog)


def stock_candidates(spark: SparkSession, source: str) -> DataFrame:
    return _candidates(TableSource(spark, source))


def stockout_risk(spark: SparkSession, source: str) -> DataFrame:
    return inventory.stockout_risk(_candidates(TableSource(spark, source)))


def reorder_points(spark: SparkSession, source: str) -> DataFrame:
    return inventory.reorder_points(_candidates(TableSource(spark, source)))


def tightest_stock_cover(spark: SparkSession, source: str) -> DataFrame:
    return inventory.tightest_stock_cover(_candidates(TableSource(spark, source)))


def stockout_interval(spark: SparkSession, source: str) -> DataFrame:
    return inventory.stockout_interval(inventory.stockout_risk(_candidates(TableSource(spark, source))))


def service_level_reorder_points(spark: SparkSession, source: str) -> DataFrame:
    return inventory.service_level_reorder_points(_candidates(TableSource(spark, source)))


def top_stockout_risks(spark: SparkSession, source: str) -> DataFrame:
    cands = _candidates(TableSource(spark, source))
    return insights.top_stockout_risks(inventory.stockout_risk(cands), inventory.reorder_points(cands))


# Insights.

def category_margin(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.category_margin(insights.order_lines(t.order_items, t.shop_orders), t.products)


def returns_impact(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.returns_impact(insights.order_lines(t.order_items, t.shop_orders))


def rating_repeat_correlation(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.rating_repeat_correlation(_sales(t), t.reviews)


def session_conversion(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.session_conversion(t.web_sessions, t.customers, _sales(t))


def category_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.category_scorecard(
        reports.category_revenue(t.order_items, t.products, t.shop_orders),
        reports.category_return_rate(t.order_items, t.products),
        insights.category_margin(insights.order_lines(t.order_items, t.shop_orders), t.products))


def product_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    cands = _candidates(t)
    return insights.product_scorecard(
        t.products, t.order_items, t.reviews, cleaning.flag_price_outliers(t.products), t.supplier_catalog,
        inventory.stockout_risk(cands), inventory.reorder_points(cands))


def headline_findings(spark: SparkSession, source: str) -> DataFrame:
    """The findings, all from one saved copy of the deduplicated order lines."""
    t = TableSource(spark, source)
    folder = workspace.fresh_dir(spark, "findings")
    write_stage(insights.order_lines(t.order_items, t.shop_orders), folder, "order_lines")
    lines = read_stage(spark, folder, "order_lines")
    sales = lines.where(F.col("quantity") > 0)
    cands = inventory.stock_candidates(inventory.demand_stats(sales), t.products, t.supplier_catalog)
    monthly = timeseries.monthly_revenue(sales)
    return insights.headline_findings(
        insights.segment_revenue(segments.rfm_segments(segments.rfm_metrics(t.customers, t.shop_orders, sales)),
                                 t.customers),
        timeseries.revenue_seasonality(sales),
        insights.category_margin(lines, t.products),
        insights.rating_repeat_correlation(sales, t.reviews),
        insights.session_conversion(t.web_sessions, t.customers, sales),
        timeseries.fit_revenue_trend(monthly),
        insights.top_stockout_risks(inventory.stockout_risk(cands), inventory.reorder_points(cands)),
        insights.returns_impact(lines),
    )


# Sources, audit and quality.

def load_operational_tables(spark: SparkSession, source: str) -> DataFrame:
    return tables.load_operational_tables(spark, source)


# A statement that gives the yearly order count, customers and gross revenue by payment method.
DEFAULT_STATEMENT = """
SELECT year(o.order_date) AS order_year, lower(o.payment_method) AS payment_method,
       COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT o.customer_id) AS customers,
       CAST(ROUND(SUM(CASE WHEN i.quantity > 0 THEN
         CAST(i.quantity AS DECIMAL(10,0)) * CAST(i.unit_price AS DECIMAL(18,6))
         * (1 - CAST(i.discount AS DECIMAL(9,6))) END), 2) AS DOUBLE) AS gross_revenue
FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
GROUP BY year(o.order_date), lower(o.payment_method)
"""


def run_sql(spark: SparkSession, source: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    t = tables.load_tables(spark, source, include_external=False)
    return sql.run_sql(spark, t.as_dict(), statement)


def cleaning_audit(spark: SparkSession, source: str) -> DataFrame:
    return audit.cleaning_audit(tables.load_tables(spark, source))


def quarantine_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Save the unusable order lines as a stage table of their own and return that table."""
    t, out = TableSource(spark, source), workspace.fresh_dir(spark, "quarantine")
    write_stage(quality.quarantine_order_lines(t.order_items, t.shop_orders, t.products), out, "quarantined_order_lines")
    return read_stage(spark, out, "quarantined_order_lines")


# Stages. Outputs go to a new folder under the session's shared checkpoint folder.

def sql_report_batch(spark: SparkSession, source: str) -> DataFrame:
    out = workspace.fresh_dir(spark, "reports")
    written = stages.sql_report_batch(tables.load_tables(spark, source, include_external=False), out)
    counts = [read_stage(spark, out, n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in written]
    return reduce(DataFrame.unionByName, counts)


def clean_stage(spark: SparkSession, source: str) -> DataFrame:
    return stages.clean_stage(spark, tables.load_tables(spark, source), workspace.fresh_dir(spark, "stages"))


def model_stage(spark: SparkSession, source: str) -> DataFrame:
    out = workspace.fresh_dir(spark, "stages")
    stages.clean_stage(spark, tables.load_tables(spark, source), out)
    return stages.model_stage(spark, out)


def report_stage(spark: SparkSession, source: str) -> DataFrame:
    out = workspace.fresh_dir(spark, "stages")
    stages.clean_stage(spark, tables.load_tables(spark, source), out)
    stages.model_stage(spark, out)
    return stages.report_stage(spark, out)


def full_run(spark: SparkSession, source: str) -> DataFrame:
    return stages.full_run(spark, tables.load_tables(spark, source), workspace.fresh_dir(spark, "stages"))


def segment_distribution_by_country(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.segment_distribution_by_country(segments.rfm_segments(_metrics(t)), t.customers)


def repeat_purchase_interval(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return insights.repeat_purchase_interval(segments.rfm_segments(_metrics(t)), t.shop_orders)


def invalid_rating_values(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.invalid_rating_values(TableSource(spark, source).reviews)


def clean_products(spark: SparkSession, source: str) -> DataFrame:
    """Save the clean product table for later stages and return it."""
    t, out = TableSource(spark, source), workspace.fresh_dir(spark, "products")
    write_stage(catalog.clean_products(t.products, t.supplier_catalog), out, "clean_products")
    return read_stage(spark, out, "clean_products")


def revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return timeseries.revenue_restatement(t.order_items, t.shop_orders)


# Customer histories.

def attribute_orders(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return customers.attribute_orders(t.shop_orders, t.web_sessions, t.order_items)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    return customers.cohort_retention(_sales(TableSource(spark, source)))


def customer_scorecard(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return customers.customer_scorecard(segments.rfm_segments(_metrics(t)), _sales(t), t.products, t.web_sessions,
                                        t.reviews)


def link_legacy_customers(spark: SparkSession, source: str) -> DataFrame:
    return customers.link_legacy_customers(TableSource(spark, source).customers, _prepared_legacy(spark, source))


def frequently_bought_together(spark: SparkSession, source: str) -> DataFrame:
    return baskets.frequently_bought_together(_sales(TableSource(spark, source)))


def _saved_predictions(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    t, out = TableSource(spark, source), workspace.fresh_dir(spark, "repeat_buyers")
    write_stage(repeat_buyers.predict_repeat_buyers(t.shop_orders, t.order_items, t.web_sessions), out, "predictions")
    predictions = read_stage(spark, out, "predictions")
    write_stage(repeat_buyers.ranking_quality(predictions), out, "quality")
    return predictions, read_stage(spark, out, "quality")


def predict_repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Predictions for every past buyer; their ranking quality is saved beside them."""
    return _saved_predictions(spark, source)[0].select("customer_id", "probability", "bought_again")


def repeat_buyer_quality(spark: SparkSession, source: str) -> DataFrame:
    """How well the predictions rank repeat buyers, beside ranking by order count."""
    return _saved_predictions(spark, source)[1]


def peak_concurrent_sessions(spark: SparkSession, source: str) -> DataFrame:
    return traffic.peak_concurrent_sessions(TableSource(spark, source).web_sessions)


def complaint_terms(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return complaints.complaint_terms(t.reviews, t.products)


def backtest_reorder_points(spark: SparkSession, source: str) -> DataFrame:
    """Daily units are saved once, as both the reorder points and the test read them."""
    t, out = TableSource(spark, source), workspace.fresh_dir(spark, "backtest")
    write_stage(inventory.daily_units(_sales(t)), out, "daily_units")
    last_day = t.shop_orders.agg(F.to_date(F.max("order_date"))).scalar()
    return inventory.backtest_reorder_points(read_stage(spark, out, "daily_units"), t.products, t.supplier_catalog, last_day)


def unify_customers(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    records = t.legacy_customers.transform(contacts.drop_junk_customers).transform(contacts.normalize_contacts)
    return customers.unify_customers(t.customers, records)


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    t = TableSource(spark, source)
    return migration.segment_migration(t.customers, t.shop_orders, _sales(t))


def _saved_forecasts(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    t, out = TableSource(spark, source), workspace.fresh_dir(spark, "demand")
    latest = t.shop_orders.agg(F.max("order_date")).first()[0]
    units = demand.known_units(t.order_items, t.shop_orders, latest)
    write_stage(demand.tested_forecast(units, t.products), out, "forecast_test")
    write_stage(demand.forecast_error(read_stage(spark, out, "forecast_test")), out, "forecast_error")
    write_stage(demand.forecast(units, t.products), out, "next_forecast")
    return read_stage(spark, out, "forecast_test"), read_stage(spark, out, "forecast_error")


def forecast_product_demand(spark: SparkSession, source: str) -> DataFrame:
    """Forecast and actual units of the last four weeks; its error and the next four weeks' forecast are saved beside them."""
    return _saved_forecasts(spark, source)[0].select("product_id", "expected_units", "actual_units")


def product_demand_error(spark: SparkSession, source: str) -> DataFrame:
    """How far the forecast was off, beside repeating the four weeks before."""
    return _saved_forecasts(spark, source)[1]
