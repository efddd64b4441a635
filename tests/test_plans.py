"""Plan checks: core reports stay on the JVM, prune columns and push filters to the scan."""

import pytest

from emporia.operators import audit, quality
from emporia.plans import jobs
from emporia.sources.tables import load_tables

JVM_ONLY = ["category_revenue", "top_customers", "monthly_revenue_trend", "payment_mix_by_country",
            "city_revenue_per_customer", "sales_lines", "rfm_metrics", "demand_stats", "session_conversion",
            "weekly_active_customers", "category_margin", "quarantine_order_lines"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_quarter_filter_reaches_scan(spark, sf_dir):
    plan = _plan(jobs.customers_active_every_quarter(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(jobs.category_return_rate(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "order_items" in line and "ReadSchema" in line]
    assert scans and all("loaded_at" not in s and "unit_price" not in s for s in scans)


def test_payment_mix_pre_aggregates_before_join(spark, sf_dir):
    lines = _plan(jobs.payment_mix_by_country(spark, sf_dir)).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = lines[join + 1:]
    assert any("partial_count(1)" in line and "payment_method" in line for line in below)


def test_sales_lines_shuffle_order_lines_once(spark, sf_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(jobs.sales_lines(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert not any("product_id" in line for line in exchanges)


@pytest.mark.parametrize("job", [jobs.category_revenue, jobs.top_customers, jobs.rfm_metrics,
                                 jobs.frequently_bought_together])
def test_parts_of_order_lines_are_not_merged(spark, sf_dir, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_order = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert any("REPARTITION_BY_NUM" in line for line in by_order)


def test_checked_order_lines_are_not_merged(spark, sf_dir):
    t = load_tables(spark, sf_dir)
    for checked in (quality.quarantine_order_lines(t.order_items, t.shop_orders, t.products), audit.cleaning_audit(t)):
        by_order = [line for line in _plan(checked).splitlines() if "Exchange hashpartitioning(order_id" in line]
        assert any("REPARTITION_BY_NUM" in line for line in by_order)


def test_previous_order_is_not_a_per_customer_window(spark, sf_dir):
    plan = _plan(jobs.repeat_purchase_interval(spark, sf_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
    assert windows and all("_span" in line for line in windows if "lag(order_date" in line)
