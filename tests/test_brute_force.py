"""Queries without a DuckDB statement, checked against plain Python or pandas versions."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from emporia.functions.dates import parse_mixed_dates
from emporia.plans import jobs
from emporia.sources.tables import TableSource


def test_mixed_dates(spark):
    expected = {"2021-03-05": (2021, 3, 5), " 2021-3-5\t": (2021, 3, 5), "05-Mar-2021": (2021, 3, 5),
                "March 05, 2021": (2021, 3, 5), "03/05/2021": (2021, 3, 5), "12/31/2020": (2020, 12, 31),
                "2020-02-29": (2020, 2, 29), "2021": None, "2021-03": None, "2021-03-05 junk": None, "2021-02-30": None,
                "13/05/2021": None, "00/00/0000": None, "unknown": None, "": None}
    df = spark.createDataFrame([(k,) for k in expected], "raw string").select("raw", parse_mixed_dates("raw").alias("d"))
    assert {r.raw: r.d for r in df.collect()} == {k: v and dt.date(*v) for k, v in expected.items()}


def test_dedupe_by_email_matches_python(spark, odd_dir):
    prepared = jobs._prepared_legacy(spark, odd_dir).collect()
    latest = {}
    for r in prepared:
        if r.email is None:
            continue
        key = (r.signup_date is None, r.signup_date or dt.date.min)
        if r.email not in latest or key > latest[r.email]:
            latest[r.email] = key
    got = jobs.dedupe_by_email(spark, odd_dir).collect()
    assert sum(r.email is None for r in got) == sum(r.email is None for r in prepared)
    with_email = [r for r in got if r.email is not None]
    assert len(with_email) == len(latest)
    for r in with_email:
        assert (r.signup_date is None, r.signup_date or dt.date.min) == latest[r.email]


def test_category_month_pivot_matches_pandas(spark, sf_dir):
    t = TableSource(spark, sf_dir)
    got = jobs.category_month_pivot(spark, sf_dir).toPandas().set_index("category")
    sales = jobs.sales_lines(spark, sf_dir).toPandas()
    products = t.products.select("product_id", "category").toPandas()
    df = sales.merge(products, on="product_id")
    df["ym"] = df["order_date"].dt.strftime("%Y-%m")
    wide = df.pivot_table(index="category", columns="ym", values="line_amount", aggfunc="sum").fillna(0)
    lo, hi = df["order_date"].min(), df["order_date"].max()
    labels = [p.strftime("%Y-%m") for p in pd.period_range(lo, hi, freq="M")]
    assert list(got.columns) == labels
    wide = wide.reindex(columns=labels, fill_value=0).round(2)
    assert np.allclose(got.loc[wide.index, labels].to_numpy(), wide.to_numpy(), atol=0.011)


def test_rfm_distribution_matches_pandas(spark, sf_dir):
    rfm = jobs.rfm_segments(spark, sf_dir).toPandas()
    got = {(r.grouping, r.bucket): r.customers for r in jobs.rfm_distribution(spark, sf_dir).collect()}
    expected = {("segment", k): v for k, v in rfm["segment"].value_counts().items()}
    expected.update({("f_score", str(k)): v for k, v in rfm["f_score"].value_counts().items()})
    buckets = pd.qcut(rfm["frequency"], 5, labels=False, duplicates="drop")
    expected.update({("f_quintile", str(int(k))): v for k, v in buckets.value_counts().items()})
    assert got == expected


def test_top_stockout_risks_are_the_highest(spark, sf_dir):
    risk = {r.product_id: r.p_stockout for r in jobs.stockout_risk(spark, sf_dir).collect()}
    reorder = {r.product_id: r.recommended_reorder_point for r in jobs.reorder_points(spark, sf_dir).collect()}
    top = jobs.top_stockout_risks(spark, sf_dir).collect()
    expected = sorted(risk, key=lambda p: (-risk[p], p))[:5]
    assert [r.product_id for r in top] == expected
    assert all(r.recommended_reorder_point == reorder[r.product_id] for r in top)


def test_cleaning_audit_figures(spark, sf_dir, duck_for):
    con = duck_for(sf_dir)
    got = {(r.table, r.metric): r.value for r in jobs.cleaning_audit(spark, sf_dir).collect()}
    assert got[("order_items", "rows_raw")] == con.execute("SELECT COUNT(*) FROM order_items").fetchone()[0]
    assert got[("order_items", "rows_clean")] == con.execute(
        "SELECT COUNT(*) FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price, discount "
        "FROM order_items)").fetchone()[0]
    assert got[("reviews", "bad_or_null_ratings")] == con.execute(
        "SELECT COUNT(*) FROM reviews WHERE NOT COALESCE(rating BETWEEN 1 AND 5, false)").fetchone()[0]
    assert got[("customers", "city_filled")] == con.execute(
        "SELECT COUNT(*) FROM customers WHERE city IS NULL").fetchone()[0]
    assert got[("shop_orders", "weeks_in_range")] == jobs.weekly_active_customers(spark, sf_dir).count()


def test_report_batch_writes_the_four_reports(spark, sf_dir):
    got = dict((r.table_name, r.row_count) for r in jobs.sql_report_batch(spark, sf_dir).collect())
    assert got == {"category_revenue": jobs.category_revenue(spark, sf_dir).count(),
                   "top_customers": 20,
                   "category_return_rate": jobs.category_return_rate(spark, sf_dir).count(),
                   "payment_mix_by_country": jobs.payment_mix_by_country(spark, sf_dir).count()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_headline_findings_cover_every_question(spark, sf_dir, odd_dir, which):
    rows = jobs.headline_findings(spark, sf_dir if which == "sf" else odd_dir).collect()
    assert len({r.question for r in rows}) == 9
    counts = defaultdict(int)
    for r in rows:
        counts[r.question] += 1
    assert max(counts.values()) == 1


def test_repeat_purchase_interval_matches_pandas(spark, sf_dir):
    rfm = jobs.rfm_segments(spark, sf_dir).select("customer_id", "segment").toPandas()
    orders = TableSource(spark, sf_dir).shop_orders.select("customer_id", "order_date").toPandas()
    orders = orders.sort_values(["customer_id", "order_date"])
    orders["gap"] = orders.groupby("customer_id")["order_date"].diff().dt.total_seconds().floordiv(1) / 86400.0
    gaps = orders.dropna(subset=["gap"]).merge(rfm, on="customer_id")
    got = {r.segment: r for r in jobs.repeat_purchase_interval(spark, sf_dir).collect()}
    for seg, g in gaps.groupby("segment"):
        r = got[seg]
        assert r.gaps == len(g) and r.repeat_customers == g["customer_id"].nunique()
        assert abs(r.mean_gap_days - g["gap"].mean()) <= 1 / 86400  # fractions of a second are dropped
        s = np.sort(g["gap"].to_numpy())
        lo, hi = np.searchsorted(s, r.median_gap_days, "left"), np.searchsorted(s, r.median_gap_days, "right")
        assert lo - 1 <= 0.5 * (len(s) - 1) <= hi + 1
