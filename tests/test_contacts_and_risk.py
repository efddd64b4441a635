"""Checks against brute-force Python versions and laws, where no DuckDB statement exists."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.operators import contacts, inventory
from emporia.plans import jobs
from emporia.sources.tables import TableSource


def _title(s):
    """Python version of the rule: capitalize the first letter of every run of letters."""
    if s is None:
        return None
    out, prev_letter = [], False
    for ch in s.strip():
        out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def _clean(v):
    if v is None:
        return None
    v = v.strip()
    return None if v in ("NA", "N/A", "null", "nan", "") else v


def test_normalize_contacts_matches_python(spark, odd_dir):
    legacy = TableSource(spark, odd_dir).legacy_customers
    got = sorted(map(tuple, contacts.normalize_contacts(legacy).collect()), key=repr)
    expected = sorted(((_title(r.name_raw), _clean(r.email), r.signup_date_raw, _clean(r.city),
                        _clean(r.marketing_segment)) for r in legacy.collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_clean_legacy_laws(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    rows = jobs.clean_legacy_customers(spark, folder).collect()
    emails = [r.email for r in rows if r.email is not None]
    assert len(emails) == len(set(emails))
    keys = [(r.name.strip().lower(), r.city.strip().lower()) for r in rows if r.name is not None and r.city is not None]
    assert len(keys) == len(set(keys))
    for r in rows:
        assert r.name is None or (r.name == r.name.strip() and r.name == _title(r.name))
        assert r.name is None or r.name.strip().lower() not in ("test account", "test", "n/a", "")
        assert (r.email or "").strip().lower() != "test@test.com"
        assert any(v is not None for v in r)


def _exact_probability(mean, std, stock, days=14, n=400_000, seed=1):
    rng = np.random.default_rng(seed)
    draws = np.clip(rng.normal(mean, std, size=(n, days)), 0, None).sum(axis=1)
    return float((draws > stock).mean()), float(np.quantile(draws, 0.95))


def test_stockout_probability_within_tolerance(spark):
    cases = [(1, 1.342857, 0.634417, 16), (2, 1.433333, 0.744850, 21), (3, 2.0, 1.5, 30), (4, 0.4, 0.9, 6)]
    cands = spark.createDataFrame([(p, m, s, 50, k) for p, m, s, k in cases],
                                  "product_id bigint, mean_daily_demand double, std_daily_demand double, "
                                  "sale_days bigint, stock_units int")
    risk = {r.product_id: r.p_stockout for r in inventory.stockout_risk(cands).collect()}
    levels = {r.product_id: r.service_level_reorder_point
              for r in inventory.service_level_reorder_points(cands).collect()}
    for p, m, s, k in cases:
        exact, q95 = _exact_probability(m, s, k)
        assert abs(risk[p] - exact) <= 0.02
        assert abs(levels[p] - q95) <= max(0.02 * q95, 0.5)


def test_stockout_repeats_with_fixed_seed(spark, sf_dir):
    a = sorted(map(tuple, jobs.stockout_risk(spark, sf_dir).collect()))
    b = sorted(map(tuple, jobs.stockout_risk(spark, sf_dir).collect()))
    assert a == b


def test_interval_bounds(spark, sf_dir):
    for r in jobs.stockout_interval(spark, sf_dir).collect():
        half = 1.96 * math.sqrt(r.p_stockout * (1 - r.p_stockout) / 10_000)
        assert r.ci_95_low == round(max(0.0, r.p_stockout - half), 4)
        assert r.ci_95_high == round(min(1.0, r.p_stockout + half), 4)


def test_approx_weekly_within_five_percent(spark, sf_dir, duck_for):
    from emporia.operators.timeseries import WEEKLY_ACTIVE_CUSTOMERS_SQL
    exact = dict(duck_for(sf_dir).execute(WEEKLY_ACTIVE_CUSTOMERS_SQL).fetchall())
    for r in jobs.approx_weekly_active_customers(spark, sf_dir).collect():
        assert abs(r.active_customers - exact[r.order_date]) <= round(0.05 * exact[r.order_date])


def _rank_ok(sorted_values, value, p, tolerance=0.01):
    """True when some rank of `value` is within tolerance x n of the exact quantile's rank."""
    n = len(sorted_values)
    lo = np.searchsorted(sorted_values, value, "left")
    hi = np.searchsorted(sorted_values, value, "right") - 1
    target = p * (n - 1)
    return lo - tolerance * n <= target <= hi + tolerance * n


def test_approx_price_outliers_only_differ_between_fences(spark, sf_dir):
    from emporia.operators.cleaning import price_fences
    exact = {r.product_id: r.price_outlier for r in jobs.flag_price_outliers(spark, sf_dir).collect()}
    _, _, low, high = price_fences(TableSource(spark, sf_dir).products)
    rows = jobs.approx_price_outliers(spark, sf_dir).collect()
    prices = np.sort(np.array([r.unit_price for r in rows if r.unit_price is not None]))
    q1, q3 = rows[0].q1, rows[0].q3
    assert _rank_ok(prices, q1, 0.25) and _rank_ok(prices, q3, 0.75)
    a_low, a_high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    for r in rows:
        if r.unit_price is None:
            assert r.price_outlier
        elif r.price_outlier != exact[r.product_id]:
            p = r.unit_price
            assert min(low, a_low) <= p <= max(low, a_low) or min(high, a_high) <= p <= max(high, a_high)


def test_service_levels_shuffle_candidates_not_trials(spark):
    """Made-up products; each level is the quantile of the product's own trials, though batches cut them apart."""
    cands = spark.createDataFrame([(k, 1.0 + k, 0.5) for k in range(40)], "product_id long, mean_daily_demand double, std_daily_demand double")
    points = inventory.service_level_reorder_points(cands, trials=3001)
    plan = points._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
    trials = inventory.simulate_lead_time_demand(cands, trials=3001, floor=0.01).groupBy("product_id").agg(
        F.round(F.percentile("demand", 0.95), 1).alias("level"))
    assert sorted(map(tuple, points.collect())) == sorted(map(tuple, trials.collect()))
