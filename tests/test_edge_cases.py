"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt
import math

from emporia.operators import cleaning, contacts, inventory, recommend, timeseries
from emporia.operators.insights import rating_repeat_correlation

ITEMS = "order_id bigint, product_id bigint, quantity int, unit_price double, discount double, loaded_at timestamp_ntz"
LEGACY = "name_raw string, email string, signup_date_raw string, city string, marketing_segment string"
T0 = dt.datetime(2024, 1, 1, 9, 0)


def test_repeats_with_null_discount_collapse_to_earliest(spark):
    items = spark.createDataFrame([
        (1, 7, 2, 5.0, None, T0 + dt.timedelta(days=3)),
        (1, 7, 2, 5.0, None, T0),
        (1, 7, -2, 5.0, None, T0 + dt.timedelta(days=9)),
    ], ITEMS)
    got = sorted((r.quantity, r.loaded_at) for r in cleaning.dedupe_order_items(items).collect())
    assert got == [(-2, T0 + dt.timedelta(days=9)), (2, T0)]


def test_return_flag_for_zero_and_null_quantity(spark):
    items = spark.createDataFrame([(1, 1, q, 2.0, 0.5, T0) for q in (2, -1, 0, None)], ITEMS)
    got = [(r.quantity, r.is_return, r.line_amount) for r in cleaning.flag_returns(items).collect()]
    assert got == [(2, False, 2.0), (-1, True, -1.0), (0, False, 0.0), (None, False, None)]


def test_reviews_out_of_range_dropped_not_clamped(spark):
    reviews = spark.createDataFrame([(i, 1, 1, r, T0, None if i % 2 else "ok") for i, r in
                                     enumerate([-1, 0, 1, 5, 6, None])],
                                    "review_id bigint, product_id bigint, customer_id bigint, rating int, "
                                    "review_date timestamp_ntz, review_text string")
    got = sorted((r.rating, r.has_text) for r in cleaning.clean_reviews(reviews).collect())
    assert got == [(1, True), (5, False)]


def test_price_fences_interpolate_and_flag_null(spark):
    products = spark.createDataFrame([(i, "p", "c", "s", p, 1.0) for i, p in enumerate([1.0, 2.0, 3.0, 10.0, None])],
                                     "product_id bigint, name string, category string, subcategory string, "
                                     "unit_price double, cost double")
    q1, q3, low, high = cleaning.price_fences(products)
    assert (q1, q3) == (1.75, 4.75)
    flags = {r.unit_price: r.price_outlier for r in cleaning.flag_price_outliers(products).collect()}
    assert flags == {1.0: False, 2.0: False, 3.0: False, 10.0: True, None: True}


def test_junk_rows_dropped(spark):
    # Made-up CRM rows for the test, including a test account and a placeholder name.
    legacy = spark.createDataFrame([
        ("Test Account", "a@x.example", "2021-01-01", "A", "Gold"),
        (" n/a ", "b@x.example", "2021-01-01", "A", "Gold"),
        ("Real Person", " TEST@test.com ", "2021-01-01", "A", "Gold"),
        (None, None, None, None, None),
        (None, "c@x.example", None, None, None),
        ("Kept Person", None, None, None, None),
    ], LEGACY)
    got = sorted(str(r.name_raw) for r in contacts.drop_junk_customers(legacy).collect())
    assert got == ["Kept Person", "None"]


def test_title_case_after_any_non_letter(spark):
    legacy = spark.createDataFrame([("\to'brien mary-jane  ", " a@x.example ", "x", "  GLENWICK ", " NA ")], LEGACY)
    r = contacts.normalize_contacts(legacy).first()
    assert (r.name, r.email, r.city, r.marketing_segment) == ("O'Brien Mary-Jane", "a@x.example", "GLENWICK", None)


def test_mixed_date_formats(spark):
    texts = ["2021-03-05", "5-MAR-2021", "March 5, 2021", "03/05/2021", "2021-02-30", "13/05/2021", "junk", None]
    legacy = spark.createDataFrame([("n", None, t, None, None) for t in texts], LEGACY)
    got = [r.signup_date for r in contacts.standardize_dates(legacy).collect()]
    d = dt.date(2021, 3, 5)
    assert got == [d, d, d, d, None, None, None, None]


def _prepared(spark, rows):
    return spark.createDataFrame(rows, "name string, email string, signup_date date, city string, "
                                       "marketing_segment string")


def test_latest_per_email_with_null_date_latest(spark):
    rows = [("A", "e@x.example", dt.date(2020, 1, 1), "C", None), ("A", "e@x.example", dt.date(2021, 1, 1), "C", None),
            ("A", "e@x.example", None, "C", None), ("B", None, dt.date(2020, 1, 1), "C", None),
            ("D", None, dt.date(2020, 1, 1), "C", None)]
    got = sorted((r.name, r.signup_date) for r in contacts.dedupe_by_email(_prepared(spark, rows)).collect())
    assert got == [("A", None), ("B", dt.date(2020, 1, 1)), ("D", dt.date(2020, 1, 1))]


def test_null_city_never_matches_on_name(spark):
    rows = [("Ann", "a@x.example", dt.date(2020, 1, 1), None, None), ("Bob", "b@x.example", None, None, None),
            ("Ann", "a@x.example", dt.date(2020, 1, 1), None, None),
            (" ann ", "c@x.example", dt.date(2019, 1, 1), "Oak", None), ("Ann", "d@x.example", None, "OAK", None)]
    got = sorted((r.name, r.email) for r in contacts.dedupe_by_name_city(_prepared(spark, rows)).collect())
    assert got == [("Ann", "a@x.example"), ("Ann", "d@x.example"), ("Bob", "b@x.example")]


def test_weeks_labelled_by_sunday_with_empty_weeks(spark):
    orders = spark.createDataFrame([(1, 1, dt.datetime(2022, 1, 1, 10)), (2, 2, dt.datetime(2022, 1, 2, 10)),
                                    (3, 3, dt.datetime(2022, 1, 10, 10))],
                                   "order_id bigint, customer_id bigint, order_date timestamp_ntz")
    got = [(r.order_date, r.active_customers) for r in timeseries.weekly_active_customers(orders).collect()]
    assert got == [(dt.date(2022, 1, 2), 2), (dt.date(2022, 1, 9), 0), (dt.date(2022, 1, 16), 1)]


def _sales(spark, rows):
    return spark.createDataFrame(rows, "order_id bigint, product_id bigint, customer_id bigint, "
                                       "order_date timestamp_ntz, quantity int, unit_price double, discount double")


def test_rolling_mean_over_days_with_sales(spark):
    rows = [(i, 1, 1, dt.datetime(2022, 1, 1) + dt.timedelta(days=3 * i), 1, float(i + 1), 0.0) for i in range(30)]
    got = timeseries.daily_revenue_rolling(_sales(spark, rows)).collect()
    assert [r.rolling_mean for r in got[:29]] == [None] * 29
    assert got[29].rolling_mean == sum(range(1, 31)) / 30


def test_constant_revenue_fit(spark):
    monthly = spark.createDataFrame([(f"2022-{m:02d}", m - 1, 100.0) for m in range(1, 7)],
                                    "year_month string, month_index int, revenue double")
    fit = timeseries.fit_revenue_trend(monthly).first()
    assert fit.slope == 0.0 and fit.r_squared is None and fit.resid_std == 0.0 and fit.n == 6
    ahead = timeseries.revenue_forecast(monthly).collect()
    assert [(r.month_index, r.year_month, r.forecast) for r in ahead] == [(6, "2022-07", 100.0), (7, "2022-08", 100.0)]


def test_fit_matches_polyfit(spark):
    import numpy as np
    ys = [3.0, 5.5, 4.0, 8.0, 9.5, 9.0, 12.0]
    monthly = spark.createDataFrame([(f"2022-{i + 1:02d}", i, y) for i, y in enumerate(ys)],
                                    "year_month string, month_index int, revenue double")
    fit = timeseries.fit_revenue_trend(monthly).first()
    slope, intercept = np.polyfit(np.arange(len(ys)), ys, 1)
    resid = np.array(ys) - (intercept + slope * np.arange(len(ys)))
    assert math.isclose(fit.slope, slope) and math.isclose(fit.intercept, intercept)
    assert math.isclose(fit.resid_std, math.sqrt((resid ** 2).sum() / (len(ys) - 2)))


def test_customer_owning_everything_gets_nothing(spark):
    matrix = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 10, 3)],
                                   "customer_id bigint, product_id bigint, quantity bigint")
    sim = recommend.product_similarity(matrix)
    recs = recommend.recommend_products(matrix, sim).collect()
    assert [(r.customer_id, r.product_id, r.rank) for r in recs] == [(2, 11, 1)]
    cos = {(r.product_a, r.product_b): r.cosine for r in sim.collect()}
    assert math.isclose(cos[(10, 11)], 1 / math.sqrt(10)) and cos[(10, 11)] == cos[(11, 10)]


def test_similarity_matches_dense_product(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    x = rng.integers(0, 4, size=(40, 6)) * (rng.random((40, 6)) < 0.5)
    rows = [(int(c), int(p), int(x[c, p])) for c in range(40) for p in range(6) if x[c, p] > 0]
    matrix = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, quantity bigint").repartition(5)
    got = {(r.product_a, r.product_b): r.cosine for r in recommend.product_similarity(matrix).collect()}
    norms = np.sqrt((x ** 2).sum(axis=0))
    for a in range(6):
        for b in range(6):
            dot = float(x[:, a] @ x[:, b])
            if a != b and dot > 0:
                assert math.isclose(got[(a, b)], dot / (norms[a] * norms[b]), rel_tol=1e-12)
            elif a != b:
                assert (a, b) not in got


def test_stockout_certain_outcomes(spark):
    cands = spark.createDataFrame([(1, 1.0, 0.0, 50, 14), (2, 1.0, 0.0, 50, 13)],
                                  "product_id bigint, mean_daily_demand double, std_daily_demand double, "
                                  "sale_days bigint, stock_units int")
    got = {r.product_id: r.p_stockout for r in inventory.stockout_risk(cands, trials=500).collect()}
    assert got == {1: 0.0, 2: 1.0}


def test_constant_orders_give_null_correlation(spark):
    sales = _sales(spark, [(i, 1, i, T0, 1, 1.0, 0.0) for i in range(1, 5)])
    reviews = spark.createDataFrame([(i, 1, i, 1 + i % 5, T0, None) for i in range(1, 5)],
                                    "review_id bigint, product_id bigint, customer_id bigint, rating int, "
                                    "review_date timestamp_ntz, review_text string")
    r = rating_repeat_correlation(sales, reviews).first()
    assert r.pairs == 4 and r.r is None and r.strength is None


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from emporia.plans import jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, jobs.category_revenue(spark, sf_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_whole_days_ignore_session_time_zone(spark):
    from emporia.functions.dates import whole_days_between
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 0), dt.datetime(2024, 3, 11, 22, 59, 59, 999999)),
                                (dt.datetime(2024, 3, 9, 23, 0), dt.datetime(2024, 3, 11, 23, 0)),
                                (dt.datetime(2024, 12, 29, 22, 42, 55, 766646), dt.datetime(2024, 12, 31, 21, 55, 47))],
                               "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [1, 2, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_dedupe_order_by_and_customer_subset(spark):
    items = spark.createDataFrame([(1, 7, 2, 5.0, None, T0 + dt.timedelta(days=3)), (1, 7, 2, 5.0, None, T0)], ITEMS)
    assert [r.loaded_at for r in cleaning.dedupe_order_items(items).collect()] == [T0]
    assert cleaning.dedupe_order_items(items, order_by=None).count() == 1
    matrix = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 10, 3), (3, 10, 1)],
                                   "customer_id bigint, product_id bigint, quantity bigint")
    only = spark.createDataFrame([(3,)], "customer_id bigint")
    recs = recommend.recommend_products(matrix, recommend.product_similarity(matrix), customers=only).collect()
    assert [(r.customer_id, r.product_id) for r in recs] == [(3, 11)]
