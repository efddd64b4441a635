"""Old CRM records of shop accounts, and predictions of repeat buyers."""

import datetime as dt

import pytest

from emporia.operators.customers import link_legacy_customers
from emporia.plans import jobs

D = dt.date


def test_legacy_records_match_by_email_or_by_name_and_city(spark):
    # People made up for this test.
    accounts = spark.createDataFrame(
        [(1, "Ana Ruiz", "Lyon", D(2022, 1, 1), "ANA@x.org "), (2, "Bo Lind", " ", D(2022, 1, 1), None),
         (3, "Cy Moor", "Bonn", D(2020, 1, 1), "cy@x.org"), (4, None, None, None, None)],
        "customer_id long, name string, city string, signup_date date, email string")
    records = spark.createDataFrame(
        [("ana ruiz", "ana@x.org", D(2019, 5, 1), "lyon", None), ("Ana Ruiz", None, D(2021, 5, 1), "Lyon", "Gold"),
         ("Other", "ana@x.org", None, None, "Basic"), ("Other", "ana@x.org", D(2021, 5, 1), None, "Gift"),
         ("Bo Lind", None, D(2019, 1, 1), None, "Gold"), ("Bo Lind", "", D(2019, 1, 1), " ", "Gold"),
         ("Cy Moor", "else@x.org", None, "Bonn", "B"), ("Cy Moor", "else@x.org", None, "Bonn", "A")],
        "name string, email string, signup_date date, city string, marketing_segment string")
    found = {r[0]: tuple(r)[1:] for r in link_legacy_customers(accounts, records).collect()}
    assert found == {1: (4, True, D(2019, 5, 1), "Gift"), 2: (0, False, D(2022, 1, 1), None),
                     3: (2, False, D(2020, 1, 1), "A"), 4: (0, False, None, None)}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_repeat_buyer_probabilities_rank_no_worse_than_the_order_count(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.predict_repeat_buyers(spark, folder).collect()
    assert rows and len({r.customer_id for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 for r in rows)
    quality = jobs.repeat_buyer_quality(spark, folder).first()
    if quality.buyers >= 1000:
        assert quality.model_quality >= quality.order_count_quality - 0.02
        assert abs(quality.mean_probability - quality.repeat_share) <= 0.1
