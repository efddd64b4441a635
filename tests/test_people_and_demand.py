"""People behind accounts, moves between segments and demand forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.operators import customers, demand, migration
from emporia.operators.cleaning import sales_lines
from emporia.plans import jobs
from emporia.sources.tables import TableSource

PEOPLE = "name string, city string, email string"


def _people_one_by_one(accounts, records):
    """Persons by following links from row to row."""
    rows = [(i, *row) for i, *row in accounts] + [(None, *row) for row in records]
    keys = []
    for _, name, city, email in rows:
        name, city, email = ((text or "").strip().lower() for text in (name, city, email))
        keys.append({(email,) if email else None, (name, city) if name and city else None} - {None})
    found, left = {}, set(range(len(rows)))
    while left:
        group, ends = set(), {left.pop()}
        while ends:
            group |= ends
            known = set().union(*(keys[k] for k in ends))
            ends = {k for k in left if keys[k] & known}
            left -= ends
        ids = [rows[k][0] for k in group if rows[k][0] is not None]
        found.update({i: (min(ids), len(ids), len(group) - len(ids)) for i in ids})
    return found


def test_people_are_tied_by_chains_of_contacts(spark):
    # People made up for this test.
    accounts = [(5, "Ana Ruiz", "Lyon", "ana@x.org"), (2, "A. Ruiz", "Paris", "ruiz@x.org"), (9, "Bo Lind", None, None),
                (7, "Bo Lind", " ", ""), (4, " ana RUIZ", "lyon ", None), (3, "ab", "c", None), (6, "a", "bc", None)]
    records = [("Ana Ruiz", "Lyon", "mid@x.org"), ("Else", "Rome", "MID@x.org "), ("Else", "Rome", "ruiz@x.org"),
               ("Else", "Rome", "ruiz@x.org"), ("Nobody", "Oslo", None), (None, None, None)]
    found = customers.unify_customers(spark.createDataFrame(accounts, "customer_id long, " + PEOPLE),
                                      spark.createDataFrame(records, PEOPLE))
    rows = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert rows == _people_one_by_one(accounts, records)
    assert rows[5] == rows[2] == rows[4] == (2, 3, 4) and rows[9] == (9, 1, 0) and rows[3] == (3, 1, 0)


def test_people_of_the_shop(spark, odd_dir):
    t = TableSource(spark, odd_dir)
    accounts = [tuple(r) for r in t.customers.select("customer_id", "name", "city", "email").collect()]
    records = [tuple(r) for r in t.legacy_customers.transform(jobs.contacts.drop_junk_customers)
               .transform(jobs.contacts.normalize_contacts).select("name", "city", "email").collect()]
    rows = jobs.unify_customers(spark, odd_dir).collect()
    assert len(rows) == len(accounts)
    assert {r[0]: tuple(r)[1:] for r in rows} == _people_one_by_one(accounts, records)


def test_all_months_share_the_passes_over_the_customers(spark, sf_dir):
    t, tracker = TableSource(spark, sf_dir), spark.sparkContext.statusTracker()

    def jobs_until(end):
        orders, known = t.shop_orders.where(F.col("order_date") < end), set(tracker.getJobIdsForGroup())
        migration.segment_migration(t.customers, orders, sales_lines(t.order_items, orders)).collect()
        return len(set(tracker.getJobIdsForGroup()) - known)

    assert jobs_until("2022-11-01") <= jobs_until("2022-03-01") + 5


def test_no_orders_no_moves(spark, sf_dir):
    t = TableSource(spark, sf_dir)
    none = t.shop_orders.limit(0)
    assert migration.segment_migration(t.customers, none, sales_lines(t.order_items, none)).isEmpty()


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_demand_forecast_beats_repeating_the_last_weeks(spark, request, which):
    error = jobs.product_demand_error(spark, request.getfixturevalue(which)).first()
    assert error.forecast_error <= 0.9 * error.repeating_error
    assert abs(error.expected_units - error.actual_units) <= 0.2 * error.actual_units


def test_demand_forecast_knows_only_what_had_arrived(spark, sf_dir):
    t = TableSource(spark, sf_dir)
    latest = t.shop_orders.agg(F.max("order_date")).first()[0]
    cutoff = F.lit((latest - dt.timedelta(days=28)).isoformat(sep=" ")).cast("timestamp_ntz")

    def expected(items):
        tested = demand.tested_forecast(demand.known_units(items, t.shop_orders, latest), t.products)
        return {r.product_id: r for r in tested.collect()}

    whole, without = expected(t.order_items), expected(t.order_items.where(F.col("loaded_at") <= cutoff))
    assert len(whole) == t.products.count()
    assert all(abs(whole[p].expected_units - without[p].expected_units) < 1e-6 for p in whole)
    assert sum(r.actual_units for r in without.values()) < sum(r.actual_units for r in whole.values())


def test_demand_forecast_without_sales(spark, sf_dir):
    t = TableSource(spark, sf_dir)
    units = demand.known_units(t.order_items.limit(0), t.shop_orders, None)
    assert {tuple(r)[1:] for r in demand.tested_forecast(units, t.products).collect()} == {(0.0, 0, 0)}
