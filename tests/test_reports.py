import datetime as dt

import pytest

from emporia.operators import timeseries


def _orders(spark, rows):
    """One order line of one unit for each (order, customer, product, price, date)."""
    orders = spark.createDataFrame([(o, c, dt.datetime.fromisoformat(d)) for o, c, _, _, d in rows],
                                   "order_id bigint, customer_id bigint, order_date timestamp_ntz")
    items = spark.createDataFrame([(o, p, 1, price, 0.0) for o, _, p, price, _ in rows],
                                  "order_id bigint, product_id bigint, quantity int, unit_price double, discount double")
    return orders, items


def _customers(spark, rows):
    return spark.createDataFrame([(i, f"n{i}", city, "DE", dt.date(2020, 1, i % 28 + 1)) for i, city in rows],
                                 "customer_id bigint, name string, city string, country string, signup_date date")


def test_day_with_only_null_amounts_counts_as_zero(spark):
    sales = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1, 10.0, 0.0), (dt.datetime(2024, 1, 2), 1, 10.0, None)],
                                  "order_date timestamp_ntz, quantity int, unit_price double, discount double")
    got = timeseries.daily_revenue_rolling(sales, window=2).collect()
    assert [(r.revenue, r.rolling_mean) for r in got] == [(10.0, None), (0.0, 5.0)]
