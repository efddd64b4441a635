"""Comparison helpers for tests: results as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_rows_equal(actual, expected, places=6, ordered=False):
    """Compare two lists of tuples, numbers rounded to `places` digits."""
    a = [tuple(_norm(v, places) for v in r) for r in actual]
    e = [tuple(_norm(v, places) for v in r) for r in expected]
    if ordered:
        assert a == e, f"first differences: {[x for x in zip(a, e) if x[0] != x[1]][:5]}"
        return
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"{len(a)} vs {len(e)} rows; missing {missing}; extra {extra}")


def assert_matches_sql(df, con, sql, places=6, ordered=False):
    """The Spark result equals the DuckDB statement's, as a multiset of rows."""
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols, (df.columns, cols)
    assert_rows_equal(rows_of(df), expected, places=places, ordered=ordered)
