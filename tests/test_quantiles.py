import numpy as np
import pytest

from emporia.functions.quantiles import quantiles, quantiles_by

PROBS = [0.0, 0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8, 1.0]


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(3)
    v = np.concatenate([rng.exponential(50, 4000).round(2), np.zeros(700), np.full(300, 12.5)])
    rows = [(float(x),) for x in v] + [(None,)] * 25
    return v, spark.createDataFrame(rows, "x double").repartition(7)


def test_exact_matches_numpy(values):
    v, df = values
    got = quantiles(df, ["x"], PROBS)["x"]
    assert np.allclose(got, np.quantile(v, PROBS), rtol=0, atol=1e-9)


def test_approximate_rank_error_is_bounded(values):
    v, df = values
    got = quantiles(df, ["x"], PROBS, exact=False, relative_error=0.01)["x"]
    s = np.sort(v)
    for p, q in zip(PROBS, got):
        lo, hi = np.searchsorted(s, q, "left"), np.searchsorted(s, q, "right")
        target = p * (len(s) - 1)
        assert lo - 0.01 * len(s) - 1 <= target <= hi + 0.01 * len(s) + 1


def test_empty_column_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert quantiles(df, ["x"], [0.5])["x"] == [None]


def test_several_columns_at_once_match_numpy(spark):
    """Enough rows for narrow ranges, with a hot value, a column without values, one constant and one of few rows."""
    wide = spark.range(120_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 5D ELSE (xxhash64(id) % 1000000) / 7D END AS hot", "exp(id % 4001 / 100D) AS steep",
        "CAST(NULL AS double) AS empty", "1 AS same", "CASE WHEN id % 40000 = 1 THEN id END AS few").repartition(6)
    frame = wide.toPandas()
    got = quantiles(wide, wide.columns, PROBS)
    assert got.pop("empty") == [None] * len(PROBS)
    for column, edges in got.items():
        assert np.allclose(edges, np.quantile(frame[column].dropna(), PROBS), rtol=1e-12, atol=1e-9), column


def test_exact_whatever_the_sketch_says(spark, monkeypatch):
    monkeypatch.setattr("emporia.functions.quantiles.ACCURACY", 10)
    df = spark.range(5000).selectExpr("CAST(xxhash64(id) % 100000 AS double) AS x")
    assert np.allclose(quantiles(df, ["x"], PROBS)["x"], np.quantile(df.toPandas().x, PROBS), rtol=0, atol=1e-9)


def test_groups_have_exact_quantiles_of_their_own(spark):
    rng = np.random.default_rng(5)
    rows = [(g, float(x), int(k)) for g, n in ((1, 1), (2, 7), (3, 4000))
            for x, k in zip(rng.normal(0, 10.0 ** g, n), rng.integers(0, 4, n))]
    df = spark.createDataFrame(rows + [(3, None, None), (4, None, 2), (5, None, None)], "g int, x double, k int")
    got = quantiles_by(df, "g", ["x", "k"], PROBS)
    for g in (1, 2, 3):
        for i, c in enumerate("xk", 1):
            assert np.allclose(got[g][c], np.quantile([r[i] for r in rows if r[0] == g], PROBS), rtol=0, atol=1e-9)
    assert got[4] == {"x": [None] * len(PROBS), "k": [2.0] * len(PROBS)} and 5 not in got
