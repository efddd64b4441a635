import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporia.functions.ranking import previous_within, rank_within

ROWS = 400_000


@pytest.fixture(scope="module")
def table(spark):
    """Rows with a hot group, a NULL group, ties, NULL values and a column that only one side of a plan may need."""
    hashed = F.pmod(F.xxhash64("id"), F.lit(1000))
    return spark.range(ROWS).select(
        "id", F.when(hashed < 600, "hot").when(hashed < 990, hashed.cast("string")).alias("g"),
        F.when(F.col("id") % 97 != 0, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(50_000)).cast("decimal(20,2)")).alias("v"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(10 ** 12)).alias("t"), F.repeat(F.lit("x"), 20).alias("note"))


@pytest.fixture(params=["true", "false"])
def reuse(spark, request):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.set("spark.sql.exchange.reuse", before)


def test_rank_within_matches_window_rank(table, reuse):
    plain = table.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))).alias("expected"))
    ranked = rank_within(table, "g", "v")
    assert ranked.columns == [*table.columns, "rank"]
    assert ranked.join(plain, "id").where("rank = expected").count() == ROWS


def test_previous_within_matches_window_lag(table, reuse):
    plain = table.select("id", F.lag("t").over(Window.partitionBy("g").orderBy("t")).alias("expected"))
    found = previous_within(table, "g", "t", F.floor(F.col("t") / 10 ** 11))
    assert found.columns == [*table.columns, "previous"]
    assert found.join(plain, "id").where("previous <=> expected").count() == ROWS


def test_quantiles_with_mostly_ties(spark):
    from emporia.functions.quantiles import quantiles
    values = np.concatenate([np.zeros(8000), np.random.default_rng(2).normal(size=2000)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0, 0.1, 0.15, 0.5, 0.9, 0.95, 1]
    assert np.allclose(quantiles(df, ["x"], probs)["x"], np.quantile(values, probs), rtol=0, atol=1e-12)
