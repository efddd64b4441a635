"""Forecasts of the units that each product will sell in the next four weeks.

Time is cut into periods of four weeks, counted back from the latest order: period 0
ends with it. A moment k is the end of period k. What was known at a moment are the
order lines whose order, order record and line had all arrived by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.dates import epoch_micros
from emporia.operators.cleaning import dedupe_order_items
from emporia.schemas import LINE_KEY
from emporia.sources.stages import saved

PERIOD = dt.timedelta(days=28)
YEAR = 13
# Periods over which a product's level is averaged; the forecast learns how to weigh them.
LEVELS = (1, 3, YEAR)


def known_units(items: DataFrame, orders: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """Units per product, period of the order and period in which the sale became known (below 0: after the latest order)."""
    end = epoch_micros(F.lit((latest or dt.datetime(1970, 1, 1)).isoformat(sep=" ")).cast("timestamp_ntz"))

    def period(moment: str | Column) -> Column:
        return F.floor((end - epoch_micros(moment)) / (PERIOD // dt.timedelta(microseconds=1))).cast("int")

    lines = dedupe_order_items(items.where("quantity > 0").select(*LINE_KEY, "loaded_at").repartition("order_id"))
    placed = orders.where("order_date IS NOT NULL").select(
        "order_id", "order_date", F.greatest("order_date", "loaded_at").alias("order_known"))
    return saved(lines.join(placed, "order_id").groupBy(
        "product_id", period("order_date").alias("period"), period(F.greatest("order_known", "loaded_at")).alias("known"))
        .agg(F.sum("quantity").alias("units")), "known_units")


def _season(totals: dict[int, int], moment: int, length: int) -> float:
    """A year before the moment, how the next period's sales compared with the mean of the `length` periods up to then."""
    then = [totals.get(p, 0) for p in range(moment + YEAR, moment + YEAR + length)]
    complete = moment + YEAR + length - 1 < max(totals, default=0)
    return totals.get(moment + YEAR - 1, 0) * length / sum(then) if complete and sum(then) else 1.0


def _histories(units: DataFrame, products: DataFrame, cutoff: int, moments: range) -> DataFrame:
    """Each product at each moment: its levels, adjusted for the season, and the units of the period that followed."""
    totals = {r.period: r.units for r in units.where(F.least("period", "known") >= cutoff).groupBy("period")
              .agg(F.sum("units").alias("units")).collect()}
    seen_from = F.sequence(F.greatest(F.col("period") - YEAR + 1, F.lit(moments[0])),
                           F.least("period", "known", F.lit(moments[-1])))
    some = F.greatest(F.col("period") - YEAR + 1, F.lit(moments[0])) <= F.least("period", "known", F.lit(moments[-1]))
    past = units.where(some).withColumn("moment", F.explode(seen_from)).groupBy("product_id", "moment").agg(
        *[F.sum(F.when(F.col("period") < F.col("moment") + n, F.col("units"))).alias(f"last_{n}") for n in LEVELS])
    after = (units.where((F.col("known") >= cutoff) & (F.col("period") >= cutoff))
             .groupBy("product_id", (F.col("period") + 1).alias("moment")).agg(F.sum("units").alias("sold_next")))
    grid = products.select("product_id", F.explode(F.array(*map(F.lit, moments))).alias("moment"))
    rows = grid.join(past, ["product_id", "moment"], "left").join(after, ["product_id", "moment"], "left").fillna(0)

    def level(n: int) -> Column:
        periods = {m: max(1, min(n, max(totals, default=0) - m + 1)) for m in moments}
        factors = F.create_map(*[F.lit(x) for m in moments for x in (m, _season(totals, m, n) / periods[m])])
        return F.col(f"last_{n}") * factors[F.col("moment")]

    return rows.withColumns({f"level_{n}": level(n) for n in LEVELS})


def _forecast_at(units: DataFrame, products: DataFrame, cutoff: int) -> DataFrame:
    """product_id, expected_units and last_1, the units of the period up to the moment `cutoff`.

    A linear regression weighs the levels as they would have forecast the periods of the
    last year. Busy products count less for each unit of error, as their sales vary more.
    """
    columns = [f"level_{n}" for n in LEVELS]
    rows = VectorAssembler(inputCols=columns, outputCol="features").transform(
        _histories(units, products, cutoff, range(cutoff, cutoff + YEAR + 1))
        .withColumn("label", F.col("sold_next").cast("double"))
        .withColumn("weight", 1 / (1 + F.col(f"level_{YEAR}"))))
    rows = saved(rows.select("product_id", "moment", "last_1", "features", "label", "weight", *columns), "demand_levels")
    past, now = rows.where(F.col("moment") > cutoff), rows.where(F.col("moment") == cutoff)
    if past.where("label > 0").isEmpty():
        estimate = now.withColumn("prediction", F.col(f"level_{YEAR}"))
    else:
        estimate = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal").fit(past).transform(now)
    return estimate.select("product_id", F.greatest("prediction", F.lit(0.0)).alias("expected_units"), "last_1")


def forecast(units: DataFrame, products: DataFrame) -> DataFrame:
    """Expected units of every product in the four weeks after the latest order."""
    return _forecast_at(units, products, 0).select("product_id", "expected_units")


def tested_forecast(units: DataFrame, products: DataFrame) -> DataFrame:
    """The forecast as it would have been four weeks before the latest order, with what then sold.

    Only sales known at that moment are used. repeated_units are those of the four weeks before it.
    """
    actual = units.where("period = 0").groupBy("product_id").agg(F.sum("units").alias("actual_units"))
    return (_forecast_at(units, products, 1).join(actual, "product_id", "left").fillna(0, ["actual_units"])
            .select("product_id", "expected_units", F.col("last_1").alias("repeated_units"), "actual_units"))


def forecast_error(tested: DataFrame) -> DataFrame:
    """Summed absolute errors of the forecast and of repeating the four weeks before, with the summed units."""
    return tested.agg(
        F.count(F.lit(1)).alias("products"),
        F.sum(F.abs(F.col("expected_units") - F.col("actual_units"))).alias("forecast_error"),
        F.sum(F.abs(F.col("repeated_units") - F.col("actual_units"))).cast("double").alias("repeating_error"),
        F.sum("expected_units").alias("expected_units"), F.sum("actual_units").alias("actual_units"))
