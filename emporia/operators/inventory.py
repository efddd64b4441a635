"""Inventory risk: daily demand, stockout probability and reorder points per product.

Demand is the mean and sample deviation of a product's daily units over the
days it sold. Days without sales are not counted as zeros, which overstates
demand for slow sellers; it is kept because the shop's reorder policy was
set on this measure.

Stockout risk is simulated on executors. Each (product, trial, pair of days)
gets two standard normal draws by Box-Muller from a 64-bit hash of (seed,
product, trial, pair), so results do not depend on partitioning or on which
executor runs a task, and a lost task recomputes the same draws. The days of
a trial are summed inside one expression, so a trial is one row. Trials are
generated in blocks spread over a fixed number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.operators.timeseries import _SALES

TRIAL_BLOCK = 1000


def demand_stats(sales: DataFrame) -> DataFrame:
    """Mean, sample deviation and count of daily units per product, over days with sales.

    Units are summed per product and day first (combined map-side, so a
    product with a large share of all lines is no hot spot).
    """
    daily = sales.groupBy("product_id", F.to_date("order_date").alias("d")).agg(F.sum("quantity").alias("units"))
    return daily.groupBy("product_id").agg(
        F.avg("units").alias("mean_daily_demand"),
        F.stddev_samp("units").alias("std_daily_demand"),
        F.count(F.lit(1)).alias("sale_days"),
    )


DEMAND_STATS_SQL = f"""
WITH s AS ({_SALES}), d AS (SELECT product_id, CAST(order_date AS DATE) AS d, SUM(quantity) AS units FROM s GROUP BY 1, 2)
SELECT product_id, AVG(units) AS mean_daily_demand, stddev_samp(units) AS std_daily_demand, COUNT(*) AS sale_days
FROM d GROUP BY product_id
"""


def stock_candidates(stats: DataFrame, products: DataFrame, catalog: DataFrame, min_days: int = 40) -> DataFrame:
    """Products with at least min_days sale days and a known supplier stock (smallest if listed twice)."""
    stock = catalog.where(F.col("stock_units").isNotNull()).groupBy("product_id").agg(
        F.min("stock_units").alias("stock_units"))
    return (
        stats.where(F.col("sale_days") >= min_days)
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(stock, "product_id")
        .select("product_id", "mean_daily_demand", "std_daily_demand", "sale_days", "stock_units")
    )


STOCK_CANDIDATES_SQL = f"""
WITH st AS ({DEMAND_STATS_SQL}),
k AS (SELECT product_id, MIN(stock_units) AS stock_units FROM supplier_catalog WHERE stock_units IS NOT NULL GROUP BY 1)
SELECT st.product_id, st.mean_daily_demand, st.std_daily_demand, st.sale_days, k.stock_units
FROM st JOIN k ON st.product_id = k.product_id
WHERE st.sale_days >= 40 AND st.product_id IN (SELECT product_id FROM products)
"""


def _normal_pair(seed: int, product: Column, trial: Column, pair: int) -> tuple[Column, Column]:
    """Two independent standard normal draws by Box-Muller from one 64-bit hash.

    The high and low 32 bits of xxhash64(seed, product, trial, pair) give two
    uniforms in (0, 1); the pair yields r cos(t) and r sin(t).
    """
    h = F.xxhash64(F.lit(seed), product, trial, F.lit(pair))
    u1 = (F.shiftrightunsigned(h, 32).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 32))
    u2 = ((h.bitwiseAND(F.lit(0xFFFFFFFF))).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 32))
    r = F.sqrt(F.lit(-2.0) * F.log(u1))
    angle = F.lit(2 * math.pi) * u2
    return r * F.cos(angle), r * F.sin(angle)


def simulate_lead_time_demand(candidates: DataFrame, lead_days: int = 14, trials: int = 10_000, seed: int = 42,
                              mean_col: str = "mean_daily_demand", std_col: str = "std_daily_demand",
                              floor: float | None = None, partitions: int | None = None,
                              together: bool = False) -> DataFrame:
    """One row per candidate and trial with the trial's summed lead-time demand.

    Each day's demand is normal with the product's mean and deviation (each
    raised to `floor` first when given), clipped below at 0. With `together`, the
    trials of a product follow each other in one task.
    """
    spark = candidates.sparkSession
    blocks = max(1, math.ceil(trials / TRIAL_BLOCK))
    if partitions is None:
        partitions = max(1, spark.sparkContext.defaultParallelism * 2)
    mean = F.col(mean_col) if floor is None else F.greatest(F.col(mean_col), F.lit(floor))
    std = F.coalesce(F.col(std_col), F.lit(0.0))
    std = std if floor is None else F.greatest(std, F.lit(floor))
    spread = (
        candidates.select("*", mean.cast("double").alias("_mu"), std.cast("double").alias("_sd"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
        .repartition(partitions, "product_id", *([] if together else ["_block"]))
    )
    if together:
        spread = spread.sortWithinPartitions("product_id")
    trial_ids = F.sequence(F.col("_block") * TRIAL_BLOCK,
                           F.least(F.col("_block") * TRIAL_BLOCK + TRIAL_BLOCK, F.lit(trials)) - 1)
    rows = spread.select("*", F.explode(trial_ids).alias("trial"))
    pid, trial = F.col("product_id"), F.col("trial")
    # The lead-time days are unrolled into one expression so the whole trial
    # stays inside generated code.
    draws = []
    for pair in range((lead_days + 1) // 2):
        draws.extend(_normal_pair(seed, pid, trial, pair))
    total = sum((F.greatest(F.lit(0.0), F.col("_mu") + F.col("_sd") * z) for z in draws[:lead_days]), F.lit(0.0))
    return rows.withColumn("demand", total).drop("_mu", "_sd", "_block")


def stockout_risk(candidates: DataFrame, lead_days: int = 14, trials: int = 10_000, seed: int = 42) -> DataFrame:
    """Share of simulated trials whose lead-time demand is strictly above stock, per candidate."""
    sims = simulate_lead_time_demand(candidates, lead_days, trials, seed)
    keys = [c for c in candidates.columns]
    return sims.groupBy(*keys).agg(F.avg((F.col("demand") > F.col("stock_units")).cast("double")).alias("p_stockout"))


def reorder_points(candidates: DataFrame, lead_days: int = 14, z: float = 2.0) -> DataFrame:
    """max(0, ceil(mean x L + z x std x sqrt(L))) per candidate; no randomness."""
    point = F.ceil(F.col("mean_daily_demand") * lead_days
                   + F.lit(z) * F.coalesce(F.col("std_daily_demand"), F.lit(0.0)) * F.lit(math.sqrt(lead_days)))
    return candidates.withColumn("recommended_reorder_point", F.greatest(F.lit(0), point).cast("bigint"))


REORDER_POINTS_SQL = f"""
WITH c AS ({STOCK_CANDIDATES_SQL})
SELECT *, CAST(greatest(0, ceil(mean_daily_demand * 14 + 2 * std_daily_demand * sqrt(14))) AS BIGINT)
  AS recommended_reorder_point FROM c
"""


def tightest_stock_cover(candidates: DataFrame, lead_days: int = 14, n: int = 3) -> DataFrame:
    """The n candidates whose stock covers the smallest share of expected lead-time demand."""
    cover = F.try_divide(F.col("stock_units").cast("double"), F.col("mean_daily_demand") * lead_days)
    return candidates.select("product_id", "stock_units", "mean_daily_demand", cover.alias("cover_ratio")) \
        .orderBy(F.asc_nulls_last("cover_ratio"), "product_id").limit(n)


TIGHTEST_STOCK_COVER_SQL = f"""
WITH c AS ({STOCK_CANDIDATES_SQL})
SELECT product_id, stock_units, mean_daily_demand, stock_units / (mean_daily_demand * 14) AS cover_ratio
FROM c ORDER BY cover_ratio, product_id LIMIT 3
"""


def stockout_interval(risk: DataFrame, trials: int = 10_000, z: float = 1.96) -> DataFrame:
    """Normal-approximation 95% interval around each estimated probability, clipped to [0, 1]."""
    p = F.col("p_stockout")
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / F.lit(float(trials)))
    return risk.select(
        "product_id", "p_stockout",
        F.round(F.greatest(F.lit(0.0), p - half), 4).alias("ci_95_low"),
        F.round(F.least(F.lit(1.0), p + half), 4).alias("ci_95_high"),
    )


def _quantile_of_neighbours(level: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The `level` quantile of the demands of each product, whose rows follow each other."""
    def quantiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, demands = None, []

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"product_id": [product], "demand": [np.quantile(np.concatenate(demands), level)]})

        for batch in batches:
            products, values = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.diff(products)) + 1
            for part in np.split(np.arange(len(products)), starts) if len(products) else []:
                if product is not None and products[part[0]] != product:
                    yield finished()
                    demands = []
                product = int(products[part[0]])
                demands.append(values[part])
        if demands:
            yield finished()

    return quantiles


def service_level_reorder_points(candidates: DataFrame, level: float = 0.95, lead_days: int = 14,
                                 trials: int = 10_000, seed: int = 42) -> DataFrame:
    """The `level` quantile of simulated lead-time demand, to 1 place, per candidate.

    Mean and deviation are each raised to at least 0.01 first. The trials of a
    product are made and reduced in one task, so only candidates are shuffled.
    """
    sims = simulate_lead_time_demand(candidates, lead_days, trials, seed, floor=0.01, together=True)
    points = sims.select("product_id", "demand").mapInArrow(_quantile_of_neighbours(level), "product_id long, demand double")
    return points.select("product_id", F.round("demand", 1).alias("service_level_reorder_point"))


def daily_units(sales: DataFrame) -> DataFrame:
    """Units of each product on each date it sold, with the column names of sales lines."""
    return sales.groupBy("product_id", F.to_date("order_date").alias("order_date")).agg(
        F.sum("quantity").alias("quantity"))


def backtest_reorder_points(daily: DataFrame, products: DataFrame, catalog: DataFrame, last_day: Column,
                            test_days: int = 365, lead_days: int = 14) -> DataFrame:
    """How often demand over the lead time went above a reorder point set before the test period.

    `daily` holds units per product and date. The last `test_days` dates up to
    `last_day` are tested and the earlier ones set the reorder points. A day's units
    count in each of the overlapping windows of `lead_days` dates that hold it; windows
    without sales need no row, as they can neither be the peak nor run short.
    """
    day = test_days - 1 - F.datediff(last_day, "order_date")
    windows = test_days - lead_days + 1
    points = reorder_points(stock_candidates(demand_stats(daily.where(day < 0)), products, catalog), lead_days).select(
        "product_id", "recommended_reorder_point")
    starts = F.sequence(F.greatest(day - lead_days + 1, F.lit(0)), F.least(day, F.lit(windows - 1)))
    demand = (daily.where(day.between(0, test_days - 1)).select("product_id", "quantity", F.explode(starts).alias("start"))
              .groupBy("product_id", "start").agg(F.sum("quantity").alias("demand")))
    short = F.count_if(F.col("demand") > F.col("recommended_reorder_point"))
    return (points.join(demand, "product_id", "left").groupBy("product_id", "recommended_reorder_point")
            .agg((F.coalesce(F.sum("demand"), F.lit(0)) / windows).alias("mean_demand"),
                 F.coalesce(F.max("demand"), F.lit(0)).alias("peak_demand"), short.alias("windows_short"))
            .withColumn("short_share", F.col("windows_short") / windows))


BACKTEST_REORDER_POINTS_SQL = f"""
WITH s AS ({_SALES}), l AS (SELECT CAST(MAX(order_date) AS DATE) AS d FROM shop_orders),
u AS (SELECT product_id, CAST(order_date AS DATE) AS d, SUM(quantity) AS units FROM s GROUP BY ALL),
m AS (SELECT product_id, AVG(units) AS mean, stddev_samp(units) AS sd FROM u, l WHERE u.d <= l.d - 365
      GROUP BY product_id HAVING COUNT(*) >= 40),
p AS (SELECT product_id, CAST(greatest(0, ceil(mean * 14 + 2 * sd * sqrt(14))) AS BIGINT) AS point FROM m
      WHERE product_id IN (SELECT product_id FROM products)
        AND product_id IN (SELECT product_id FROM supplier_catalog WHERE stock_units IS NOT NULL)),
w AS (SELECT l.d - 364 + CAST(k AS INTEGER) AS first FROM l, range(352) t(k)),
x AS (SELECT p.product_id, p.point, w.first, COALESCE(SUM(u.units), 0) AS demand
      FROM p CROSS JOIN w LEFT JOIN u ON u.product_id = p.product_id AND u.d BETWEEN w.first AND w.first + 13
      GROUP BY ALL)
SELECT product_id, point AS recommended_reorder_point, AVG(demand) AS mean_demand, CAST(MAX(demand) AS BIGINT) AS peak_demand,
       COUNT(*) FILTER (demand > point) AS windows_short, COUNT(*) FILTER (demand > point) / 352 AS short_share
FROM x GROUP BY product_id, point
"""
