"""How customers move between segments from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from emporia.functions.dates import epoch_micros
from emporia.functions.money import money
from emporia.functions.partitions import dealt
from emporia.functions.quantiles import quantiles_by
from emporia.operators.segments import QUINTILES, customer_totals, score_expr, segment_expr, weighted_score
from emporia.sources.stages import saved

METRICS = ("recency_days", "frequency", "monetary")
TOTALS = ("last_sale", "frequency", "monetary")
# One row per month: its latest order so far, the recency of customers without a sale, and the quintile edges.
MONTHS = "month int, latest long, worst long, " + ", ".join(f"{c}_edges array<double>" for c in METRICS)


def _month(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _spans(customers: DataFrame, sales: DataFrame, first: int, last: int) -> DataFrame:
    """Each customer's months in spans of equal totals, with the totals before each span.

    Spans run from the month of signing up, or the `first` one if later, to the
    `last` month. Sales are added up per customer and month before the windows, so
    these hold one row per month of a customer, the busiest account included. The
    first span of a customer has `joined` true.
    """
    by_month = customer_totals(sales.withColumn("customer_id", F.struct("customer_id", _month("order_date").alias("month"))))
    bought = by_month.select("customer_id.*", epoch_micros("last_sale").alias("last_sale"), "frequency", "monetary")
    accounts = customers.where("signup_date IS NOT NULL").select(
        "customer_id", F.greatest(_month("signup_date"), F.lit(first)).alias("month"), F.lit(True).alias("account"))
    customer = Window.partitionBy("customer_id")
    so_far = customer.orderBy("month")
    totals = dealt(bought.unionByName(accounts, allowMissingColumns=True), "customer_id").select(
        "customer_id", "month", F.max(F.when(F.col("account"), F.col("month"))).over(customer).alias("start"),
        F.max("last_sale").over(so_far).alias("last_sale"),
        F.coalesce(F.sum("frequency").over(so_far), F.lit(0)).alias("frequency"),
        money(F.coalesce(F.sum("monetary").over(so_far), F.lit(0)), None).alias("monetary"),
        (F.coalesce(F.lead("month").over(so_far), F.lit(last + 1)) - 1).alias("until"))
    begin = F.greatest("month", "start")
    return (totals.select(begin.alias("since"), "until", "start", (begin == F.col("start")).alias("joined"), *TOTALS,
                          *[F.lag(c).over(so_far).alias(f"{c}_before") for c in TOTALS])
            .where("start IS NOT NULL AND since <= until").drop("start"))


def _recency(last_sale: Column, latest: str, worst: str) -> Column:
    """Whole days from the last sale to the latest order; customers without a sale have the worst recency."""
    micros = F.col(latest) - last_sale
    return F.coalesce(F.floor((micros - micros % 86_400_000_000) / 86_400_000_000), F.col(worst))


def _segment(rows: DataFrame, name: str, months: DataFrame, month: Column, totals: dict[str, Column]) -> DataFrame:
    """Add the segment that a customer with these totals has at the end of a month, null before the first month."""
    edges = months.select(*[F.col(c).alias(f"m_{c}") for c in months.columns])
    values = {**totals, "recency_days": _recency(totals["last_sale"], "m_latest", "m_worst")}
    joined = rows.join(F.broadcast(edges), month == F.col("m_month"), "left").withColumns({f"v_{c}": values[c] for c in METRICS})
    scores = [score_expr(f"v_{c}", [F.col(f"m_{c}_edges")[i] for i in range(len(QUINTILES))], c != "recency_days") for c in METRICS]
    scored = joined.withColumn("score", weighted_score(*scores))
    return scored.select(*rows.columns, F.when(F.col("m_month").isNotNull(), segment_expr(F.col("score"))).alias(name))


def segment_migration(customers: DataFrame, orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers per month, segment at the end of the month before (New without one) and segment at its end.

    Each month's segments are those of the accounts and orders up to its end, with
    quintile edges of its own. A customer's totals change only in months with a
    sale, so they are saved once as spans of months. All months then share the
    same few passes over the spans, and no row per customer and month is shuffled.
    """
    spark = customers.sparkSession
    latest = {r.month: r.latest for r in orders.where("order_date IS NOT NULL").groupBy(_month("order_date").alias("month"))
              .agg(epoch_micros(F.max("order_date")).alias("latest")).collect()}
    if not latest:
        return spark.createDataFrame([], "month string, from_segment string, to_segment string, customers long")
    first, last = min(latest), max(latest)
    spans = saved(_spans(customers, sales, first, last), "segment_spans")
    by_month = spans.withColumn("month", F.explode(F.sequence("since", "until")))

    oldest = {(r.since, r.until): r.oldest for r in spans.groupBy("since", "until").agg(F.min("last_sale").alias("oldest")).collect()
              if r.oldest is not None}
    known = []
    for month in range(first, last + 1):
        newest = max(time for m, time in latest.items() if m <= month)
        sales_then = [time for (since, until), time in oldest.items() if since <= month <= until]
        # While nobody has bought, all recencies are equal.
        worst = (newest - min(sales_then)) // 86_400_000_000 + 1 if sales_then else 0
        known.append(Row(month=month, latest=newest, worst=worst))
    dated = by_month.join(F.broadcast(spark.createDataFrame(known, "month int, latest long, worst long")), "month")
    metrics = dated.select("month", _recency(F.col("last_sale"), "latest", "worst").alias("recency_days"), "frequency", "monetary")
    edges = quantiles_by(metrics, "month", METRICS, QUINTILES)
    months = spark.createDataFrame([(*k, *[edges[k.month][c] for c in METRICS]) for k in known if k.month in edges], MONTHS)

    now = {c: F.col(c) for c in TOTALS}
    changed = F.col("month") == F.col("since")
    before = {c: F.when(changed, F.col(f"{c}_before")).otherwise(F.col(c)) for c in TOTALS}
    moves = by_month.transform(_segment, "to_segment", months, F.col("month"), now) \
        .transform(_segment, "from_segment", months, F.col("month") - 1, before)
    come_from = F.when(changed & F.col("joined"), "New").otherwise(F.col("from_segment"))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return (moves.groupBy("month", come_from.alias("from_segment"), "to_segment").agg(F.count(F.lit(1)).alias("customers"))
            .select(label.alias("month"), "from_segment", "to_segment", "customers"))
