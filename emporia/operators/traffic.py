"""Load on the site: how many web sessions are open at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.dates import epoch_micros, from_epoch_micros

MINUTE, DAY = 60_000_000, 86_400_000_000


def _start_of(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """The most sessions open at one instant of each day, when that was first, and the mean over the day.

    Sessions are cut at midnight and become one change up and one down. Changes are
    added up per instant before they are shuffled, and the running count starts anew
    each minute from the totals of the minutes before, so even a day with a large
    share of all sessions is counted by many tasks.
    """
    begin, end = F.col("begin"), F.col("end")
    visits = (sessions.select("session_id", "session_date", "duration_minutes").dropDuplicates(["session_id"])
              .select(epoch_micros("session_date").alias("begin"),
                      F.round(F.col("duration_minutes") * MINUTE).cast("long").alias("length"))
              .where("length > 0").select("begin", (begin + F.col("length")).alias("end")))
    day = F.col("day")
    parts = visits.select("begin", "end", F.explode(F.sequence(
        _start_of(begin, DAY), _start_of(end - 1, DAY), F.lit(DAY))).alias("day"))
    changes = (parts.select("day", F.explode(F.array(
        F.struct(F.greatest(begin, day).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(end, day + DAY).alias("at"), F.lit(-1).alias("change")))).alias("event"))
        .groupBy("day", "event.at").agg(F.sum("event.change").alias("change"))
        .withColumn("minute", _start_of(F.col("at"), MINUTE)))
    minutes = changes.groupBy("day", "minute").agg(F.sum("change").alias("total"))
    earlier = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("day", "minute", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    running = F.col("carried") + F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    # A session's time is its end less its begin, so the changes also add up to the time spent open.
    spent = F.sum(-F.col("change").cast("decimal(20,0)") * (F.col("at") - day))
    days = changes.join(carried, ["day", "minute"]).withColumn("open", running).groupBy("day").agg(
        F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"), spent.alias("spent"))
    all_days = parts.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last", F.lit(DAY))).alias("day"))
    at = from_epoch_micros(F.coalesce(-F.col("peak.before"), day))
    return all_days.join(days, "day", "left").select(
        F.to_date(from_epoch_micros("day")).alias("session_day"),
        F.coalesce("peak.open", F.lit(0)).cast("long").alias("peak_sessions"), at.alias("peak_at"),
        (F.coalesce("spent", F.lit(0)).cast("double") / DAY).alias("mean_sessions"))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT session_id, session_date AS b,
                  session_date + to_microseconds(CAST(round(duration_minutes * 60000000) AS BIGINT)) AS e
           FROM web_sessions WHERE round(duration_minutes * 60000000) > 0),
p AS (SELECT b, e, UNNEST(generate_series(date_trunc('day', b)::TIMESTAMP,
                                          date_trunc('day', e - INTERVAL 1 MICROSECOND)::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM s),
c AS (SELECT d, greatest(b, d) AS t, 1 AS x, epoch_us(least(e, d + INTERVAL 1 DAY)) - epoch_us(greatest(b, d)) AS spent FROM p
      UNION ALL SELECT d, e, -1, 0 FROM p WHERE e < d + INTERVAL 1 DAY),
r AS (SELECT d, t, SUM(SUM(x)) OVER (PARTITION BY d ORDER BY t) AS n, SUM(spent) AS spent FROM c GROUP BY d, t),
g AS (SELECT d, MAX(n) AS n, arg_min(t, (-n, t)) AS t, SUM(spent) / 86400000000 AS mean FROM r GROUP BY d),
a AS (SELECT UNNEST(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS d FROM p)
SELECT CAST(a.d AS DATE) AS session_day, CAST(COALESCE(g.n, 0) AS BIGINT) AS peak_sessions,
       COALESCE(g.t, a.d) AS peak_at, COALESCE(g.mean, 0) AS mean_sessions
FROM a LEFT JOIN g USING (d)
"""
