"""Customer histories: sales credited to web sessions, cohorts, scorecards and old CRM records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.components import connected_components
from emporia.functions.money import line_amount, money, ratio
from emporia.functions.text import strip_ws
from emporia.operators.cleaning import SALES_LINES_SQL, dedupe_order_items
from emporia.operators.segments import RFM_SEGMENTS_SQL
from emporia.schemas import LINE_KEY
from emporia.sources.stages import saved


def _last_session_before(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every order with `best`, the latest session of its customer up to its time; ties go to the smallest id.

    Orders and sessions are sorted together one customer and day at a time, and
    each day starts with the last session of the days before, so a guest account
    with a large share of all rows is spread over as many tasks as days.
    """
    session = F.struct("session_date", F.bitwise_not("session_id").alias("id_order"), "session_id", "device")
    seen = sessions.where("customer_id IS NOT NULL AND session_date IS NOT NULL").select(
        "customer_id", F.col("session_date").alias("at"), session.alias("session"))
    events = orders.select("customer_id", F.col("order_date").alias("at"), "order_id").unionByName(
        seen, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (seen.groupBy("customer_id", F.to_date("at").alias("day")).agg(F.max("session").alias("last"))
               .unionByName(orders.select("customer_id", F.to_date("order_date").alias("day")).distinct(),
                            allowMissingColumns=True)
               .groupBy("customer_id", "day").agg(F.max("last").alias("last"))
               .select("customer_id", "day", F.max("last").over(days_before).alias("carried")))
    return (events.withColumn("today", F.max("session").over(so_far)).where("order_id IS NOT NULL")
            .join(carried, ["customer_id", "day"], "left")
            .select("order_id", "customer_id", "at", F.coalesce("today", "carried").alias("best")))


def attribute_orders(orders: DataFrame, sessions: DataFrame, items: DataFrame) -> DataFrame:
    """Credit every order and its gross revenue to the customer's last web session at or before it.

    Session columns are NULL for orders without an earlier session; revenue is
    0 for orders without a sold line.
    """
    revenue = (dedupe_order_items(items.where(F.col("quantity") > 0).select(*LINE_KEY), None)
               .groupBy("order_id").agg(F.sum(line_amount()).alias("revenue")))
    waited = (F.col("at") - F.col("best.session_date")).cast("interval second").cast("bigint")
    return _last_session_before(orders, sessions).join(revenue, "order_id", "left").select(
        "order_id", "customer_id", "best.session_id", "best.device", waited.alias("seconds_since_session"),
        money(F.coalesce("revenue", F.lit(0)), None).alias("revenue"))


ATTRIBUTE_ORDERS_SQL = f"""
WITH s AS (SELECT customer_id, session_date, MIN(session_id) AS session_id FROM web_sessions
           WHERE customer_id IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT session_id, device FROM web_sessions),
r AS (SELECT order_id, SUM(line_amount) AS revenue FROM ({SALES_LINES_SQL}) GROUP BY order_id)
SELECT o.order_id, o.customer_id, s.session_id, d.device,
       (epoch_us(o.order_date) - epoch_us(s.session_date)) // 1000000 AS seconds_since_session,
       COALESCE(r.revenue, 0) AS revenue
FROM shop_orders o ASOF LEFT JOIN s ON o.customer_id = s.customer_id AND o.order_date >= s.session_date
LEFT JOIN d ON d.session_id = s.session_id LEFT JOIN r ON r.order_id = o.order_id
"""


def cohort_retention(sales: DataFrame) -> DataFrame:
    """The share of each month's new customers that buys again in each later month.

    A customer is reduced to the set of months with a purchase, so only one small
    row per customer is shuffled. Every cohort has a row for each month up to the
    latest one with sales, months without buyers included.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    buyers = sales.groupBy("customer_id").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    active = (buyers.select("customer_id", "cohort", F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count("customer_id").alias("customers")))
    last = active.agg(F.max("month")).scalar()
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "customers"))).alias("customers"))
    grid = cohorts.select("cohort", "customers", F.explode(F.sequence("cohort", last)).alias("month"))
    size = F.element_at("customers", F.col("cohort"))
    count = F.coalesce(F.try_element_at("customers", F.col("month")), F.lit(0))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return grid.where(size > 0).select(
        label.alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"),
        size.alias("cohort_size"), count.alias("active_customers"), ratio(count, size).alias("retention"))


COHORT_RETENTION_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM ({SALES_LINES_SQL})),
f AS (SELECT customer_id, MIN(m) AS cohort FROM b GROUP BY customer_id),
n AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY cohort),
a AS (SELECT cohort, m, COUNT(*) AS active FROM f JOIN b USING (customer_id) GROUP BY cohort, m),
g AS (SELECT cohort, cohort_size, UNNEST(generate_series(cohort, (SELECT MAX(m) FROM b), INTERVAL 1 MONTH)) AS m FROM n)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month,
       CAST(datediff('month', g.cohort, g.m) AS INTEGER) AS months_since,
       cohort_size, COALESCE(active, 0) AS active_customers, COALESCE(active, 0) / cohort_size AS retention
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.m = g.m
"""


def customer_scorecard(segments: DataFrame, sales: DataFrame, products: DataFrame, sessions: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """One row per customer: segment, spend, favourite category, web visits and reviews.

    `segments` holds a row per customer. Facts are added up per customer before
    they are joined, so busy accounts are combined map-side.
    """
    units = (sales.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("units"))
             .join(products.select("product_id", "category"), "product_id")
             .groupBy("customer_id", "category").agg(F.sum("units").alias("units")))
    favourite = units.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("units")).alias("rank"), F.col("category").isNull().alias("unnamed"), "category"))
        .alias("first")).select("customer_id", F.col("first.category").alias("favourite_category"))
    visits = sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sessions"),
                                                 F.max("session_date").alias("last_session"))
    ratings = reviews.where(F.col("rating").between(1, 5)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
    joined = segments.select("customer_id", "segment", "frequency", "monetary")
    for facts in (favourite, visits, ratings):
        joined = joined.join(facts, "customer_id", "left")
    return joined.fillna(0, ["sessions", "review_count"])


CUSTOMER_SCORECARD_SQL = f"""
WITH u AS (SELECT s.customer_id, p.category, SUM(s.quantity) AS units
           FROM ({SALES_LINES_SQL}) s JOIN products p ON p.product_id = s.product_id GROUP BY ALL),
f AS (SELECT customer_id, category FROM u
      QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY units DESC, category) = 1),
w AS (SELECT customer_id, COUNT(*) AS n, MAX(session_date) AS last FROM web_sessions GROUP BY customer_id),
r AS (SELECT customer_id, COUNT(*) AS n, AVG(rating) AS mean FROM reviews WHERE rating BETWEEN 1 AND 5
      GROUP BY customer_id)
SELECT g.customer_id, g.segment, g.frequency, g.monetary, f.category AS favourite_category,
       COALESCE(w.n, 0) AS sessions, w.last AS last_session, COALESCE(r.n, 0) AS review_count, r.mean AS avg_rating
FROM ({RFM_SEGMENTS_SQL}) g LEFT JOIN f USING (customer_id) LEFT JOIN w USING (customer_id)
LEFT JOIN r USING (customer_id)
"""


def _matching_text(column: str) -> Column:
    """Text as it is compared: without outer white space, in lower case; blank text is NULL and matches nothing."""
    text = F.lower(strip_ws(column))
    return F.when(text != "", text)


def link_legacy_customers(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Find each account's old CRM records, by email or by name and city, and what they tell.

    `records` are tidied CRM rows with dates. They are summarized per email, per
    (name, city) and per all three before any join, so an account meets one row of
    each. Records that match both ways are counted once by taking off the third
    summary; dates and segments may be seen twice without harm.
    """
    undated_last = F.coalesce(-F.unix_date("signup_date"), F.lit(2**31 - 1))
    keyed = records.select(
        *[_matching_text(c).alias(f"{c}_key") for c in ("email", "name", "city")], "signup_date",
        F.when(F.col("marketing_segment").isNotNull(), F.struct(undated_last.alias("age"), "marketing_segment"))
        .alias("segment"))
    accounts = customers.select("customer_id", "signup_date",
                                *[_matching_text(c).alias(f"{c}_key") for c in ("email", "name", "city")])

    def summary(keys: list[str], prefix: str) -> DataFrame:
        return keyed.dropna(subset=keys).groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"), F.min("signup_date").alias(f"{prefix}_since"),
            F.min("segment").alias(f"{prefix}_segment"))

    person = ["name_key", "city_key"]
    joined = (accounts.join(summary(["email_key"], "email"), "email_key", "left")
              .join(summary(person, "person"), person, "left")
              .join(summary(["email_key", *person], "both"), ["email_key", *person], "left")
              .fillna(0, ["email_n", "person_n", "both_n"]))
    return joined.select(
        "customer_id", (F.col("email_n") + F.col("person_n") - F.col("both_n")).alias("crm_records"),
        (F.col("email_n") > 0).alias("email_match"),
        F.least("signup_date", "email_since", "person_since").alias("known_since"),
        F.least("email_segment", "person_segment")["marketing_segment"].alias("marketing_segment"))


def unify_customers(customers: DataFrame, records: DataFrame) -> DataFrame:
    """The person behind each account: accounts and tidied CRM records tied by equal emails, or equal names and cities.

    Chains of any length count. The graph joins contact keys, not rows: a row with an
    email and a name in a city ties these two keys, so a key shared by very many rows
    adds only its distinct partners. Rows are then counted per person map-side.
    """
    email, name, city = (_matching_text(c) for c in ("email", "name", "city"))
    by_email = F.concat(F.lit("email:"), email)
    by_name = F.concat(F.lit("name:"), F.length(name).cast("string"), F.lit(":"), name, city)
    own = F.concat(F.lit("account:"), F.col("customer_id").cast("string"))
    keyed = saved(customers.select("customer_id", "name", "city", "email")
                  .unionByName(records.select("name", "city", "email"), allowMissingColumns=True)
                  .select("customer_id", by_email.alias("by_email"), by_name.alias("by_name"), own.alias("own")), "people")
    groups = saved(connected_components(keyed.where("by_email IS NOT NULL AND by_name IS NOT NULL")
                                        .select("by_email", "by_name")), "people")
    rows = (keyed.select("customer_id", F.coalesce("by_email", "by_name", "own").alias("node")).where("node IS NOT NULL")
            .join(groups, "node", "left").select("customer_id", F.coalesce("component", "node").alias("person")))
    people = rows.groupBy("person").agg(F.min("customer_id").alias("person_id"), F.count("customer_id").alias("accounts"),
                                        F.count_if(F.col("customer_id").isNull()).alias("crm_records"))
    return (rows.where("customer_id IS NOT NULL").join(people, "person")
            .select("customer_id", "person_id", "accounts", "crm_records"))
