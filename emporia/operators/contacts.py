"""Cleaning of the old CRM export: junk rows, contact tidying, dates and duplicate people.

The export has no key. Deduplication keeps the latest row per email or per
normalized (name, city) with map-side combined aggregates; rows with a NULL
key part get a key of their own so that they do not collapse into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.dates import LEGACY_DATE_FORMATS, parse_mixed_dates
from emporia.functions.text import strip_ws, title_case, tokens_to_null

LEGACY_COLUMNS = ["name_raw", "email", "signup_date_raw", "city", "marketing_segment"]
CLEAN_COLUMNS = ["name", "email", "signup_date", "city", "marketing_segment"]

# Trimmed, lower-cased names of test or placeholder accounts.
JUNK_NAMES = ("test account", "test", "n/a", "")
# Trimmed, lower-cased email of the test account.
JUNK_EMAILS = ("test@test.com",)


def drop_junk_customers(legacy: DataFrame) -> DataFrame:
    """Drop all-NULL rows, test or placeholder names, and the test email.

    A NULL name or email matches no rule; other rows are kept unchanged.
    """
    name_junk = F.lower(strip_ws("name_raw")).isin(list(JUNK_NAMES))
    email_junk = F.lower(strip_ws("email")).isin(list(JUNK_EMAILS))
    return legacy.dropna(how="all", subset=LEGACY_COLUMNS).where(
        ~F.coalesce(name_junk, F.lit(False)) & ~F.coalesce(email_junk, F.lit(False)))


def normalize_contacts(legacy: DataFrame) -> DataFrame:
    """Trim and title-case the name; trim email, city and segment and map missing tokens to NULL."""
    return legacy.select(
        title_case(strip_ws("name_raw")).alias("name"),
        tokens_to_null(strip_ws("email")).alias("email"),
        F.col("signup_date_raw"),
        tokens_to_null(strip_ws("city")).alias("city"),
        tokens_to_null(strip_ws("marketing_segment")).alias("marketing_segment"),
    )


def standardize_dates(df: DataFrame, column: str = "signup_date_raw", out: str = "signup_date",
                      formats=LEGACY_DATE_FORMATS) -> DataFrame:
    """Add a date parsed from mixed-format text: the first format giving a real date wins."""
    return df.withColumn(out, parse_mixed_dates(column, formats))


def _latest_per_key(df: DataFrame, keys: list) -> DataFrame:
    """One row per key: the one with the latest signup_date, NULL being the latest.

    An aggregate keeps the maximum of (date is NULL, date, all columns) per key.
    It is combined map-side, so even a key shared by a large share of the rows
    never gathers them in one task; ties on the date go to the greatest
    remaining columns, which makes the choice repeatable.
    """
    best = F.max(F.struct(F.col("signup_date").isNull().alias("_undated"), F.col("signup_date").alias("_date"),
                          F.struct(*CLEAN_COLUMNS).alias("row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select("_best.row.*")


def dedupe_by_email(legacy: DataFrame) -> DataFrame:
    """Keep the latest row per exact (case-sensitive) email; NULL emails all survive.

    Rows without an email get a key of their own, so one grouping serves all rows.
    """
    own = F.when(F.col("email").isNull(), F.monotonically_increasing_id())
    return _latest_per_key(legacy.select(*CLEAN_COLUMNS, own.alias("_own")), ["email", "_own"])


def dedupe_by_name_city(legacy: DataFrame) -> DataFrame:
    """Keep the latest row per trimmed, lower-cased (name, city), even if emails differ.

    Rows with a NULL name or city never match on the key; of those, only exact
    copies collapse, as the whole row is their key.
    """
    name, city = F.lower(strip_ws("name")), F.lower(strip_ws("city"))
    own = F.when(name.isNull() | city.isNull(), F.struct(*CLEAN_COLUMNS))
    return _latest_per_key(legacy.select(*CLEAN_COLUMNS, name.alias("_name"), city.alias("_city"), own.alias("_own")),
                           ["_name", "_city", "_own"])


def clean_legacy_customers(legacy: DataFrame) -> DataFrame:
    """Drop junk, normalize contacts, parse dates, then dedupe by email and by name and city."""
    return (
        legacy.transform(drop_junk_customers)
        .transform(normalize_contacts)
        .transform(standardize_dates)
        .transform(dedupe_by_email)
        .transform(dedupe_by_name_city)
        .select(*CLEAN_COLUMNS)
    )


DROP_JUNK_CUSTOMERS_SQL = r"""
SELECT * FROM legacy_customers
WHERE NOT (name_raw IS NULL AND email IS NULL AND signup_date_raw IS NULL AND city IS NULL AND marketing_segment IS NULL)
  AND NOT COALESCE(lower(regexp_replace(name_raw, '^\s+|\s+$', '', 'g')) IN ('test account', 'test', 'n/a', ''), false)
  AND NOT COALESCE(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) = 'test@test.com', false)
"""
