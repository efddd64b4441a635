"""Date expressions: calendar buckets and mixed-format parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporia.functions.text import strip_ws

# Formats of the CRM export, tried in order: 2021-03-05, 05-Mar-2021,
# March 05, 2021 and month-first 03/05/2021.
LEGACY_DATE_FORMATS = ("yyyy-M-d", "d-MMM-yyyy", "MMMM d, yyyy", "M/d/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_sunday(c: Column | str) -> Column:
    """The Sunday that ends the Monday-to-Sunday week of a date or timestamp."""
    return F.next_day(F.date_sub(F.to_date(_col(c)), 1), "Sun")


def year_month(c: Column | str) -> Column:
    """yyyy-MM label of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def parse_mixed_dates(c: Column | str, formats: Sequence[str] = LEGACY_DATE_FORMATS) -> Column:
    """First format that yields a real calendar date, then a plain ISO date, else NULL.

    Partial dates, text after a date, impossible dates (2021-02-30) and day-first text (13/05/2021) give NULL.
    """
    text = strip_ws(c)
    attempts = [F.try_to_date(text, f) for f in formats]
    iso = F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), text.try_cast("date"))
    return F.coalesce(*attempts, iso)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour days from start to end, rounded down, for zone-less timestamps.

    Calendar days between the two dates, less one when the end's time of day
    is earlier than the start's; no time zone is involved.
    """
    s, e = _col(start), _col(end)
    clock = "HH:mm:ss.SSSSSS"
    earlier = (F.date_format(e, clock) < F.date_format(s, clock)).cast("int")
    return F.datediff(F.to_date(e), F.to_date(s)) - earlier


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end for zone-less timestamps (fractions of a second dropped)."""
    s, e = _col(start), _col(end)

    def of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    return F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 86400 + (of_day(e) - of_day(s))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp."""
    col = _col(c)
    seconds = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 \
        + F.hour(col) * 3600 + F.minute(col) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long")


def from_epoch_micros(c: Column | str) -> Column:
    """The zone-less timestamp of microseconds since 1970."""
    seconds = _col(c).cast("decimal(18,0)") * F.lit("0.000001").cast("decimal(7,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
