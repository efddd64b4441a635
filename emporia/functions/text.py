"""String cleaning expressions built from JVM functions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens the old CRM export uses for a missing value.
MISSING_TOKENS = ("NA", "N/A", "null", "nan", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included.

    Spark's trim removes only the space character.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def title_case(c: Column | str) -> Column:
    """Capitalize every run of letters and lower-case the rest of the run.

    A new run starts after any non-letter, so o'hallan mary-jane becomes
    O'Hallan Mary-Jane. initcap would give O'hallan Mary-jane.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def tokens_to_null(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL where the value is exactly one of the missing-value tokens."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)
