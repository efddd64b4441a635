"""Readers of the two external CSV feeds: the old CRM export and the supplier catalog.

Both are read as text with explicit options and no schema inference, so a
scan is one pass and never samples the file. Headers are matched by their
trimmed names, in any order; quoting follows RFC 4180 (a quote inside a
quoted field is doubled).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.text import tokens_to_null

# Header of the CRM export -> column name.
LEGACY_HEADERS = {
    "Customer Name": "name_raw",
    "EMAIL_ADDR": "email",
    "Signup_Dt": "signup_date_raw",
    "Home City": "city",
    "Marketing Segment": "marketing_segment",
}
# Header of the supplier catalog -> column name and type.
CATALOG_HEADERS = {
    "SKU": ("product_id", "bigint"),
    "item_name": ("catalog_name", "string"),
    "dept": ("category", "string"),
    "list_price_usd": ("catalog_price", "double"),
    "supplier_cost": ("catalog_cost", "double"),
    "in_stock_units": ("stock_units", "int"),
}
# Exact tokens the CRM export uses for a missing value (besides an empty field).
LEGACY_NULL_TOKENS = ("NA", "N/A", "null", "nan")

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _by_trimmed_header(df: DataFrame, wanted: dict, what: str) -> dict[str, str]:
    found = {c.strip(): c for c in df.columns}
    missing = [h for h in wanted if h not in found]
    if missing:
        raise ValueError(f"{what}: missing header(s) {missing}; found {list(found)}")
    return {h: found[h] for h in wanted}


def read_legacy_customers(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The CRM export as five text columns; empty fields and missing-value tokens become NULL.

    Values keep their own spaces, tabs and case. The tokens are mapped in every
    column but the name, where a literal N/A is a placeholder account the
    junk filter must still see.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    cols = _by_trimmed_header(raw, LEGACY_HEADERS, "legacy customers")
    out = []
    for header, name in LEGACY_HEADERS.items():
        c = F.nullif(F.col(f"`{cols[header]}`"), F.lit(""))
        out.append((c if name == "name_raw" else tokens_to_null(c, LEGACY_NULL_TOKENS)).alias(name))
    return raw.select(*out)


def read_supplier_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The supplier's catalog CSV (CRLF line endings) as typed catalog columns.

    Numbers that do not parse become NULL rather than failing the read; any
    stray carriage return or line feed at a value's end is removed.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    cols = _by_trimmed_header(raw, CATALOG_HEADERS, "supplier catalog")
    out = []
    for header, (name, dtype) in CATALOG_HEADERS.items():
        text = F.regexp_replace(F.col(f"`{cols[header]}`"), r"[\r\n]+$", "")
        out.append((text if dtype == "string" else text.try_cast(dtype)).alias(name))
    return raw.select(*out)
