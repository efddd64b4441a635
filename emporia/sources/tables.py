"""Load the shop's tables with their declared schemas.

A source is a folder holding one table per name (`<name>.parquet` or a
folder `<name>`), or, with `format="table"`, a catalog database. Each table
is checked against its declared schema: a missing declared column fails the
load, and a column of another type is cast so that a value that cannot take
the declared type fails the job instead of turning into NULL.
Extra columns pass through unchanged.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia import schemas


class SchemaError(ValueError):
    """A table does not have a declared column."""


def table_path(source: str, name: str, ext: str = "parquet") -> str:
    """Path of a table in a folder source: `<name>.<ext>` if present, else `<name>`."""
    with_ext = os.path.join(source, f"{name}.{ext}")
    if "://" in source or os.path.exists(with_ext) or not os.path.exists(os.path.join(source, name)):
        return with_ext
    return os.path.join(source, name)


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check df against a declared schema and cast mismatched columns.

    Raises SchemaError for a missing column. A value that cannot take its
    declared type raises when the rows are read, whatever the session's ANSI
    setting, rather than becoming NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{name}: missing declared column(s) {missing}")
    exprs = []
    declared = {f.name: f.dataType for f in schema.fields}
    for f in df.schema.fields:
        want = declared.get(f.name)
        if want is None or f.dataType == want:
            exprs.append(F.col(f.name))
        else:
            c = F.col(f"`{f.name}`")
            bad = c.isNotNull() & c.try_cast(want).isNull()
            message = F.concat(F.lit(f"{name}.{f.name}: value cannot be read as {want.simpleString()}: "),
                               c.cast("string"))
            exprs.append(F.when(bad, F.raise_error(message)).otherwise(c.try_cast(want)).alias(f.name))
    return df.select(*exprs)


def read_table(spark: SparkSession, source: str, name: str, format: str = "parquet") -> DataFrame:
    """Read one named table from a source and conform it to its declared schema."""
    schema = schemas.ALL_TABLES.get(name)
    if format == "table":
        df = spark.table(f"{source}.{name}" if source else name)
    else:
        df = spark.read.format(format).load(table_path(source, name, format))
    return conform(df, schema, name) if schema is not None else df


@dataclass
class ShopTables:
    """The shop's tables, each a lazily read DataFrame."""

    customers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame
    web_sessions: DataFrame
    legacy_customers: DataFrame | None = None
    supplier_catalog: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.__dict__.items() if v is not None}


def load_tables(spark: SparkSession, source: str, format: str = "parquet",
                include_external: bool = True) -> ShopTables:
    """Load the six operational tables, and the two external feeds when present."""
    ops = {n: read_table(spark, source, n, format) for n in schemas.OPERATIONAL}
    ext = {}
    if include_external:
        for n in schemas.EXTERNAL:
            try:
                ext[n] = read_table(spark, source, n, format)
            except Exception as exc:  # the external feeds are optional
                if "PATH_NOT_FOUND" in str(exc) or "TABLE_OR_VIEW_NOT_FOUND" in str(exc):
                    continue
                raise
    return ShopTables(**ops, **ext)


def _count_all(df: DataFrame) -> DataFrame:
    # Hashing every column keeps the casts in the plan; a bare count, or a count of a
    # never-NULL expression, is simplified to count(1) and would prune them.
    h = F.hash(*[F.col(c) for c in df.columns])
    return df.agg((F.count_if(h >= 0) + F.count_if(h < 0)).alias("row_count"))


def load_operational_tables(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """Load and validate the six operational tables; one row per table with its row count.

    Counting forces every row through the declared casts, so a value that
    cannot take its type fails here. Nothing is filtered or deduplicated.
    """
    parts = [
        _count_all(read_table(spark, source, n, format)).select(F.lit(n).alias("table_name"), "row_count")
        for n in schemas.OPERATIONAL
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class TableSource:
    """Reads the shop's tables from one source on first use, each at most once.

    `TableSource(spark, path).order_items` is the conformed order_items table.
    """

    def __init__(self, spark: SparkSession, source: str, format: str = "parquet"):
        self.spark = spark
        self.source = source
        self.format = format
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source, name, self.format)
        return self._cache[name]
