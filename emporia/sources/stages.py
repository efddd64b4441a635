"""Stage tables: named tables a stage writes and a later stage reads back.

A stage folder holds one table per name. Parquet is the default; CSV is
written with a header and timestamps to the microsecond, so both formats
round-trip NULLs, repeated rows and times exactly under the declared schema.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emporia.sources.workspace import fresh_dir

CSV_STAGE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark otherwise keeps shuffle files until its driver happens to collect garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_path(stage_dir: str, name: str) -> str:
    return posixpath.join(stage_dir, name)


def write_stage(df: DataFrame, stage_dir: str, name: str, format: str = "parquet") -> str:
    """Write df as table `name` of the stage, replacing any earlier table of that name."""
    path = stage_path(stage_dir, name)
    writer = df.write.mode("overwrite")
    if format == "csv":
        writer = writer.options(**CSV_STAGE_OPTIONS)
    writer.format(format).save(path)
    return path


def read_stage(spark: SparkSession, stage_dir: str, name: str, schema: T.StructType | None = None,
               format: str = "parquet") -> DataFrame:
    """Read table `name` of a stage back, under its declared schema when given.

    Reading a name that was never written fails.
    """
    path = stage_path(stage_dir, name)
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.options(**CSV_STAGE_OPTIONS).option("emptyValue", "")
        if schema is None:
            raise ValueError("a CSV stage table needs its declared schema")
    if schema is not None:
        reader = reader.schema(schema)
        if format == "csv":
            reader = reader.option("enforceSchema", "false")
    df = reader.load(path)
    if schema is not None and format != "csv":
        from emporia.sources.tables import conform
        df = conform(df, schema, name)
    return df


def saved(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """`df` written as Parquet in a new shared folder, in parts by the columns given, and read back.

    Later steps then depend on files that outlive any executor, and nothing
    upstream is computed twice. The shuffle files of the write are dropped as
    soon as it is done, so a chain of steps never holds more than those of one.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before or "false")
    return spark.read.schema(df.schema).parquet(path)
