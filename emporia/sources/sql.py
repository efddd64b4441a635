"""Ad hoc SQL over the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each table as a temporary view under its name and run the statement.

    The result is an ordinary lazy DataFrame, so later steps plan through it.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
