"""Reading corpus tables and saving intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.sources.stages import saved

__all__ = ["read_table", "saved"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
