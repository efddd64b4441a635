"""A SparkSession configured the way the jobs expect.

Times are stored without zone and reported in UTC; adaptive execution
coalesces small shuffle partitions and splits skewed join partitions at run
time; streaming state lives in RocksDB so large state spills to local disk.

Partition sizing: scans split files into 256 MB pieces and adaptive execution
aims at 128 MB shuffle partitions. Set shuffle_partitions to about the
largest shuffle's size divided by 128 MB (for example 20000 when order lines
of 2.5 TB are shuffled); adaptive execution merges the partitions of smaller
stages, so a generous number costs little.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(app_name: str = "emporia", master: str | None = None, shuffle_partitions: int | None = None,
                  overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings; `overrides` win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in {**settings, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
