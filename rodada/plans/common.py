"""Loading helpers shared by the jobs, and the cleaned views several jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rodada.functions.text import match_key
from rodada.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def borough_keys(boroughs: DataFrame) -> DataFrame:
    """Boroughs with the upper-case, accent-free ``key`` other sources spell them by."""
    return boroughs.select("cvegeo", "nomgeo", match_key("nomgeo").alias("key"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a result as Parquet, optionally partitioned.

    By default an existing table is never replaced; pass ``mode="overwrite"``
    to replace it whole, so no partition of an earlier result survives.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

