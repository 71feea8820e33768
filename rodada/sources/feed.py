"""Station-feed JSON snapshots and generic flattening of nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodada.sources.tables import FEED_STATION, STATION_FEED

# One fetched snapshot of the live station-information feed, as the service sends it.
RAW_FEED = T.StructType(
    [
        T.StructField("last_updated", T.LongType()),
        T.StructField("ttl", T.IntegerType()),
        T.StructField("version", T.StringType()),
        T.StructField("data", T.StructType([T.StructField("stations", T.ArrayType(FEED_STATION))])),
    ]
)


def read_station_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed snapshot files (one JSON document each) with the declared nested schema.

    ``last_updated`` (epoch seconds) becomes a zone-less timestamp, and each
    file gets a ``snapshot_id`` derived from its name, stable across reruns.
    """
    raw = spark.read.option("multiLine", "true").schema(RAW_FEED).json(path).select(
        "*", F.col("_metadata.file_name").alias("_file")
    )
    out = raw.select(
        F.xxhash64(F.col("_file")).alias("snapshot_id"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs="last_updated")).alias("last_updated"),
        "ttl", "version", "data",
    )
    return out.select(*[f.name for f in STATION_FEED.fields])


def station_records(feed: DataFrame, record_path: str = "data.stations") -> DataFrame:
    """One row per element of the nested list at ``record_path``; nested values stay nested."""
    return feed.select(F.inline(F.col(record_path)))


def flatten_records(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become ``parent<sep>child`` columns in one ``select``; arrays stay arrays."""

    def walk(dtype: T.DataType, path: list[str]) -> list[Column]:
        if isinstance(dtype, T.StructType):
            cols: list[Column] = []
            for f in dtype.fields:
                cols.extend(walk(f.dataType, [*path, f.name]))
            return cols
        ref = F.col(".".join(f"`{p}`" for p in path))
        return [ref.alias(sep.join(path))]

    return df.select(*walk(df.schema, []))


def parse_json_column(df: DataFrame, column: str, schema: T.DataType) -> DataFrame:
    """Replace a JSON text column by its parsed value."""
    return df.withColumn(column, F.from_json(F.col(column), schema))
