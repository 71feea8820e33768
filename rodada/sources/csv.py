"""CSV sources read with a declared schema.

Every field is first read as text, the missing-value tokens are turned into
nulls, and each field is then ``try_cast`` to its declared type, so a stray
token such as ``NA`` in a numeric column becomes null instead of failing or
silently dropping the whole record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodada.sources.tables import BIKE_TRIPS

# Text that stands for a missing value in the delivered CSV files (besides empty fields).
NA_TOKENS = ["NA"]


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def typed_from_text(
    df: DataFrame, schema: T.StructType, na_tokens: Sequence[str] = NA_TOKENS, keep: Sequence[str] = ()
) -> DataFrame:
    """Null the missing-value tokens, then cast each text field to its declared type; ``keep`` passes through."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if na_tokens:
            c = F.when(c.isin(*na_tokens), F.lit(None).cast("string")).otherwise(c)
        if not isinstance(f.dataType, T.StringType):
            c = F.trim(c).try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols, *keep)


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, na_tokens: Sequence[str] = NA_TOKENS, sep: str = ","
) -> DataFrame:
    """CSV files with a header row, quoted fields and UTF-8 text, typed by ``schema``."""
    raw = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .schema(_as_text(schema))
        .csv(path)
    )
    return typed_from_text(raw, schema, na_tokens)


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw monthly trip CSV files; the file name and modification time become ``source_file`` and ``loaded_at``."""
    delivered = T.StructType([f for f in BIKE_TRIPS.fields if f.name not in ("source_file", "loaded_at")])
    raw = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .schema(_as_text(delivered))
        .csv(path)
    )
    # Seconds since 1970 are the same in every session zone.
    seconds = (F.unix_micros("_metadata.file_modification_time") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    files = raw.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).alias("loaded_at"),
    )
    typed = typed_from_text(files, delivered, keep=["source_file", "loaded_at"])
    return typed.select(*[f.name for f in BIKE_TRIPS.fields])
