"""Bulk ingest of dBase (``.dbf``) tables as one typed DataFrame.

The files are scanned with the ``binaryFile`` source, one row per file. The
header (record count, header and record length, field descriptors) is decoded
with column expressions, the records are cut out of the file body with
``substr`` in a single generator (so the file bytes are not copied per
record), and the table is repartitioned before the fixed-width fields are
decoded and cast to the declared schema. Deleted records (flag ``*``) are
skipped.

``binaryFile`` does not split a file, so one file is read by one task; the
ingest scales with the number of files, which is how dBase exports are
usually delivered (one per period or region).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodada.functions.text import CP1252_HIGH, LATIN1_C1

_DESCRIPTOR = 32


def _u8(b: Column, pos: Column | int) -> Column:
    """Unsigned byte at 1-based ``pos``."""
    p = F.lit(pos) if isinstance(pos, int) else pos
    return F.conv(F.hex(F.substr(b, p, F.lit(1))), 16, 10).cast("bigint")


def _u16le(b: Column, pos: int) -> Column:
    return _u8(b, pos) + _u8(b, pos + 1) * 256


def _u32le(b: Column, pos: int) -> Column:
    return _u16le(b, pos) + _u16le(b, pos + 2) * 65536


def _text(raw: Column, encoding: str) -> Column:
    if encoding.lower() in ("cp1252", "windows-1252"):
        return F.translate(F.decode(raw, "ISO-8859-1"), LATIN1_C1, CP1252_HIGH)
    return F.decode(raw, encoding)


def _convert(text: Column, dtype: T.DataType) -> Column:
    t = F.trim(text)
    blank = (t == "") | t.rlike(r"^\*+$")
    if isinstance(dtype, T.StringType):
        return F.when(t != "", t)
    if isinstance(dtype, T.BooleanType):
        return F.when(F.upper(t).isin("T", "Y"), F.lit(True)).when(F.upper(t).isin("F", "N"), F.lit(False))
    if isinstance(dtype, T.DateType):
        return F.when(~blank, F.try_to_date(t, "yyyyMMdd"))
    return F.when(~blank, t.try_cast(dtype))


def read_dbase(
    spark: SparkSession, paths: str, schema: T.StructType, encoding: str = "cp1252", partitions: int | None = None
) -> DataFrame:
    """Read every dBase file under ``paths`` into a DataFrame with the declared ``schema``.

    Columns are matched to dBase field names case-insensitively; a declared
    column absent from a file comes out null.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    c = F.col("content")
    n_records = _u32le(c, 5)
    header_len = _u16le(c, 9)
    record_len = _u16le(c, 11)
    n_fields = F.floor((header_len - 33) / _DESCRIPTOR).cast("int")

    def descriptor(i: Column) -> Column:
        pos = F.lit(33) + i * _DESCRIPTOR
        name = F.regexp_replace(F.decode(F.substr(c, pos, F.lit(11)), "ISO-8859-1"), "\u0000.*$", "")
        return F.struct(F.upper(name).alias("name"), _u8(c, pos + 16).alias("length"))

    fields = F.transform(F.sequence(F.lit(0), n_fields - 1), descriptor)
    headers = files.select(
        "path", "content",
        n_records.alias("n_records"), header_len.alias("header_len"), record_len.alias("record_len"),
        F.when(n_fields > 0, fields).otherwise(F.array()).alias("fields"),
    )
    # Byte 0 of a record is the deletion flag; field i starts after it and the fields before i.
    layout = F.transform(
        F.col("fields"),
        lambda f, i: F.struct(
            f["name"].alias("name"),
            f["length"].alias("length"),
            (F.aggregate(F.slice(F.col("fields.length"), 1, i), F.lit(0).cast("bigint"), lambda a, x: a + x) + 2)
            .alias("start"),
        ),
    )
    cut = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("n_records") - 1),
        lambda i: F.substr(F.col("content"), F.col("header_len") + i * F.col("record_len") + 1, F.col("record_len")),
    )
    records = headers.select(
        "path",
        layout.alias("layout"),
        F.explode(F.when(F.col("n_records") > 0, cut).otherwise(F.array())).alias("rec"),
    )
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = records.repartition(n_parts).where(F.substr(F.col("rec"), F.lit(1), F.lit(1)) != F.lit(b"*"))

    def named(name: str):
        return lambda s: s["name"] == F.lit(name)

    cols = []
    for field in schema.fields:
        spec = F.filter(F.col("layout"), named(field.name.upper()))
        first = F.get(spec, 0)
        raw = F.substr(F.col("rec"), first["start"].cast("int"), first["length"].cast("int"))
        cols.append(_convert(_text(raw, encoding), field.dataType).alias(field.name))
    return records.select(*cols)
