"""Row filters with the null handling the analyses expect.

Membership filters keep null rows when excluding (a null is not a sentinel)
and drop them when selecting; time slices compare against zone-less literals
so they are pushed down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodada.functions.text import regex_search


def filter_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (null never matches)."""
    return df.where(F.col(col).isin(*values))


def exclude_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Drop rows whose ``col`` is one of ``values``; rows with a null ``col`` survive."""
    return df.where(F.col(col).isNull() | ~F.col(col).isin(*values))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches ``pattern`` anywhere, ignoring case."""
    return df.where(regex_search(col, pattern))


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def filter_time_range(
    df: DataFrame, ts: str, start: str | None = None, end: str | None = None, closed: str = "left"
) -> DataFrame:
    """Rows with ``ts`` in a time slice; ``closed`` is ``left``, ``right``, ``both`` or ``neither``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= _ts(start) if closed in ("left", "both") else F.col(ts) > _ts(start))
    if end is not None:
        cond = cond & (F.col(ts) <= _ts(end) if closed in ("right", "both") else F.col(ts) < _ts(end))
    return df.where(cond)


def replace_sentinels(df: DataFrame, cols: Sequence[str], mapping: dict) -> DataFrame:
    """Same-type replacement of sentinel values in ``cols`` (for example 99 to 0)."""
    return df.replace(mapping, subset=list(cols))


def order_rank(col: str, domain: Sequence[str]) -> Column:
    """0-based position of the value in a declared natural order (months, weekdays, answer levels)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in domain]), F.col(col))
    return F.when(pos > 0, pos - 1).cast("int")


_KINDS = {
    "number": T.NumericType,
    "string": T.StringType,
    "boolean": T.BooleanType,
    "timestamp": (T.TimestampType, T.TimestampNTZType, T.DateType),
}


def select_by_type(df: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the columns of the named kinds (``number``, ``string``, ``boolean``, ``timestamp``).

    With only ``exclude`` given, every other column is kept; the schema alone
    decides, so no data is read.
    """
    def kind_of(field: T.StructField, kinds: Sequence[str]) -> bool:
        return any(isinstance(field.dataType, _KINDS[k]) for k in kinds)

    keep = [
        f.name for f in df.schema.fields
        if (not include or kind_of(f, include)) and not kind_of(f, exclude)
    ]
    return df.select(*[F.col(f"`{c}`") for c in keep])
