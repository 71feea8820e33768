"""The one definition of a missing cell used by every profiler."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodada.functions.columns import quoted

_FLOATING = (T.DoubleType, T.FloatType)


def is_missing(field: T.StructField) -> Column:
    """True when the cell is null, or NaN in a floating-point column; empty text is present."""
    c = quoted(field.name)
    if isinstance(field.dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def type_name(field: T.StructField) -> str:
    """Short type name of a column (``string``, ``double``, ``bigint`` ...)."""
    return field.dataType.simpleString()
