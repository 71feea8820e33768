"""Number parsing and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rodada.functions.columns import as_col, ColumnOrName


def round_half_even(col: ColumnOrName, digits: int = 2) -> Column:
    """Round the binary double to ``digits`` places, ties to even, as NumPy does.

    ``rint(x * 10^d) / 10^d`` rounds the value the double actually holds, so
    0.305 (stored as 0.30499...) gives 0.30 and 1.015 gives 1.01. Spark's
    ``round`` and ``bround`` round the decimal text instead and differ there.
    """
    scale = float(10 ** digits)
    return F.rint(as_col(col) * F.lit(scale)) / F.lit(scale)


def parse_number(col: ColumnOrName, thousands: str | None = ",") -> Column:
    """Text to double after removing thousands separators; malformed text gives null.

    A strict pattern guards the cast, because Spark would otherwise accept
    forms such as ``1d`` or ``Infinity``.
    """
    c = F.trim(as_col(col))
    if thousands:
        c = F.regexp_replace(c, F.lit(thousands), F.lit(""))
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), c.try_cast("double"))


def parse_integer(col: ColumnOrName, thousands: str | None = ",") -> Column:
    """Text to bigint after removing thousands separators; anything else gives null."""
    c = F.trim(as_col(col))
    if thousands:
        c = F.regexp_replace(c, F.lit(thousands), F.lit(""))
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def safe_pct(part: ColumnOrName, whole: ColumnOrName, digits: int | None = 2) -> Column:
    """``100 * part / whole``, null when the whole is 0 or null, optionally rounded."""
    value = F.try_divide(as_col(part) * F.lit(100.0), as_col(whole))
    return value if digits is None else round_half_even(value, digits)
