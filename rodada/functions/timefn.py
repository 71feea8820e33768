"""Date and time parsing as zone-less column expressions.

Parsing goes through ``regexp_extract`` and ``try_make_timestamp_ntz`` rather
than pattern strings: the raw files mix ``7:05:09`` and ``07:05:09``, and a bad
value must become null instead of failing the job under ANSI mode. The result
never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rodada.functions.columns import as_col, ColumnOrName

_DMY = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$"
_DMY_HMS = r"^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*\|\s*([0-9]{1,2}):[0-5][0-9](?::(?:[0-5][0-9]|60))?\s*$"
_YMD = r"^\s*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\s*$"
_HMS = r"^\s*([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?\s*$"


def _fields(col: Column, sep: str, pattern: str) -> tuple[Column, Column]:
    """Trimmed text split on ``sep``, and whether the whole text matches ``pattern``."""
    t = F.trim(col)
    return F.split(t, sep), t.rlike(pattern)


def _int(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("int")


def make_ts(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Zone-less timestamp from parts; an impossible date or time gives null."""
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)


def _dmy_hms(date_col: Column, time_col: Column, hour_only: bool) -> Column:
    d, d_ok = _fields(date_col, "/", _DMY)
    t, t_ok = _fields(time_col, ":", _HMS)
    second = F.coalesce(_int(t, 2), F.lit(0))
    minute, sec = (F.lit(0), F.lit(0)) if hour_only else (_int(t, 1), second)
    ts = make_ts(_int(d, 2), _int(d, 1), _int(d, 0), _int(t, 0), minute, sec)
    return F.when(d_ok & t_ok, ts)


def parse_dmy_hms(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """``dd/MM/yyyy`` plus ``H:mm:ss`` (leading zero optional) as ``timestamp_ntz``.

    The text is checked once against a strict pattern and then split on its
    separators, which is cheaper than extracting each part with a regex.
    """
    return _dmy_hms(as_col(date_col), as_col(time_col), hour_only=False)


def parse_dmy_hour(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Like :func:`parse_dmy_hms`, truncated to the hour (still zone-less).

    One search checks the text and puts it in an order that a cast reads. Spark compiles the
    expressions of a stage to one method, and Java runs it slowly once it grows too long.
    """
    text = F.concat(as_col(date_col), F.lit("|"), as_col(time_col))
    hour = F.regexp_replace(text, _DMY_HMS, "$3-$2-$1 $4:00")
    return F.when(text.rlike(_DMY_HMS), hour.try_cast("timestamp_ntz"))


def parse_ymd_hm(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` plus ``H:mm`` as ``timestamp_ntz``."""
    d, d_ok = _fields(as_col(date_col), "-", _YMD)
    t, t_ok = _fields(as_col(time_col), ":", _HMS)
    ts = make_ts(_int(d, 0), _int(d, 1), _int(d, 2), _int(t, 0), _int(t, 1), F.coalesce(_int(t, 2), F.lit(0)))
    return F.when(d_ok & t_ok, ts)


def parse_ymd(date_col: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text as a date; malformed text gives null."""
    d, d_ok = _fields(as_col(date_col), "-", _YMD)
    ts = make_ts(_int(d, 0), _int(d, 1), _int(d, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(d_ok, F.to_date(ts))


def hour_of_clock(col: ColumnOrName) -> Column:
    """Hour 0-23 of ``H:mm`` or ``HH:mm`` text; anything that does not parse gives null."""
    t, ok = _fields(as_col(col), ":", _HMS)
    hour, minute = _int(t, 0), _int(t, 1)
    return F.when(ok & hour.between(0, 23) & minute.between(0, 59), hour)


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Zone-less timestamp truncated to the hour (``date_trunc`` would return a zoned one)."""
    c = as_col(ts)
    return F.try_make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def calendar_columns(ts: ColumnOrName) -> dict[str, Column]:
    """Calendar features of a timestamp; ``dayofweek`` counts Monday as 0, weeks are ISO-8601."""
    c = as_col(ts)
    return {
        "hour": F.hour(c),
        "dayofweek": F.weekday(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "year": F.year(c),
        "dayofyear": F.dayofyear(c),
        "dayofmonth": F.dayofmonth(c),
        "weekofyear": F.weekofyear(c),
        "date": F.to_date(c),
    }
