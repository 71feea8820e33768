"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rodada.functions.numbers import parse_integer, parse_number, round_half_even
from rodada.functions.text import (
    canonicalize,
    classify_keywords,
    clean_text,
    compose_rewrites,
    fold_accents,
    recode_strict,
    repair_mojibake,
)
from rodada.functions.timefn import calendar_columns, hour_of_clock, parse_dmy_hms, parse_dmy_hour, truncate_to_hour
from rodada.plans.accidents import INJURY_REWRITES, INJURY_RULES


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_round_half_even_matches_numpy(spark):
    df = one_col(spark, [0.125, 0.305, 1.015, 2.675, None], "double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [0.12, 0.30, 1.01, 2.68, None]


def test_parse_number_rejects_loose_forms(spark):
    df = one_col(spark, ["1,524", "SD", "1d", " 12 ", "Infinity", None, "-3.5"])
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [1524.0, None, None, 12.0, None, None, -3.5]
    assert [r[0] for r in df.select(parse_integer("v")).collect()] == [1524, None, None, 12, None, None, None]


def test_repair_and_fold(spark):
    # Made-up garbled text: UTF-8 read as Windows-1252.
    df = one_col(spark, ["miÃ©rcoles", "sÃ¡bado", "UNIDAD MÃ‰DICA", " PEÃ‘Ã“N ", "Ã only", None, "jueves"])
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["miercoles", "sabado", "UNIDAD MEDICA", "PENON", "A only", None, "jueves"]
    assert one_col(spark, ["Álamo Peñón"]).select(fold_accents("v")).first()[0] == "Alamo Penon"
    assert one_col(spark, ["COMÃšN"]).select(repair_mojibake("v")).first()[0] == "COMÚN"


def test_recode_strict_fails_on_unknown(spark):
    df = one_col(spark, ["A", None])
    assert [r[0] for r in df.select(recode_strict("v", {"A": "Alfa"})).collect()] == ["Alfa", None]
    with pytest.raises(Exception, match="unknown"):
        one_col(spark, ["B"]).select(recode_strict("v", {"A": "Alfa"})).collect()


def test_rewrites_compose_in_order():
    assert compose_rewrites([("a", "b"), ("b", "c")]) == {"a": "c", "b": "c"}


def test_injury_classes_follow_rule_order(spark):
    df = one_col(spark, ["FX Y CX", "TCE", "TCE LADO DERECHO", "RASPON", "SIN SIGNOS VITALES", "POLICONTUDIDO",
                         "tce leve", None])
    got = [r[0] for r in df.select(classify_keywords(canonicalize("v", INJURY_REWRITES), INJURY_RULES)).collect()]
    assert got == ["CX - Cirugía", "TCE", "EC", "RASPON", "DECESO", "POLICONTUNDIDO", "tce leve", None]


def test_clock_and_timestamps(spark):
    df = spark.createDataFrame(
        [("01/01/2024", "7:05:09", "7:05"), ("31/12/2023", "23:59:59", "23:59"), ("31/02/2023", "10:00:00", "24:00"),
         (None, None, None), ("1/1/2024", "07:00:00", "x")],
        "d string, t string, h string",
    )
    got = df.select(parse_dmy_hms("d", "t").alias("ts"), hour_of_clock("h").alias("hr")).collect()
    assert [r.ts for r in got] == [dt.datetime(2024, 1, 1, 7, 5, 9), dt.datetime(2023, 12, 31, 23, 59, 59), None,
                                   None, dt.datetime(2024, 1, 1, 7, 0)]
    assert [r.hr for r in got] == [7, 23, None, None, None]


def test_calendar_features_monday_zero_and_iso_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5, 30),), (dt.datetime(2023, 1, 1, 0, 0),)], "ts timestamp_ntz")
    cal = calendar_columns("ts")
    rows = df.select(cal["dayofweek"].alias("dow"), cal["weekofyear"].alias("w"), truncate_to_hour("ts").alias("h"))
    got = rows.collect()
    assert (got[0].dow, got[1].dow, got[1].w) == (0, 6, 52)
    assert got[0].h == dt.datetime(2024, 1, 1, 5, 0)


def test_hour_of_a_moment_is_that_of_its_whole_time(spark):
    """Made-up dates and times, well-formed or not; second 60 belongs to the next minute but not to the next hour."""
    days = ["01/02/2024", " 1/2/2024\t", "30/02/2024", "29/02/2024", "2024-02-01", "1/13/2024", "", None]
    times = ["07:05:09", "7:05", " 23:59:60\n", "24:00:00", "7:60:00", "7:05:61", "7:05:9", "", None]
    df = spark.createDataFrame([(d, t) for d in days for t in times], "d string, t string")
    whole = F.when(~F.trim("t").contains("59:60"), truncate_to_hour(parse_dmy_hms("d", "t"))).otherwise(parse_dmy_hms("d", "t") - F.expr("INTERVAL 1 HOUR"))
    rows = df.select(parse_dmy_hour("d", "t").alias("hour"), whole.alias("whole")).collect()
    assert all(r.hour == r.whole for r in rows) and sum(r.hour is not None for r in rows) == 9
    # A long expression makes Java interpret the code that Spark compiles.
    assert len(str(parse_dmy_hour("d", "t"))) < 500
