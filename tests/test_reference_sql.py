"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib

import duckdb
import pytest
from pyspark.errors import PySparkException

from compare import assert_same_rows, duck

MODULES = ["accidents", "trips", "stations", "survey", "lanes", "missing_report", "demand", "riders"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"rodada.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(mod, query):
                    out.append(pytest.param(mod, query, getattr(mod, name), id=query))
    return out


def _run_both(spark, data_dir, mod, query, sql):
    df = getattr(mod, query)(spark, data_dir)
    con = duck(data_dir)
    try:
        res = con.execute(sql)
        want = res.fetchall()
        names = [d[0] for d in res.description]
    except (duckdb.ConversionException, duckdb.InvalidInputException, duckdb.OutOfRangeException):
        # Values that the SQL refuses must be refused by the job as well.
        with pytest.raises((PySparkException, ValueError)):
            df.collect()
        return
    got = df.collect()
    assert [c.lower() for c in df.columns] == [c.lower() for c in names]
    assert_same_rows(got, want)


@pytest.mark.parametrize("mod,query,sql", _cases())
def test_matches_reference_sql(spark, sf001, mod, query, sql):
    _run_both(spark, sf001, mod, query, sql)


@pytest.mark.parametrize("mod,query,sql", _cases())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, mod, query, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    _run_both(spark, odd_dir, mod, query, sql)
