"""Operators on small rows built here: statistics, order, missing data, geometry, clusters, forecasts."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rodada.operators import missing as M
from rodada.operators.counting import stacked_counts
from rodada.operators.filters import exclude_values, filter_time_range
from rodada.operators.geo import neighbor_counts, radius_pairs
from rodada.operators.ordering import row_positions, run_lengths
from rodada.plans.survey import flow_graph


def test_flow_graph_numbers_targets_after_sources(spark):
    edges = spark.createDataFrame([("a", "y", 1), ("b", "x", 2), ("b", "y", 3)], "source string, target string, n long")
    got = {(r.source, r.target): (r.source_id, r.target_id) for r in flow_graph(edges).collect()}
    assert got == {("a", "y"): (0, 2), ("b", "x"): (1, 3), ("b", "y"): (1, 2)}


def test_stacked_counts_zero_fill_and_offsets(spark):
    df = spark.createDataFrame([("p", "F"), ("p", "M"), ("p", "M"), ("q", "M"), (None, "M"), ("q", None)], "c string, s string")
    got = {(r.c, r.s): (r.n, r.total, r.offset, r.rank) for r in stacked_counts(df, "c", "s").collect()}
    assert got == {("p", "F"): (1, 3, 0, 1), ("p", "M"): (2, 3, 1, 1), ("q", "F"): (0, 1, 0, 2), ("q", "M"): (1, 1, 0, 2)}


def test_exclude_keeps_nulls_and_time_slices(spark):
    df = spark.createDataFrame([("SD",), ("23",), (None,)], "v string")
    assert sorted(exclude_values(df, "v", ["SD"]).collect(), key=str) == sorted([("23",), (None,)], key=str)
    ts = spark.createDataFrame([(dt.datetime(2023, 12, 31, 23),), (dt.datetime(2024, 1, 1),)], "ts timestamp_ntz")
    assert filter_time_range(ts, "ts", end="2024-01-01").count() == 1
    assert filter_time_range(ts, "ts", start="2024-01-01").count() == 1


def test_row_positions_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for parts in (1, 3, 8):
        got = row_positions(base.repartition(parts), ["k"], "p").collect()
        assert sorted((r.k, r.p) for r in got) == [(i, i) for i in range(1000)]


def test_runs_cross_partition_boundaries(spark):
    values = [1.0, None, float("nan"), 4.0, 5.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    for parts in (1, 2, 5):
        runs = run_lengths(df.repartition(parts), ["id"], F.col("v").isNull() | F.isnan("v")).orderBy("run_id").collect()
        assert [(r.run_id, r.run_length, r.value) for r in runs] == [(0, 1, False), (1, 2, True), (2, 2, False)]


def test_missing_span_and_case_share(spark):
    values = [1.0, None, float("nan"), 4.0, 5.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    spans = M.variable_span(df, "v", ["id"], 2).orderBy("span_counter").collect()
    assert [(r.n_missing, r.n_complete) for r in spans] == [(1, 1), (1, 1), (0, 1)]
    four = spark.createDataFrame([(1, None, "x", 2.0)], "k long, a string, b string, c double")
    assert M.case_summary(four, "k").first().pct_missing == 25.0
    assert round(M.case_summary(four, "k", padded_denominator=True).first().pct_missing, 2) == 16.67


def test_dummy_fill_stays_below_the_range_and_is_repeatable(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, None), (4, float("nan"))], "k long, v double")
    value, missing = M.dummy_fill(df, "v", "k")
    rows = {r.k: (r.value, r.m) for r in df.select("k", value.alias("value"), missing.alias("m")).collect()}
    assert rows[1] == (10.0, False) and rows[2] == (20.0, False)
    for k in (3, 4):
        assert rows[k][1] and -6.0 <= rows[k][0] < 1.5
    again = {r.k: r.value for r in df.repartition(3).select("k", value.alias("value")).collect()}
    assert again[3] == rows[3][0]


def _equator(points):
    return [(name, 0.0, math.degrees(km / 6370.0)) for name, km in points]


def test_radius_pairs_respect_rounding_and_isolated_points(spark):
    pts = spark.createDataFrame(_equator([("a", 0.0), ("b", 0.304), ("c", 0.304 + 0.306 + 0.304), ("d", 50.0)]),
                                "id string, lat double, lon double")
    pairs = {(r.id, r.neighbor_id) for r in radius_pairs(pts, "id").collect()}
    assert pairs == {("a", "b"), ("b", "a")}
    counts = {r.id: (r.n_neighbors, r.mean_neighbors) for r in neighbor_counts(pts, radius_pairs(pts, "id"), "id").collect()}
    assert counts["d"] == (0, 0.5) and counts["a"][0] == 1


def test_forecaster_beats_the_mean_on_a_seasonal_series(spark):
    from rodada.plans import demand

    start = dt.datetime(2023, 10, 1)
    rows = []
    for h in range(24 * 120):
        ts = start + dt.timedelta(hours=h)
        level = 20 + 15 * math.sin(2 * math.pi * ts.hour / 24) + (8 if ts.weekday() < 5 else 0)
        rows.append((ts, int(max(0, level + random.Random(h).gauss(0, 2)))))
    series = spark.createDataFrame(rows, "ts timestamp_ntz, n_trips long")
    prepared = demand._prepared(series, demand.split_label())
    model = demand.fit_forecaster(prepared)
    mean = prepared.where("split <> 'test'").select(F.avg("n_trips")).first()[0]
    r = demand.forecast(model, prepared).select(
        F.sqrt(F.avg(F.pow(F.col("n_trips") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("n_trips") - F.lit(mean), 2))).alias("base"),
    ).first()
    assert r.rmse < 0.5 * r.base


def test_small_helpers(spark):
    from rodada.functions.text import fold_ascii
    from rodada.operators.counting import dense_codes, frequent_values
    from rodada.operators.filters import select_by_type

    df = spark.createDataFrame([("b", 1, 2.0, True), ("a", 1, None, False), ("b", 2, 3.0, None)],
                               "s string, i int, d double, f boolean")
    assert select_by_type(df, include=["number"]).columns == ["i", "d"]
    assert select_by_type(df, exclude=["string"]).columns == ["i", "d", "f"]
    assert {r.value: r.n for r in frequent_values(df, "s", 1).collect()} == {"b": 2}
    assert sorted(tuple(r) for r in dense_codes(df, "s", offset=10).collect()) == [("a", 10), ("b", 11)]
    text = spark.createDataFrame([("Æsop © Peñón",)], "t string")
    assert text.select(fold_ascii("t")).first()[0] == "AEsop (c) Penon"
    sorted_cols = M.sort_by_missingness(spark.createDataFrame([(1, None, None), (2, 3, None)], "a int, b int, c int"))
    assert sorted_cols.columns == ["c", "b", "a"]
    shadow = M.shadow_matrix(spark.createDataFrame([(1, None)], "a int, b int"), only_missing=True)
    assert shadow.columns == ["b_NA"] and shadow.first()[0] == "Missing"


def test_time_split_with_gap_and_lower_bound(spark):
    from rodada.operators.forecast import time_split

    days = [dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1), dt.datetime(2023, 12, 31, 23), dt.datetime(2024, 1, 1, 5),
            dt.datetime(2024, 1, 3)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    label = time_split("ts", train_end="2024-01-01", test_start="2024-01-02", train_start="2023-02-01",
                       valid_start="2023-12-01")
    assert [r[0] for r in df.select(label).collect()] == [None, "train", "valid", None, "test"]


def test_value_filters_sentinels_and_natural_order(spark):
    from rodada.operators.filters import filter_regex, filter_values, order_rank, replace_sentinels

    df = spark.createDataFrame([("ENERO", 99, "Alcance lateral"), ("MARZO", 5, None), ("FEBRERO", 99, "nada")],
                               "m string, h int, t string")
    assert filter_values(df, "m", ["MARZO", "ENERO"]).count() == 2
    assert [r.m for r in filter_regex(df, "t", "alcance").collect()] == ["ENERO"]
    assert sorted(r.h for r in replace_sentinels(df, ["h"], {99: 0}).collect()) == [0, 0, 5]
    ranked = df.select("m", order_rank("m", ["ENERO", "FEBRERO", "MARZO"]).alias("o")).orderBy("o").collect()
    assert [r.m for r in ranked] == ["ENERO", "FEBRERO", "MARZO"]


def test_latest_trips_keeps_the_latest_loaded_row_and_breaks_ties_by_the_other_fields(spark):
    from rodada.plans.trips import TRIP_FIELDS, latest_trips
    from rodada.sources.tables import BIKE_TRIPS

    jan = dt.datetime(2024, 2, 1, 3, 0)
    feb = dt.datetime(2024, 3, 1, 3, 0)
    # Made-up trip rows: exact repeats, a later redelivery with a corrected arrival,
    # two different rows of one trip in one file (one with a null), and a trip loaded at a null time.
    rows = [
        (1, "B1", "M", 30, "001", "01/01/2024", "08:00:00", "002", "01/01/2024", "08:10:00", "2024-01.csv", jan),
        (1, "B1", "M", 30, "001", "01/01/2024", "08:00:00", "002", "01/01/2024", "08:10:00", "2024-01.csv", jan),
        (2, "B2", "F", 41, "003", "02/01/2024", "09:00:00", "004", None, None, "2024-01.csv", jan),
        (2, "B2", "F", 41, "003", "02/01/2024", "09:00:00", "004", "02/01/2024", "09:25:00", "2024-02.csv", feb),
        (3, "B3", None, 22, "005", "03/01/2024", "10:00:00", "006", "03/01/2024", "10:05:00", "2024-02.csv", feb),
        (3, "B3", "F", 22, "005", "03/01/2024", "10:00:00", "006", "03/01/2024", "10:05:00", "2024-02.csv", feb),
        (4, "B4", "M", None, "007", "04/01/2024", "11:00:00", "008", "04/01/2024", "11:30:00", "2024-02.csv", None),
        (4, "B9", "M", 50, "007", "04/01/2024", "11:00:00", "008", "04/01/2024", "11:30:00", "2024-01.csv", jan),
    ]
    raw = spark.createDataFrame(rows, BIKE_TRIPS)

    def order_key(row):
        # Spark orders nulls first ascending, so a present value beats a null under max.
        at = TRIP_FIELDS.index("loaded_at")
        return tuple((value is not None, value) for value in row[at:] + row[1:at])

    expected = {}
    for row in rows:
        if row[0] not in expected or order_key(row) > order_key(expected[row[0]]):
            expected[row[0]] = row
    got = {r["trip_id"]: tuple(r[c] for c in TRIP_FIELDS) for r in latest_trips(raw).collect()}
    assert got == expected
    assert got[2][TRIP_FIELDS.index("arrival_time")] == "09:25:00"
    assert got[3][TRIP_FIELDS.index("user_gender")] == "F"
    assert got[4][TRIP_FIELDS.index("bike_id")] == "B9"

    narrow = latest_trips(raw, ["bike_id", "loaded_at"]).collect()
    assert narrow[0].__fields__ == ["trip_id", "bike_id", "loaded_at"]
    assert {r["trip_id"]: r["bike_id"] for r in narrow} == {k: v[1] for k, v in expected.items()}
