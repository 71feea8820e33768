"""Physical plans: no cartesian products, pruned and pushed-down scans, no one-task windows on raw rows."""

from __future__ import annotations

import contextlib
import io

from rodada.plans import accidents, stations, trips
from rodada.operators.filters import filter_time_range
from rodada.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_radius_join_is_an_equi_join(spark, sf001):
    plan = plan_of(stations.station_radius_pairs(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "Join Inner" in plan or "HashJoin" in plan or "SortMergeJoin" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(accidents.accident_hour_counts(spark, sf001))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("hora" in line and "observacio" not in line for line in schema_lines)


def test_time_filter_reaches_the_scan(spark, sf001, scratch_dir):
    import os

    series = trips.hourly_demand_series(spark, sf001)
    path = os.path.join(scratch_dir, "series")
    series.write.parquet(path)
    plan = plan_of(filter_time_range(spark.read.parquet(path), "ts", start="2024-01-01"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_shares_use_no_global_window_over_rows(spark, sf001):
    plan = plan_of(accidents.accident_hospital_counts(spark, sf001))
    assert "Window" not in plan


def test_trip_dedup_partial_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_of(trips.hourly_demand_series(spark, sf001))
    assert "partial_max" in plan


def test_region_report_aggregates_before_joining(spark, sf001):
    plan = plan_of(accidents.accident_region_report(spark, sf001))
    assert "partial_count" in plan
    assert read_table(spark, sf001, "boroughs").count() == 16


def test_trips_are_dealt_out_before_they_are_sorted(spark, sf001):
    plan = trips.latest_trips(trips.raw_trips(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    # The plan lists the scan last, so the sort must stand above the shuffle.
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange hashpartitioning(trip_id"):]


def test_a_long_history_is_dealt_to_more_tasks(spark, sf001, monkeypatch):
    raw = trips.raw_trips(spark, sf001)
    expected = {tuple(row) for row in trips.latest_trips(raw).collect()}
    monkeypatch.setattr(trips, "TRIPS_PER_TASK", raw.count() // 40)
    latest = trips.latest_trips(raw)
    assert latest.rdd.getNumPartitions() >= 40
    assert {tuple(row) for row in latest.collect()} == expected


def test_shares_of_a_long_history_are_not_merged(spark, sf001, monkeypatch):
    raw = trips.raw_trips(spark, sf001)
    monkeypatch.setattr(trips, "TRIPS_PER_TASK", raw.count() // 40)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        assert trips.latest_trips(raw).rdd.getNumPartitions() >= 40
    finally:
        spark.conf.set(key, before)


def test_box_stats_of_durations_read_the_trip_log_once(spark, sf001):
    assert "trip_id" not in trips.trip_duration_box_stats(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_trips_meet_stations_without_a_shuffle_by_station(spark, sf001):
    """Also when the feed's history is too large for Spark to broadcast the stations by itself."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        valid = plan_of(trips.trip_log_ingest(spark, sf001))
        measured = plan_of(trips.trip_distances(spark, sf001))
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin" not in valid + measured
