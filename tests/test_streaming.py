"""Streaming jobs over files the tests land themselves (made-up trips and snapshots)."""

from __future__ import annotations

import datetime as dt
import os
import time

from compare import assert_same_rows
from rodada.plans.stations import current_stations
from rodada.plans.trips import hourly_series, latest_trips
from rodada.sources.tables import BIKE_TRIPS, STATION_FEED
from rodada.streaming import feed as feed_stream
from rodada.streaming import trips as trip_stream


def _land(spark, rows, schema, folder, stamp):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.endswith(".parquet") and os.path.getmtime(path) > stamp - 5:
            os.utime(path, (stamp, stamp))


def _trip(trip_id, dep_time, dest, arr_time, source, loaded):
    return (trip_id, "b1", "F", 30, "001", "01/01/2024", dep_time, dest, "01/01/2024" if arr_time else None, arr_time,
            source, loaded)


def test_trip_upserts_follow_the_latest_delivery_across_restarts(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "state")
    jan, feb = dt.datetime(2024, 2, 3), dt.datetime(2024, 3, 3)
    first = [_trip(1, "7:05:00", "002", "7:20:00", "trips_2024-01.csv", jan),
             _trip(1, "7:05:00", "002", "7:20:00", "trips_2024-01.csv", jan),
             _trip(2, "8:00:00", None, None, "trips_2024-01.csv", jan)]
    later = [_trip(2, "8:00:00", "003", "8:30:00", "trips_2024-02.csv", feb),
             _trip(3, "9:00:00", "001", "9:10:00", "trips_2024-02.csv", feb)]
    now = time.time()
    _land(spark, first, BIKE_TRIPS, landing, now - 100)
    trip_stream.upsert_trip_files(spark, landing, out)
    _land(spark, later, BIKE_TRIPS, landing, now - 50)
    trip_stream.upsert_trip_files(spark, landing, out)

    dedup = {r.trip_id: r for r in trip_stream.dedup_result(spark, out).collect()}
    assert (dedup[1].n_deliveries, dedup[1].n_files) == (2, 1)
    assert (dedup[2].n_deliveries, dedup[2].n_files, dedup[2].source_file) == (2, 2, "trips_2024-02.csv")
    activity = {r.station_id: (r.departures, r.arrivals) for r in trip_stream.station_activity_result(spark, out).collect()}
    assert activity == {1: (3, 1), 2: (0, 1), 3: (0, 1)}
    batch = spark.createDataFrame(first + later, BIKE_TRIPS)
    assert_same_rows(trip_stream.hourly_counts_result(spark, out).collect(), hourly_series(latest_trips(batch)).collect())


def test_trip_state_is_kept_on_disk(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "on-disk")
    settings = {key: spark.conf.get(key, None) for key in trip_stream.STATE_ON_DISK}
    rows = [_trip(1, "7:05:00", "002", "7:20:00", "trips_2024-01.csv", dt.datetime(2024, 2, 3))]
    _land(spark, rows, BIKE_TRIPS, landing, time.time() - 100)
    trip_stream.upsert_trip_files(spark, landing, out)
    kept = [name for _, _, names in os.walk(os.path.join(out, "_checkpoint", "state")) for name in names]
    assert any(name.endswith((".changelog", ".zip")) for name in kept)
    assert settings == {key: spark.conf.get(key, None) for key in trip_stream.STATE_ON_DISK}


def test_station_batches_read_only_the_version_before(spark, scratch_dir):
    """Older versions may be lost without harm, and no snapshot is counted again."""
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "versions")
    now = time.time()
    snaps = [(i, dt.datetime(2024, 1, i), 60, "2.3", ([("1", "001", "Uno", 19.4, -99.1, 10, ["KEY"], "1")],)) for i in (1, 2, 3)]
    for i, snap in enumerate(snaps):
        _land(spark, [snap], STATION_FEED, landing, now - 100 + 20 * i)
        if i == 2:
            for table in ("state", "applied"):
                for name in os.listdir(os.path.join(out, table, "v=0")):
                    with open(os.path.join(out, table, "v=0", name), "wb"):
                        pass  # emptied for the test: a batch that reads this file fails
            _land(spark, [snaps[0]], STATION_FEED, landing, now - 50)
        feed_stream.start_station_state_stream(spark, landing, out, os.path.join(out, "_checkpoint"), 8).awaitTermination()
    assert spark.read.parquet(os.path.join(out, "state", "v=2")).first().n_snapshots == 3


def test_station_stream_keeps_the_latest_usable_entry(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stations")

    def snap(sid, when, lat, name):
        return (sid, when, 60, "2.3", ([("1", "001", name, lat, -99.1, 10, ["KEY"], "1")],))

    newer = snap(2, dt.datetime(2024, 2, 1), 19.5, "Nueva ")
    older = snap(1, dt.datetime(2024, 1, 1), 19.4, "Vieja")
    broken = snap(3, dt.datetime(2024, 3, 1), 0.0, "Rota")
    now = time.time()
    _land(spark, [newer], STATION_FEED, landing, now - 100)
    feed_stream.upsert_station_snapshots(spark, landing, out)
    # The older snapshot arrives late, then a snapshot with a failed geocode, then a copy of the first.
    _land(spark, [older, broken], STATION_FEED, landing, now - 50)
    _land(spark, [newer], STATION_FEED, landing, now - 10)
    got = feed_stream.upsert_station_snapshots(spark, landing, out).collect()
    want = current_stations(spark.createDataFrame([newer, older, broken], STATION_FEED)).collect()
    assert_same_rows(got, want)
    r = got[0]
    assert (r.lat, r.name, r.n_snapshots, r.first_seen, r.last_seen) == (
        19.5, "Nueva", 3, dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    )
