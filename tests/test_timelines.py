"""Jobs over time on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rodada.plans import timelines
from rodada.plans.trips import latest_trips, typed_trips
from rodada.sources.tables import BIKE_TRIPS, STATION_FEED

DAY = [dt.datetime(2023, 1, d) for d in range(1, 29)]


def entry(name="Plaza", lat=1.0, lon=2.0, capacity=10, code="7"):
    return (code, code, name, lat, lon, capacity, None, None)


def test_station_periods_have_no_gaps(spark):
    feed = [
        [entry()], [entry(" Plaza ")], [], [entry(lat=0.0, capacity=99)], [entry(lon=None, capacity=99)], [entry()],  # one period
        [entry(capacity=None)], [entry(capacity=None)], [entry()], [entry(lat=1.5), entry(code="8")], [entry(code="8"), entry(lat=1.5)],
    ]
    rows = [(i, DAY[i], 1, "v", (stations,)) for i, stations in enumerate(feed)] + [(90, DAY[20], 1, "v", (None,))]
    random.Random(1).shuffle(rows)
    found = {(r.short_name, r.version): r for r in timelines.station_versions(spark.createDataFrame(rows, STATION_FEED).repartition(3)).collect()}
    assert {k: (r.name, r.lat, r.capacity, r.valid_from, r.valid_to, r.n_snapshots) for k, r in found.items()} == {
        ("7", 1): ("Plaza", 1.0, 10, DAY[0], DAY[6], 3),
        ("7", 2): ("Plaza", 1.0, None, DAY[6], DAY[8], 2),
        ("7", 3): ("Plaza", 1.0, 10, DAY[8], DAY[9], 1),
        ("7", 4): ("Plaza", 1.5, 10, DAY[9], None, 2),
        ("8", 1): ("Plaza", 1.0, 10, DAY[9], None, 2),
    }


def trip(i, bike, start, day, end=None, arrived=None, loaded=0):
    return (i, bike, "M", 30, start, f"{day:02d}/01/2023", "8:00:00", end, arrived and f"{arrived:02d}/01/2023", arrived and "09:00:00", "f", DAY[loaded])


def test_moves_between_trips(spark):
    trips = [
        trip(1, "a", "064", 1, "2", 1), trip(2, "a", "002", 2, "3", 2), trip(3, "a", "5", 3, "6", 5),  # moved from 3 to 5
        trip(4, "a", "7", 4), trip(5, "a", "9", 6, "1", 6), trip(6, "a", "TALLER", 7, "1", 7), trip(7, "a", "2", 8, "1", 8),
        trip(8, "b", "1", 1, "4", 1), trip(9, "b", "4", 1, "5", 1), trip(10, "A", "1", 9, "2", 9),
    ]
    again = [trips[0], trip(2, "a", "2", 2, "3", 2, loaded=3), trip(8, "b", "1", 1, "9", 1, loaded=4)]
    latest = latest_trips(spark.createDataFrame(trips + again, BIKE_TRIPS))
    found = timelines.moves_between_trips(typed_trips(latest)).orderBy("trip_id").collect()
    hours = lambda h: h * 3600
    assert [(r.trip_id, r.bike_id, r.from_id, r.to_id, r.gap_s) for r in found] == [
        (3, "a", 3, 5, hours(23)), (4, "a", 6, 7, hours(-25)), (7, "a", 1, 2, hours(23)), (9, "b", 9, 4, hours(-1)),
    ]


def test_daily_forecast_knows_nothing_of_the_days_it_foresees(spark):
    """Made-up stations: one busy on weekdays, one quiet, one that has no trips at all."""
    rng = random.Random(2)
    start = dt.date(2023, 3, 1)
    rows = []
    for i in range(340):
        day = start + dt.timedelta(days=i)
        rows += [(("07", "8")[k], day.strftime("%d/%m/%Y")) for k, n in enumerate((9 * (day.weekday() < 5) + rng.randrange(3), rng.random() < 0.1)) for _ in range(n)]
    stations = spark.createDataFrame([("7",), ("008",), ("9",)], "short_name string")

    def run(trips):
        return timelines.forecast_days(timelines.daily_departures(spark.createDataFrame(trips, "origin_station string, departure_date string"), stations)).collect()

    found = run(rows)
    last = rows[-1][1]
    assert len(found) == 3 * ((dt.datetime.strptime(last, "%d/%m/%Y") - dt.datetime(2024, 1, 1)).days + 1) and min(r.date for r in found) == dt.date(2024, 1, 1)
    busy = [r for r in found if r.short_name == "7"]
    assert sum(abs(r.n_trips - r.prediction) for r in busy) / len(busy) < 1.5
    assert {(r.n_trips, r.prediction) for r in found if r.short_name == "9"} == {(0, 0.0)} and all(r.prediction >= 0 for r in found)
    changed = run([r for r in rows if not r[1].endswith("2024")] + [("8", "03/01/2024")] * 50 + [("9", last)])
    assert {(r.short_name, r.date): r.prediction for r in found} == {(r.short_name, r.date): r.prediction for r in changed}


def test_history_ends_with_the_current_stations(spark, sf0001):
    last = timelines.station_history(spark, sf0001).where("valid_to IS NULL").select("short_name", "name", "lat", "lon", "capacity")
    from rodada.plans.stations import station_current_merge

    current = station_current_merge(spark, sf0001).select(last.columns)
    assert last.exceptAll(current).count() == 0 and current.exceptAll(last).count() == 0


def test_written_history_is_read_back(spark, sf0001, scratch_dir):
    timelines.run_station_history(spark, sf0001, f"{scratch_dir}/history")
    assert spark.read.parquet(f"{scratch_dir}/history").where(F.col("version") == 1).count() > 0


def test_fill_levels_equal_a_count_at_every_minute(spark):
    rng = random.Random(5)
    start, trips = dt.datetime(2023, 1, 30, 20), []
    for i in range(160):
        left = start + dt.timedelta(minutes=rng.randrange(5 * 1440))
        came = left + dt.timedelta(minutes=rng.randrange(-30, 600)) if rng.random() < 0.9 else None
        trips.append((i, f"b{rng.randrange(12)}", left, came, rng.choice([1, 1, 2, 9, None])))
    first, last = min(t[2] for t in trips), max(t[2] for t in trips)
    stays = []
    for bike in {t[1] for t in trips}:
        own = sorted((t for t in trips if t[1] == bike), key=lambda t: (t[2], t[0]))
        for t, after in zip(own, [*(n[2] for n in own[1:]), last]):
            if t[3]:
                stays.append((t[4], max(t[2], t[3]), after))
    want = {}
    for code, sid, capacity in [("001", 1, 3), ("2", 2, None), ("3", 3, 5)]:
        now = first
        while now < last:
            bikes = sum(s == sid and a <= now < b for s, a, b in stays)
            want.setdefault((code, now.date().replace(day=1)), []).append((bikes, capacity))
            now += dt.timedelta(minutes=1)
    rows = spark.createDataFrame(trips, "trip_id long, bike_id string, departed_at timestamp_ntz, arrived_at timestamp_ntz, destination_id long")
    stations = spark.createDataFrame([("001", 3), ("2", None), ("3", 5)], "short_name string, capacity int")
    found = {(r.short_name, r.month): r for r in timelines.fill_levels(rows, stations).collect()}
    assert found.keys() == want.keys() and len(found) == 6
    for key, minutes in want.items():
        row, bikes = found[key], [n for n, _ in minutes]
        assert abs(row.mean_bikes - sum(bikes) / len(bikes)) < 1e-9
        assert (row.max_bikes, row.empty_s) == (max(bikes), 60 * bikes.count(0))
        assert row.full_s == (None if minutes[0][1] is None else 60 * sum(n >= c for n, c in minutes))
    assert timelines.fill_levels(rows.limit(0), stations).count() == 0
