"""Jobs without a plain-SQL statement, checked by the laws they promise on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import duck
from rodada.plans import demand, lanes, missing_report, stations, trips


@pytest.fixture(scope="module")
def clusters(spark, sf001):
    return stations.station_clustering(spark, sf001).collect()


def test_clustering_laws(spark, sf001, clusters):
    n = stations.station_current_merge(spark, sf001).count()
    assert len(clusters) == n
    k = max(1, round(0.2 * n))
    ids = {r.cluster for r in clusters}
    assert len(ids) <= k
    pts = {r.short_name: r for r in stations.located_stations(spark, sf001).collect()}
    members: dict[int, list] = {}
    for r in clusters:
        members.setdefault(r.cluster, []).append(pts[r.short_name])
    centres = {r.cluster: (r.center_lat, r.center_lon) for r in clusters}
    for c, ms in members.items():
        assert abs(sum(m.lat for m in ms) / len(ms) - centres[c][0]) < 1e-6
        assert abs(sum(m.lon for m in ms) / len(ms) - centres[c][1]) < 1e-6
    for r in clusters:
        p = pts[r.short_name]
        own = (p.lat - r.center_lat) ** 2 + (p.lon - r.center_lon) ** 2
        best = min((p.lat - a) ** 2 + (p.lon - b) ** 2 for a, b in centres.values())
        assert own <= best + 1e-9


def test_peer_counts_laws(spark, sf001):
    rows = stations.cluster_peer_counts(spark, sf001).collect()
    by_cluster = {}
    for r in rows:
        assert r.n_peers + 1 == len(r.members) and r.short_name in r.members
        assert r.members == sorted(r.members)
        by_cluster.setdefault(r.cluster, set()).add(tuple(r.members))
    assert all(len(v) == 1 for v in by_cluster.values())


def test_centroid_distance_laws(spark, sf001):
    rows = stations.cluster_centroid_distances(spark, sf001).collect()
    pts = {r.short_name: r for r in stations.located_stations(spark, sf001).collect()}
    for r in rows:
        p = pts[r.short_name]
        a, b = math.radians(p.lat), math.radians(r.center_lat)
        cos = math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(math.radians(r.center_lon - p.lon))
        d = math.acos(max(-1.0, min(1.0, cos))) * 6370.0
        assert abs(r.distance_km - round(d, 2)) <= 0.01 + 1e-9
        if r.cluster_size == 1:
            assert r.distance_km == 0.0


def test_network_comparison_has_two_groups(spark, sf001):
    r = stations.network_comparison_anova(spark, sf001).first()
    assert r.df_between == 1 and r.df_within == r.n_current + r.n_legacy - 2
    assert r.f_stat is None or (r.f_stat >= 0 and 0 <= r.p_value <= 1)


def test_sketched_distinct_bikes_within_five_percent(spark, sf001):
    got = {r.origin_id: r for r in trips.approx_station_distinct_bikes(spark, sf001).collect()}
    exact = duck(sf001).execute(
        """
        WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC,
                 bike_id DESC, user_gender DESC NULLS LAST, user_age DESC NULLS LAST, origin_station DESC,
                 departure_date DESC, departure_time DESC, destination_station DESC NULLS LAST,
                 arrival_date DESC NULLS LAST, arrival_time DESC NULLS LAST, source_file DESC) rn
               FROM bike_trips) WHERE rn = 1)
        SELECT CAST(trim(origin_station) AS BIGINT) o, count(*) n, count(DISTINCT bike_id) b FROM latest
        WHERE regexp_matches(trim(origin_station), '^[0-9]+$') GROUP BY 1
        """
    ).fetchall()
    assert len(got) == len(exact)
    for o, n, b in exact:
        assert got[o].n_trips == n
        assert abs(got[o].distinct_bikes - b) <= 0.05 * b


def test_sketched_duration_quantiles_within_one_percent_rank(spark, sf001):
    got = trips.approx_trip_duration_quantiles(spark, sf001).collect()
    valid = trips.valid_trips(spark, sf001).select("origin_id", "duration_s").collect()
    per: dict[int, list[int]] = {}
    for r in valid:
        per.setdefault(r.origin_id, []).append(r.duration_s)
    for r in got:
        vals = sorted(per[r.origin_id])
        n = len(vals)
        assert r.n_trips == n and r.p50_s <= r.p90_s
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_forecast_beats_the_mean_and_reports_agree(spark, sf001):
    r = demand.forecast_rmse(spark, sf001).first()
    assert r.rmse < r.baseline_rmse
    preds = demand.demand_forecast(spark, sf001)
    assert preds.where(F.col("prediction").isNull()).count() == 0
    assert preds.count() == r.n_test
    worst = demand.forecast_worst_days(spark, sf001).collect()
    assert [w.rank for w in worst] == list(range(1, len(worst) + 1))
    curve = demand.forecast_training_curve(spark, sf001).collect()
    assert sum(1 for c in curve if c.is_best) == 1
    imp = demand.forecast_feature_importance(spark, sf001).collect()
    assert abs(sum(i.importance for i in imp) - 1.0) < 1e-9 and len(imp) == 6


def test_retrained_forecast_covers_exactly_the_test_hours(spark, sf0001):
    rows = demand.demand_retrain(spark, sf0001).collect()
    assert {r.split for r in rows} == {"train", "valid", "test"} and len({r.ts for r in rows}) == len(rows)
    assert all((r.prediction is not None) == (r.split == "test") for r in rows)
    assert min(r.ts for r in rows).year == 2023 and min(r.ts for r in rows if r.split == "test").month == 12


def test_network_distance_statistics_are_in_order(spark, sf0001):
    rows = {r.network: r for r in stations.network_distance_stats(spark, sf0001).collect()}
    assert set(rows) == {"current", "legacy"} and rows["current"].n == stations.station_current_merge(spark, sf0001).count()
    for r in rows.values():
        assert r.k == max(1, round(0.2 * r.n))
        assert r["min"] <= r.whisker_low <= r.q1 <= r.median <= r.q3 <= r.whisker_high <= r["max"]


def test_filled_table_has_every_incomplete_number_column(spark, odd_dir):
    table = missing_report.accidents(spark, odd_dir).toPandas()
    numbers = table.drop(columns="ID").select_dtypes("float")
    gaps = numbers.isna()
    incomplete = [c for c in numbers if 0 < gaps[c].sum() < len(table)]
    found = missing_report.missing_table_fill(spark, odd_dir).toPandas()
    assert len(found) == len(table) * len(incomplete) and set(found.variable) == set(incomplete) and found.value.notna().all()
    for name, part in found.groupby("variable"):
        mn, mx = numbers[name].min(), numbers[name].max()
        drawn = part.value[part.was_missing]
        assert len(drawn) == gaps[name].sum()
        assert (drawn >= mn - 0.1 * mn - 1.5 * (mx - mn)).all() and (drawn <= mn - 0.1 * mn - 0.75 * (mx - mn)).all()
        assert sorted(part.value[~part.was_missing]) == sorted(numbers[name].dropna())


def test_time_split_labels_every_hour(spark, sf001):
    split = demand.demand_time_split(spark, sf001)
    assert split.count() == trips.hourly_demand_series(spark, sf001).count()
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "valid", "test"}


def test_dummy_fill_ranges_on_the_lane_table(spark, sf001):
    rows = missing_report.missing_dummy_fill(spark, sf001).collect()
    present = [r.value for r in rows if not r.was_missing]
    mn, mx = min(present), max(present)
    lo, hi = mn - 0.1 * mn - 1.5 * (mx - mn), mn - 0.1 * mn - 0.75 * (mx - mn)
    assert all(lo <= r.value < hi for r in rows if r.was_missing)
    assert len(rows) == lanes.lanes(spark, sf001).count()
