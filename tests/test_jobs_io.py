"""Production entry points end to end: raw deliveries in, Parquet tables out.

All input files are written by the tests from made-up rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rodada.plans import accidents, stations, survey, trips
from rodada.sources.tables import BIKE_TRIPS, CYCLIST_ACCIDENTS, STATION_FEED
from test_sources import write_dbf

BOROUGHS = {
    "type": "FeatureCollection",
    "features": [
        {"type": "Feature", "properties": {"CVEGEO": "09002", "NOMGEO": "Álamo Viejo"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"CVEGEO": "09006", "NOMGEO": "Lomas de Peñón"},
         "geometry": {"type": "MultiPolygon",
                      "coordinates": [[[[2, 2], [3, 2], [3, 3], [2, 2]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
    ],
}

ACCIDENT_FIELDS = [("ID", "N", 8, 0), ("NO_FOLIO", "C", 20, 0), ("FECHA_EVEN", "C", 10, 0), ("HORA", "C", 5, 0),
                   ("ALCALDIA", "C", 30, 0), ("EDAD_LESIO", "C", 3, 0), ("DIA", "C", 12, 0),
                   ("HOSPITAL", "C", 40, 0), ("COORDENADA", "N", 12, 6), ("COORDENA_1", "N", 12, 6)]


def _boroughs(folder: str) -> str:
    path = os.path.join(folder, "boroughs.geojson")
    with open(path, "w") as fh:
        json.dump(BOROUGHS, fh)
    return path


def test_accident_ingest_from_dbase(spark, scratch_dir):
    dbf = os.path.join(scratch_dir, "dbf")
    os.makedirs(dbf)
    # Made-up records; one weekday name is deliberately garbled (UTF-8 read as Windows-1252).
    write_dbf(os.path.join(dbf, "acc.dbf"), ACCIDENT_FIELDS, [
        (False, ["1", "F1", "2024-01-05", "7:05", " ALAMO VIEJO", "34", "miÃ©rcoles", "", "-99.1", "19.4"]),
        (False, ["2", "F2", "2023-12-31", "23:59", "LOMAS DE PENON", "SD", "sábado", "CRUZ VERDE", "0", "19.4"]),
        (False, ["3", "F3", "2023-12-31", "10:00", "", "", "lunes", "", "", ""]),
    ])
    out = os.path.join(scratch_dir, "typed")
    rows = {r.accident_id: r for r in accidents.run_accident_ingest(spark, dbf, _boroughs(scratch_dir), out).collect()}
    assert rows[1].borough == "Álamo Viejo" and rows[1].age == 34 and rows[1].weekday == "miercoles"
    assert rows[1].event_hour == 7 and rows[1].lat == 19.4
    assert rows[2].borough == "Lomas de Peñón" and rows[2].age is None and rows[2].lon is None
    assert rows[3].borough is None
    assert len(CYCLIST_ACCIDENTS.fields) == 42


def test_accident_ingest_fails_on_unknown_borough(spark, scratch_dir):
    dbf = os.path.join(scratch_dir, "dbf")
    os.makedirs(dbf)
    write_dbf(os.path.join(dbf, "acc.dbf"), ACCIDENT_FIELDS, [
        (False, ["1", "F1", "2024-01-05", "7:05", "ATLANTIDA", "34", "lunes", "", "-99.1", "19.4"]),
    ])
    with pytest.raises(Exception, match="unknown borough"):
        accidents.run_accident_ingest(spark, dbf, _boroughs(scratch_dir), os.path.join(scratch_dir, "typed"))
    known = accidents.run_accident_ingest(
        spark, dbf, _boroughs(scratch_dir), os.path.join(scratch_dir, "aliased"), aliases={"ATLANTIDA": "ALAMO VIEJO"}
    )
    assert [r.borough for r in known.collect()] == ["Álamo Viejo"]


def _trip_files(folder: str) -> None:
    os.makedirs(folder)
    names = [f.name for f in BIKE_TRIPS.fields if f.name not in ("source_file", "loaded_at")]

    def lines(*rows):
        return "\n".join([",".join(names), *(",".join(str(t.get(n, "")) for n in names) for t in rows)]) + "\n"

    def trip(number, day, ended=True):
        start = {"trip_id": number, "bike_id": "a", "user_gender": "M", "user_age": 30, "origin_station": "1",
                 "departure_date": day, "departure_time": "08:00:00"}
        end = {"destination_station": "2", "arrival_date": day, "arrival_time": "08:20:00"}
        return start | (end if ended else {})

    raw = tmp_path / "raw"
    raw.mkdir()
    (raw / "trips_2023-01.csv").write_text(lines(trip(1, "02/01/2023", ended=False), trip(2, "03/01/2023")))
    out, held = str(tmp_path / "trips"), str(tmp_path / "quarantine")
    trips.run_trip_log_ingest(spark, str(raw), feed, out, held)
    later = raw / "trips_2023-02.csv"
    later.write_text(lines(trip(1, "02/01/2023"), trip(2, "04/01/2023")))
    os.utime(later, (later.stat().st_atime, later.stat().st_mtime + 60))
    trips.run_trip_log_ingest(spark, str(raw), feed, out, held, mode="overwrite")
    kept = spark.read.parquet(out).select("trip_id", F.col("departure_date").cast("string")).collect()
    assert sorted(map(tuple, kept)) == [(1, "2023-01-02"), (2, "2023-01-04")]
    assert not any(f.name.endswith(".parquet") for f in (tmp_path / "quarantine").rglob("*"))


def test_long_codes_lose_only_their_leading_zeros(spark):
    from rodada.functions.text import digits_to_long

    row = spark.range(1).select(digits_to_long(F.lit("0" * 20 + "64")).alias("a"), digits_to_long(F.lit("9" * 30)).alias("b")).first()
    assert tuple(row) == (64, None)
