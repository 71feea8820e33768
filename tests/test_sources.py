"""Sources: dBase ingest, GeoJSON regions, CSV with declared schemas, feed JSON and flattening.

Every file here is written by the test itself from made-up rows.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import struct

from pyspark.sql import types as T

from rodada.sources.csv import read_csv_table, read_trip_files
from rodada.sources.dbase import read_dbase
from rodada.sources.feed import flatten_records, read_station_feed, station_records
from rodada.sources.geojson import read_geojson_regions


def write_dbf(path: str, fields: list[tuple[str, str, int, int]], rows: list[tuple[bool, list[str]]]) -> None:
    """A minimal dBase III file; each row is (deleted, field texts), encoded as Windows-1252."""
    record_len = 1 + sum(f[2] for f in fields)
    header_len = 32 + 32 * len(fields) + 1
    out = bytearray()
    out += struct.pack("<BBBBIHH20x", 3, 124, 1, 1, len(rows), header_len, record_len)
    for name, ftype, length, decimals in fields:
        out += struct.pack("<11sc4xBB14x", name.encode("ascii"), ftype.encode("ascii"), length, decimals)
    out += b"\r"
    for deleted, values in rows:
        out += b"*" if deleted else b" "
        for (name, ftype, length, _), value in zip(fields, values):
            raw = value.encode("cp1252")
            out += raw.rjust(length) if ftype == "N" else raw.ljust(length)
    out += b"\x1a"
    with open(path, "wb") as fh:
        fh.write(bytes(out))


def test_dbase_round_trip(spark, scratch_dir):
    fields = [("ID", "N", 6, 0), ("NOMBRE", "C", 20, 0), ("LONG_KM", "N", 8, 3), ("FECHA", "D", 8, 0)]
    rows = [
        (False, ["1", "Peñón Ñuñoa", "1.250", "20240105"]),
        (True, ["2", "borrado", "9.000", "20240106"]),
        (False, ["3", "Miércoles", "", "        "]),
        (False, ["4", "", "0.000", "20231231"]),
    ]
    os.makedirs(os.path.join(scratch_dir, "dbf"))
    write_dbf(os.path.join(scratch_dir, "dbf", "a.dbf"), fields, rows)
    write_dbf(os.path.join(scratch_dir, "dbf", "b.dbf"), fields, [(False, ["5", "Sábado", "2.5", "20220101"])])
    schema = T.StructType(
        [
            T.StructField("ID", T.LongType()),
            T.StructField("nombre", T.StringType()),
            T.StructField("LONG_KM", T.DoubleType()),
            T.StructField("FECHA", T.DateType()),
            T.StructField("MISSING", T.StringType()),
        ]
    )
    got = sorted(read_dbase(spark, os.path.join(scratch_dir, "dbf"), schema).collect(), key=lambda r: r.ID)
    assert [tuple(r) for r in got] == [
        (1, "Peñón Ñuñoa", 1.25, dt.date(2024, 1, 5), None),
        (3, "Miércoles", None, None, None),
        (4, None, 0.0, dt.date(2023, 12, 31), None),
        (5, "Sábado", 2.5, dt.date(2022, 1, 1), None),
    ]


def test_geojson_polygon_and_multipolygon_share_one_layout(spark, scratch_dir):
    square = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"CVEGEO": "01", "NOMGEO": "Uno"},
             "geometry": {"type": "Polygon", "coordinates": square}},
            {"type": "Feature", "properties": {"CVEGEO": "02", "NOMGEO": "Dos"},
             "geometry": {"type": "MultiPolygon", "coordinates": [square, [[[10, 10], [11, 10], [11, 11], [10, 10]]]]}},
        ],
    }
    path = os.path.join(scratch_dir, "regions.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    regions = read_geojson_regions(spark, path, {"cvegeo": "CVEGEO", "nomgeo": "NOMGEO"})
    rows = {r.cvegeo: r for r in regions.collect()}
    assert rows["01"].geometry_type == "Polygon"
    assert len(rows["01"].coordinates) == 1 and len(rows["01"].coordinates[0]) == 2
    assert len(rows["02"].coordinates) == 2

    from rodada.operators.geo import polygon_centroids

    c = {r.cvegeo: r for r in polygon_centroids(regions, ["cvegeo"]).collect()}
    assert abs(c["01"].centroid_lon - 2.0333333) < 1e-6 and abs(c["01"].centroid_lat - 2.0333333) < 1e-6
    assert abs(c["01"].area - 15.0) < 1e-12
    assert abs(c["02"].area - 15.5) < 1e-12


def test_csv_declared_schema_nulls_tokens_and_keeps_quoted_commas(spark, scratch_dir):
    path = os.path.join(scratch_dir, "totals.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write('alcaldia,numero,share\n"Álamo Viejo","1,524",0.5\nNA,12,NA\n"Cerro Azul",,1e0\n')
    schema = T.StructType(
        [T.StructField("alcaldia", T.StringType()), T.StructField("numero", T.StringType()),
         T.StructField("share", T.DoubleType())]
    )
    rows = read_csv_table(spark, path, schema).collect()
    assert [tuple(r) for r in rows] == [("Álamo Viejo", "1,524", 0.5), (None, "12", None), ("Cerro Azul", None, 1.0)]


def test_trip_files_take_name_and_time_of_their_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "trips")
    os.makedirs(folder)
    header = "trip_id,bike_id,user_gender,user_age,origin_station,departure_date,departure_time," \
             "destination_station,arrival_date,arrival_time\n"
    with open(os.path.join(folder, "trips_2024-01.csv"), "w") as fh:
        fh.write(header + "1,10,M,30,064,01/01/2024,7:05:09,64,01/01/2024,07:15:00\n")
    os.utime(os.path.join(folder, "trips_2024-01.csv"), (1706940000, 1706940000))
    rows = read_trip_files(spark, folder).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.trip_id == 1 and r.origin_station == "064" and r.source_file == "trips_2024-01.csv"
    assert r.loaded_at == dt.datetime(2024, 2, 3, 6, 0)


def test_feed_json_snapshots_flatten(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    for i, stations in enumerate([[("1", "001", 19.4, -99.1)], [("1", "001", 19.5, -99.2), ("2", "002", 0.0, 0.0)]]):
        doc = {
            "last_updated": 1700000000 + i * 60, "ttl": 60, "version": "2.3",
            "data": {"stations": [
                {"station_id": s, "short_name": n, "name": f"Calle {n} ", "lat": la, "lon": lo, "capacity": 10,
                 "rental_methods": ["KEY"], "region_id": "1"} for s, n, la, lo in stations]},
        }
        with open(os.path.join(folder, f"snap-{i}.json"), "w") as fh:
            json.dump(doc, fh)
    feed = read_station_feed(spark, folder)
    assert feed.count() == 2
    assert station_records(feed).count() == 3
    from rodada.plans.stations import current_stations, flatten_feed

    assert flatten_feed(feed).count() == 2
    cur = {r.short_name: r for r in current_stations(feed).collect()}
    assert set(cur) == {"001"}
    assert cur["001"].lat == 19.5 and cur["001"].name == "Calle 001" and cur["001"].n_snapshots == 2


def test_flatten_records_dots_nested_names(spark):
    df = spark.createDataFrame([((1, (2, "x")), [1, 2])], "a struct<b:int, c:struct<d:int, e:string>>, arr array<int>")
    flat = flatten_records(df)
    assert flat.columns == ["a.b", "a.c.d", "a.c.e", "arr"]
    assert tuple(flat.first()) == (1, 2, "x", [1, 2])
