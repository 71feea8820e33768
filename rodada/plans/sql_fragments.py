"""DuckDB expressions shared by the reference SQL of the jobs.

Each job module states, beside its Spark code, a plain SQL version of what it
returns; the test suite runs that SQL in DuckDB over the same Parquet tables
and compares. These helpers keep the shared pieces (rounding, text repair,
clock parsing) written once.
"""

from __future__ import annotations


def round2(expr: str) -> str:
    """Round a double half-to-even to 2 places, the way NumPy (and the Spark jobs) do."""
    return f"(round_even(({expr}) * 100.0, 0) / 100.0)"


def pct(part: str, whole: str) -> str:
    """``100 * part / whole`` as a double, null when the whole is 0."""
    return f"(CAST({part} AS DOUBLE) * 100.0 / NULLIF(CAST({whole} AS DOUBLE), 0))"


def _mojibake_pairs() -> list[tuple[str, str]]:
    """Each Latin-1 letter and symbol (U+00A0-U+00FF) with its UTF-8 bytes read as Windows-1252."""
    pairs = []
    for code in range(0xA0, 0x100):
        ch = chr(code)
        try:
            garbled = ch.encode("utf-8").decode("cp1252")
        except UnicodeDecodeError:
            continue
        pairs.append((garbled, ch))
    return pairs


def repair(expr: str) -> str:
    """Undo UTF-8-read-as-Windows-1252 text by replacing each garbled pair."""
    out = expr
    for garbled, ch in _mojibake_pairs():
        g = garbled.replace("'", "''")
        out = f"replace({out}, '{g}', '{ch}')"
    return out


def clean_text(expr: str) -> str:
    """Repair, strip accents and trim, as the Spark ``clean_text`` does."""
    return f"trim(strip_accents({repair(expr)}))"


def match_key(expr: str) -> str:
    return f"upper(trim(strip_accents({expr})))"


_HM = r"'^\s*([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\s*$'"


def clock_hour(expr: str) -> str:
    """Hour 0-23 of ``H:mm`` text, null when it does not parse."""
    h = f"TRY_CAST(NULLIF(regexp_extract({expr}, {_HM}, 1), '') AS INTEGER)"
    m = f"TRY_CAST(NULLIF(regexp_extract({expr}, {_HM}, 2), '') AS INTEGER)"
    return f"(CASE WHEN {h} BETWEEN 0 AND 23 AND {m} BETWEEN 0 AND 59 THEN {h} END)"


def digits_to_long(expr: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({expr}), '^[0-9]{{1,18}}$') THEN CAST(trim({expr}) AS BIGINT) END)"


def trip_ts(date_expr: str, time_expr: str) -> str:
    """``dd/MM/yyyy`` plus ``H:mm:ss`` as a timestamp."""
    return f"try_strptime({date_expr} || ' ' || {time_expr}, '%d/%m/%Y %H:%M:%S')"


LATEST_TRIPS = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trip_id
      ORDER BY loaded_at DESC, bike_id DESC, user_gender DESC NULLS LAST, user_age DESC NULLS LAST,
               origin_station DESC, departure_date DESC, departure_time DESC,
               destination_station DESC NULLS LAST, arrival_date DESC NULLS LAST,
               arrival_time DESC NULLS LAST, source_file DESC) AS rn
    FROM bike_trips) WHERE rn = 1
)"""




CURRENT_STATIONS = """
entries AS (
  SELECT f.snapshot_id, f.last_updated, s.station_id, s.short_name, s.name, s.lat, s.lon, s.capacity
  FROM (SELECT snapshot_id, last_updated, unnest(data.stations) AS s FROM station_feed) f
  WHERE s IS NOT NULL
),
current_stations AS (
  SELECT e.short_name,
         CASE WHEN regexp_matches(trim(u.station_id), '^[0-9]{1,18}$') THEN CAST(trim(u.station_id) AS BIGINT) END
           AS station_id,
         trim(u.name) AS name, u.lat, u.lon, u.capacity,
         e.first_seen, e.last_seen, e.n_snapshots
  FROM (
    SELECT short_name, min(last_updated) AS first_seen, max(last_updated) AS last_seen,
           count(DISTINCT snapshot_id) AS n_snapshots
    FROM entries WHERE short_name IS NOT NULL GROUP BY short_name) e
  JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY short_name
                                   ORDER BY last_updated DESC, snapshot_id DESC, station_id DESC,
                                            name DESC, lat DESC, lon DESC, capacity DESC) AS rn
      FROM entries WHERE short_name IS NOT NULL AND lat <> 0 AND lon <> 0) WHERE rn = 1) u
  ON e.short_name = u.short_name
)"""


def great_circle_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Spherical law of cosines with R = 6370 km, clamped and rounded half-to-even to 2 places."""
    cos = (
        f"sin(radians({lat1})) * sin(radians({lat2})) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* cos(radians({lon2}) - radians({lon1}))"
    )
    clamped = f"CASE WHEN ({cos}) > 1.0 THEN 1.0 WHEN ({cos}) < -1.0 THEN -1.0 ELSE ({cos}) END"
    return round2(f"acos({clamped}) * 6370.0")


def auto_histogram_sql(values: str) -> str:
    """DuckDB version of the automatic nice-step histogram over a ``v`` column."""
    return f"""
vals AS ({values}),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
s AS (
  SELECT CASE WHEN hi - lo <= 0 THEN 1.0 ELSE list_min(list_filter(
    flatten(list_transform(range(CAST(floor(log10((hi - lo) / 10.0)) AS INTEGER) - 1,
                                 CAST(floor(log10((hi - lo) / 10.0)) AS INTEGER) + 3),
                           lambda k: [1.0 * pow(10.0, k), 2.0 * pow(10.0, k), 5.0 * pow(10.0, k)])),
    lambda st: floor(hi / st) - floor(lo / st) + 1 <= 10)) END AS step FROM b
),
binned AS (SELECT floor(v / (SELECT step FROM s)) AS bin FROM vals)
SELECT bin * (SELECT step FROM s) AS bin_start, bin * (SELECT step FROM s) + (SELECT step FROM s) AS bin_end,
       count(*) AS n
FROM binned GROUP BY bin"""


# Area-weighted centroid per borough polygon (shells add, holes subtract), as a CTE named centroids.
POLYGON_CENTROIDS = """
rings AS (
  SELECT cvegeo, ri, ring, len(ring) AS n FROM (
    SELECT cvegeo, unnest(poly) AS ring, generate_subscripts(poly, 1) AS ri FROM (
      SELECT cvegeo, unnest(coordinates) AS poly FROM boroughs))
  WHERE len(ring) >= 3
),
ring_sums AS (
  SELECT cvegeo, ri, x0, y0,
    list_sum(list_transform(range(1, n + 1), lambda i:
      (ring[i][1] - x0) * (ring[i % n + 1][2] - y0) - (ring[i % n + 1][1] - x0) * (ring[i][2] - y0))) AS a2,
    list_sum(list_transform(range(1, n + 1), lambda i:
      ((ring[i][1] - x0) + (ring[i % n + 1][1] - x0)) *
      ((ring[i][1] - x0) * (ring[i % n + 1][2] - y0) - (ring[i % n + 1][1] - x0) * (ring[i][2] - y0)))) AS mx,
    list_sum(list_transform(range(1, n + 1), lambda i:
      ((ring[i][2] - y0) + (ring[i % n + 1][2] - y0)) *
      ((ring[i][1] - x0) * (ring[i % n + 1][2] - y0) - (ring[i % n + 1][1] - x0) * (ring[i][2] - y0)))) AS my
  FROM (SELECT *, ring[1][1] AS x0, ring[1][2] AS y0 FROM rings)
),
weighted AS (
  SELECT cvegeo, abs(a2) / 2.0 * CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS w,
         x0 + mx / (a2 * 3.0) AS cx, y0 + my / (a2 * 3.0) AS cy
  FROM ring_sums
),
centroids AS (
  SELECT cvegeo, sum(w) AS area, sum(w * cx) / sum(w) AS centroid_lon, sum(w * cy) / sum(w) AS centroid_lat
  FROM weighted GROUP BY cvegeo
)"""
