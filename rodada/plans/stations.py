"""Station-network jobs: feed flattening, current-station merge, activity, clusters and neighbours.

The live feed is fetched as snapshots, each a nested list of stations. The
current station table keeps, per ``short_name``, the latest entry with a usable
location; every other station job starts from it. The station count is set by
the physical network (hundreds to a few thousand docks), which is why the
station table may be broadcast after its size is checked, while trips are
always aggregated before they meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.functions.geo import great_circle_km
from rodada.functions.text import digits_to_long
from rodada.functions.timefn import parse_dmy_hms
from rodada.operators.clustering import cluster_points
from rodada.operators.geo import map_tiles, mercator_cells, neighbor_counts, radius_pairs
from rodada.operators.stats import anova_oneway, auto_histogram, box_stats
from rodada.plans import sql_fragments as sqlf
from rodada.plans.common import load, write_table
from rodada.plans.trips import STATION_COLUMNS, latest_trips, raw_trips, station_ids

FLAT_COLUMNS = [
    "snapshot_id", "last_updated", "station_id", "short_name", "name", "lat", "lon",
    "capacity", "rental_methods", "region_id",
]

# Share of stations that sets the number of k-means clusters.
CLUSTER_SHARE = 0.2
CLUSTER_SEED = 42
CLUSTER_MAX_ITER = 300
# Neighbour search radius in kilometres.
NEIGHBOR_RADIUS_KM = 0.3
# Heat-map cell side in Web Mercator metres.
HEAT_CELL_M = 500.0
# Zoom level of the marker-cluster tiles.
MARKER_ZOOM = 12


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "station_feed")


def feed_entries(feed_df: DataFrame) -> DataFrame:
    """One row per station entry of every snapshot, snapshot fields attached."""
    exploded = feed_df.select("snapshot_id", "last_updated", F.explode("data.stations").alias("s"))
    return exploded.where(F.col("s").isNotNull()).select(
        "snapshot_id", "last_updated", *[F.col(f"s.{c}").alias(c) for c in FLAT_COLUMNS[2:]]
    )


def flatten_feed(feed_df: DataFrame) -> DataFrame:
    """Flat station rows; entries with a zero longitude are bad geocodes and are dropped."""
    entries = feed_entries(feed_df)
    return entries.where(F.col("lon").isNull() | (F.col("lon") != 0)).select(*FLAT_COLUMNS)


def station_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per station per feed snapshot, zero-longitude entries dropped."""
    return flatten_feed(feed(spark, data_dir))


def run_station_feed_flatten(spark: SparkSession, feed_json: str, output: str) -> None:
    """Read feed JSON files with the declared nested schema and write the flat table."""
    from rodada.sources.feed import read_station_feed

    write_table(flatten_feed(read_station_feed(spark, feed_json)), output)




def station_summary(entries: DataFrame) -> DataFrame:
    """Per ``short_name``: latest usable entry and the span of snapshots listing it.

    The latest usable entry is the ``max`` of a struct led by ``last_updated``,
    taken over usable rows only; all parts are mergeable aggregates, so partial
    aggregation keeps the shuffle at one row per station per partition.
    """
    ok = (F.col("lat") != 0) & (F.col("lon") != 0)
    latest = F.max(
        F.when(ok, F.struct("last_updated", "snapshot_id", "station_id", "name", "lat", "lon", "capacity"))
    )
    return entries.where(F.col("short_name").isNotNull()).groupBy("short_name").agg(
        latest.alias("u"),
        F.min("last_updated").alias("first_seen"),
        F.max("last_updated").alias("last_seen"),
        F.count_distinct("snapshot_id").alias("n_snapshots"),
    )


def current_from_summary(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("u").isNotNull()).select(
        "short_name",
        digits_to_long("u.station_id").alias("station_id"),
        F.regexp_replace("u.name", r"^\s+|\s+$", "").alias("name"),
        F.col("u.lat").alias("lat"),
        F.col("u.lon").alias("lon"),
        F.col("u.capacity").alias("capacity"),
        "first_seen",
        "last_seen",
        F.col("n_snapshots").cast("bigint").alias("n_snapshots"),
    )


def current_stations(feed_df: DataFrame) -> DataFrame:
    """The current station table: one row per station with a usable location."""
    return current_from_summary(station_summary(feed_entries(feed_df)))


def station_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every feed snapshot into the current station table (latest usable entry wins)."""
    return current_stations(feed(spark, data_dir))


def located_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_stations(feed(spark, data_dir)).select("short_name", "lat", "lon", "capacity")


# --- activity -----------------------------------------------------------------------------------


def endpoint_counts(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per integer station id, aggregated before any join."""
    typed = station_ids(trips)
    ends = typed.select(
        F.explode(
            F.array(
                F.struct(F.col("origin_id").alias("sid"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("destination_id").alias("sid"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("sid").isNotNull())
    return ends.groupBy("sid").agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))


def activity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and events for every station, 0 for stations without trips."""
    counts = endpoint_counts(trips)
    st = stations.select("short_name", digits_to_long("short_name").alias("sid"), "lat", "lon", "capacity")
    joined = st.join(counts, "sid", "left")
    dep = F.coalesce(F.col("departures"), F.lit(0)).cast("bigint")
    arr = F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint")
    return joined.select(
        "short_name", dep.alias("departures"), arr.alias("arrivals"), (dep + arr).alias("events"),
        "lat", "lon", "capacity",
    )


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and their sum per current station, with location and capacity."""
    trips = latest_trips(raw_trips(spark, data_dir), STATION_COLUMNS)
    return activity(trips, located_stations(spark, data_dir))


def run_station_activity(spark: SparkSession, data_dir: str, output: str) -> None:
    write_table(station_activity(spark, data_dir), output)


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per station id and calendar day: the daily rebalancing need.

    Each trip contributes a departure on its departure day at its origin and
    an arrival on its arrival day at its destination; the endpoints are
    aggregated with a partial aggregation, so a busy station costs one row per
    partition and day.
    """
    trips = latest_trips(
        raw_trips(spark, data_dir),
        ["origin_station", "destination_station", "departure_date", "departure_time", "arrival_date", "arrival_time"],
    )
    dep = F.to_date(parse_dmy_hms("departure_date", "departure_time"))
    arr = F.to_date(parse_dmy_hms("arrival_date", "arrival_time"))
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(digits_to_long("origin_station").alias("station_id"), dep.alias("date"),
                         F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(digits_to_long("destination_station").alias("station_id"), arr.alias("date"),
                         F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    return ends.groupBy("station_id", "date").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    ).withColumn("net", F.col("arrivals") - F.col("departures"))


def station_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip activity summed over 500 m Web Mercator cells of station locations."""
    cells = mercator_cells(station_activity(spark, data_dir), "lat", "lon", HEAT_CELL_M)
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("events").cast("bigint").alias("activity")
    )


# --- networks -----------------------------------------------------------------------------------


def legacy_located(legacy: DataFrame) -> DataFrame:
    """One row per legacy station id with a usable location (repeated rows collapse)."""
    ok = F.col("latitud").isNotNull() & F.col("longitud").isNotNull() & (F.col("latitud") != 0) & (
        F.col("longitud") != 0
    )
    per_id = legacy.where(ok).groupBy("id").agg(F.min(F.struct("latitud", "longitud")).alias("p"))
    return per_id.select("id", F.col("p.latitud").alias("lat"), F.col("p.longitud").alias("lon"))


def station_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per zoom-12 map tile with their mean position, for both networks."""
    current = located_stations(spark, data_dir).select(F.lit("current").alias("network"), "lat", "lon")
    legacy = legacy_located(load(spark, data_dir, "legacy_stations")).select(
        F.lit("legacy").alias("network"), "lat", "lon"
    )
    tiles = map_tiles(current.unionByName(legacy), "lat", "lon", MARKER_ZOOM)
    return tiles.groupBy("network", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon")
    )


def station_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station count, located count and map centre of the current and legacy networks."""
    feed_df = feed(spark, data_dir)
    n_listed = feed_entries(feed_df).select(F.count_distinct("short_name")).scalar()
    current = current_stations(feed_df).agg(
        F.count(F.lit(1)).alias("n_located"), F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon")
    ).select(
        F.lit("current").alias("network"), n_listed.alias("n_stations"), "n_located", "center_lat", "center_lon"
    )
    legacy_df = load(spark, data_dir, "legacy_stations")
    n_ids = legacy_df.select(F.count_distinct("id")).scalar()
    legacy = legacy_located(legacy_df).agg(
        F.count(F.lit(1)).alias("n_located"), F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon")
    ).select(F.lit("legacy").alias("network"), n_ids.alias("n_stations"), "n_located", "center_lat", "center_lon")
    return current.unionByName(legacy).select(
        "network", F.col("n_stations").cast("bigint"), F.col("n_located").cast("bigint"), "center_lat", "center_lon"
    )


def station_capacity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-bin histogram of current station capacities."""
    return auto_histogram(located_stations(spark, data_dir), "capacity")


# --- clusters -----------------------------------------------------------------------------------


def clustered(points: DataFrame, id_col: str) -> DataFrame:
    """k-means on raw (lat, lon) degrees with k a fifth of the points, seed 42."""
    return cluster_points(points, id_col, "lat", "lon", share=CLUSTER_SHARE, seed=CLUSTER_SEED,
                          max_iter=CLUSTER_MAX_ITER)


def station_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster id and centre of every current station."""
    return clustered(located_stations(spark, data_dir), "short_name").select(
        "short_name", "cluster", "center_lat", "center_lon"
    )


def centroid_distances(assigned: DataFrame) -> DataFrame:
    """Kilometres from each point to its cluster centre, and the cluster size."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster", "inner").withColumn(
        "distance_km", great_circle_km("lat", "lon", "center_lat", "center_lon")
    )


def cluster_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle kilometres from each current station to its k-means centre."""
    dist = centroid_distances(clustered(located_stations(spark, data_dir), "short_name"))
    return dist.select(
        "short_name", "cluster", "center_lat", "center_lon", "distance_km",
        F.col("cluster_size").cast("bigint"),
    )


def cluster_peer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other stations sharing each station's cluster, and the sorted member list."""
    assigned = clustered(located_stations(spark, data_dir), "short_name").select("short_name", "cluster")
    members = assigned.groupBy("cluster").agg(F.sort_array(F.collect_list("short_name")).alias("members"))
    return assigned.join(members, "cluster", "inner").select(
        "short_name", "cluster", (F.size("members") - 1).cast("bigint").alias("n_peers"), "members"
    )


def network_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """``network``, ``distance_km``: each station of either network to its own cluster centre."""
    current = located_stations(spark, data_dir).select(F.col("short_name").alias("sid"), "lat", "lon")
    legacy = legacy_located(load(spark, data_dir, "legacy_stations")).select(
        F.col("id").cast("string").alias("sid"), "lat", "lon"
    )
    d_cur = centroid_distances(clustered(current, "sid")).select(F.lit("current").alias("network"), "distance_km")
    d_leg = centroid_distances(clustered(legacy, "sid")).select(F.lit("legacy").alias("network"), "distance_km")
    return d_cur.unionByName(d_leg)


def network_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description and box statistics of the distances to cluster centres, for each network."""
    both = network_distances(spark, data_dir).checkpoint()
    summary = both.groupBy("network").agg(
        F.avg("distance_km").alias("mean"), F.stddev("distance_km").alias("std"), F.min("distance_km").alias("min"), F.max("distance_km").alias("max")
    )
    k = F.greatest(F.round(F.col("n") * CLUSTER_SHARE), F.lit(1)).cast("int")
    return box_stats(both, "distance_km", "network").join(summary, "network").select(
        "network", "n", k.alias("k"), "mean", "std", "min", "q1", "median", "q3", "max", "whisker_low", "whisker_high", "n_outliers"
    )


def network_comparison_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each network separately, then ANOVA of station-to-centre distance by network."""
    both = network_distances(spark, data_dir)
    test = anova_oneway(both, "distance_km", "network")
    extra = {}
    for net in ("current", "legacy"):
        part = both.where(F.col("network") == net)
        extra[f"n_{net}"] = part.select(F.count(F.lit(1))).scalar()
        extra[f"mean_km_{net}"] = part.select(F.avg("distance_km")).scalar()
    return test.withColumns(extra)


# --- neighbours ---------------------------------------------------------------------------------


def station_radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of distinct current stations within 0.3 km (rounded distance)."""
    return radius_pairs(
        located_stations(spark, data_dir), "short_name", radius_km=NEIGHBOR_RADIUS_KM,
        neighbor_col="neighbor_short_name",
    )


def station_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours within 0.3 km for every current station, and the network mean."""
    points = located_stations(spark, data_dir)
    pairs = radius_pairs(points, "short_name", radius_km=NEIGHBOR_RADIUS_KM, neighbor_col="neighbor_short_name")
    return neighbor_counts(points, pairs, "short_name")



# --- reference SQL (DuckDB, over the tables registered under their own names) -------------------

STATION_FEED_FLATTEN_SQL = """
SELECT snapshot_id, last_updated, s.station_id, s.short_name, s.name, s.lat, s.lon, s.capacity,
       s.rental_methods, s.region_id
FROM (SELECT snapshot_id, last_updated, unnest(data.stations) AS s FROM station_feed)
WHERE s IS NOT NULL AND (s.lon IS NULL OR s.lon <> 0)
"""

STATION_CURRENT_MERGE_SQL = f"""
WITH {sqlf.CURRENT_STATIONS.strip()}
SELECT short_name, station_id, name, lat, lon, capacity, first_seen, last_seen, n_snapshots FROM current_stations
"""

_ACTIVITY = f"""
{sqlf.LATEST_TRIPS.strip()},
{sqlf.CURRENT_STATIONS.strip()},
ends AS (
  SELECT {sqlf.digits_to_long('origin_station')} AS sid, 1 AS dep, 0 AS arr FROM latest
  UNION ALL
  SELECT {sqlf.digits_to_long('destination_station')} AS sid, 0 AS dep, 1 AS arr FROM latest
),
counts AS (SELECT sid, sum(dep) AS departures, sum(arr) AS arrivals FROM ends WHERE sid IS NOT NULL GROUP BY sid),
activity AS (
  SELECT s.short_name, CAST(coalesce(c.departures, 0) AS BIGINT) AS departures,
         CAST(coalesce(c.arrivals, 0) AS BIGINT) AS arrivals,
         CAST(coalesce(c.departures, 0) + coalesce(c.arrivals, 0) AS BIGINT) AS events,
         s.lat, s.lon, s.capacity
  FROM current_stations s LEFT JOIN counts c ON {sqlf.digits_to_long('s.short_name')} = c.sid
)"""

STATION_ACTIVITY_SQL = f"""
WITH {_ACTIVITY.strip()}
SELECT * FROM activity
"""

STATION_HEAT_GRID_SQL = f"""
WITH {_ACTIVITY.strip()}
SELECT CAST(floor(6378137.0 * radians(lon) / 500.0) AS BIGINT) AS cell_x,
       CAST(floor(6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) / 500.0) AS BIGINT) AS cell_y,
       count(*) AS n_stations, CAST(sum(events) AS BIGINT) AS activity
FROM activity GROUP BY ALL
"""

_LEGACY_LOCATED = """
legacy_located AS (
  SELECT id, arg_min(latitud, (latitud, longitud)) AS lat, arg_min(longitud, (latitud, longitud)) AS lon
  FROM legacy_stations
  WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND latitud <> 0 AND longitud <> 0
  GROUP BY id
)"""

STATION_MARKER_CLUSTERS_SQL = f"""
WITH {sqlf.CURRENT_STATIONS.strip()},
{_LEGACY_LOCATED.strip()},
pts AS (
  SELECT 'current' AS network, lat, lon FROM current_stations
  UNION ALL SELECT 'legacy' AS network, lat, lon FROM legacy_located
),
t AS (
  SELECT network, lat, lon,
    CAST(floor((6378137.0 * radians(lon) + 20037508.342789244) / (40075016.68557849 / 4096)) AS BIGINT) AS tile_x,
    CAST(floor((20037508.342789244 - 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)))
               / (40075016.68557849 / 4096)) AS BIGINT) AS tile_y
  FROM pts
)
SELECT network, tile_x, tile_y, count(*) AS n_points, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM t GROUP BY ALL
"""

STATION_NETWORK_SUMMARY_SQL = f"""
WITH {sqlf.CURRENT_STATIONS.strip()},
{_LEGACY_LOCATED.strip()}
SELECT 'current' AS network,
       (SELECT count(DISTINCT short_name) FROM entries) AS n_stations,
       count(*) AS n_located, avg(lat) AS center_lat, avg(lon) AS center_lon
FROM current_stations
UNION ALL
SELECT 'legacy', (SELECT count(DISTINCT id) FROM legacy_stations), count(*), avg(lat), avg(lon)
FROM legacy_located
"""

STATION_CAPACITY_HISTOGRAM_SQL = f"""
WITH {sqlf.CURRENT_STATIONS.strip()},
{sqlf.auto_histogram_sql("SELECT CAST(capacity AS DOUBLE) AS v FROM current_stations WHERE capacity IS NOT NULL").strip()}
"""

_PAIRS = f"""
{sqlf.CURRENT_STATIONS.strip()},
pairs AS (
  SELECT * FROM (
    SELECT a.short_name, b.short_name AS neighbor_short_name,
           {sqlf.great_circle_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
    FROM current_stations a JOIN current_stations b ON a.short_name <> b.short_name)
  WHERE distance_km <= 0.3
)"""

STATION_RADIUS_PAIRS_SQL = f"""
WITH {_PAIRS.strip()}
SELECT * FROM pairs
"""

STATION_NEIGHBOR_COUNTS_SQL = f"""
WITH {_PAIRS.strip()},
c AS (
  SELECT s.short_name, CAST(count(p.neighbor_short_name) AS BIGINT) AS n_neighbors
  FROM current_stations s LEFT JOIN pairs p ON s.short_name = p.short_name GROUP BY s.short_name
)
SELECT short_name, n_neighbors, avg(n_neighbors) OVER () AS mean_neighbors FROM c
"""

STATION_DAILY_IMBALANCE_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
ends AS (
  SELECT {sqlf.digits_to_long('origin_station')} AS station_id,
         CAST({sqlf.trip_ts('departure_date', 'departure_time')} AS DATE) AS date, 1 AS d, 0 AS a FROM latest
  UNION ALL
  SELECT {sqlf.digits_to_long('destination_station')}, CAST({sqlf.trip_ts('arrival_date', 'arrival_time')} AS DATE),
         0, 1 FROM latest
)
SELECT station_id, date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM ends WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""
