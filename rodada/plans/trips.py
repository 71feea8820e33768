"""Trip-log jobs: typed ingest, load reports, demand series, OD matrix and per-trip measures.

The raw trip log is delivered as monthly files that overlap: exact repeats,
late rows and redeliveries with corrected arrivals. ``latest_trips`` keeps one
row per trip (the latest-loaded one) and is the starting point of every job
that counts trips. It is a single aggregation keyed by ``trip_id``; the hot
origin station does not matter here because the key is the trip, not the
station.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.functions.geo import great_circle_km
from rodada.functions.numbers import round_half_even
from rodada.functions.text import digits_to_long
from rodada.functions.timefn import parse_dmy_hms, parse_dmy_hour
from rodada.operators.counting import group_counts, top_k
from rodada.operators.stats import auto_histogram, box_stats
from rodada.plans import sql_fragments as sqlf
from rodada.plans.common import load, write_table
from rodada.session import checkpoint_dir
from rodada.sources.tables import BIKE_TRIPS

TRIP_FIELDS = [f.name for f in BIKE_TRIPS.fields]

# Nominal entries (log2) of the distinct-count theta sketch: exact up to 16,384 distinct values
# per station, about 0.8% relative standard error above that, so 5% is over six deviations.
DISTINCT_LG_ENTRIES = 14
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Trip records that one task sorts where there are many, about 100 MB of them.
TRIPS_PER_TASK = 500_000


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bike_trips")


def latest_trips(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``trip_id``: the row of its latest-loaded file (exact repeats collapse).

    ``max`` over a struct led by ``loaded_at`` picks that row in one partial
    aggregation. Two different rows of one trip in the same file are told
    apart by all their other fields in schema order (a present value wins
    over a null), so every job picks the same row for a trip; ``columns``
    only narrows what is returned. Rows are dealt out by trip before they are
    sorted, so a task sorts its share of the trips, not a whole block of the file.
    A long history is dealt to a set number of tasks, which Spark doesn't merge, so that
    the share doesn't grow with it.
    """
    tasks = math.ceil(raw.count() / TRIPS_PER_TASK)
    more = [max(tasks, raw.sparkSession.sparkContext.defaultParallelism)] if tasks > 1 else []
    others = [c for c in TRIP_FIELDS if c not in ("trip_id", "loaded_at")]
    latest = raw.repartition(*more, "trip_id").groupBy("trip_id").agg(F.max(F.struct("loaded_at", *others)).alias("r"))
    keep = [c for c in TRIP_FIELDS if c != "trip_id" and (columns is None or c in columns)]
    return latest.select("trip_id", *[F.col(f"r.{c}").alias(c) for c in keep])


def typed_trips(trips: DataFrame) -> DataFrame:
    """Trip rows with parsed timestamps, integer station ids and duration in seconds."""
    departed = parse_dmy_hms("departure_date", "departure_time")
    arrived = parse_dmy_hms("arrival_date", "arrival_time")
    return trips.select(
        "trip_id", "bike_id", "user_gender", "user_age",
        departed.alias("departed_at"),
        arrived.alias("arrived_at"),
        digits_to_long("origin_station").alias("origin_id"),
        digits_to_long("destination_station").alias("destination_id"),
        "source_file", "loaded_at",
    ).withColumn("duration_s", F.timestamp_diff("SECOND", F.col("departed_at"), F.col("arrived_at")))


def station_codes(feed: DataFrame) -> DataFrame:
    """Every station code listed in any feed snapshot, as an integer (``064`` and ``64`` alike)."""
    entries = feed.select(F.explode("data.stations").alias("s"))
    return entries.select(digits_to_long("s.short_name").alias("station_id")).where(
        F.col("station_id").isNotNull()
    ).distinct()


def _known(trips: DataFrame, codes: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Flag trips whose ``id_col`` is among ``codes``.

    The codes are as few as the network has stations, however long the feed's history is.
    They are broadcast by a hint, as their size is estimated from the whole feed: trips
    would be shuffled and sorted by station, all trips of a busy one in one task.
    """
    known = F.broadcast(codes.select(F.col("station_id").alias(id_col), F.lit(True).alias(flag)))
    return trips.join(known, id_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_trips(typed: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``valid`` and, for invalid trips, the first ``reason`` that rules them out."""
    flagged = _known(_known(typed, codes, "origin_id", "_o_ok"), codes, "destination_id", "_d_ok")
    reason = (
        F.when(~F.col("_o_ok"), F.lit("unknown_origin"))
        .when(F.col("arrived_at").isNull(), F.lit("open_trip"))
        .when(~F.col("_d_ok"), F.lit("unknown_destination"))
        .when(F.col("duration_s") < 0, F.lit("negative_duration"))
    )
    return flagged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_o_ok", "_d_ok")


TRIP_TABLE_COLUMNS = [
    "trip_id", "bike_id", "user_gender", "user_age", "departed_at", "arrived_at",
    "origin_id", "destination_id", "duration_s", "source_file", "valid",
]


def ingest_trips(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The typed trip table with the ``reason`` a trip is unusable (null when valid)."""
    return validate_trips(typed_trips(latest_trips(raw)), station_codes(feed))


def trip_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per trip, latest delivery winning, with a ``valid`` flag."""
    trips = ingest_trips(raw_trips(spark, data_dir), load(spark, data_dir, "station_feed"))
    return trips.select(*TRIP_TABLE_COLUMNS)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_log_ingest(spark, data_dir).where(F.col("valid"))


def run_trip_log_ingest(
    spark: SparkSession, raw_csv: str, feed: DataFrame, output: str, quarantine: str, mode: str = "errorifexists"
) -> None:
    """Production ingest of raw monthly CSV files into the partitioned trip table.

    The file name and modification time stand in for ``source_file`` and
    ``loaded_at``. The raw files hold the whole history, so with
    ``mode="overwrite"`` both tables are replaced whole: a trip that became valid
    leaves the quarantine, and one whose date was corrected leaves its old day. The typed trips are checkpointed to the
    shared checkpoint folder first, so the two writes do not recompute them.
    """
    from rodada.sources.csv import read_trip_files

    raw = read_trip_files(spark, raw_csv)
    trips = ingest_trips(raw, feed).withColumn("departure_date", F.to_date("departed_at"))
    checkpoint_dir(spark)
    staged = trips.checkpoint()
    write_table(
        staged.where(F.col("valid")).select(*TRIP_TABLE_COLUMNS, "departure_date"), output, ["departure_date"], mode
    )
    write_table(
        staged.where(~F.col("valid")).select(*TRIP_TABLE_COLUMNS, "reason", "departure_date"),
        quarantine,
        ["departure_date"],
        mode,
    )


# --- load reports -------------------------------------------------------------------------------


def trip_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, in load order: rows, distinct trips, trips first seen there and redeliveries.

    A trip counts as inserted by the earliest-loaded file that lists it; every
    later file redelivers it. Both counts come from aggregations keyed by trip.
    The upsert itself, applying files one after another into the trip table,
    is ``rodada.streaming.trips.upsert_trip_files``.
    """
    raw = raw_trips(spark, data_dir)
    rows = raw.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n_rows"))
    # One shuffle keyed by trip: the files that delivered it (a set, so copies collapse map-side)
    # and the earliest of them.
    per_trip = raw.groupBy("trip_id").agg(
        F.collect_set(F.struct("loaded_at", "source_file")).alias("files"),
        F.min(F.struct("loaded_at", "source_file")).alias("first"),
    )
    n_trips = per_trip.select(F.explode("files").alias("f")).groupBy(
        F.col("f.source_file").alias("source_file")
    ).agg(F.count(F.lit(1)).alias("n_trips"))
    inserted = per_trip.groupBy(F.col("first.source_file").alias("source_file")).agg(
        F.count(F.lit(1)).alias("inserted")
    )
    out = rows.join(n_trips, "source_file", "left").join(inserted, "source_file", "left").withColumn(
        "inserted", F.coalesce(F.col("inserted"), F.lit(0))
    )
    return out.select(
        "source_file", "loaded_at",
        F.col("n_rows").cast("bigint"), F.col("n_trips").cast("bigint"),
        F.col("inserted").cast("bigint"),
        (F.col("n_trips") - F.col("inserted")).cast("bigint").alias("redelivered"),
    )


def _file_month(source_file: Column) -> Column:
    y = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 1)
    m = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 2)
    return F.when(y != "", y.cast("int") * 12 + m.cast("int"))


def quality_flags(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Per raw row, one boolean per data-quality problem the load validation reports."""
    typed = raw.select(
        "source_file", "origin_station", "destination_station",
        digits_to_long("origin_station").alias("_o"),
        digits_to_long("destination_station").alias("_d"),
        parse_dmy_hms("departure_date", "departure_time").alias("_dep"),
        parse_dmy_hms("arrival_date", "arrival_time").alias("_arr"),
    )
    with_o = typed.join(codes.select(F.col("station_id").alias("_o"), F.lit(True).alias("_o_ok")), "_o", "left")
    with_d = with_o.join(codes.select(F.col("station_id").alias("_d"), F.lit(True).alias("_d_ok")), "_d", "left")
    bad_o = F.col("origin_station").isNotNull() & F.col("_o_ok").isNull()
    bad_d = F.col("destination_station").isNotNull() & F.col("_d_ok").isNull()
    secs = F.timestamp_diff("SECOND", F.col("_dep"), F.col("_arr"))
    dep_month = F.year("_dep") * 12 + F.month("_dep")
    return with_d.select(
        "source_file",
        (bad_o | bad_d).alias("unknown_station"),
        F.col("destination_station").isNull().alias("open"),
        F.coalesce(secs < 0, F.lit(False)).alias("negative"),
        F.coalesce(secs > 24 * 3600, F.lit(False)).alias("long"),
        F.coalesce(dep_month < _file_month(F.col("source_file")), F.lit(False)).alias("late"),
    )


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: rows, exact repeats, unknown stations, open, negative, over-24-hour and late rows.

    Problem counts are one aggregation of per-row flags by file; exact repeats
    come from a second aggregation over the raw rows (identical rows share
    every column, file included), reduced to one row per file before the join.
    """
    raw = raw_trips(spark, data_dir)
    flags = quality_flags(raw, station_codes(load(spark, data_dir, "station_feed")))
    per_file = flags.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        *[F.count_if(F.col(f)).cast("bigint").alias(f"n_{name}") for f, name in
          [("unknown_station", "unknown_station"), ("open", "open"), ("negative", "negative"),
           ("long", "long"), ("late", "late")]],
    )
    copies = raw.groupBy(*TRIP_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    repeats = copies.groupBy("source_file").agg(F.sum(F.col("copies") - 1).cast("bigint").alias("n_exact_repeats"))
    return per_file.join(repeats, "source_file", "left").select(
        "source_file", "n_rows", F.coalesce("n_exact_repeats", F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        "n_unknown_station", "n_open", "n_negative", "n_long", "n_late",
    )


def run_trip_quality_report(spark: SparkSession, data_dir: str, output: str, mode: str = "errorifexists") -> None:
    """Write the per-file quality report beside the loaded trip table."""
    write_table(trip_quality_report(spark, data_dir), output, mode=mode)


# --- demand series and OD -----------------------------------------------------------------------


def hourly_series(trips: DataFrame) -> DataFrame:
    """Departures per clock hour (hours without departures are absent)."""
    hours = trips.select(parse_dmy_hour("departure_date", "departure_time").alias("ts")).where(F.col("ts").isNotNull())
    return hours.groupBy("ts").agg(F.count(F.lit(1)).alias("n_trips"))


def hourly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip departures per clock hour over the whole history, each trip counted once."""
    return hourly_series(latest_trips(raw_trips(spark, data_dir), ["departure_date", "departure_time"]))


def run_hourly_demand_series(spark: SparkSession, data_dir: str, output: str, mode: str = "errorifexists") -> None:
    """Write the hourly series partitioned by date."""
    series = hourly_demand_series(spark, data_dir).withColumn("date", F.to_date("ts"))
    write_table(series, output, ["date"], mode)


STATION_COLUMNS = ["origin_station", "destination_station"]


def station_ids(trips: DataFrame) -> DataFrame:
    """Trip ids with integer origin and destination station ids."""
    return trips.select(
        "trip_id",
        digits_to_long("origin_station").alias("origin_id"),
        digits_to_long("destination_station").alias("destination_id"),
    )


def od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = station_ids(latest_trips(raw_trips(spark, data_dir), STATION_COLUMNS))
    return trips.where(F.col("origin_id").isNotNull() & F.col("destination_id").isNotNull())


def trip_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (origin, destination) station pair, round trips kept."""
    return group_counts(od_pairs(spark, data_dir), ["origin_id", "destination_id"], "n_trips")


def trip_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most travelled routes between different stations."""
    routes = group_counts(
        od_pairs(spark, data_dir).where(F.col("origin_id") != F.col("destination_id")),
        ["origin_id", "destination_id"],
        "n_trips",
    )
    order = [F.col("n_trips").desc(), F.col("origin_id").asc(), F.col("destination_id").asc()]
    return top_k(routes, order, 10).select("rank", "origin_id", "destination_id", "n_trips")


def with_distances(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``distance_km`` between each trip's origin and destination station (null when unknown).

    The current station table is bounded by the network, so it is broadcast
    to both station lookups: the trip rows are never shuffled by station,
    however busy one station is.
    """
    from rodada.plans.stations import current_stations

    located = current_stations(feed).select(
        digits_to_long("short_name").alias("sid"), "lat", "lon"
    ).where(F.col("sid").isNotNull())
    o = located.select(F.col("sid").alias("origin_id"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    d = located.select(
        F.col("sid").alias("destination_id"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon")
    )
    joined = trips.join(F.broadcast(o), "origin_id", "left").join(F.broadcast(d), "destination_id", "left")
    return joined.withColumn(
        "distance_km", great_circle_km("o_lat", "o_lon", "d_lat", "d_lon")
    ).drop("o_lat", "o_lon", "d_lat", "d_lon")


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle kilometres between each trip's origin and destination stations."""
    trips = station_ids(latest_trips(raw_trips(spark, data_dir), STATION_COLUMNS))
    measured = with_distances(trips, load(spark, data_dir, "station_feed"))
    return measured.select("trip_id", "origin_id", "destination_id", "distance_km")


# Width of the distance bands of the speed profile, in kilometres.
SPEED_BAND_KM = 0.5


def trip_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean and median speed per 0.5 km band of station-to-station distance.

    Valid trips with a positive distance and duration; speed in km/h rounded
    half-to-even to 0.01. The median is exact over those rounded speeds: rows
    are compressed to (band, speed, count) first, so a crowded band costs one
    entry per distinct speed, not one per trip.
    """
    trips = valid_trips(spark, data_dir).select("trip_id", "origin_id", "destination_id", "duration_s")
    measured = with_distances(trips, load(spark, data_dir, "station_feed")).where(
        (F.col("distance_km") > 0) & (F.col("duration_s") > 0)
    )
    speed = round_half_even(F.col("distance_km") / (F.col("duration_s") / 3600.0), 2)
    banded = measured.select(
        F.floor(F.col("distance_km") / SPEED_BAND_KM).cast("int").alias("band"), speed.alias("speed")
    )
    hist = banded.groupBy("band", "speed").agg(F.count(F.lit(1)).alias("w"))
    return hist.groupBy("band").agg(
        F.sum("w").cast("bigint").alias("n_trips"),
        (F.sum(F.col("speed") * F.col("w")) / F.sum("w")).alias("mean_speed_kmh"),
        F.percentile("speed", F.lit(0.5), F.col("w")).alias("median_speed_kmh"),
    ).select(
        "band",
        (F.col("band") * SPEED_BAND_KM).alias("band_start_km"),
        ((F.col("band") + 1) * SPEED_BAND_KM).alias("band_end_km"),
        "n_trips", "mean_speed_kmh", "median_speed_kmh",
    )


def trip_duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of valid trip duration in minutes by rider gender.

    The statistics read the durations several times, so these are checkpointed: sorting and
    reading the trip log takes far longer than anything after it.
    """
    checkpoint_dir(spark)
    trips = valid_trips(spark, data_dir).select("user_gender", (F.col("duration_s") / 60.0).alias("minutes"))
    return box_stats(trips.checkpoint(), "minutes", "user_gender")


def approx_station_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trips and sketched distinct bikes per origin station.

    A theta sketch is exact while a station has fewer distinct bikes than its
    nominal entries and a mergeable estimate beyond, so the partial
    aggregation ships one bounded sketch per station and partition however hot
    the station is.
    """
    trips = latest_trips(raw_trips(spark, data_dir), ["bike_id", "origin_station"]).select(
        "bike_id", digits_to_long("origin_station").alias("origin_id")
    ).where(F.col("origin_id").isNotNull())
    return trips.groupBy("origin_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.theta_sketch_estimate(F.theta_sketch_agg("bike_id", DISTINCT_LG_ENTRIES)).alias("distinct_bikes"),
    ).select("origin_id", F.col("n_trips").cast("bigint"), F.col("distinct_bikes").cast("bigint"))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched median and 90th percentile of valid trip duration per origin station."""
    trips = valid_trips(spark, data_dir)
    qs = F.percentile_approx("duration_s", [0.5, 0.9], QUANTILE_ACCURACY)
    return trips.groupBy("origin_id").agg(F.count(F.lit(1)).alias("n_trips"), qs.alias("q")).select(
        "origin_id",
        F.col("n_trips").cast("bigint"),
        F.get("q", 0).cast("bigint").alias("p50_s"),
        F.get("q", 1).cast("bigint").alias("p90_s"),
    )


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average departures per station, weekday type and hour of day over the whole date range."""
    latest = latest_trips(raw_trips(spark, data_dir), ["origin_station", "departure_date", "departure_time"])
    trips = latest.select(
        digits_to_long("origin_station").alias("origin_id"),
        parse_dmy_hms("departure_date", "departure_time").alias("departed_at"),
    ).where(F.col("departed_at").isNotNull())
    span = trips.agg(F.min(F.to_date("departed_at")).alias("lo"), F.max(F.to_date("departed_at")).alias("hi"))
    days = span.select(F.sequence("lo", "hi").alias("d"))
    n_weekdays = days.select(F.size(F.filter("d", lambda x: F.weekday(x) < 5))).scalar()
    n_weekend = days.select(F.size(F.filter("d", lambda x: F.weekday(x) >= 5))).scalar()
    day_type = F.when(F.weekday("departed_at") < 5, F.lit("weekday")).otherwise(F.lit("weekend"))
    counts = trips.where(F.col("origin_id").isNotNull()).groupBy(
        "origin_id", day_type.alias("day_type"), F.hour("departed_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_trips"))
    per_day = F.when(F.col("day_type") == "weekday", n_weekdays).otherwise(n_weekend)
    return counts.select(
        "origin_id", "day_type", F.col("hour").cast("int"), F.col("n_trips").cast("bigint"),
        F.try_divide(F.col("n_trips").cast("double"), per_day).alias("avg_per_day"),
    )


def trip_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-bin histogram of rider ages, one age per trip."""
    return auto_histogram(latest_trips(raw_trips(spark, data_dir), ["user_age"]), "user_age")


# --- reference SQL (DuckDB, over the tables registered under their own names) -------------------

_CODES = f"""
codes AS (
  SELECT DISTINCT {sqlf.digits_to_long('s.short_name')} AS station_id
  FROM (SELECT unnest(data.stations) AS s FROM station_feed)
  WHERE s IS NOT NULL AND {sqlf.digits_to_long('s.short_name')} IS NOT NULL
)"""

_TYPED = f"""
typed AS (
  SELECT trip_id, bike_id, user_gender, user_age,
         {sqlf.trip_ts('departure_date', 'departure_time')} AS departed_at,
         {sqlf.trip_ts('arrival_date', 'arrival_time')} AS arrived_at,
         {sqlf.digits_to_long('origin_station')} AS origin_id,
         {sqlf.digits_to_long('destination_station')} AS destination_id,
         source_file
  FROM latest
)"""

TRIP_LOG_INGEST_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{_CODES.strip()},
{_TYPED.strip()}
SELECT trip_id, bike_id, user_gender, user_age, departed_at, arrived_at, origin_id, destination_id,
       date_diff('second', departed_at, arrived_at) AS duration_s, source_file,
       coalesce(origin_id IN (SELECT station_id FROM codes), false)
         AND coalesce(destination_id IN (SELECT station_id FROM codes), false)
         AND arrived_at IS NOT NULL
         AND coalesce(date_diff('second', departed_at, arrived_at) >= 0, false) AS valid
FROM typed
"""

TRIP_LATE_UPSERT_SQL = """
WITH pft AS (SELECT source_file, loaded_at, trip_id, count(*) AS rows FROM bike_trips GROUP BY ALL),
pf AS (SELECT source_file, loaded_at, sum(rows) AS n_rows, count(*) AS n_trips FROM pft GROUP BY ALL),
firsts AS (
  SELECT source_file, count(*) AS inserted FROM (
    SELECT trip_id, source_file,
           row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at, source_file) AS rn
    FROM pft) WHERE rn = 1 GROUP BY source_file
)
SELECT pf.source_file, pf.loaded_at, CAST(pf.n_rows AS BIGINT) AS n_rows, CAST(pf.n_trips AS BIGINT) AS n_trips,
       CAST(coalesce(f.inserted, 0) AS BIGINT) AS inserted,
       CAST(pf.n_trips - coalesce(f.inserted, 0) AS BIGINT) AS redelivered
FROM pf LEFT JOIN firsts f ON pf.source_file = f.source_file
"""

TRIP_QUALITY_REPORT_SQL = f"""
WITH {_CODES.strip()},
flags AS (
  SELECT source_file,
    (origin_station IS NOT NULL AND NOT coalesce({sqlf.digits_to_long('origin_station')} IN
        (SELECT station_id FROM codes), false))
    OR (destination_station IS NOT NULL AND NOT coalesce({sqlf.digits_to_long('destination_station')} IN
        (SELECT station_id FROM codes), false)) AS unknown_station,
    destination_station IS NULL AS open,
    coalesce(date_diff('second', {sqlf.trip_ts('departure_date', 'departure_time')},
                       {sqlf.trip_ts('arrival_date', 'arrival_time')}) < 0, false) AS negative,
    coalesce(date_diff('second', {sqlf.trip_ts('departure_date', 'departure_time')},
                       {sqlf.trip_ts('arrival_date', 'arrival_time')}) > 86400, false) AS long,
    coalesce(year({sqlf.trip_ts('departure_date', 'departure_time')}) * 12
             + month({sqlf.trip_ts('departure_date', 'departure_time')})
             < CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) * 12
               + CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER), false) AS late
  FROM bike_trips
),
dups AS (SELECT source_file, sum(c - 1) AS n_exact_repeats FROM (
  SELECT *, count(*) AS c FROM bike_trips GROUP BY ALL) GROUP BY source_file)
SELECT f.source_file, count(*) AS n_rows, CAST(any_value(d.n_exact_repeats) AS BIGINT) AS n_exact_repeats,
       count(*) FILTER (WHERE unknown_station) AS n_unknown_station,
       count(*) FILTER (WHERE open) AS n_open, count(*) FILTER (WHERE negative) AS n_negative,
       count(*) FILTER (WHERE long) AS n_long, count(*) FILTER (WHERE late) AS n_late
FROM flags f JOIN dups d ON f.source_file = d.source_file
GROUP BY f.source_file
"""

HOURLY_DEMAND_SERIES_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
h AS (SELECT date_trunc('hour', {sqlf.trip_ts('departure_date', 'departure_time')}) AS ts FROM latest)
SELECT ts, count(*) AS n_trips FROM h WHERE ts IS NOT NULL GROUP BY ts
"""

TRIP_OD_MATRIX_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{_TYPED.strip()}
SELECT origin_id, destination_id, count(*) AS n_trips FROM typed
WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL GROUP BY ALL
"""

TRIP_TOP_ROUTES_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{_TYPED.strip()},
r AS (SELECT origin_id, destination_id, count(*) AS n_trips FROM typed
      WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL AND origin_id <> destination_id GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, origin_id, destination_id) AS INTEGER) AS rank,
       origin_id, destination_id, n_trips
FROM r ORDER BY n_trips DESC, origin_id, destination_id LIMIT 10
"""


TRIP_DISTANCES_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{_TYPED.strip()},
{sqlf.CURRENT_STATIONS.strip()},
st AS (SELECT {sqlf.digits_to_long('short_name')} AS sid, lat, lon FROM current_stations)
SELECT t.trip_id, t.origin_id, t.destination_id,
       {sqlf.great_circle_sql('o.lat', 'o.lon', 'd.lat', 'd.lon')} AS distance_km
FROM typed t LEFT JOIN st o ON t.origin_id = o.sid LEFT JOIN st d ON t.destination_id = d.sid
"""

TRIP_DURATION_BOX_STATS_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{_CODES.strip()},
{_TYPED.strip()},
v AS (
  SELECT user_gender AS g, date_diff('second', departed_at, arrived_at) / 60.0 AS v FROM typed
  WHERE origin_id IN (SELECT station_id FROM codes) AND destination_id IN (SELECT station_id FROM codes)
    AND arrived_at IS NOT NULL AND date_diff('second', departed_at, arrived_at) >= 0 AND user_gender IS NOT NULL
),
q AS (
  SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g
),
e AS (
  SELECT v.g,
         min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
         max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi,
         count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_out
  FROM v JOIN q ON v.g = q.g GROUP BY v.g
)
SELECT q.g AS user_gender, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       least(q.q1, e.lo) AS whisker_low, greatest(q.q3, e.hi) AS whisker_high, CAST(e.n_out AS BIGINT) AS n_outliers
FROM q JOIN e ON q.g = e.g
"""

STATION_HOURLY_PROFILE_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{_TYPED.strip()},
d AS (SELECT * FROM typed WHERE departed_at IS NOT NULL),
days AS (
  SELECT unnest(generate_series(min(CAST(departed_at AS DATE)), max(CAST(departed_at AS DATE)),
                                INTERVAL 1 DAY)) AS day FROM d
),
n_days AS (
  SELECT count(*) FILTER (WHERE isodow(day) <= 5) AS wd, count(*) FILTER (WHERE isodow(day) > 5) AS we FROM days
),
c AS (
  SELECT origin_id, CASE WHEN isodow(departed_at) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
         CAST(hour(departed_at) AS INTEGER) AS hour, count(*) AS n_trips
  FROM d WHERE origin_id IS NOT NULL GROUP BY ALL
)
SELECT origin_id, day_type, hour, n_trips,
       CAST(n_trips AS DOUBLE) / CASE WHEN day_type = 'weekday' THEN (SELECT wd FROM n_days)
                                      ELSE (SELECT we FROM n_days) END AS avg_per_day
FROM c
"""


TRIP_AGE_HISTOGRAM_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{sqlf.auto_histogram_sql("SELECT CAST(user_age AS DOUBLE) AS v FROM latest WHERE user_age IS NOT NULL").strip()}
"""

TRIP_SPEED_BANDS_SQL = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
{_CODES.strip()},
{_TYPED.strip()},
{sqlf.CURRENT_STATIONS.strip()},
st AS (SELECT {sqlf.digits_to_long('short_name')} AS sid, lat, lon FROM current_stations),
v AS (
  SELECT origin_id, destination_id, date_diff('second', departed_at, arrived_at) AS duration_s FROM typed
  WHERE origin_id IN (SELECT station_id FROM codes) AND destination_id IN (SELECT station_id FROM codes)
    AND arrived_at IS NOT NULL AND date_diff('second', departed_at, arrived_at) >= 0
),
d AS (
  SELECT v.duration_s, {sqlf.great_circle_sql('o.lat', 'o.lon', 'de.lat', 'de.lon')} AS distance_km
  FROM v LEFT JOIN st o ON v.origin_id = o.sid LEFT JOIN st de ON v.destination_id = de.sid
),
s AS (
  SELECT CAST(floor(distance_km / 0.5) AS INTEGER) AS band,
         {sqlf.round2('distance_km / (duration_s / 3600.0)')} AS speed
  FROM d WHERE distance_km > 0 AND duration_s > 0
)
SELECT band, band * 0.5 AS band_start_km, (band + 1) * 0.5 AS band_end_km, count(*) AS n_trips,
       avg(speed) AS mean_speed_kmh, quantile_cont(speed, 0.5) AS median_speed_kmh
FROM s GROUP BY band
"""
