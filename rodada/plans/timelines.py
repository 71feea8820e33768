"""Jobs that follow one thing through time: a station's changes, a bike's moves, a station's daily departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodada.functions.text import digits_to_long
from rodada.functions.timefn import calendar_columns
from rodada.operators.boosting import Boosting, fit_series, predict_series
from rodada.plans.common import load, write_table
from rodada.plans.stations import feed_entries, located_stations
from rodada.plans.trips import latest_trips, raw_trips, typed_trips
from rodada.session import checkpoint_dir

# Daily forecasts: training holds back its last three months to tell how many trees help.
DAILY_VALID_START, DAILY_TEST_START = "2023-10-01", "2024-01-01"
DAILY_FEATURES = ["day", "dayofweek", "month"]
DAILY_MODEL = Boosting(rounds=200, depth=2, rate=0.2, patience=5)

DAY_SECONDS = 86_400

STATE = ["name", "lat", "lon", "capacity"]


def station_versions(feed: DataFrame) -> DataFrame:
    """One row per station and period in which its name, place and capacity stay the same.

    Entries without a usable place are skipped. Neither they nor snapshots that omit a
    station end a period. Entries are put in order of time first, so the order of loading
    doesn't matter; entries of the same time follow their snapshot's number.
    """
    entries = feed_entries(feed).where("short_name IS NOT NULL AND lat <> 0 AND lon <> 0").withColumn(
        "name", F.regexp_replace("name", r"^\s+|\s+$", "")
    )
    state = F.struct(*STATE)
    in_time = Window.partitionBy("short_name").orderBy("last_updated", "snapshot_id", "station_id", *STATE)
    changed = (~state.eqNullSafe(F.lag(state).over(in_time))).cast("int")
    runs = entries.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_time).cast("int"))
    periods = runs.groupBy("short_name", "version", *STATE).agg(F.min("last_updated").alias("valid_from"), F.count("*").alias("n_snapshots"))
    until = F.lead("valid_from").over(Window.partitionBy("short_name").orderBy("version"))
    return periods.withColumn("valid_to", until).select("short_name", "version", *STATE, "valid_from", "valid_to", "n_snapshots")


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's name, place and capacity over all feed snapshots, one row per period without change."""
    return station_versions(load(spark, data_dir, "station_feed"))


def run_station_history(spark: SparkSession, data_dir: str, output: str, mode: str = "errorifexists") -> None:
    """Write the history table."""
    write_table(station_history(spark, data_dir), output, mode=mode)


def moves_between_trips(trips: DataFrame) -> DataFrame:
    """Trips of a bike that start at another station than the one where its trip before ended."""
    in_time = Window.partitionBy("bike_id").orderBy("departed_at", "trip_id")
    before = F.lag(F.struct("destination_id", "arrived_at")).over(in_time)
    linked = trips.where("bike_id IS NOT NULL").select("trip_id", "bike_id", "origin_id", "departed_at", "destination_id", "arrived_at").withColumn("before", before)
    return linked.where("before.destination_id <> origin_id").select(
        "trip_id", "bike_id", F.col("before.destination_id").alias("from_id"), F.col("origin_id").alias("to_id"),
        F.col("before.arrived_at").alias("from_at"), F.col("departed_at").alias("to_at"),
        F.timestamp_diff("SECOND", F.col("before.arrived_at"), F.col("departed_at")).alias("gap_s"),
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move of a bike between two trips, invalid trips included, so that none in between is overlooked."""
    return moves_between_trips(typed_trips(latest_trips(raw_trips(spark, data_dir))))


def parked_bikes(trips: DataFrame) -> DataFrame:
    """``sid``, ``since``, ``until`` (seconds since 1970) of every stay of a bike at a station between two trips.

    The stay after a bike's last trip lasts until the last departure of all trips.
    """
    seconds = lambda name: F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(name))
    rides = trips.where("bike_id IS NOT NULL AND departed_at IS NOT NULL").select(
        "trip_id", "bike_id", F.col("destination_id").alias("sid"), seconds("departed_at").alias("left"), seconds("arrived_at").alias("came")
    )
    following = F.lead("left").over(Window.partitionBy("bike_id").orderBy("left", "trip_id"))
    return rides.select("sid", "left", F.when(F.col("came").isNotNull(), F.greatest("left", "came")).alias("since"), following.alias("until"))


def fill_levels(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """How many bikes stand at each of ``stations``, and how long it is empty or full, by month.

    Arrivals and departures are summed by station and second, then by day. The days' sums give
    the bikes at the start of each day, from which the day's own changes go on; so a busy
    station is followed in as many tasks as it has days. The months run from the first to the
    last departure of all trips.
    """
    stays = parked_bikes(trips).checkpoint()
    span = stays.select(F.struct(F.min("left").alias("first"), F.max("left").alias("last"))).scalar()
    first, last = span["first"], span["last"]
    day = F.floor(F.col("at") / DAY_SECONDS)
    places = stations.select("short_name", "capacity", digits_to_long("short_name").alias("sid"))
    changes = (
        stays.withColumn("until", F.coalesce("until", last)).where("since < until AND sid IS NOT NULL")
        .select("sid", F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))).alias("c"))
        .groupBy("sid", "c.at").agg(F.sum("c.n").alias("n")).join(F.broadcast(places.select("short_name", "sid")), "sid")
        .select("short_name", day.alias("day"), "at", "n").checkpoint()
    )
    days = places.select("short_name", F.explode(F.sequence(F.floor(first / DAY_SECONDS), F.floor((last - 1) / DAY_SECONDS))).alias("day")).where(first < last)
    so_far = Window.partitionBy("short_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.join(changes.groupBy("short_name", "day").agg(F.sum("n").alias("net")), ["short_name", "day"], "left").select(
        "short_name", "day", F.greatest(F.col("day") * DAY_SECONDS, first).alias("at"), F.coalesce(F.sum("net").over(so_far), F.lit(0)).alias("n")
    )
    moments = changes.where(F.col("at") < last).unionByName(starts).groupBy("short_name", "day", "at").agg(F.sum("n").alias("n"))
    in_day = Window.partitionBy("short_name", "day").orderBy("at")
    levels = moments.select(
        "short_name", F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month").alias("month"), F.sum("n").over(in_day).alias("bikes"),
        (F.coalesce(F.lead("at").over(in_day), F.least((F.col("day") + 1) * DAY_SECONDS, last)) - F.col("at")).alias("s"),
    )
    time_at = levels.groupBy("short_name", "month", "bikes").agg(F.sum("s").alias("s")).join(F.broadcast(places.select("short_name", "capacity")), "short_name")
    return time_at.groupBy("short_name", "month").agg(
        (F.sum(F.col("bikes") * F.col("s")) / F.sum("s")).alias("mean_bikes"),
        F.max("bikes").alias("max_bikes"),
        F.sum(F.when(F.col("bikes") == 0, F.col("s")).otherwise(0)).alias("empty_s"),
        F.sum(F.when(F.col("bikes") >= F.col("capacity"), F.col("s")).when(F.col("capacity").isNotNull(), 0)).alias("full_s"),
    )


def station_fill_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes standing at each station, month by month, as the trips tell: a bike stays where its last trip ended."""
    checkpoint_dir(spark)
    return fill_levels(typed_trips(latest_trips(raw_trips(spark, data_dir))), located_stations(spark, data_dir))


def daily_departures(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``short_name``, ``date``, ``n_trips`` for every station and day from the first to the last trip, days without trips included."""
    dated = trips.select(digits_to_long("origin_station").alias("sid"), F.try_to_date("departure_date", "dd/MM/yyyy").alias("date"))
    counts = dated.groupBy("sid", "date").count().checkpoint()
    days = counts.select(F.sequence(F.min("date"), F.max("date"))).scalar()
    every = stations.select("short_name", digits_to_long("short_name").alias("sid")).withColumn("date", F.explode(days))
    return every.join(counts, ["sid", "date"], "left").select("short_name", "date", F.coalesce("count", F.lit(0)).cast("long").alias("n_trips"))


def forecast_days(days: DataFrame) -> DataFrame:
    """Each station's days from the test start on, with the departures foreseen from its days before.

    Each station has its own trees. They start from its mean, and only as many are kept as
    help on the last months before the test start.
    """
    calendar = calendar_columns("date")
    split = F.when(F.col("date") >= F.lit(DAILY_TEST_START), "test").when(F.col("date") >= F.lit(DAILY_VALID_START), "valid").otherwise("train")
    rows = days.withColumns({
        "day": F.unix_date("date"), "dayofweek": calendar["dayofweek"].cast("int"), "month": calendar["month"].cast("int"), "split": split,
    })
    model = fit_series(rows, "short_name", DAILY_FEATURES, "n_trips", "split", DAILY_MODEL)
    test = rows.where("split = 'test'").select(*days.columns, *DAILY_FEATURES)
    foreseen = predict_series(test, model, "short_name", DAILY_FEATURES).select("short_name", "date", "prediction")
    return test.join(foreseen, ["short_name", "date"], "left").select(
        "short_name", "date", "n_trips", F.greatest(F.coalesce("prediction", F.lit(0.0)), F.lit(0.0)).alias("prediction")
    )


def station_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures of every station in 2024 beside a forecast from its trips up to the end of 2023."""
    checkpoint_dir(spark)
    trips = latest_trips(raw_trips(spark, data_dir), ["origin_station", "departure_date"])
    return forecast_days(daily_departures(trips, located_stations(spark, data_dir)))
