"""Riders and the growth of the system, month by month.

Both reports first count trips per month and rider (or bike, or station). These counts
are combined before they are shuffled, so neither a busy month nor a busy station gathers
its trips in one task; what follows works on the counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rodada.functions.text import digits_to_long
from rodada.plans import sql_fragments as sqlf
from rodada.plans.common import load, write_table
from rodada.plans.stations import located_stations
from rodada.plans.trips import latest_trips, raw_trips


def departure_month() -> Column:
    """The first day of the month of ``departure_date``."""
    return F.trunc(F.try_to_date("departure_date", "dd/MM/yyyy"), "month")


def _months(first: str, last: str) -> Column:
    return F.sequence(first, last, F.expr("interval 1 month"))


def cohort_activity(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """For each month of first trips (``cohort``), the riders and trips of every month from then on.

    ``trips`` holds one row per trip. Trips without a rider are left out; months in which
    nobody of a cohort rides are rows with zeros.
    """
    dated = trips.select("trip_id", departure_month().alias("month")).where("month IS NOT NULL")
    by_rider = dated.join(riders, "trip_id").groupBy("rider_id", "month").agg(F.count("*").alias("n_trips"))
    first = F.min("month").over(Window.partitionBy("rider_id"))
    active = by_rider.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count("*").alias("n_active"), F.sum("n_trips").alias("n_trips")
    )
    # From here on there is one row per cohort, so one task may hold them all.
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("n_active", "n_trips")))).alias("found"), F.max("month").alias("last")
    ).withColumn("last", F.max("last").over(Window.partitionBy()))
    rows = cohorts.select("cohort", "found", F.posexplode(_months("cohort", "last")).alias("months_since", "month"))
    now, start = F.try_element_at("found", "month"), F.try_element_at("found", "cohort")
    return rows.select(
        "cohort", "months_since", start["n_active"].alias("n_riders"),
        F.coalesce(now["n_active"], F.lit(0)).alias("n_active"), F.coalesce(now["n_trips"], F.lit(0)).alias("n_trips"),
    ).withColumn("retention", F.col("n_active") / F.col("n_riders"))


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders still ride, and how often, in each month after that of their first trip."""
    return cohort_activity(latest_trips(raw_trips(spark, data_dir), ["departure_date"]), load(spark, data_dir, "trip_riders"))


def monthly_growth(trips: DataFrame, riders: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips, and the bikes, stations and riders in use, for each month from the first trip to the last.

    ``stations`` gives the ``short_name`` of the stations that count; codes are compared as
    numbers. Months without trips are rows with zeros.
    """
    used = trips.join(riders, "trip_id", "left").select(
        departure_month().alias("month"),
        F.explode(F.array(
            F.struct(F.lit("trip").alias("kind"), F.lit("").alias("id")),
            F.struct(F.lit("bike").alias("kind"), F.col("bike_id").alias("id")),
            F.struct(F.lit("station").alias("kind"), digits_to_long("origin_station").cast("string").alias("id")),
            F.struct(F.lit("rider").alias("kind"), F.col("rider_id").cast("string").alias("id")),
        )).alias("used"),
    ).select("month", "used.*").where("month IS NOT NULL AND id IS NOT NULL")
    counts = used.groupBy("kind", "id", "month").agg(F.count("*").alias("n"))
    known = stations.select(F.lit("station").alias("kind"), digits_to_long("short_name").cast("string").alias("id"), F.lit(True).alias("known")).distinct()
    marked = counts.join(known, ["kind", "id"], "left").withColumn("first", F.min("month").over(Window.partitionBy("kind", "id")))
    figures = marked.groupBy("month").agg(
        F.sum(F.when(F.col("kind") == "trip", F.col("n"))).alias("n_trips"),
        F.count_if(F.col("kind") == "bike").alias("n_bikes"),
        F.count_if("known").alias("n_stations"),
        F.count_if(F.col("kind") == "rider").alias("n_riders"),
        F.count_if((F.col("kind") == "rider") & (F.col("first") == F.col("month"))).alias("new_riders"),
    )
    names = figures.columns[1:]
    # One row per month from here on.
    span = figures.agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct(*names)))).alias("found"),
        F.min("month").alias("first"), F.max("month").alias("last"),
    )
    found = F.try_element_at("found", "month")
    every = span.select("found", F.explode(_months("first", "last")).alias("month")).select(
        "month", *[F.coalesce(found[name], F.lit(0)).alias(name) for name in names]
    )
    year_before = F.nullif(F.lag("n_trips", 12).over(Window.orderBy("month")), F.lit(0))
    return every.select(
        "*",
        (F.col("n_trips") / F.nullif(F.col("n_bikes") * F.day(F.last_day("month")), F.lit(0))).alias("trips_per_bike_day"),
        (F.col("n_trips") / year_before - 1).alias("growth"),
    )


def system_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly key figures of the whole system, with the growth of trips on the year before."""
    trips = latest_trips(raw_trips(spark, data_dir), ["bike_id", "origin_station", "departure_date"])
    return monthly_growth(trips, load(spark, data_dir, "trip_riders"), located_stations(spark, data_dir))


def run_system_growth_report(spark: SparkSession, data_dir: str, output: str, mode: str = "errorifexists") -> None:
    """Write the monthly figures."""
    write_table(system_growth_report(spark, data_dir), output, mode=mode)


_DATED = f"""
WITH {sqlf.LATEST_TRIPS.strip()},
dated AS (
  SELECT trip_id, bike_id, origin_station, rider_id,
         CAST(date_trunc('month', strptime(departure_date, '%d/%m/%Y')) AS DATE) AS month
  FROM latest LEFT JOIN trip_riders USING (trip_id)
),
firsts AS (SELECT rider_id, min(month) AS cohort FROM dated WHERE rider_id IS NOT NULL GROUP BY rider_id)"""

RIDER_RETENTION_SQL = f"""
{_DATED},
months AS (
  SELECT cohort, n_riders, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM dated WHERE rider_id IS NOT NULL), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT cohort, count(*) AS n_riders FROM firsts GROUP BY cohort)
),
active AS (
  SELECT cohort, month, count(DISTINCT rider_id) AS n_active, count(*) AS n_trips
  FROM dated JOIN firsts USING (rider_id) GROUP BY ALL
)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_since, n_riders,
       coalesce(n_active, 0) AS n_active, coalesce(n_trips, 0) AS n_trips, coalesce(n_active, 0) / n_riders AS retention
FROM months LEFT JOIN active USING (cohort, month)
"""

SYSTEM_GROWTH_REPORT_SQL = f"""
{_DATED},
{sqlf.CURRENT_STATIONS.strip()},
months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated
),
counted AS (
  SELECT month, count(trip_id) AS n_trips, count(DISTINCT bike_id) AS n_bikes,
         count(DISTINCT TRY_CAST(origin_station AS BIGINT)) FILTER (
           TRY_CAST(origin_station AS BIGINT) IN (SELECT TRY_CAST(short_name AS BIGINT) FROM current_stations
                                                  WHERE TRY_CAST(short_name AS BIGINT) IS NOT NULL)) AS n_stations,
         count(DISTINCT rider_id) AS n_riders,
         count(DISTINCT rider_id) FILTER (cohort = month) AS new_riders
  FROM months LEFT JOIN dated USING (month) LEFT JOIN firsts USING (rider_id) GROUP BY month
)
SELECT c.*, c.n_trips / nullif(c.n_bikes * day(last_day(c.month)), 0) AS trips_per_bike_day,
       c.n_trips / nullif(b.n_trips, 0) - 1 AS growth
FROM counted c LEFT JOIN counted b ON b.month = c.month - INTERVAL 1 YEAR
"""
