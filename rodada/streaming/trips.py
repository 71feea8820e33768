"""Structured Streaming over arriving trip files: one current record per trip.

Monthly trip files land in a folder and are read as a stream, a bounded number
of files per micro-batch. A streaming aggregation keyed by ``trip_id`` keeps,
in the state store, the latest-loaded row of each trip, how many times it was
delivered and by which files; in update mode each micro-batch emits the trips
it changed. ``foreachBatch`` appends those rows to a change log, one folder per
batch id (rewritten whole when a batch is retried, so a restart from the
checkpoint yields the same log). The current table is the last change of every
trip, and the hourly demand and station activity are aggregations of it, so a
late or corrected delivery replaces the trip's earlier row in every count.

The state holds one entry per trip ever seen, so it is kept in RocksDB, on the
executors' disks: in their memory it would outgrow them as the history gets
longer. A checkpoint keeps the store that it was begun with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rodada.sources.tables import BIKE_TRIPS

TRIP_FIELDS = [f.name for f in BIKE_TRIPS.fields]
_ORDERED = ["loaded_at", *[c for c in TRIP_FIELDS if c not in ("trip_id", "loaded_at")]]

# Counting the store's rows would cost a lookup for every write.
_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def trip_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Trip records from Parquet files landing in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(BIKE_TRIPS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def trip_state_updates(records: DataFrame) -> DataFrame:
    """Per trip: its latest-loaded row (ties broken by the other fields), deliveries and files."""
    return records.groupBy("trip_id").agg(
        F.max(F.struct(*_ORDERED)).alias("latest"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.collect_set("source_file").alias("files"),
    )


def _append_changes(output: str):
    # A retried batch id replaces only the folder this stream wrote for that batch id.
    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(output, "changes", f"batch={batch_id}")
        batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(target)

    return write


def start_trip_state_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the per-trip state stream writing its change log under ``output``."""
    updates = trip_state_updates(trip_file_stream(spark, landing, files_per_batch))
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_changes(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings that it was started with, so the session gets its own back.
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def upsert_trip_files(spark: SparkSession, landing: str, output: str, files_per_batch: int = 1) -> DataFrame:
    """Apply every trip file landed so far, in file order, and return the current trip table.

    The stream's checkpoint (under ``output``) records the files already
    applied, so calling this again after new files land applies only those;
    a trip redelivered in a later file, late rows included, replaces its
    earlier record.
    """
    query = start_trip_state_stream(
        spark, landing, output, os.path.join(output, "_checkpoint"), files_per_batch, available_now=True
    )
    query.awaitTermination()
    return current_trips(spark, output)


def current_trips(spark: SparkSession, output: str, columns: list[str] | None = None) -> DataFrame:
    """The current record of every trip: its change from the latest batch.

    ``columns`` narrows the trip fields that are read and returned. Changes are dealt out
    by trip before they are sorted, so that they are sorted once.
    """
    keep = [c for c in _ORDERED if columns is None or c in columns]
    changes = spark.read.parquet(os.path.join(output, "changes")).select(
        "trip_id", "batch", F.struct(*[F.col(f"latest.{c}").alias(c) for c in keep], "n_deliveries", F.size("files").alias("n_files")).alias("c")
    )
    last = changes.repartition("trip_id").groupBy("trip_id").agg(F.max_by("c", "batch").alias("c"))
    return last.select(
        "trip_id",
        *[F.col(f"c.{c}").alias(c) for c in keep],
        F.col("c.n_deliveries").alias("n_deliveries"),
        F.col("c.n_files").cast("bigint").alias("n_files"),
    )


def dedup_result(spark: SparkSession, output: str) -> DataFrame:
    """One row per trip: file and load time of its latest delivery, deliveries and distinct files."""
    return current_trips(spark, output, ["source_file", "loaded_at"]).select(
        "trip_id", "source_file", "loaded_at", F.col("n_deliveries").cast("bigint"), "n_files"
    )


def hourly_counts_result(spark: SparkSession, output: str) -> DataFrame:
    """Departures per clock hour over the current trip records."""
    from rodada.plans.trips import hourly_series

    return hourly_series(current_trips(spark, output, ["departure_date", "departure_time"]))


def station_activity_result(spark: SparkSession, output: str) -> DataFrame:
    """Departures, arrivals and events per numeric station code over the current trip records."""
    from rodada.plans.stations import endpoint_counts
    from rodada.plans.trips import STATION_COLUMNS

    counts = endpoint_counts(current_trips(spark, output, STATION_COLUMNS))
    return counts.select(
        F.col("sid").alias("station_id"),
        F.col("departures").cast("bigint"),
        F.col("arrivals").cast("bigint"),
        (F.col("departures") + F.col("arrivals")).cast("bigint").alias("events"),
    )
