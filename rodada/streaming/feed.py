"""Structured Streaming upsert of the current station table from feed snapshots.

Snapshots land as files and are read as a stream. Each micro-batch is merged
into the station table in ``foreachBatch``: snapshots already applied (listed
in the ledger) are skipped, the new ones are summarised per station, and the
summary is merged with the previous table version using only mergeable
aggregates (latest usable entry by ``last_updated``, first and last sighting,
snapshot count). A snapshot that arrives late therefore never overwrites a
later one, reapplying a snapshot changes nothing, and a retried batch rewrites
its own version folder, so a restart from the checkpoint gives the same table.
The station table is bounded by the size of the network, so each version is
small even when the snapshot history is long. Each version has its own whole
ledger, so a batch reads the version before it and no other, however many there are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rodada.plans.stations import current_from_summary, feed_entries, station_summary
from rodada.sources.tables import STATION_FEED


def feed_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Feed snapshots from Parquet files landing in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(STATION_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def merge_summaries(previous: DataFrame | None, summary: DataFrame) -> DataFrame:
    """Merge two per-station summaries; every part is a mergeable aggregate."""
    both = summary if previous is None else previous.unionByName(summary)
    return both.groupBy("short_name").agg(
        F.max("u").alias("u"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_snapshots").alias("n_snapshots"),
    )


def _merge_batch(output: str):
    def version(table: str, batch_id: int) -> str:
        return os.path.join(output, table, f"v={batch_id}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshots, applied, previous = batch.dropDuplicates(["snapshot_id"]), batch.select("snapshot_id"), None
        # Batches are numbered from 0 without gaps.
        if batch_id > 0:
            previous = spark.read.parquet(version("state", batch_id - 1))
            earlier = spark.read.parquet(version("applied", batch_id - 1))
            snapshots = snapshots.join(earlier, "snapshot_id", "left_anti")
            applied = earlier.union(applied)
        summary = station_summary(feed_entries(snapshots)).select(
            "short_name", "u", "first_seen", "last_seen", F.col("n_snapshots").cast("bigint").alias("n_snapshots")
        )
        merged = merge_summaries(previous, summary)
        # A retried batch id replaces only the folders this stream wrote for that batch id.
        merged.write.mode("overwrite").parquet(version("state", batch_id))
        applied.distinct().repartition(1).write.mode("overwrite").parquet(version("applied", batch_id))

    return merge


def start_station_state_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that merges every landed snapshot into the station table under ``output``."""
    writer = (
        feed_file_stream(spark, landing, files_per_batch).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merge_batch(output))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upsert_station_snapshots(spark: SparkSession, landing: str, output: str, files_per_batch: int = 1) -> DataFrame:
    """Merge every snapshot landed so far into the station table and return its latest version.

    The checkpoint under ``output`` records the files already merged and the
    ledger the snapshots already applied, so calling this again merges only
    what is new.
    """
    query = start_station_state_stream(
        spark, landing, output, os.path.join(output, "_checkpoint"), files_per_batch, available_now=True
    )
    query.awaitTermination()
    return station_state(spark, output)


def station_state(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of the streamed station table, in the batch job's columns."""
    state = spark.read.parquet(os.path.join(output, "state"))
    last = state.select(F.max("v")).scalar()
    return current_from_summary(state.where(F.col("v") == last).drop("v"))
