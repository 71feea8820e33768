"""Global row order without a single-partition window.

``row_positions`` numbers rows 0, 1, 2 ... in a total order. The table is
range-partitioned on the order key and sorted within each range; each row's
position is its index inside its range plus the number of rows in all earlier
ranges. Only the per-range counts (one row per partition) are gathered, and
the sorted data is checkpointed to the shared checkpoint folder so that the
counts and the numbered rows come from the same materialised ranges.

Run-length encoding builds on it: a run starts where a row's flag differs
from the previous row's, found by an equi-join on ``position - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodada.session import checkpoint_dir

_LOCAL_BITS = 33


def row_positions(df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (which must be unique)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # Cached while it is checkpointed, so writing the checkpoint does not sort the ranges again.
    staged = ranged.withColumn("_mid", F.monotonically_increasing_id()).persist()
    tagged = staged.checkpoint(eager=True)
    staged.unpersist()
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global window here touches only the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part", "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def run_lengths(df: DataFrame, order: Sequence[str], flag: Column) -> DataFrame:
    """Maximal runs of equal ``flag`` values in ``order``: ``run_id``, ``run_length``, ``value``.

    Every step is distributed: positions, the join to the previous row, the
    numbering of run starts and the join of each start to the next one.
    """
    positioned = row_positions(df.select(*order, flag.alias("_flag")), order, "_pos")
    previous = positioned.select((F.col("_pos") + 1).alias("_pos"), F.col("_flag").alias("_prev"))
    starts = positioned.join(previous, "_pos", "left").where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_flag"))
    ).select("_pos", "_flag")
    total = positioned.select(F.count(F.lit(1))).scalar()
    numbered = row_positions(starts, ["_pos"], "run_id")
    following = numbered.select((F.col("run_id") - 1).alias("run_id"), F.col("_pos").alias("_next"))
    runs = numbered.join(following, "run_id", "left")
    length = F.coalesce(F.col("_next"), total) - F.col("_pos")
    return runs.select("run_id", length.cast("bigint").alias("run_length"), F.col("_flag").alias("value"))
