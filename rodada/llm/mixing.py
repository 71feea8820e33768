"""Mix sources to target weights by exact word budgets.

Each source gets a share of the mix by weight, but never more than a set number of
passes over its rows. Rows get a hash-random key; its leading bits name one of
``RANGES`` ranges within the source. The sums of all ranges give each range's start
in the source's running total, a sort within the range gives each row's own start,
and the budget cuts that running total at one exact word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per source: the rows of one range are sorted together, however large the source.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: float) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn. Together they
    get ``share`` times all sizes, each at most ``passes`` times its own size; what
    that limit cuts off goes to the others by weight. The windows run over one row
    for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(passes)
    every = Window.partitionBy()
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, onwards = (
        rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    )
    # The rate per unit of weight once all sources with a lower limit are full; the first
    # source that stays below its limit at that rate fixes the rate for all after it.
    rate = (F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    return (
        sizes.withColumns({"weight": weight, "limit": limit})
        .withColumn("rate", rate)
        .withColumn("rate", F.min(F.when(F.col("limit") > F.col("rate") * F.col("weight"), F.struct(
            F.col("limit") / F.col("weight"), F.col("rate").alias("rate")))).over(every)["rate"])
        .withColumn("target", F.coalesce(F.least("limit", F.col("rate") * F.col("weight")), F.col("limit")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    rows: DataFrame, keys: Sequence[str], weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
    passes: float = 2, seed: int = 17,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with ``source`` and ``size``.

    ``taken`` is how many of the row's words the mix takes, repeats counted: whole
    passes over the source first, then the first rows in hash order of ``keys`` up to
    the budget, where the last row may be cut. The same rows give the same mix again.
    Rows of size 0 take nothing, a null source is a source, equal rows take their turn
    one after the other, and an empty table gives an empty mix. Columns named like the
    added ones are replaced.
    """
    rows = rows.drop("source_size", "target", "taken", "_key", "_range", "_start")
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *keys, "size")).withColumn(
        "_range", F.shiftrightunsigned("_key", 64 - RANGES.bit_length() + 1)
    )
    ranges = keyed.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    sizes = ranges.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes, weights, share, passes).withColumnRenamed("source", "_source")
    starts = ranges.select(
        F.col("source").alias("_source"), F.col("_range").alias("_range2"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
    ).join(targets.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    within = (
        Window.partitionBy("source", "_range").orderBy("_key", *keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    budget = F.round("target").cast("long")
    rest = budget % F.col("source_size") - F.col("_start") - F.coalesce(F.sum("size").over(within), F.lit(0))
    taken = F.floor(budget / F.col("source_size")) * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return (
        keyed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_range2")))
        .withColumn("taken", F.when(F.col("source_size") > 0, taken).otherwise(0).cast("long"))
        .drop("_key", "_range", "_source", "_range2", "_start")
    )
