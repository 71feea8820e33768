"""Connected components of an edge table, by alternating star contractions.

Each pass joins every node to the smallest node around it, first from its larger
neighbours and then from its smaller ones. Only narrow rows of two numbers are
shuffled, minima are combined before each shuffle, and no component is ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodada.session import checkpoint_dir


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every node on an edge between two nodes.

    Nodes are numbers. Edges may repeat, come in either direction or be loops;
    edges with a null end are ignored, and so are loops.
    """
    checkpoint_dir(edges.sparkSession)
    stars = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("_a"), F.col(b).alias("_b"))
        .where("_a <> _b").select("u", "v").distinct().checkpoint()
    )
    before = _signature(stars)
    while before[0]:
        both = stars.union(stars.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest).distinct()
        )
        stars = small.checkpoint()
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct()
    )
