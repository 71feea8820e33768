"""Spatial operators: polygon centroids, radius self-join, map cells and tiles.

The radius join never compares all pairs. Points are placed on the unit sphere
and bucketed into cubes; one side keeps its own cube, the other is copied to
the (at most eight) cubes its search range touches, and the equi-join on the
cube id is followed by the exact distance test. Poles and the antimeridian
need no special case, and adaptive execution splits a crowded cube.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodada.functions.geo import (
    EARTH_RADIUS_KM,
    MERCATOR_HALF_WORLD_M,
    great_circle_km,
    mercator_x,
    mercator_y,
    unit_vector,
)

# Width of the Web Mercator world in metres (2 * pi * 6378137).
MERCATOR_WORLD_M = 40075016.68557849


def _ring_sums(ring: Column) -> Column:
    """Twice the signed area and the first moments of one ring, shifted to its first vertex.

    Wrapping the last vertex to the first makes closed and open rings alike.
    """
    n = F.size(ring)
    x0 = F.get(ring, 0).getItem(0)
    y0 = F.get(ring, 0).getItem(1)

    def step(acc: Column, i: Column) -> Column:
        j = (i + 1) % n
        xi = F.get(ring, i).getItem(0) - x0
        yi = F.get(ring, i).getItem(1) - y0
        xj = F.get(ring, j).getItem(0) - x0
        yj = F.get(ring, j).getItem(1) - y0
        cross = xi * yj - xj * yi
        return F.struct(
            (acc["a2"] + cross).alias("a2"),
            (acc["mx"] + (xi + xj) * cross).alias("mx"),
            (acc["my"] + (yi + yj) * cross).alias("my"),
        )

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    sums = F.aggregate(F.sequence(F.lit(0), n - 1), zero, step)
    return F.struct(
        sums["a2"].alias("a2"),
        (x0 + F.try_divide(sums["mx"], sums["a2"] * 3.0)).alias("cx"),
        (y0 + F.try_divide(sums["my"], sums["a2"] * 3.0)).alias("cy"),
    )


def polygon_centroids(regions: DataFrame, keys: list[str], coordinates: str = "coordinates") -> DataFrame:
    """Planar area and area-weighted centroid of each multipolygon.

    ``coordinates`` is ``array<polygon>``, a polygon is ``array<ring>`` (the first
    ring the shell, the others holes) and a ring is ``array<[x, y]>``. Shells add
    their absolute area, holes subtract theirs.
    """
    polys = regions.select(*keys, F.posexplode(coordinates).alias("poly_idx", "poly"))
    rings = polys.select(*keys, F.posexplode("poly").alias("ring_idx", "ring")).where(F.size("ring") >= 3)
    sums = rings.select(*keys, "ring_idx", _ring_sums(F.col("ring")).alias("s"))
    weight = F.abs(F.col("s.a2")) / 2.0 * F.when(F.col("ring_idx") == 0, 1.0).otherwise(-1.0)
    weighted = sums.select(*keys, weight.alias("w"), F.col("s.cx").alias("cx"), F.col("s.cy").alias("cy"))
    return weighted.groupBy(*keys).agg(
        F.sum("w").alias("area"),
        F.try_divide(F.sum(F.col("w") * F.col("cx")), F.sum("w")).alias("centroid_lon"),
        F.try_divide(F.sum(F.col("w") * F.col("cy")), F.sum("w")).alias("centroid_lat"),
    )


def _chord(distance_km: float, radius_km: float) -> float:
    return 2.0 * math.sin(distance_km / radius_km / 2.0)


def radius_pairs(
    points: DataFrame,
    id_col: str,
    lat: str = "lat",
    lon: str = "lon",
    radius_km: float = 0.3,
    earth_radius_km: float = EARTH_RADIUS_KM,
    digits: int = 2,
    neighbor_col: str | None = None,
) -> DataFrame:
    """All ordered pairs of distinct points whose rounded great-circle distance is at most ``radius_km``.

    Distances are rounded half-to-even to ``digits`` places before the test, so
    the effective search reach is ``radius_km`` plus half a unit of the last
    digit; the cube size includes that margin. Ids must be unique.
    """
    neighbor_col = neighbor_col or f"neighbor_{id_col}"
    reach = radius_km + 0.5 * 10 ** (-digits) + 1e-6
    half = _chord(reach, earth_radius_km)
    side = 2.0 * half

    x, y, z = unit_vector(F.col(lat), F.col(lon))
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(id_col).alias("a_id"), F.col(lat).alias("a_lat"), F.col(lon).alias("a_lon"),
        x.alias("ux"), y.alias("uy"), z.alias("uz"),
    )
    def cell(c: str) -> Column:
        return F.floor(F.col(c) / F.lit(side))

    home = located.select(
        "a_id", "a_lat", "a_lon", cell("ux").alias("cx"), cell("uy").alias("cy"), cell("uz").alias("cz")
    )

    def reach_cells(c: str) -> Column:
        return F.sequence(F.floor((F.col(c) - half) / F.lit(side)), F.floor((F.col(c) + half) / F.lit(side)))

    probe = (
        located.select(
            F.col("a_id").alias("b_id"), F.col("a_lat").alias("b_lat"), F.col("a_lon").alias("b_lon"),
            reach_cells("ux").alias("rx"), reach_cells("uy").alias("ry"), reach_cells("uz").alias("rz"),
        )
        .withColumn("cx", F.explode("rx"))
        .withColumn("cy", F.explode("ry"))
        .withColumn("cz", F.explode("rz"))
        .drop("rx", "ry", "rz")
    )
    joined = home.join(probe, ["cx", "cy", "cz"], "inner").where(F.col("a_id") != F.col("b_id"))
    dist = great_circle_km("a_lat", "a_lon", "b_lat", "b_lon", earth_radius_km, digits)
    return joined.select(
        F.col("a_id").alias(id_col), F.col("b_id").alias(neighbor_col), dist.alias("distance_km")
    ).where(F.col("distance_km") <= F.lit(radius_km))


def neighbor_counts(points: DataFrame, pairs: DataFrame, id_col: str, name: str = "n_neighbors") -> DataFrame:
    """Neighbours per point, points without neighbours included with 0, and the overall mean."""
    per_point = pairs.groupBy(id_col).agg(F.count(F.lit(1)).alias(name))
    counted = points.select(id_col).join(per_point, id_col, "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    )
    mean = counted.select(F.avg(name)).scalar()
    return counted.withColumn(f"mean_{name.removeprefix('n_')}", mean)


def mercator_cells(df: DataFrame, lat: str, lon: str, cell_m: float) -> DataFrame:
    """Add ``cell_x``, ``cell_y``: the square Web Mercator cell of side ``cell_m`` metres."""
    return df.withColumns(
        {
            "cell_x": F.floor(mercator_x(F.col(lon)) / F.lit(cell_m)).cast("bigint"),
            "cell_y": F.floor(mercator_y(F.col(lat)) / F.lit(cell_m)).cast("bigint"),
        }
    )


def map_tiles(df: DataFrame, lat: str, lon: str, zoom: int) -> DataFrame:
    """Add ``tile_x``, ``tile_y``: the slippy-map tile holding each point at ``zoom``."""
    size = MERCATOR_WORLD_M / (2 ** zoom)
    return df.withColumns(
        {
            "tile_x": F.floor((mercator_x(F.col(lon)) + F.lit(MERCATOR_HALF_WORLD_M)) / F.lit(size)).cast("bigint"),
            "tile_y": F.floor((F.lit(MERCATOR_HALF_WORLD_M) - mercator_y(F.col(lat))) / F.lit(size)).cast("bigint"),
        }
    )
