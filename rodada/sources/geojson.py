"""GeoJSON region layers: one row per feature with its properties and polygons.

Geometry coordinates are read as raw JSON text and parsed by geometry type,
so Polygon and MultiPolygon features share one column: a list of polygons,
each a list of rings (shell first), each a list of [x, y] vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RING = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(_RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

_FEATURES = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def read_geojson_regions(spark: SparkSession, path: str, properties: dict[str, str]) -> DataFrame:
    """Regions from GeoJSON feature collections.

    ``properties`` maps output column names to feature property names (for
    example ``{"nomgeo": "NOMGEO"}``). Features without polygon geometry are
    kept with null coordinates.
    """
    raw = spark.read.option("multiLine", "true").schema(_FEATURES).json(path)
    feats = raw.select(F.explode("features").alias("f"))
    gtype = F.col("f.geometry.type")
    text = F.col("f.geometry.coordinates")
    coords = (
        F.when(gtype == "Polygon", F.array(F.from_json(text, POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(text, MULTIPOLYGON))
    )
    props = [F.col("f.properties").getItem(src).alias(name) for name, src in properties.items()]
    return feats.select(*props, gtype.alias("geometry_type"), coords.alias("coordinates"))
