"""Declared schemas of the mobility tables and a typed Parquet reader.

Raw sources are read with these schemas instead of inferring one, so a job
fails loudly when a delivery changes shape and never silently turns station
codes such as ``064`` into numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BIKE_TRIPS = _struct(
    ("trip_id", _L), ("bike_id", _S), ("user_gender", _S), ("user_age", _I),
    ("origin_station", _S), ("departure_date", _S), ("departure_time", _S),
    ("destination_station", _S), ("arrival_date", _S), ("arrival_time", _S),
    ("source_file", _S), ("loaded_at", _TS),
)

TRIP_RIDERS = _struct(("trip_id", _L), ("rider_id", _L))

FEED_STATION = _struct(
    ("station_id", _S), ("short_name", _S), ("name", _S), ("lat", _D), ("lon", _D),
    ("capacity", _I), ("rental_methods", T.ArrayType(_S, True)), ("region_id", _S),
)

STATION_FEED = _struct(
    ("snapshot_id", _L), ("last_updated", _TS), ("ttl", _I), ("version", _S),
    ("data", _struct(("stations", T.ArrayType(FEED_STATION, True)))),
)

LEGACY_STATIONS = _struct(
    ("id", _L), ("nombre", _S), ("latitud", _D), ("longitud", _D), ("colonia", _S), ("tipo", _S),
)

ACCIDENT_STRING_FIELDS = [
    "no_folio", "fecha_even", "ano_evento", "mes", "hora", "condicion", "tipo_de_ev", "punto_1",
    "punto_2", "colonia", "alcaldia", "tipo_de_in", "tipo_de_ve", "tipo_de__1", "tipo_de__2",
    "tipo_de__3", "marca_de_v", "marca_de_1", "marca_de_2", "marca_de_3", "lesiones", "edad_occis",
    "edad_lesio", "identidad", "unidad_med", "lugar_del_", "hospital", "dia", "prioridad", "observacio",
]
ACCIDENT_DOUBLE_FIELDS = [
    "coordenada", "coordena_1", "total_occi", "occisos_fe", "occisos_ma", "total_lesi",
    "lesionados", "lesionad_1", "lesionado_", "trasladado", "hora2",
]
CYCLIST_ACCIDENTS = _struct(
    ("ID", _D),
    *[(name, _S) for name in ACCIDENT_STRING_FIELDS],
    *[(name, _D) for name in ACCIDENT_DOUBLE_FIELDS],
)

SURVEY_CODED_FIELDS = [
    "munori", "mundes", "p1", "p3", "p5", "p6", "p14_1", "p14_2", "p14_3", "p14_4", "p15",
    "p16_1", "p16_2", "p16_3", "p16_4", "p16_5", "p16_6", "p16_7", "p16_8", "p17", "p17_1",
    "p17_2", "p17_3", "p20", "p21_nivel", "p23_1", "p24", "p24_1", "p27",
]
CYCLIST_SURVEY = _struct(
    ("folio", _L), ("fecha", _S), ("encuestador", _I), ("f1", _I),
    ("munori", _I), ("mundes", _I), ("p1", _I), ("p3", _I), ("p5", _I), ("p6", _I),
    ("p7_hr", _I), ("p7_min", _I),
    ("p14_1", _I), ("p14_2", _I), ("p14_3", _I), ("p14_4", _I), ("p15", _I),
    ("p16_1", _I), ("p16_2", _I), ("p16_3", _I), ("p16_4", _I), ("p16_5", _I), ("p16_6", _I),
    ("p16_7", _I), ("p16_8", _I), ("p17", _I), ("p17_1", _I), ("p17_2", _I), ("p17_3", _I),
    ("p20", _I), ("p21_nivel", _I), ("p22", _I), ("p23", _D), ("p23_1", _I), ("p24", _I),
    ("p24_1", _I), ("p27", _I),
)

SURVEY_CODEBOOK = _struct(("variable", _S), ("code", _I), ("label", _S))

BIKE_LANES = _struct(
    ("ID_TRAMO", _L), ("ID_PROY", _L), ("NOMBRE", _S), ("TIPO_IC", _S), ("ALCALDIA", _S),
    ("VIALIDAD", _S), ("TIPO_VIA", _S), ("ESTADO", _S), ("INSTANCIA", _S),
    ("A_HABILITA", _I), ("A_LICITA", _I), ("LONG_KM", _D),
)

LANE_SHAPES = _struct(
    ("ID_TRAMO", _L), ("geometry_type", _S), ("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(_D)))),
)

BOROUGHS = _struct(
    ("cvegeo", _S), ("nomgeo", _S), ("geometry_type", _S),
    ("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(_D))))),
)

ROAD_ACCIDENT_TOTALS = _struct(("alcaldia", _S), ("numero_de_accidentes", _S))

SCHEMAS: dict[str, T.StructType] = {
    "bike_trips": BIKE_TRIPS,
    "trip_riders": TRIP_RIDERS,
    "station_feed": STATION_FEED,
    "legacy_stations": LEGACY_STATIONS,
    "cyclist_accidents": CYCLIST_ACCIDENTS,
    "cyclist_survey": CYCLIST_SURVEY,
    "survey_codebook": SURVEY_CODEBOOK,
    "bike_lanes": BIKE_LANES,
    "lane_shapes": LANE_SHAPES,
    "boroughs": BOROUGHS,
    "road_accident_totals": ROAD_ACCIDENT_TOTALS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the mobility tables from ``<data_dir>/<name>.parquet``.

    The declared schema is applied, so column pruning and filter pushdown reach
    the Parquet scan and a renamed or retyped column is an error, not a surprise.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
