"""Cyclist accident jobs: typed ingest, borough report, frequency tables and profiles.

The accident records arrive with dBase field names, upper-case borough names
without accents, mojibake in weekday and hospital names and free-text injury
descriptions. Each job below reads the table, cleans only the columns it uses
(so the Parquet scan reads only those) and aggregates before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.functions.geo import mercator_x, mercator_y
from rodada.functions.numbers import parse_integer, safe_pct
from rodada.functions.text import (
    canonicalize,
    classify_keywords,
    clean_text,
    match_key,
    regex_search,
)
from rodada.functions.timefn import hour_of_clock, parse_ymd, parse_ymd_hm
from rodada.operators.counting import (
    dense_cross_tab,
    small_rank,
    stack_offsets,
    top_k,
    value_counts,
    with_share,
)
from rodada.operators.geo import polygon_centroids
from rodada.operators.stats import describe_columns
from rodada.plans import sql_fragments as sqlf
from rodada.plans.common import borough_keys, load, write_table
from rodada.sources.tables import ACCIDENT_DOUBLE_FIELDS, CYCLIST_ACCIDENTS

# Spanish month names, upper case, January first.
MONTH_NAMES = [
    "ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO",
    "JULIO", "AGOSTO", "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE",
]

# Spanish weekday names without accents, Monday first.
WEEKDAYS = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]

# Whole-value rewrites of the injury text, applied in this order.
INJURY_REWRITES = [
    ("POLICONTUNDIDO POLICONTUNDIDO POLICONTUNDIDO", "POLICONTUNDIDO"),
    ("POLICONTUNDIDO POLICONTUNDIDO", "POLICONTUNDIDO"),
    ("POLICONTUDIDO", "POLICONTUNDIDO"),
    ("SIN SIGNOS VITALES", "DECESO"),
    ("SIN DIAGNOSTICO SIN DIAGNOSTICO", "SD"),
    ("SIN DIAGNOSTICO", "SD"),
    ("LUXACIÓN", "LX"),
]

# Injury classes: the first rule whose keyword occurs in the text wins.
INJURY_RULES = [
    (["CX"], "CX - Cirugía"),
    (["FX"], "FX - Fractura"),
    (["DECESO", "MUERTE"], "DECESO"),
    (["POLICONTUNDIDO"], "POLICONTUNDIDO"),
    (["EC"], "EC"),
    (["TCE"], "TCE"),
    (["HX"], "HX - Anamnesis"),
    (["LX"], "LX - Luxacción"),
]

# Narrative pattern that marks a rear-end impact.
REAR_END_PATTERN = "alcance"

# Missing-value sentinels the accident source uses, by column type.
STRING_SENTINELS = ["SD", "NA"]
NUMBER_SENTINELS = [0.0]


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cyclist_accidents")


def boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "boroughs")


# --- typed ingest -------------------------------------------------------------------------------


def clean_accidents(raw: DataFrame, borough_table: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Type and clean raw accident records.

    The borough recode is strict: a non-null name that matches no borough
    polygon fails the job, because a silent null would drop accidents from
    every borough report. ``aliases`` maps other spellings of the records to
    borough names in capitals without accents.
    """
    keys = borough_keys(borough_table).select(F.col("key").alias("_bkey"), F.col("nomgeo").alias("_borough"))
    with_key = raw.withColumn("_bkey", F.trim(F.col("alcaldia")))
    if aliases:
        with_key = with_key.replace(aliases, subset=["_bkey"])
    joined = with_key.join(keys, "_bkey", "left")
    borough = F.when(F.col("alcaldia").isNull(), F.lit(None).cast("string")).when(
        F.col("_borough").isNull(), F.raise_error(F.concat(F.lit("unknown borough: "), F.col("alcaldia")))
    ).otherwise(F.col("_borough"))
    lon, lat = F.col("coordenada"), F.col("coordena_1")
    located = lon.isNotNull() & lat.isNotNull() & (lon != 0) & (lat != 0)
    age = F.when(F.col("edad_lesio").rlike("^[0-9]+$"), F.col("edad_lesio").try_cast("int"))
    return joined.select(
        F.col("ID").cast("bigint").alias("accident_id"),
        "no_folio",
        parse_ymd_hm("fecha_even", "hora").alias("event_at"),
        hour_of_clock("hora").alias("event_hour"),
        borough.alias("borough"),
        age.alias("age"),
        clean_text("dia").alias("weekday"),
        clean_text("hospital").alias("hospital"),
        F.when(located, lon).alias("lon"),
        F.when(located, lat).alias("lat"),
    )


def accident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed accident table: timestamps, hour, official borough, age, repaired text, usable points."""
    return clean_accidents(accidents(spark, data_dir), boroughs(spark, data_dir))


def run_accident_ingest(
    spark: SparkSession, dbf_paths: str, borough_geojson: str, output: str, aliases: dict[str, str] | None = None
) -> DataFrame:
    """Production ingest: bulk-read dBase files, clean against the borough layer, write Parquet."""
    from rodada.sources.dbase import read_dbase
    from rodada.sources.geojson import read_geojson_regions
    from rodada.sources.tables import CYCLIST_ACCIDENTS

    raw = read_dbase(spark, dbf_paths, CYCLIST_ACCIDENTS)
    regions = read_geojson_regions(spark, borough_geojson, {"cvegeo": "CVEGEO", "nomgeo": "NOMGEO"})
    typed = clean_accidents(raw, regions, aliases)
    write_table(typed, output)
    return spark.read.parquet(output)


# --- borough report -----------------------------------------------------------------------------


def region_report(raw: DataFrame, borough_table: DataFrame) -> DataFrame:
    """Accidents per borough polygon with share, rank and label point.

    Accidents are counted per raw name first (a few dozen rows), and only that
    small aggregate meets the borough table.
    """
    per_name = value_counts(raw, F.trim(F.col("alcaldia")), "key", "n")
    keyed = borough_keys(borough_table)
    matched = keyed.join(per_name, "key", "left").groupBy("cvegeo", "nomgeo").agg(
        F.sum("n").alias("n_accidents")
    )
    total = matched.select(F.sum("n_accidents")).scalar()
    centroids = polygon_centroids(borough_table, ["cvegeo"])
    ranked = small_rank(
        matched, [F.col("n_accidents").desc_nulls_last(), F.col("nomgeo").asc()], "label_rank"
    )
    return ranked.join(centroids, "cvegeo", "left").select(
        "cvegeo",
        "nomgeo",
        F.col("n_accidents").cast("bigint").alias("n_accidents"),
        safe_pct(F.col("n_accidents"), total).alias("pct"),
        "label_rank",
        "centroid_lon",
        "centroid_lat",
    )


def accident_region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per borough polygon: count (null when none), share of matched, rank, centroid."""
    return region_report(accidents(spark, data_dir), boroughs(spark, data_dir))


def borough_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area and area-weighted centroid of every borough polygon, holes subtracting."""
    regions = boroughs(spark, data_dir)
    shapes = polygon_centroids(regions, ["cvegeo"])
    return regions.select("cvegeo", "nomgeo").join(shapes, "cvegeo", "left").select(
        "cvegeo", "nomgeo", "area", "centroid_lon", "centroid_lat"
    )


def run_accident_region_report(
    spark: SparkSession, accident_table: str, borough_geojson: str, output: str, mode: str = "errorifexists"
) -> None:
    """Production report: the typed-or-raw accident Parquet table against GeoJSON borough polygons."""
    from rodada.sources.geojson import read_geojson_regions

    regions = read_geojson_regions(spark, borough_geojson, {"cvegeo": "CVEGEO", "nomgeo": "NOMGEO"})
    raw = spark.read.parquet(accident_table)
    if "alcaldia" not in raw.columns and "borough" in raw.columns:
        raw = raw.withColumnRenamed("borough", "alcaldia").withColumn("alcaldia", match_key("alcaldia"))
    write_table(region_report(raw, regions), output, mode=mode)




def accident_borough_condition_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled accidents per borough and victim condition, with totals, offsets and rank.

    Accidents are counted per raw borough name and condition first; only those
    few rows meet the borough table and are regrouped by official name.
    """
    raw = accidents(spark, data_dir).select(F.trim(F.col("alcaldia")).alias("_bkey"), F.col("condicion"))
    per_name = raw.where(F.col("_bkey").isNotNull() & F.col("condicion").isNotNull()).groupBy(
        "_bkey", "condicion"
    ).agg(F.count(F.lit(1)).alias("n"))
    keys = borough_keys(boroughs(spark, data_dir)).select(F.col("key").alias("_bkey"), F.col("nomgeo").alias("borough"))
    counts = per_name.join(keys, "_bkey", "inner").groupBy(
        "borough", F.col("condicion").alias("condition")
    ).agg(F.sum("n").alias("n"))
    dense = dense_cross_tab(counts, "borough", "condition")
    stacked = stack_offsets(dense, "borough", "condition")
    ranks = small_rank(
        stacked.select("borough", "total").distinct(), [F.col("total").desc(), F.col("borough").asc()], "borough_rank"
    )
    return stacked.join(ranks, ["borough", "total"], "inner").select(
        "borough", "condition",
        F.col("n").cast("bigint").alias("n"),
        F.col("total").cast("bigint").alias("total"),
        F.col("offset").cast("bigint").alias("offset"),
        "borough_rank",
    )


# --- frequency tables ---------------------------------------------------------------------------


def accident_injury_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury classes seen more than five times, after canonical rewrites and keyword priority."""
    text = F.col("lesiones")
    injury = classify_keywords(canonicalize(text, INJURY_REWRITES), INJURY_RULES)
    counts = value_counts(accidents(spark, data_dir), injury, "injury_class", "n")
    return counts.where(F.col("n") > 5)


def accident_age_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent known ages of injured cyclists."""
    age = F.when(F.col("edad_lesio").rlike("^[0-9]+$"), F.col("edad_lesio").try_cast("int"))
    counts = value_counts(accidents(spark, data_dir), age, "age", "n")
    return top_k(counts, [F.col("n").desc(), F.col("age").asc()], 10).select("rank", "age", "n")


def accident_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per calendar month of the event date, all years together."""
    month = F.month(parse_ymd("fecha_even"))
    counts = value_counts(accidents(spark, data_dir), month, "month", "n")
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return counts.select(
        F.col("month").cast("int").alias("month"), F.get(names, F.col("month") - 1).alias("month_name"), "n"
    )


def weekday_name(col: str = "dia"):
    """Repaired, accent-free, lower-case weekday name."""
    return F.lower(clean_text(col))


def accident_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per weekday after repairing garbled names, with Monday-first order."""
    counts = value_counts(accidents(spark, data_dir), weekday_name(), "weekday", "n")
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return counts.select("weekday", F.when(order > 0, order - 1).cast("int").alias("day_order"), "n")


def accident_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per hour of day from the H:mm clock text."""
    return value_counts(accidents(spark, data_dir), hour_of_clock("hora"), "hour", "n").select(
        F.col("hour").cast("int").alias("hour"), "n"
    )


def accident_hospital_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured cyclists per receiving hospital, garbled and clean spellings counted together."""
    counts = value_counts(accidents(spark, data_dir), clean_text("hospital"), "hospital", "n")
    return with_share(counts, "n", "pct")


def accident_event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, percentage share and rank of each accident event type."""
    counts = with_share(value_counts(accidents(spark, data_dir), "tipo_de_ev", "event_type", "n"), "n", "pct")
    return small_rank(counts, [F.col("n").desc(), F.col("event_type").asc()], "rank")


def accident_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident reports whose narrative mentions a rear-end impact (case-insensitive)."""
    df = accidents(spark, data_dir)
    return df.where(regex_search("observacio", REAR_END_PATTERN)).select(
        F.col("ID").cast("bigint").alias("accident_id"), "no_folio", "fecha_even"
    )


def accident_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of every numeric accident column."""
    return describe_columns(accidents(spark, data_dir), ["ID", *ACCIDENT_DOUBLE_FIELDS])


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, type and non-null count, from one aggregation."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("variable"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def accident_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every accident column."""
    return schema_profile(accidents(spark, data_dir))


def accident_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident points projected to Web Mercator metres."""
    df = accidents(spark, data_dir)
    lon, lat = F.col("coordenada"), F.col("coordena_1")
    ok = lon.isNotNull() & lat.isNotNull() & (lon != 0) & (lat != 0)
    return df.where(ok).select(
        F.col("ID").cast("bigint").alias("accident_id"), mercator_x(lon).alias("x"), mercator_y(lat).alias("y")
    )


# --- published road-accident totals -------------------------------------------------------------


def road_accident_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs ranked by published road-accident totals, city-total row excluded."""
    totals = load(spark, data_dir, "road_accident_totals").where(F.col("alcaldia") != "TOTAL")
    keyed = totals.select(
        match_key("alcaldia").alias("key"),
        parse_integer("numero_de_accidentes").alias("n_accidents"),
    )
    names = borough_keys(boroughs(spark, data_dir)).select("key", F.col("nomgeo").alias("borough"))
    joined = keyed.join(names, "key", "left")
    ranked = small_rank(joined, [F.col("n_accidents").desc_nulls_last(), F.col("borough").asc_nulls_last()])
    return ranked.select("borough", "n_accidents", "rank")


def accident_borough_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclist accidents per borough beside all published road accidents, and the cyclist share.

    Both sources are reduced to one row per borough name before they meet the
    borough table, which keeps every borough (0 cyclist accidents when none).
    """
    regions = borough_keys(boroughs(spark, data_dir))
    cyclist = value_counts(accidents(spark, data_dir), F.trim(F.col("alcaldia")), "key", "n_cyclist")
    road = load(spark, data_dir, "road_accident_totals").where(F.col("alcaldia") != "TOTAL").select(
        match_key("alcaldia").alias("key"), parse_integer("numero_de_accidentes").alias("n_road")
    ).groupBy("key").agg(F.sum("n_road").alias("n_road"))
    joined = regions.join(cyclist, "key", "left").join(road, "key", "left").groupBy("cvegeo", "nomgeo").agg(
        F.coalesce(F.sum("n_cyclist"), F.lit(0)).cast("bigint").alias("n_cyclist_accidents"),
        F.max("n_road").cast("bigint").alias("n_road_accidents"),
    )
    return joined.withColumn(
        "cyclist_share_pct", safe_pct(F.col("n_cyclist_accidents"), F.col("n_road_accidents"))
    )


# --- reference SQL (DuckDB, over the tables registered under their own names) -------------------

_BOROUGH_KEYS = f"SELECT cvegeo, nomgeo, {sqlf.match_key('nomgeo')} AS key, coordinates FROM boroughs"

ACCIDENT_REGION_REPORT_SQL = f"""
WITH b AS ({_BOROUGH_KEYS}),
c AS (SELECT trim(alcaldia) AS key, count(*) AS n FROM cyclist_accidents WHERE alcaldia IS NOT NULL GROUP BY 1),
m AS (SELECT b.cvegeo, b.nomgeo, sum(c.n) AS n_accidents FROM b LEFT JOIN c ON b.key = c.key GROUP BY 1, 2),
{sqlf.POLYGON_CENTROIDS.strip()}
SELECT m.cvegeo, m.nomgeo, CAST(m.n_accidents AS BIGINT) AS n_accidents,
       {sqlf.round2(sqlf.pct('m.n_accidents', '(SELECT sum(n_accidents) FROM m)'))} AS pct,
       CAST(row_number() OVER (ORDER BY m.n_accidents DESC NULLS LAST, m.nomgeo) AS INTEGER) AS label_rank,
       ce.centroid_lon, ce.centroid_lat
FROM m LEFT JOIN centroids ce ON m.cvegeo = ce.cvegeo
"""

BOROUGH_CENTROIDS_SQL = f"""
WITH {sqlf.POLYGON_CENTROIDS.strip()}
SELECT b.cvegeo, b.nomgeo, c.area, c.centroid_lon, c.centroid_lat FROM boroughs b LEFT JOIN centroids c ON b.cvegeo = c.cvegeo
"""

ACCIDENT_INGEST_SQL = f"""
WITH b AS ({_BOROUGH_KEYS})
SELECT CAST(a.ID AS BIGINT) AS accident_id, a.no_folio,
       try_strptime(a.fecha_even || ' ' || a.hora, '%Y-%m-%d %H:%M') AS event_at,
       {sqlf.clock_hour('a.hora')} AS event_hour,
       CASE WHEN a.alcaldia IS NULL THEN NULL
            WHEN b.nomgeo IS NULL THEN error('unknown borough: ' || a.alcaldia)
            ELSE b.nomgeo END AS borough,
       CASE WHEN regexp_matches(a.edad_lesio, '^[0-9]{{1,9}}$') THEN CAST(a.edad_lesio AS INTEGER) END AS age,
       {sqlf.clean_text('a.dia')} AS weekday,
       {sqlf.clean_text('a.hospital')} AS hospital,
       CASE WHEN a.coordenada <> 0 AND a.coordena_1 <> 0 THEN a.coordenada END AS lon,
       CASE WHEN a.coordenada <> 0 AND a.coordena_1 <> 0 THEN a.coordena_1 END AS lat
FROM cyclist_accidents a LEFT JOIN b ON trim(a.alcaldia) = b.key
"""

ACCIDENT_BOROUGH_CONDITION_STACK_SQL = f"""
WITH b AS ({_BOROUGH_KEYS}),
rows AS (
  SELECT b.nomgeo AS borough, a.condicion AS condition
  FROM cyclist_accidents a JOIN b ON trim(a.alcaldia) = b.key
  WHERE a.condicion IS NOT NULL
),
counts AS (SELECT borough, condition, count(*) AS n FROM rows GROUP BY 1, 2),
frame AS (SELECT bo.borough, co.condition FROM (SELECT DISTINCT borough FROM counts) bo,
                                            (SELECT DISTINCT condition FROM counts) co),
dense AS (
  SELECT f.borough, f.condition, coalesce(c.n, 0) AS n
  FROM frame f LEFT JOIN counts c ON f.borough = c.borough AND f.condition = c.condition
),
stacked AS (
  SELECT *, sum(n) OVER (PARTITION BY borough) AS total,
         coalesce(sum(n) OVER (PARTITION BY borough ORDER BY condition
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
  FROM dense
),
ranks AS (
  SELECT borough, row_number() OVER (ORDER BY total DESC, borough) AS borough_rank
  FROM (SELECT DISTINCT borough, total FROM stacked)
)
SELECT s.borough, s.condition, CAST(s.n AS BIGINT) AS n, CAST(s.total AS BIGINT) AS total,
       CAST(s."offset" AS BIGINT) AS "offset", CAST(r.borough_rank AS INTEGER) AS borough_rank
FROM stacked s JOIN ranks r ON s.borough = r.borough
"""

ACCIDENT_INJURY_CLASSES_SQL = """
WITH canon AS (
  SELECT CASE
    WHEN lesiones IN ('POLICONTUNDIDO POLICONTUNDIDO POLICONTUNDIDO', 'POLICONTUNDIDO POLICONTUNDIDO',
                      'POLICONTUDIDO') THEN 'POLICONTUNDIDO'
    WHEN lesiones = 'SIN SIGNOS VITALES' THEN 'DECESO'
    WHEN lesiones IN ('SIN DIAGNOSTICO SIN DIAGNOSTICO', 'SIN DIAGNOSTICO') THEN 'SD'
    WHEN lesiones = 'LUXACIÓN' THEN 'LX'
    ELSE lesiones END AS t
  FROM cyclist_accidents WHERE lesiones IS NOT NULL
),
classed AS (
  SELECT CASE
    WHEN contains(t, 'CX') THEN 'CX - Cirugía'
    WHEN contains(t, 'FX') THEN 'FX - Fractura'
    WHEN contains(t, 'DECESO') OR contains(t, 'MUERTE') THEN 'DECESO'
    WHEN contains(t, 'POLICONTUNDIDO') THEN 'POLICONTUNDIDO'
    WHEN contains(t, 'EC') THEN 'EC'
    WHEN contains(t, 'TCE') THEN 'TCE'
    WHEN contains(t, 'HX') THEN 'HX - Anamnesis'
    WHEN contains(t, 'LX') THEN 'LX - Luxacción'
    ELSE t END AS injury_class
  FROM canon
)
SELECT injury_class, count(*) AS n FROM classed GROUP BY 1 HAVING count(*) > 5
"""

ACCIDENT_AGE_TOP10_SQL = """
WITH ages AS (
  SELECT CAST(edad_lesio AS INTEGER) AS age FROM cyclist_accidents
  WHERE regexp_matches(edad_lesio, '^[0-9]{1,9}$')
),
counts AS (SELECT age, count(*) AS n FROM ages GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, age) AS INTEGER) AS rank, age, n
FROM counts ORDER BY n DESC, age LIMIT 10
"""

ACCIDENT_MONTH_COUNTS_SQL = """
WITH m AS (SELECT CAST(month(try_strptime(fecha_even, '%Y-%m-%d')) AS INTEGER) AS month FROM cyclist_accidents)
SELECT month,
       ['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE',
        'NOVIEMBRE', 'DICIEMBRE'][month] AS month_name,
       count(*) AS n
FROM m WHERE month IS NOT NULL GROUP BY month
"""

ACCIDENT_WEEKDAY_COUNTS_SQL = f"""
WITH d AS (SELECT lower({sqlf.clean_text('dia')}) AS weekday FROM cyclist_accidents WHERE dia IS NOT NULL)
SELECT weekday,
       CAST(list_position(['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo'], weekday) - 1
            AS INTEGER) AS day_order,
       count(*) AS n
FROM d GROUP BY 1
"""

ACCIDENT_HOUR_COUNTS_SQL = f"""
WITH h AS (SELECT CAST({sqlf.clock_hour('hora')} AS INTEGER) AS hour FROM cyclist_accidents)
SELECT hour, count(*) AS n FROM h WHERE hour IS NOT NULL GROUP BY 1
"""

ACCIDENT_HOSPITAL_COUNTS_SQL = f"""
WITH h AS (SELECT {sqlf.clean_text('hospital')} AS hospital FROM cyclist_accidents WHERE hospital IS NOT NULL),
c AS (SELECT hospital, count(*) AS n FROM h GROUP BY 1)
SELECT hospital, n, {sqlf.round2(sqlf.pct('n', '(SELECT sum(n) FROM c)'))} AS pct FROM c
"""

ACCIDENT_EVENT_TYPE_SHARES_SQL = f"""
WITH c AS (SELECT tipo_de_ev AS event_type, count(*) AS n FROM cyclist_accidents
           WHERE tipo_de_ev IS NOT NULL GROUP BY 1)
SELECT event_type, n, {sqlf.round2(sqlf.pct('n', '(SELECT sum(n) FROM c)'))} AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, event_type) AS INTEGER) AS rank
FROM c
"""

ACCIDENT_TEXT_SEARCH_SQL = """
SELECT CAST(ID AS BIGINT) AS accident_id, no_folio, fecha_even FROM cyclist_accidents
WHERE observacio IS NOT NULL AND regexp_matches(observacio, 'alcance', 'i')
"""

ACCIDENT_NUMERIC_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS variable, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM cyclist_accidents)"""
    for c in ["ID", *ACCIDENT_DOUBLE_FIELDS]
)

ACCIDENT_SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{f.name}' AS variable, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null FROM cyclist_accidents"
    for i, f in enumerate(CYCLIST_ACCIDENTS.fields)
)

ACCIDENT_WEB_MERCATOR_SQL = """
SELECT CAST(ID AS BIGINT) AS accident_id, 6378137.0 * radians(coordenada) AS x,
       6378137.0 * ln(tan(pi() / 4 + radians(coordena_1) / 2)) AS y
FROM cyclist_accidents
WHERE coordenada IS NOT NULL AND coordena_1 IS NOT NULL AND coordenada <> 0 AND coordena_1 <> 0
"""

ROAD_ACCIDENT_RANKING_SQL = f"""
WITH t AS (
  SELECT {sqlf.match_key('alcaldia')} AS key,
         TRY_CAST(CASE WHEN regexp_matches(trim(replace(numero_de_accidentes, ',', '')), '^[+-]?[0-9]{{1,18}}$')
                       THEN trim(replace(numero_de_accidentes, ',', '')) END AS BIGINT) AS n_accidents
  FROM road_accident_totals WHERE alcaldia <> 'TOTAL'
),
j AS (SELECT b.nomgeo AS borough, t.n_accidents FROM t LEFT JOIN ({_BOROUGH_KEYS}) b ON t.key = b.key)
SELECT borough, n_accidents,
       CAST(row_number() OVER (ORDER BY n_accidents DESC NULLS LAST, borough NULLS LAST) AS INTEGER) AS rank
FROM j
"""

ACCIDENT_BOROUGH_RATE_SQL = f"""
WITH b AS ({_BOROUGH_KEYS}),
c AS (SELECT trim(alcaldia) AS key, count(*) AS n FROM cyclist_accidents WHERE alcaldia IS NOT NULL GROUP BY 1),
r AS (
  SELECT key, sum(n) AS n FROM (
    SELECT {sqlf.match_key('alcaldia')} AS key,
           TRY_CAST(CASE WHEN regexp_matches(trim(replace(numero_de_accidentes, ',', '')), '^[+-]?[0-9]{{1,18}}$')
                         THEN trim(replace(numero_de_accidentes, ',', '')) END AS BIGINT) AS n
    FROM road_accident_totals WHERE alcaldia <> 'TOTAL') GROUP BY key
),
j AS (
  SELECT b.cvegeo, b.nomgeo, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_cyclist_accidents,
         CAST(max(r.n) AS BIGINT) AS n_road_accidents
  FROM b LEFT JOIN c ON b.key = c.key LEFT JOIN r ON b.key = r.key GROUP BY b.cvegeo, b.nomgeo
)
SELECT *, {sqlf.round2(sqlf.pct('n_cyclist_accidents', 'n_road_accidents'))} AS cyclist_share_pct FROM j
"""
