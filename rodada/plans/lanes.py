"""Cycle-lane register jobs: kilometres by borough and type, length distribution and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.functions.numbers import safe_pct
from rodada.operators.counting import dense_cross_tab, small_rank, top_k
from rodada.operators.stats import anova_oneway, box_stats, corr_matrix, fixed_histogram, present
from rodada.plans import sql_fragments as sqlf
from rodada.plans.common import load

LANE_NUMERIC = ["ID_TRAMO", "ID_PROY", "A_HABILITA", "A_LICITA", "LONG_KM"]
# Length histogram: 30 equal bins on [0, 5] km.
HIST_BINS, HIST_LO, HIST_HI = 30, 0.0, 5.0


def lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bike_lanes")


def lane_km_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane kilometres for every observed borough against every observed lane type, zero-filled."""
    df = lanes(spark, data_dir).where(F.col("ALCALDIA").isNotNull() & F.col("TIPO_IC").isNotNull())
    km = df.groupBy(F.col("ALCALDIA").alias("borough"), F.col("TIPO_IC").alias("lane_type")).agg(
        F.coalesce(F.sum(present("LONG_KM")), F.lit(0.0)).alias("km")
    )
    return dense_cross_tab(km, "borough", "lane_type", "km", 0.0).select("borough", "lane_type", "km")


def lane_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment lengths in 30 equal bins on 0-5 km, empty bins included."""
    return fixed_histogram(lanes(spark, data_dir), "LONG_KM", HIST_BINS, HIST_LO, HIST_HI)


def lane_length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of segment length per lane type."""
    return box_stats(lanes(spark, data_dir), "LONG_KM", "TIPO_IC", "lane_type")


def lane_numeric_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric lane columns."""
    return corr_matrix(lanes(spark, data_dir), LANE_NUMERIC)


def lane_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, kilometres, share and rank for every borough polygon (0 where none)."""
    per_name = lanes(spark, data_dir).groupBy(F.col("ALCALDIA").alias("nomgeo")).agg(
        F.count(F.lit(1)).alias("n_segments"), F.sum(present("LONG_KM")).alias("km")
    )
    regions = load(spark, data_dir, "boroughs").select("cvegeo", "nomgeo")
    joined = regions.join(per_name, "nomgeo", "left").select(
        "cvegeo", "nomgeo",
        F.coalesce(F.col("n_segments"), F.lit(0)).cast("bigint").alias("n_segments"),
        F.coalesce(F.col("km"), F.lit(0.0)).alias("km"),
    )
    total = joined.select(F.sum("n_segments")).scalar()
    shared = joined.withColumn("pct", safe_pct(F.col("n_segments"), total))
    return small_rank(shared, [F.col("km").desc(), F.col("nomgeo").asc()], "rank")


def lane_length_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of segment length across lane types."""
    return anova_oneway(lanes(spark, data_dir), "LONG_KM", "TIPO_IC")


def lane_longest_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest lane segments."""
    df = lanes(spark, data_dir).where(F.col("LONG_KM").isNotNull() & ~F.isnan("LONG_KM"))
    ranked = top_k(df, [F.col("LONG_KM").desc(), F.col("ID_TRAMO").asc()], 10)
    return ranked.select("rank", "ID_TRAMO", "NOMBRE", "ALCALDIA", "TIPO_IC", "LONG_KM")


# --- reference SQL (DuckDB, over the tables registered under their own names) -------------------

_LEN = "CASE WHEN isnan(LONG_KM) THEN NULL ELSE LONG_KM END"

LANE_KM_PIVOT_SQL = f"""
WITH km AS (
  SELECT ALCALDIA AS borough, TIPO_IC AS lane_type, coalesce(sum({_LEN}), 0.0) AS km
  FROM bike_lanes WHERE ALCALDIA IS NOT NULL AND TIPO_IC IS NOT NULL GROUP BY 1, 2
)
SELECT b.borough, t.lane_type, coalesce(k.km, 0.0) AS km
FROM (SELECT DISTINCT borough FROM km) b CROSS JOIN (SELECT DISTINCT lane_type FROM km) t
LEFT JOIN km k ON b.borough = k.borough AND t.lane_type = k.lane_type
"""

LANE_LENGTH_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_LEN} AS v FROM bike_lanes),
c AS (SELECT CAST(least(floor((v - 0.0) / (5.0 / 30)), 29) AS INTEGER) AS bin, count(*) AS n
      FROM v WHERE v BETWEEN 0.0 AND 5.0 GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, 0.0 + i * (5.0 / 30) AS lower, 0.0 + (i + 1) * (5.0 / 30) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(30) r(i) LEFT JOIN c ON c.bin = r.i
"""

LANE_LENGTH_BOX_STATS_SQL = f"""
WITH v AS (SELECT TIPO_IC AS g, {_LEN} AS v FROM bike_lanes WHERE TIPO_IC IS NOT NULL),
v2 AS (SELECT * FROM v WHERE v IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v2 GROUP BY g),
e AS (
  SELECT v2.g,
         min(v2.v) FILTER (WHERE v2.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
         max(v2.v) FILTER (WHERE v2.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi,
         count(*) FILTER (WHERE v2.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v2.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_out
  FROM v2 JOIN q ON v2.g = q.g GROUP BY v2.g
)
SELECT q.g AS lane_type, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       least(q.q1, e.lo) AS whisker_low, greatest(q.q3, e.hi) AS whisker_high, CAST(e.n_out AS BIGINT) AS n_outliers
FROM q JOIN e ON q.g = e.g
"""

LANE_NUMERIC_CORR_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS var_x, '{y}' AS var_y,
  CASE WHEN regr_count(b, a) >= 2 AND regr_sxx(b, a) > 0 AND regr_syy(b, a) > 0
       THEN regr_sxy(b, a) / sqrt(regr_sxx(b, a) * regr_syy(b, a)) END AS r
FROM (SELECT CASE WHEN isnan(CAST({x} AS DOUBLE)) THEN NULL ELSE CAST({x} AS DOUBLE) END AS a,
             CASE WHEN isnan(CAST({y} AS DOUBLE)) THEN NULL ELSE CAST({y} AS DOUBLE) END AS b FROM bike_lanes)"""
    for x in LANE_NUMERIC
    for y in LANE_NUMERIC
)

LANE_BOROUGH_SUMMARY_SQL = f"""
WITH per AS (SELECT ALCALDIA AS nomgeo, count(*) AS n, sum({_LEN}) AS km FROM bike_lanes GROUP BY 1),
j AS (SELECT b.cvegeo, b.nomgeo, CAST(coalesce(p.n, 0) AS BIGINT) AS n_segments, coalesce(p.km, 0.0) AS km
      FROM boroughs b LEFT JOIN per p ON b.nomgeo = p.nomgeo)
SELECT cvegeo, nomgeo, n_segments, km,
       {sqlf.round2(sqlf.pct('n_segments', '(SELECT sum(n_segments) FROM j)'))} AS pct,
       CAST(row_number() OVER (ORDER BY km DESC, nomgeo) AS INTEGER) AS rank
FROM j
"""

LANE_LONGEST_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY LONG_KM DESC, ID_TRAMO) AS INTEGER) AS rank,
       ID_TRAMO, NOMBRE, ALCALDIA, TIPO_IC, LONG_KM
FROM bike_lanes WHERE LONG_KM IS NOT NULL AND NOT isnan(LONG_KM)
ORDER BY LONG_KM DESC, ID_TRAMO LIMIT 10
"""
