"""Cyclist survey jobs: codebook decoding, shares, cross-tabs, flows and the Likert profile.

Answers arrive as integer codes; ``survey_codebook`` maps (variable, code) to a
label. The codebook is turned into one ``map`` value by a scalar subquery, so
decoding all columns is a single projection with map lookups: no join per
column and no round trip through the Python driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.operators.counting import (
    collapse_values,
    group_counts,
    small_rank,
    stacked_counts,
    value_counts,
    with_group_share,
    with_share,
)
from rodada.functions.numbers import safe_pct
from rodada.operators.stats import describe_columns
from rodada.plans import sql_fragments as sqlf
from rodada.plans.common import load, write_table
from rodada.sources.tables import SURVEY_CODED_FIELDS

# Perceived-safety questions and their answer levels: (code, label), in display order.
LIKERT_QUESTIONS = ["p14_1", "p14_2", "p14_3", "p14_4"]
LIKERT_LEVELS = [
    (1, "Muy seguro"), (2, "Seguro"), (3, "Inseguro"), (4, "Muy inseguro"), (8, "No sabe"), (9, "No responde"),
]
# Non-answers merged into one row of the trip-purpose shares.
NON_ANSWERS = ["No sabe", "No responde"]
OTHER = "Otro"
# Sentinel for an unspecified number of hours or minutes.
UNSPECIFIED = 99
# Accident-type codes left undecoded (don't know / no answer) that the cross-tab drops.
LEFTOVER_CODES = ["8", "9"]

DECODED_COLUMNS = [
    "folio", "f1", "munori", "mundes", "p1", "p3", "p5", "p6", "p7_hr", "p7_min",
    "p14_1", "p14_2", "p14_3", "p14_4", "p15",
    "p16_1", "p16_2", "p16_3", "p16_4", "p16_5", "p16_6", "p16_7", "p16_8",
    "p17", "p17_1", "p17_2", "p17_3", "p20", "p21_nivel", "p22", "p23", "p23_1", "p24", "p24_1", "p27",
]


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cyclist_survey")


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "survey_codebook")


def _entry_key(variable: Column, code: Column) -> Column:
    return F.concat(variable, F.lit(":"), code.cast("string"))


def codebook_map(book: DataFrame) -> Column:
    """The whole codebook as one ``map<'variable:code', label>`` scalar (copied rows collapse)."""
    entries = book.select("variable", "code", "label").where(
        F.col("variable").isNotNull() & F.col("code").isNotNull()
    ).distinct()
    return entries.select(
        F.map_from_entries(F.collect_list(F.struct(_entry_key(F.col("variable"), F.col("code")), F.col("label"))))
    ).scalar()


def decode(col: str, book_map: Column, variable: str | None = None) -> Column:
    """Label of a coded answer; an unmapped code becomes its decimal text and null stays null."""
    code = F.col(col)
    label = F.try_element_at(book_map, _entry_key(F.lit(variable or col), code))
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(label, code.cast("string")))


def clear_unspecified(col: str) -> Column:
    """99 (unspecified) becomes 0; other values and nulls are unchanged."""
    return F.when(F.col(col) == UNSPECIFIED, F.lit(0)).otherwise(F.col(col))


def decode_survey(answers: DataFrame, book: DataFrame) -> DataFrame:
    """Every coded column decoded in one projection; trip hours and minutes cleared of 99."""
    book_map = codebook_map(book)
    exprs = []
    for name in DECODED_COLUMNS:
        if name in SURVEY_CODED_FIELDS:
            exprs.append(decode(name, book_map).alias(name))
        elif name in ("p7_hr", "p7_min"):
            exprs.append(clear_unspecified(name).alias(name))
        else:
            exprs.append(F.col(name))
    return answers.select(*exprs)


def survey_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """All coded survey answers decoded to labels; trip hours and minutes cleared of 99."""
    return decode_survey(survey(spark, data_dir), codebook(spark, data_dir))


def run_survey_decode(spark: SparkSession, survey_csv: str, codebook_csv: str, output: str) -> None:
    """Read the survey and codebook CSV files with declared schemas and write the decoded table."""
    from rodada.sources.csv import read_csv_table
    from rodada.sources.tables import CYCLIST_SURVEY, SURVEY_CODEBOOK

    answers = read_csv_table(spark, survey_csv, CYCLIST_SURVEY)
    book = read_csv_table(spark, codebook_csv, SURVEY_CODEBOOK)
    write_table(decode_survey(answers, book), output)


def decoded_columns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    book_map = codebook_map(codebook(spark, data_dir))
    return survey(spark, data_dir).select(*[decode(c, book_map).alias(c) for c in cols])


def survey_purpose_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each trip purpose; don't-know and no-answer merged into one Otro row."""
    purposes = decoded_columns(spark, data_dir, "p6").select(
        collapse_values(F.col("p6"), NON_ANSWERS, OTHER).alias("purpose")
    )
    return with_share(value_counts(purposes, "purpose", "purpose", "n"), "n", "pct")


def survey_purpose_by_sex_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled trip purpose by sex, with purpose totals, stacking offsets and rank."""
    rows = decoded_columns(spark, data_dir, "p6", "p20").select(
        F.col("p6").alias("purpose"), F.col("p20").alias("sex")
    )
    stacked = stacked_counts(rows, "purpose", "sex", "purpose_rank")
    return stacked.select(
        "purpose", "sex", F.col("n").cast("bigint"), F.col("total").cast("bigint"),
        F.col("offset").cast("bigint"), "purpose_rank",
    )


def survey_od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between decoded origin and destination municipalities, self-loops kept."""
    rows = decoded_columns(spark, data_dir, "munori", "mundes").select(
        F.col("munori").alias("origin"), F.col("mundes").alias("destination")
    )
    return group_counts(rows, ["origin", "destination"], "n")


def survey_od_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveyed trips between boroughs with both label points, the data of a flow map.

    Municipality codes are matched to borough polygons by their five-digit
    code (9002 is ``09002``); codes outside the city match none and are left
    out. Trips are counted per code pair first, and only that small table
    meets the borough centroids.
    """
    from rodada.operators.geo import polygon_centroids

    answers = survey(spark, data_dir).where(F.col("munori").isNotNull() & F.col("mundes").isNotNull())
    pairs = group_counts(
        answers.select(
            F.lpad(F.col("munori").cast("string"), 5, "0").alias("o"),
            F.lpad(F.col("mundes").cast("string"), 5, "0").alias("d"),
        ),
        ["o", "d"],
        "n",
    )
    regions = load(spark, data_dir, "boroughs")
    points = regions.select("cvegeo", "nomgeo").join(polygon_centroids(regions, ["cvegeo"]), "cvegeo", "inner")
    o = points.select(F.col("cvegeo").alias("o"), F.col("nomgeo").alias("origin_name"),
                      F.col("centroid_lon").alias("origin_lon"), F.col("centroid_lat").alias("origin_lat"))
    d = points.select(F.col("cvegeo").alias("d"), F.col("nomgeo").alias("destination_name"),
                      F.col("centroid_lon").alias("destination_lon"), F.col("centroid_lat").alias("destination_lat"))
    joined = pairs.join(o, "o", "inner").join(d, "d", "inner")
    return joined.select(
        F.col("o").alias("origin_cvegeo"), "origin_name", F.col("d").alias("destination_cvegeo"), "destination_name",
        F.col("n").cast("bigint").alias("n"), "origin_lon", "origin_lat", "destination_lon", "destination_lat",
    )


def flow_graph(edges: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """Number the nodes of a bipartite flow for a flow diagram.

    Sources get ids 0 to S-1 in label order. Targets get ids from S, ordered by
    the smallest source label that reaches them, then by label; a label on both
    sides is two nodes. Both numberings run over the (small) distinct labels.
    """
    sources = small_rank(edges.select(source).distinct(), [F.col(source).asc()], "source_id")
    n_sources = sources.select(F.count(F.lit(1))).scalar()
    targets = edges.groupBy(target).agg(F.min(source).alias("_first"))
    targets = small_rank(targets, [F.col("_first").asc(), F.col(target).asc()], "_t")
    targets = targets.select(target, (F.col("_t") - 1 + n_sources).cast("int").alias("target_id"))
    return (
        edges.join(sources.select(source, (F.col("source_id") - 1).cast("int").alias("source_id")), source, "inner")
        .join(targets, target, "inner")
        .select("source_id", "target_id", source, target, F.col("n").cast("bigint"))
    )


def survey_place_flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node-numbered flow from origin place kind to destination place kind."""
    rows = decoded_columns(spark, data_dir, "p1", "p3").select(
        F.col("p1").alias("source"), F.col("p3").alias("target")
    )
    return flow_graph(group_counts(rows, ["source", "target"], "n"))


def survey_municipality_flow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node-numbered flow from origin to destination municipality, for a flow diagram."""
    return flow_graph(survey_od_flows(spark, data_dir).where("origin IS NOT NULL AND destination IS NOT NULL").select(
        F.col("origin").alias("source"), F.col("destination").alias("target"), "n"
    ))


def likert_table(answers: DataFrame) -> DataFrame:
    """Count and share of each fixed answer level per Likert question (0 for unseen levels)."""
    long = answers.select(
        F.explode(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("code")) for q in LIKERT_QUESTIONS]))
        .alias("a")
    ).select("a.*")
    totals = long.groupBy("question").agg(F.count("code").alias("answered"))
    counts = long.where(F.col("code").isNotNull()).groupBy("question", "code").agg(F.count(F.lit(1)).alias("n"))
    levels = F.array(
        *[F.struct(F.lit(c).alias("code"), F.lit(lbl).alias("level"), F.lit(i + 1).alias("level_order"))
          for i, (c, lbl) in enumerate(LIKERT_LEVELS)]
    )
    frame = totals.select("question", "answered", F.explode(levels).alias("l")).select(
        "question", "answered", "l.*"
    )
    joined = frame.join(counts, ["question", "code"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "question", "level", F.col("level_order").cast("int"), n.alias("n"),
        safe_pct(n, F.col("answered")).alias("pct"),
    )


def survey_likert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each perceived-safety level per question, in fixed level order."""
    return likert_table(survey(spark, data_dir))


def survey_likert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per safety question: the four level shares, and Otro as the sum of the two non-answer shares."""
    table = likert_table(survey(spark, data_dir))

    def share(label: str) -> Column:
        return F.sum(F.when(F.col("level") == label, F.col("pct")))

    names = ["muy_seguro", "seguro", "inseguro", "muy_inseguro"]
    return table.groupBy("question").agg(
        *[share(lbl).alias(name) for (_, lbl), name in zip(LIKERT_LEVELS[:4], names)],
        (share(NON_ANSWERS[0]) + share(NON_ANSWERS[1])).alias("otro"),
    )


def survey_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of reported trip minutes after clearing the 99 sentinel."""
    minutes = survey(spark, data_dir).select(
        (clear_unspecified("p7_hr") * 60 + clear_unspecified("p7_min")).alias("minutes")
    )
    return describe_columns(minutes, ["minutes"]).drop("variable")


def survey_accident_type_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident type by other party among respondents who had one; leftover codes dropped."""
    rows = decoded_columns(spark, data_dir, "p17_1", "p17_2").select(
        F.col("p17_1").alias("accident_type"), F.col("p17_2").alias("other_party")
    )
    rows = rows.where(~F.col("accident_type").isin(*LEFTOVER_CODES))
    return group_counts(rows, ["accident_type", "other_party"], "n")


def survey_answer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coded question's answer counts, shares and ranks, from one unpivot."""
    decoded = decoded_columns(spark, data_dir, *SURVEY_CODED_FIELDS)
    long = decoded.unpivot([], SURVEY_CODED_FIELDS, "question", "answer").where(F.col("answer").isNotNull())
    counts = group_counts(long, ["question", "answer"], "n")
    shared = with_group_share(counts, ["question"], "n", "pct")
    return small_rank(shared, [F.col("n").desc(), F.col("answer").asc()], "rank", partition=["question"])


# --- reference SQL (DuckDB, over the tables registered under their own names) -------------------


def _decode_sql(col: str, variable: str | None = None) -> str:
    var = variable or col
    return (
        f"CASE WHEN s.{col} IS NULL THEN NULL ELSE coalesce((SELECT label FROM book WHERE variable = '{var}' "
        f"AND code = s.{col}), CAST(s.{col} AS VARCHAR)) END"
    )


_BOOK = "book AS (SELECT DISTINCT variable, code, label FROM survey_codebook)"


def _decoded_sql(cols: list[str]) -> str:
    return f"SELECT {', '.join(f'{_decode_sql(c)} AS {c}' for c in cols)} FROM cyclist_survey s"


SURVEY_DECODE_SQL = f"""
WITH {_BOOK}
SELECT {', '.join(
    _decode_sql(c) + f' AS {c}' if c in SURVEY_CODED_FIELDS
    else (f'CASE WHEN s.{c} = 99 THEN 0 ELSE s.{c} END AS {c}' if c in ('p7_hr', 'p7_min') else f's.{c}')
    for c in DECODED_COLUMNS)}
FROM cyclist_survey s
"""

SURVEY_PURPOSE_SHARES_SQL = f"""
WITH {_BOOK},
d AS (SELECT CASE WHEN p6 IN ('No sabe', 'No responde') THEN 'Otro' ELSE p6 END AS purpose
      FROM ({_decoded_sql(['p6'])}) WHERE p6 IS NOT NULL),
c AS (SELECT purpose, count(*) AS n FROM d GROUP BY 1)
SELECT purpose, n, {sqlf.round2(sqlf.pct('n', '(SELECT sum(n) FROM c)'))} AS pct FROM c
"""

SURVEY_PURPOSE_BY_SEX_STACK_SQL = f"""
WITH {_BOOK},
rows AS (SELECT p6 AS purpose, p20 AS sex FROM ({_decoded_sql(['p6', 'p20'])})
         WHERE p6 IS NOT NULL AND p20 IS NOT NULL),
counts AS (SELECT purpose, sex, count(*) AS n FROM rows GROUP BY 1, 2),
frame AS (SELECT p.purpose, x.sex FROM (SELECT DISTINCT purpose FROM counts) p, (SELECT DISTINCT sex FROM counts) x),
dense AS (SELECT f.purpose, f.sex, coalesce(c.n, 0) AS n FROM frame f
          LEFT JOIN counts c ON f.purpose = c.purpose AND f.sex = c.sex),
stacked AS (
  SELECT *, sum(n) OVER (PARTITION BY purpose) AS total,
         coalesce(sum(n) OVER (PARTITION BY purpose ORDER BY sex
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
  FROM dense
),
ranks AS (SELECT purpose, row_number() OVER (ORDER BY total DESC, purpose) AS purpose_rank
          FROM (SELECT DISTINCT purpose, total FROM stacked))
SELECT s.purpose, s.sex, CAST(s.n AS BIGINT) AS n, CAST(s.total AS BIGINT) AS total,
       CAST(s."offset" AS BIGINT) AS "offset", CAST(r.purpose_rank AS INTEGER) AS purpose_rank
FROM stacked s JOIN ranks r ON s.purpose = r.purpose
"""

SURVEY_OD_FLOWS_SQL = f"""
WITH {_BOOK}
SELECT munori AS origin, mundes AS destination, count(*) AS n FROM ({_decoded_sql(['munori', 'mundes'])})
WHERE munori IS NOT NULL AND mundes IS NOT NULL GROUP BY 1, 2
"""

SURVEY_PLACE_FLOW_GRAPH_SQL = f"""
WITH {_BOOK},
e AS (SELECT p1 AS source, p3 AS target, count(*) AS n FROM ({_decoded_sql(['p1', 'p3'])})
      WHERE p1 IS NOT NULL AND p3 IS NOT NULL GROUP BY 1, 2),
src AS (SELECT source, row_number() OVER (ORDER BY source) - 1 AS source_id FROM (SELECT DISTINCT source FROM e)),
tgt AS (SELECT target, row_number() OVER (ORDER BY first_source, target) - 1 + (SELECT count(*) FROM src) AS target_id
        FROM (SELECT target, min(source) AS first_source FROM e GROUP BY target))
SELECT CAST(src.source_id AS INTEGER) AS source_id, CAST(tgt.target_id AS INTEGER) AS target_id,
       e.source, e.target, e.n
FROM e JOIN src ON e.source = src.source JOIN tgt ON e.target = tgt.target
"""

SURVEY_MUNICIPALITY_FLOW_GRAPH_SQL = f"""
WITH {_BOOK},
e AS (SELECT munori AS source, mundes AS target, count(*) AS n FROM ({_decoded_sql(['munori', 'mundes'])})
      WHERE munori IS NOT NULL AND mundes IS NOT NULL GROUP BY 1, 2),
src AS (SELECT source, row_number() OVER (ORDER BY source) - 1 AS source_id FROM (SELECT DISTINCT source FROM e)),
tgt AS (SELECT target, row_number() OVER (ORDER BY min(source), target) - 1 + (SELECT count(*) FROM src) AS target_id
        FROM e GROUP BY target)
SELECT CAST(source_id AS INTEGER) AS source_id, CAST(target_id AS INTEGER) AS target_id, source, target, n
FROM e JOIN src USING (source) JOIN tgt USING (target)
"""

_LIKERT = """
long AS (
  SELECT 'p14_1' AS question, p14_1 AS code FROM cyclist_survey UNION ALL
  SELECT 'p14_2', p14_2 FROM cyclist_survey UNION ALL
  SELECT 'p14_3', p14_3 FROM cyclist_survey UNION ALL
  SELECT 'p14_4', p14_4 FROM cyclist_survey
),
levels AS (
  SELECT * FROM (VALUES (1, 'Muy seguro', 1), (2, 'Seguro', 2), (3, 'Inseguro', 3), (4, 'Muy inseguro', 4),
                        (8, 'No sabe', 5), (9, 'No responde', 6)) AS v(code, level, level_order)
),
totals AS (SELECT question, count(code) AS answered FROM long GROUP BY question),
counts AS (SELECT question, code, count(*) AS n FROM long WHERE code IS NOT NULL GROUP BY 1, 2),
likert AS (
  SELECT t.question, l.level, CAST(l.level_order AS INTEGER) AS level_order,
         CAST(coalesce(c.n, 0) AS BIGINT) AS n,
         {pct} AS pct
  FROM totals t CROSS JOIN levels l LEFT JOIN counts c ON t.question = c.question AND l.code = c.code
)""".replace("{pct}", sqlf.round2(sqlf.pct("coalesce(c.n, 0)", "t.answered")))

SURVEY_LIKERT_TABLE_SQL = f"""
WITH {_LIKERT.strip()}
SELECT * FROM likert
"""

SURVEY_LIKERT_PROFILE_SQL = f"""
WITH {_LIKERT.strip()}
SELECT question,
       sum(pct) FILTER (WHERE level = 'Muy seguro') AS muy_seguro,
       sum(pct) FILTER (WHERE level = 'Seguro') AS seguro,
       sum(pct) FILTER (WHERE level = 'Inseguro') AS inseguro,
       sum(pct) FILTER (WHERE level = 'Muy inseguro') AS muy_inseguro,
       sum(pct) FILTER (WHERE level = 'No sabe') + sum(pct) FILTER (WHERE level = 'No responde') AS otro
FROM likert GROUP BY question
"""

SURVEY_TRIP_MINUTES_SQL = """
WITH m AS (
  SELECT CAST((CASE WHEN p7_hr = 99 THEN 0 ELSE p7_hr END) * 60 + (CASE WHEN p7_min = 99 THEN 0 ELSE p7_min END)
              AS DOUBLE) AS v
  FROM cyclist_survey
)
SELECT count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM m
"""

SURVEY_ACCIDENT_TYPE_PARTY_SQL = f"""
WITH {_BOOK}
SELECT p17_1 AS accident_type, p17_2 AS other_party, count(*) AS n FROM ({_decoded_sql(['p17_1', 'p17_2'])})
WHERE p17_1 IS NOT NULL AND p17_2 IS NOT NULL AND p17_1 NOT IN ('8', '9') GROUP BY 1, 2
"""

SURVEY_ANSWER_PROFILE_SQL = f"""
WITH {_BOOK},
d AS ({_decoded_sql(SURVEY_CODED_FIELDS)}),
long AS (UNPIVOT d ON {', '.join(SURVEY_CODED_FIELDS)} INTO NAME question VALUE answer),
c AS (SELECT question, answer, count(*) AS n FROM long WHERE answer IS NOT NULL GROUP BY 1, 2)
SELECT question, answer, n, {sqlf.round2(sqlf.pct('n', 'sum(n) OVER (PARTITION BY question)'))} AS pct,
       CAST(row_number() OVER (PARTITION BY question ORDER BY n DESC, answer) AS INTEGER) AS rank
FROM c
"""

SURVEY_OD_BOROUGH_FLOWS_SQL = f"""
WITH {sqlf.POLYGON_CENTROIDS.strip()},
pts AS (SELECT b.cvegeo, b.nomgeo, c.centroid_lon, c.centroid_lat FROM boroughs b JOIN centroids c ON b.cvegeo = c.cvegeo),
pairs AS (
  SELECT lpad(CAST(munori AS VARCHAR), 5, '0') AS o, lpad(CAST(mundes AS VARCHAR), 5, '0') AS d, count(*) AS n
  FROM cyclist_survey WHERE munori IS NOT NULL AND mundes IS NOT NULL GROUP BY 1, 2
)
SELECT p.o AS origin_cvegeo, a.nomgeo AS origin_name, p.d AS destination_cvegeo, b.nomgeo AS destination_name,
       CAST(p.n AS BIGINT) AS n, a.centroid_lon AS origin_lon, a.centroid_lat AS origin_lat,
       b.centroid_lon AS destination_lon, b.centroid_lat AS destination_lat
FROM pairs p JOIN pts a ON p.o = a.cvegeo JOIN pts b ON p.d = b.cvegeo
"""
