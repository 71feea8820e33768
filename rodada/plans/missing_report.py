"""Missing-data reports over the accident, legacy-station and lane tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.operators import missing as M
from rodada.plans.common import load
from rodada.sources.tables import ACCIDENT_DOUBLE_FIELDS, CYCLIST_ACCIDENTS, LEGACY_STATIONS

# Missing-value sentinels of the accident source: text codes and the numeric 0.
STRING_SENTINELS = ["SD", "NA"]
NUMBER_SENTINELS = [0.0]
# Accident columns whose joint missingness the UpSet view shows.
PATTERN_COLUMNS = ["coordenada", "coordena_1", "hospital", "lesiones", "edad_lesio", "colonia"]
SPAN_EVERY = 100
DUMMY_PROPORTION, DUMMY_JITTER, DUMMY_SEED = 0.10, 0.75, 42


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "cyclist_accidents")


def missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, missing and complete cells of the accident table."""
    return M.totals(accidents(spark, data_dir))


def missing_variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per accident column with their percentage."""
    return M.variable_summary(accidents(spark, data_dir)).drop("position")


def missing_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per accident record and their share of its columns."""
    df = accidents(spark, data_dir)
    return M.case_summary(df, "ID").withColumn("case", F.col("case").cast("bigint"))


def missing_variable_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accident columns have each number of missing values."""
    return M.variable_table(accidents(spark, data_dir))


def missing_case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accident records have each number of missing cells."""
    return M.case_table(accidents(spark, data_dir))


def missing_variable_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and complete hospital values in blocks of 100 records by record number."""
    return M.variable_span(accidents(spark, data_dir), "hospital", ["ID"], SPAN_EVERY)


def missing_variable_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing and present hospital values in record-number order."""
    return M.variable_run(accidents(spark, data_dir), "hospital", ["ID"])


def missing_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident columns ordered from most to least missing."""
    return M.column_order(accidents(spark, data_dir))


def missing_shadow_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy station rows with a Missing / Not Missing label beside every column."""
    return M.bind_shadow(load(spark, data_dir, "legacy_stations"))


def missing_sentinel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per accident column equal to a sentinel of the column's type."""
    return M.sentinel_scan(accidents(spark, data_dir), STRING_SENTINELS, NUMBER_SENTINELS)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per combination of missing flags over the key accident columns."""
    return M.patterns(accidents(spark, data_dir), PATTERN_COLUMNS)


def missing_dummy_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane lengths with gaps filled by jittered dummies below the observed range."""
    df = load(spark, data_dir, "bike_lanes")
    value, missing = M.dummy_fill(df, "LONG_KM", "ID_TRAMO", DUMMY_PROPORTION, DUMMY_JITTER, DUMMY_SEED)
    return df.select("ID_TRAMO", value.alias("value"), missing.alias("was_missing"))


def missing_scatter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane length against opening year, both dummy-filled, with a nullity flag."""
    df = load(spark, data_dir, "bike_lanes").withColumn("A_HABILITA", F.col("A_HABILITA").cast("double"))
    x, x_na = M.dummy_fill(df, "LONG_KM", "ID_TRAMO", DUMMY_PROPORTION, DUMMY_JITTER, DUMMY_SEED)
    y, y_na = M.dummy_fill(df, "A_HABILITA", "ID_TRAMO", DUMMY_PROPORTION, DUMMY_JITTER, DUMMY_SEED)
    return df.select("ID_TRAMO", x.alias("x"), y.alias("y"), (x_na | y_na).alias("nullity"))


def missing_table_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incomplete number column of the accident table with its gaps filled by jittered dummies."""
    columns = [name for name in ACCIDENT_DOUBLE_FIELDS if name != "ID"]
    filled = M.table_fill(accidents(spark, data_dir), columns, "ID", DUMMY_PROPORTION, DUMMY_JITTER, DUMMY_SEED)
    return filled.withColumnRenamed("ID", "accident_id")


# --- reference SQL (DuckDB, over the tables registered under their own names) -------------------


def _missing_sql(field) -> str:
    if field.dataType.simpleString() == "double":
        return f"({field.name} IS NULL OR isnan({field.name}))"
    return f"({field.name} IS NULL)"


_FIELDS = CYCLIST_ACCIDENTS.fields
_ROW_MISSING = " + ".join(f"CAST({_missing_sql(f)} AS BIGINT)" for f in _FIELDS)
_WIDTH = len(_FIELDS)

_PER_VARIABLE = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS variable, {i} AS position, count(*) FILTER (WHERE {_missing_sql(f)}) AS n_missing, "
    f"count(*) AS n_cases FROM cyclist_accidents"
    for i, f in enumerate(_FIELDS)
)

MISSING_TOTALS_SQL = f"""
SELECT CAST(count(*) * {_WIDTH} AS BIGINT) AS n_cells, CAST(sum({_ROW_MISSING}) AS BIGINT) AS n_missing,
       CAST(count(*) * {_WIDTH} - sum({_ROW_MISSING}) AS BIGINT) AS n_complete
FROM cyclist_accidents
"""

MISSING_VARIABLE_SUMMARY_SQL = f"""
WITH v AS ({_PER_VARIABLE})
SELECT variable, n_missing, n_cases, CAST(n_missing AS DOUBLE) * 100.0 / n_cases AS pct_missing FROM v
"""

MISSING_CASE_SUMMARY_SQL = f"""
SELECT CAST(ID AS BIGINT) AS "case", {_ROW_MISSING} AS n_missing,
       CAST({_ROW_MISSING} AS DOUBLE) * 100.0 / {_WIDTH} AS pct_missing
FROM cyclist_accidents
"""

MISSING_VARIABLE_TABLE_SQL = f"""
WITH v AS ({_PER_VARIABLE})
SELECT n_missing AS n_missing_in_variable, count(*) AS n_variables,
       CAST(count(*) AS DOUBLE) * 100.0 / {_WIDTH} AS pct_variables
FROM v GROUP BY n_missing
"""

MISSING_CASE_TABLE_SQL = f"""
WITH r AS (SELECT {_ROW_MISSING} AS m FROM cyclist_accidents)
SELECT m AS n_missing_in_case, count(*) AS n_cases,
       CAST(count(*) AS DOUBLE) * 100.0 / (SELECT count(*) FROM r) AS pct_case
FROM r GROUP BY m
"""

MISSING_VARIABLE_SPAN_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY ID) - 1 AS pos, hospital IS NULL AS m FROM cyclist_accidents)
SELECT CAST(floor(pos / 100) AS BIGINT) AS span_counter, count(*) FILTER (WHERE m) AS n_missing,
       count(*) FILTER (WHERE NOT m) AS n_complete,
       CAST(count(*) FILTER (WHERE m) AS DOUBLE) * 100.0 / count(*) AS pct_missing,
       CAST(count(*) FILTER (WHERE NOT m) AS DOUBLE) * 100.0 / count(*) AS pct_complete
FROM p GROUP BY 1
"""

MISSING_VARIABLE_RUN_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY ID) AS pos, hospital IS NULL AS m FROM cyclist_accidents),
g AS (SELECT pos, m, pos - row_number() OVER (PARTITION BY m ORDER BY pos) AS grp FROM p),
runs AS (SELECT m, min(pos) AS start, count(*) AS run_length FROM g GROUP BY m, grp)
SELECT CAST(row_number() OVER (ORDER BY start) - 1 AS BIGINT) AS run_id, CAST(run_length AS BIGINT) AS run_length,
       CASE WHEN m THEN 'missing' ELSE 'complete' END AS is_na
FROM runs
"""

MISSING_COLUMN_ORDER_SQL = f"""
WITH v AS ({_PER_VARIABLE})
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, position) - 1 AS INTEGER) AS new_position,
       variable, n_missing, CAST(position AS INTEGER) AS schema_position
FROM v
"""

MISSING_SHADOW_BIND_SQL = "SELECT *, " + ", ".join(
    f"CASE WHEN {_missing_sql(f)} THEN 'Missing' ELSE 'Not Missing' END AS {f.name}_NA"
    for f in LEGACY_STATIONS.fields
) + " FROM legacy_stations"


def _sentinel_sql(field) -> str:
    kind = field.dataType.simpleString()
    if kind == "string":
        cond = " OR ".join(f"{field.name} = '{s}'" for s in STRING_SENTINELS)
    else:
        cond = " OR ".join(f"{field.name} = {s}" for s in NUMBER_SENTINELS)
    return (
        f"SELECT '{field.name}' AS variable, count(*) FILTER (WHERE {cond}) AS n, '{kind}' AS original_type "
        f"FROM cyclist_accidents"
    )


MISSING_SENTINEL_SCAN_SQL = "\nUNION ALL\n".join(_sentinel_sql(f) for f in _FIELDS)

_BY_NAME = {f.name: f for f in _FIELDS}
MISSING_PATTERNS_SQL = (
    "SELECT "
    + ", ".join(f"{_missing_sql(_BY_NAME[c])} AS {c}_NA" for c in PATTERN_COLUMNS)
    + ", count(*) AS n FROM cyclist_accidents GROUP BY ALL"
)
