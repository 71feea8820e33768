"""Missing-data profiling of any DataFrame.

A cell is missing when it is null or, in a floating-point column, NaN; empty
text is present. Column-wise summaries come from one aggregation over the
table; row-wise summaries are one projection; order-dependent views (spans
and runs) need an explicit order key and use distributed row positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodada.functions.columns import quoted
from rodada.functions.missing import is_missing, type_name
from rodada.operators.ordering import row_positions, run_lengths


def _fields(df: DataFrame, columns: Sequence[str] | None = None) -> list[T.StructField]:
    if columns is None:
        return list(df.schema.fields)
    by_name = {f.name: f for f in df.schema.fields}
    return [by_name[c] for c in columns]


def variable_summary(df: DataFrame) -> DataFrame:
    """Per column: ``variable, position, n_missing, n_cases, pct_missing``, from one aggregation."""
    fields = _fields(df)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("variable"),
            F.lit(i).alias("position"),
            F.col(f"m{i}").cast("bigint").alias("n_missing"),
            F.col("_rows").cast("bigint").alias("n_cases"),
        )
        for i, f in enumerate(fields)
    ]
    out = agg.select(F.inline(F.array(*rows)))
    return out.withColumn("pct_missing", F.try_divide(F.col("n_missing") * 100.0, F.col("n_cases")))


def totals(df: DataFrame) -> DataFrame:
    """Cells, missing cells and complete cells of the whole table (one row)."""
    fields = _fields(df)
    n_missing = sum((F.count_if(is_missing(f)) for f in fields), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("_rows"), n_missing.alias("n_missing")).select(
        (F.col("_rows") * len(fields)).cast("bigint").alias("n_cells"),
        F.col("n_missing").cast("bigint"),
        (F.col("_rows") * len(fields) - F.col("n_missing")).cast("bigint").alias("n_complete"),
    )


def missing_in_row(df: DataFrame) -> Column:
    """Number of missing cells in the row."""
    return sum((is_missing(f).cast("bigint") for f in _fields(df)), F.lit(0).cast("bigint"))


def case_summary(df: DataFrame, key: str, padded_denominator: bool = False) -> DataFrame:
    """Per row: ``case`` (the key), ``n_missing`` and ``pct_missing``.

    The share divides by the number of columns; ``padded_denominator`` adds two
    to it, reproducing profilers that count their own helper columns.
    """
    width = len(df.columns) + (2 if padded_denominator else 0)
    n = missing_in_row(df)
    return df.select(F.col(key).alias("case"), n.alias("n_missing")).withColumn(
        "pct_missing", F.col("n_missing") * 100.0 / F.lit(width)
    )


def variable_table(df: DataFrame) -> DataFrame:
    """How many columns have each number of missing values."""
    width = len(df.columns)
    per_var = variable_summary(df)
    return per_var.groupBy(F.col("n_missing").alias("n_missing_in_variable")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_variables")
    ).withColumn("pct_variables", F.col("n_variables") * 100.0 / F.lit(width))


def case_table(df: DataFrame) -> DataFrame:
    """How many rows have each number of missing cells."""
    n = missing_in_row(df)
    counts = df.select(n.alias("n_missing_in_case")).groupBy("n_missing_in_case").agg(
        F.count(F.lit(1)).alias("n_cases")
    )
    rows = df.select(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col("n_missing_in_case").cast("bigint"),
        F.col("n_cases").cast("bigint"),
        F.try_divide(F.col("n_cases") * 100.0, rows).alias("pct_case"),
    )


def variable_span(df: DataFrame, variable: str, order: Sequence[str], span_every: int) -> DataFrame:
    """Missing and complete counts of one column in consecutive blocks of ``span_every`` rows."""
    field = _fields(df, [variable])[0]
    flagged = df.select(*order, is_missing(field).alias("_m"))
    positioned = row_positions(flagged, order, "_pos")
    spans = positioned.groupBy(F.floor(F.col("_pos") / span_every).cast("bigint").alias("span_counter")).agg(
        F.count_if("_m").alias("n_missing"), F.count(F.lit(1)).alias("_rows")
    )
    return spans.select(
        "span_counter",
        F.col("n_missing").cast("bigint"),
        (F.col("_rows") - F.col("n_missing")).cast("bigint").alias("n_complete"),
        (F.col("n_missing") * 100.0 / F.col("_rows")).alias("pct_missing"),
        ((F.col("_rows") - F.col("n_missing")) * 100.0 / F.col("_rows")).alias("pct_complete"),
    )


def variable_run(df: DataFrame, variable: str, order: Sequence[str]) -> DataFrame:
    """Run-length encoding of missing and present values of one column in ``order``."""
    field = _fields(df, [variable])[0]
    runs = run_lengths(df, order, is_missing(field))
    return runs.select(
        "run_id", "run_length",
        F.when(F.col("value"), F.lit("missing")).otherwise(F.lit("complete")).alias("is_na"),
    )


def column_order(df: DataFrame) -> DataFrame:
    """Columns from most to least missing, ties in schema order, with both positions."""
    per_var = variable_summary(df)
    # One row per column: the window spans the schema, not the data.
    w = Window.orderBy(F.col("n_missing").desc(), F.col("position").asc())
    return per_var.select(
        (F.row_number().over(w) - 1).cast("int").alias("new_position"),
        "variable", "n_missing", F.col("position").cast("int").alias("schema_position"),
    )


def sort_by_missingness(df: DataFrame, ascending: bool = False) -> DataFrame:
    """The same rows with columns reordered by missing count (ties keep schema order).

    One aggregation (a row of counts) decides the order; only that row reaches
    the driver.
    """
    fields = _fields(df)
    row = df.agg(*[F.count_if(is_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)]).first()
    keyed = [(row[f"m{i}"] if ascending else -row[f"m{i}"], i, f.name) for i, f in enumerate(fields)]
    return df.select(*[quoted(name) for _, _, name in sorted(keyed)])


def shadow_matrix(
    df: DataFrame, true_string: str = "Missing", false_string: str = "Not Missing", only_missing: bool = False
) -> DataFrame:
    """Only the ``<col>_NA`` labels, optionally just for columns that have gaps."""
    columns = columns_with_gaps(df) if only_missing else None
    return df.select(*shadow_columns(df, true_string, false_string, columns))


def shadow_columns(
    df: DataFrame, true_string: str = "Missing", false_string: str = "Not Missing",
    columns: Sequence[str] | None = None,
) -> list[Column]:
    """A ``<col>_NA`` label per column."""
    return [
        F.when(is_missing(f), F.lit(true_string)).otherwise(F.lit(false_string)).alias(f"{f.name}_NA")
        for f in _fields(df, columns)
    ]


def columns_with_gaps(df: DataFrame) -> list[str]:
    """Names of the columns holding at least one missing cell (one aggregation, one row collected)."""
    fields = _fields(df)
    row = df.agg(*[F.count_if(is_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)]).first()
    return [f.name for i, f in enumerate(fields) if row[f"m{i}"] > 0]


def bind_shadow(
    df: DataFrame, true_string: str = "Missing", false_string: str = "Not Missing", only_missing: bool = False
) -> DataFrame:
    """The original columns followed by their shadow labels, in one projection."""
    columns = columns_with_gaps(df) if only_missing else None
    return df.select(*[quoted(c) for c in df.columns], *shadow_columns(df, true_string, false_string, columns))


def sentinel_scan(df: DataFrame, string_sentinels: Sequence[str], number_sentinels: Sequence[float]) -> DataFrame:
    """Cells per column equal to a sentinel of the column's type, zeros included."""
    fields = _fields(df)
    aggs = []
    for i, f in enumerate(fields):
        c = quoted(f.name)
        if isinstance(f.dataType, T.StringType):
            hit = c.isin(*string_sentinels) if string_sentinels else F.lit(False)
        elif isinstance(f.dataType, T.NumericType):
            hit = c.isin(*number_sentinels) if number_sentinels else F.lit(False)
        else:
            hit = F.lit(False)
        aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).alias(f"s{i}"))
    rows = [
        F.struct(
            F.lit(f.name).alias("variable"),
            F.col(f"s{i}").cast("bigint").alias("n"),
            F.lit(type_name(f)).alias("original_type"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per combination of missing flags over ``columns``."""
    flags = [is_missing(f).alias(f"{f.name}_NA") for f in _fields(df, columns)]
    names = [f"{c}_NA" for c in columns]
    return df.select(*flags).groupBy(*names).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def uniform_from_key(key: Column, seed: int, salt: str = "") -> Column:
    """A repeatable uniform draw in [0, 1) from a hash of the key, the seed and a salt.

    It depends only on the row's key, never on row order or partitioning.
    """
    h = F.xxhash64(key, F.lit(seed), F.lit(salt))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def dummy_fill(
    df: DataFrame, column: str, key: str, proportion_below: float = 0.10, jitter: float = 0.75, seed: int = 42,
    salt: str | None = None,
) -> tuple[Column, Column]:
    """Value and missing flag of ``column``, gaps filled with jittered dummies below the range.

    A filled value is ``min - min * proportion_below + (u - 2) * (max - min) * jitter``
    with ``u`` drawn from the row key; min and max are scalar subqueries over
    the present values.
    """
    field = _fields(df, [column])[0]
    v = quoted(column).cast("double")
    present = F.when(~is_missing(field), v)
    bounds = df.agg(F.min(present).alias("mn"), F.max(present).alias("mx"))
    mn = bounds.select("mn").scalar()
    mx = bounds.select("mx").scalar()
    u = uniform_from_key(F.col(key), seed, salt if salt is not None else column)
    filled = mn - mn * F.lit(proportion_below) + (u - F.lit(2.0)) * (mx - mn) * F.lit(jitter)
    missing = is_missing(field)
    return F.when(missing, filled).otherwise(v), missing


def table_fill(
    df: DataFrame, columns: Sequence[str], key: str, proportion_below: float = 0.10, jitter: float = 0.75, seed: int = 42
) -> DataFrame:
    """``key``, ``variable``, ``value``, ``was_missing`` for every row and incomplete number column, gaps filled as in :func:`dummy_fill`.

    Complete columns and those without any value are left out. The range of all columns
    comes from one pass over the table.
    """
    fields = _fields(df, list(columns))
    present = {f.name: F.when(~is_missing(f), quoted(f.name).cast("double")) for f in fields}
    bounds = df.agg(F.map_from_arrays(
        F.array(*map(F.lit, present)),
        F.array(*(F.struct(F.min(v).alias("mn"), F.max(v).alias("mx"), (F.count(v) < F.count("*")).alias("gaps")) for v in present.values())),
    ).alias("bounds")).scalar()
    cells = F.array(*(
        F.struct(F.lit(name).alias("variable"), v.alias("value"), uniform_from_key(F.col(key), seed, name).alias("u")) for name, v in present.items()
    ))
    long = df.select(key, F.explode(cells).alias("c")).select(key, "c.*").withColumn("b", F.element_at(bounds, F.col("variable")))
    mn, span = F.col("b.mn"), F.col("b.mx") - F.col("b.mn")
    filled = mn - mn * F.lit(proportion_below) + (F.col("u") - 2.0) * span * F.lit(jitter)
    return long.where("b.gaps AND b.mn IS NOT NULL").select(
        key, "variable", F.coalesce("value", filled).alias("value"), F.col("value").isNull().alias("was_missing")
    )
