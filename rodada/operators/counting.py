"""Frequency tables, shares, cross-tabs and zero-filled stacks.

All counts use ``groupBy().count()``, which Spark plans as a partial
(map-side) aggregation followed by one shuffle of partial counts, so a hot key
costs one row per input partition rather than one row per record. Shares
divide by a scalar subquery over the aggregate instead of a window over all
rows, so no step gathers the table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodada.functions.numbers import safe_pct


def value_counts(df: DataFrame, col: str | Column, name: str = "value", count_name: str = "n") -> DataFrame:
    """Count per non-null value (grouping drops null keys, as a frequency table should)."""
    c = F.col(col) if isinstance(col, str) else col
    return df.select(c.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


def frequent_values(df: DataFrame, col: str | Column, more_than: int = 5, name: str = "value") -> DataFrame:
    """Values seen strictly more than ``more_than`` times, with their counts (a ``HAVING`` filter)."""
    return value_counts(df, col, name, "n").where(F.col("n") > more_than)


def dense_codes(df: DataFrame, col: str, name: str = "code", offset: int = 0) -> DataFrame:
    """A consecutive integer code per distinct non-null label, in label order, from ``offset``.

    The numbering runs over the distinct labels only (a label domain), never
    over the rows.
    """
    labels = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = small_rank(labels, [F.col(col).asc()], "_r")
    return ranked.select(col, (F.col("_r") - 1 + offset).cast("int").alias(name))


def group_counts(df: DataFrame, keys: Sequence[str], count_name: str = "n", drop_null_keys: bool = True) -> DataFrame:
    """Count per observed key combination; rows with a null key are left out by default."""
    if drop_null_keys:
        cond = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.where(cond)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def grand_total(df: DataFrame, col: str) -> Column:
    """The sum of ``col`` over the whole DataFrame, as a scalar subquery."""
    return df.select(F.sum(col)).scalar()


def with_share(df: DataFrame, count_col: str = "n", name: str = "pct", digits: int | None = 2) -> DataFrame:
    """Add ``100 * count / total`` (rounded half-to-even when ``digits`` is given)."""
    return df.withColumn(name, safe_pct(F.col(count_col), grand_total(df, count_col), digits))


def with_group_share(
    df: DataFrame, group: Sequence[str], count_col: str = "n", name: str = "pct", digits: int | None = 2
) -> DataFrame:
    """Share of each row's count within its group (a window partitioned by the group)."""
    w = Window.partitionBy(*group)
    return df.withColumn(name, safe_pct(F.col(count_col), F.sum(count_col).over(w), digits))


def small_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    """1-based position by ``order`` (ties must be broken by the caller).

    Without ``partition`` this is a global window, meant for aggregates whose
    size is bounded by a label domain (boroughs, event types, answers).
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank; planned as a take-ordered, not a full sort."""
    head = df.orderBy(*order).limit(k)
    return small_rank(head, order, name)


def domain_of(df: DataFrame, col: str) -> Column:
    """Sorted distinct non-null values of ``col`` as an array, computed as a scalar subquery."""
    return df.select(F.sort_array(F.collect_set(F.col(col)))).scalar()


def dense_cross_tab(counts: DataFrame, category: str, series: str, value: str = "n", fill=0) -> DataFrame:
    """Zero-fill a long cross-tab: every observed category against every observed series.

    The series domain is gathered once as a bounded array (a label domain) and
    exploded per category, so no cartesian join is planned.
    """
    series_domain = domain_of(counts, series)
    frame = counts.select(category).distinct().select(category, F.explode(series_domain).alias(series))
    dense = frame.join(counts, [category, series], "left")
    return dense.withColumn(value, F.coalesce(F.col(value), F.lit(fill)))


def stack_offsets(df: DataFrame, category: str, series: str, value: str = "n") -> DataFrame:
    """Add the category ``total`` and the running ``offset`` of earlier series, for stacked bars."""
    by_cat = Window.partitionBy(category)
    before = by_cat.orderBy(F.col(series).asc()).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            "total": F.sum(value).over(by_cat),
            "offset": F.coalesce(F.sum(value).over(before), F.lit(0)),
        }
    )


def stacked_counts(df: DataFrame, category: str, series: str, rank_name: str = "rank") -> DataFrame:
    """Zero-filled counts of ``category`` by ``series`` with totals, offsets and a category rank.

    Categories are ranked by total descending, ties by category ascending.
    """
    counts = group_counts(df, [category, series])
    dense = dense_cross_tab(counts, category, series)
    stacked = stack_offsets(dense, category, series)
    ranks = small_rank(
        stacked.select(category, "total").distinct(), [F.col("total").desc(), F.col(category).asc()], rank_name
    )
    return stacked.join(ranks.select(category, rank_name), category, "inner")


def collapse_values(col: Column, values: Sequence[str], label: str) -> Column:
    """Replace any of ``values`` by one ``label`` (for example non-answers into ``Otro``)."""
    return F.when(col.isin(*values), F.lit(label)).otherwise(col)

