"""Forecasting helpers: chronological splits, boosted-tree presets and error measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodada.operators.boosting import Boosting

PRESETS = {
    "shallow": Boosting(rounds=1_000, depth=3, rate=0.01, patience=50),
    "deep": Boosting(rounds=10_000, depth=30, rate=0.1, patience=500),
}


def _bound(date: str) -> Column:
    return F.lit(date).cast("date").cast("timestamp_ntz")


def time_split(
    ts: str, train_end: str, test_start: str | None = None, train_start: str | None = None,
    valid_start: str | None = None,
) -> Column:
    """Label rows ``train``, ``valid``, ``test`` (or null, in a gap) by ISO date bounds.

    Training is ``[train_start, valid_start or train_end)``, validation
    ``[valid_start, train_end)``, test from ``test_start`` (default
    ``train_end``); rows between ``train_end`` and ``test_start`` fall in a gap.
    """
    c = F.col(ts)
    test_from = _bound(test_start or train_end)
    label = F.when(c >= test_from, F.lit("test"))
    if valid_start:
        label = label.when((c >= _bound(valid_start)) & (c < _bound(train_end)), F.lit("valid"))
    lower = (c >= _bound(train_start)) if train_start else F.lit(True)
    return label.when(lower & (c < _bound(train_end)), F.lit("train"))


def rmse(df: DataFrame, actual: str, predicted: str) -> Column:
    """Root mean squared error as an aggregate expression."""
    return F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2)))
