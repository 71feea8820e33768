"""Gradient-boosted regression trees for series, many series at once.

A series (one row an hour or a day) is small however many events it counts, so each one is
fitted whole in one task, and Spark spreads the series. Each round adds a tree that fits the
remaining error. Training goes on until a number of rounds brings no gain on the rows held
out for validation; the trees up to the best round are the model.

The model is a table with one row for each series and round, trees included, so errors by
round, importances and predictions all come from it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL = """round int, train_rmse double, valid_rmse double, kept boolean,
    tree array<struct<feature int, threshold double, left int, right int, value double, gain double>>"""


@dataclass(frozen=True)
class Boosting:
    """At most ``rounds`` trees of at most ``depth`` levels, stopping after ``patience`` rounds without gain."""

    rounds: int
    depth: int
    rate: float
    patience: int


def _spread(rows: DataFrame, series: str) -> DataFrame:
    """The series dealt over all tasks: fitting takes long for few bytes, so tasks must not be merged by size."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), series)


def _best_cuts(node: np.ndarray, values: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by node and value: nodes that can be cut, the gain of their best cut and its threshold."""
    rows = len(node)
    starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    sizes = np.diff(np.append(starts, rows))
    total = np.add.reduceat(error, starts)
    at = np.flatnonzero((node[1:] == node[:-1]) & (values[1:] != values[:-1]))
    if not len(at):
        return at, at.astype(float), at.astype(float)
    group = np.searchsorted(starts, at, side="right") - 1
    sums = np.cumsum(error)
    left = sums[at] - sums[starts[group]] + error[starts[group]]
    n, whole = at - starts[group] + 1, sizes[group]
    gain = left**2 / n + (total[group] - left) ** 2 / (whole - n) - total[group] ** 2 / whole
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    best = np.maximum.reduceat(gain, first)
    hit = np.flatnonzero(gain == np.repeat(best, np.diff(np.append(first, len(group)))))
    hit = hit[np.append(True, group[hit][1:] != group[hit][:-1])]
    return node[at[hit]], gain[hit], (values[at[hit]] + values[at[hit] + 1]) / 2


def grow_tree(x: np.ndarray, order: np.ndarray, error: np.ndarray, depth: int, rate: float) -> np.ndarray:
    """A tree that fits ``error``, as rows of feature (-1 in a leaf), threshold, left, right, value, gain.

    ``order`` has for each feature the rows sorted by it.
    """
    # Short numbers sort faster; a tree has fewer than twice as many nodes as rows.
    node = np.zeros(len(x), np.int16 if min(2 ** (depth + 1), 2 * len(x)) < 2**15 else np.int32)
    tree = [np.array([[-1, 0, 0, 0, error.mean() * rate, 0]])]
    count = 1
    open_ = np.ones(len(x), bool)
    for _ in range(depth):
        best = np.full((count, 3), -1.0)  # gain, feature, threshold
        for feature, by in enumerate(order):
            by = by[open_[by]]
            by = by[np.argsort(node[by], kind="stable")]
            if len(by):
                cut, gain, threshold = _best_cuts(node[by], x[by, feature], error[by])
                better = gain > best[cut, 0] + 1e-12
                best[cut[better]] = np.column_stack([gain, np.full(len(cut), feature), threshold])[better]
        split = np.flatnonzero(best[:, 0] > 1e-9)
        if not len(split):
            break
        whole = np.concatenate(tree)
        whole[split, 0], whole[split, 1], whole[split, 5] = best[split, 1], best[split, 2], best[split, 0]
        whole[split, 2] = count + 2 * np.arange(len(split))
        whole[split, 3] = whole[split, 2] + 1
        open_ &= (best[:, 0] > 1e-9)[node]
        rows = np.flatnonzero(open_)
        parents = whole[node[rows]]
        right = x[rows, parents[:, 0].astype(int)] > parents[:, 1]
        node[rows] = parents[:, 2] + right
        new = 2 * len(split)
        sums = np.bincount(node[rows] - count, error[rows], new) / np.bincount(node[rows] - count, minlength=new)
        leaves = np.zeros((new, 6))
        leaves[:, 0], leaves[:, 4] = -1, sums * rate
        tree, count = [whole, leaves], count + new
    return np.concatenate(tree)


def tree_values(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), np.int64)
    rows = np.arange(len(x))
    while len(rows := rows[tree[node[rows], 0] >= 0]):
        at = tree[node[rows]]
        node[rows] = np.where(x[rows, at[:, 0].astype(int)] > at[:, 1], at[:, 3], at[:, 2])
    return tree[node, 4]


def boost(
    x: np.ndarray, y: np.ndarray, valid_x: np.ndarray, valid_y: np.ndarray, settings: Boosting
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Each round's tree with the error (RMSE) on training and validation rows after it.

    The first tree is the mean. Without validation rows the training error decides.
    """
    order = np.argsort(x, axis=0, kind="stable").T
    tree = np.array([[-1, 0, 0, 0, y.mean(), 0]])
    fitted, foreseen = np.zeros(len(y)), np.zeros(len(valid_y))
    best, since = np.inf, 0
    for _ in range(settings.rounds + 1):
        fitted += tree_values(tree, x)
        foreseen += tree_values(tree, valid_x)
        errors = [float(np.sqrt(np.mean((a - b) ** 2))) if len(a) else None for a, b in ((y, fitted), (valid_y, foreseen))]
        yield tree, *errors
        watched = errors[0] if errors[1] is None else errors[1]
        best, since = (watched, 0) if watched < best else (best, since + 1)
        if since >= settings.patience:
            return
        tree = grow_tree(x, order, y - fitted, settings.depth, settings.rate)


def fit_series(rows: DataFrame, series: str, features: Sequence[str], label: str, split: str, settings: Boosting) -> DataFrame:
    """One row for each series and round: ``round`` (0 is the mean), ``train_rmse``, ``valid_rmse``, ``kept``, ``tree``.

    ``split`` names a column with ``train`` and ``valid``; other rows aren't read. ``kept`` marks
    the rounds up to the best one, which make up the model. A series without training rows has no model.
    """
    columns = list(features)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in any order; sorting them makes sums, and so the trees, repeatable.
        frame = frame.sort_values([*columns, label])
        parts = [(p[columns].to_numpy(float), p[label].to_numpy(float)) for p in (frame[frame[split] == s] for s in ("train", "valid"))]
        if not len(parts[0][1]):
            return pd.DataFrame(columns=[f.name for f in schema])
        rounds = list(boost(*parts[0], *parts[1], settings))
        errors = [train if valid is None else valid for _, train, valid in rounds]
        best = int(np.argmin(errors))
        return pd.DataFrame({
            series: frame[series].iloc[0], "round": range(len(rounds)), "train_rmse": [r[1] for r in rounds], "valid_rmse": [r[2] for r in rounds],
            "kept": [i <= best for i in range(len(rounds))],
            "tree": [[(int(f), t, int(a), int(b), v, g) for f, t, a, b, v, g in r[0].tolist()] if i <= best else None for i, r in enumerate(rounds)],
        })

    schema = T.StructType([rows.schema[series], *T.StructType.fromDDL(MODEL)])
    known = rows.where(F.col(split).isin("train", "valid")).select(series, *columns, label, split)
    return _spread(known, series).groupBy(series).applyInPandas(fit, schema)


def predict_series(rows: DataFrame, model: DataFrame, series: str, features: Sequence[str]) -> DataFrame:
    """``rows`` with ``prediction`` from the kept trees of each one's series; series without a model are left out."""
    columns = list(features)

    def predict(frame: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if frame.empty or trees.empty:
            return pd.DataFrame(columns=[f.name for f in schema])
        x = frame[columns].to_numpy(float)
        nodes = [np.array([tuple(node.values()) if isinstance(node, dict) else tuple(node) for node in tree], float) for tree in trees.sort_values("round")["tree"]]
        return frame.assign(prediction=sum(tree_values(tree, x) for tree in nodes))

    schema = T.StructType([*rows.schema, T.StructField("prediction", T.DoubleType())])
    kept = model.where("kept").select(series, "round", "tree")
    return _spread(rows, series).groupBy(series).cogroup(_spread(kept, series).groupBy(series)).applyInPandas(predict, schema)


def importances(model: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature``, ``importance``: each feature's share of the error that all cuts of the model remove."""
    cuts = model.where("kept").select(F.explode("tree").alias("node")).where("node.feature >= 0")
    gains = cuts.groupBy("node.feature").agg(F.sum("node.gain").alias("gain"))
    names = F.explode(F.array(*(F.struct(F.lit(i).alias("feature"), F.lit(name).alias("name")) for i, name in enumerate(features))))
    every = model.sparkSession.range(1).select(names.alias("f")).select("f.*")
    total = gains.select(F.sum("gain")).scalar()
    return every.join(gains, "feature", "left").select(
        F.col("name").alias("feature"), F.coalesce(F.try_divide("gain", total), F.lit(0.0)).alias("importance")
    )
