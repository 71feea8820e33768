"""Boosted trees: exact cuts, patience, one model for each series."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from rodada.operators.boosting import Boosting, boost, fit_series, grow_tree, importances, predict_series, tree_values


def squares(parts):
    return sum(((p - p.mean()) ** 2).sum() for p in parts if len(p))


def test_one_cut_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(20):
        x, error = rng.integers(0, 5, (30, 3)).astype(float), rng.normal(size=30)
        tree = grow_tree(x, np.argsort(x, axis=0, kind="stable").T, error, 1, 1.0)
        cuts = [[error[x[:, f] <= t], error[x[:, f] > t]] for f in range(3) for t in range(4)]
        assert squares([error - tree_values(tree, x)]) <= min(map(squares, cuts)) + 1e-9


def test_deep_trees_fit_every_distinct_row():
    x = np.array(list(itertools.product(range(4), range(5), range(3))), float)
    error = np.random.default_rng(2).normal(size=len(x))
    tree = grow_tree(x, np.argsort(x, axis=0, kind="stable").T, error, 30, 1.0)
    assert tree_values(tree, x) == pytest.approx(error)


def test_training_goes_on_past_a_dip():
    """Validation rows first get worse, while trees learn ``a``, and then better than ever, with ``b``."""
    x = np.array(list(itertools.product((-1, 1), (-1, 1))) * 5, float)
    y = x @ [3, 2]
    run = lambda patience: list(boost(x, y, x, x @ [-0.2, 5], Boosting(200, 1, 0.1, patience)))
    errors = [valid for _, _, valid in run(50)]
    best = int(np.argmin(errors))
    assert max(errors[:best]) > errors[0] + 0.05 and errors[best] < errors[0] - 0.1
    assert len(errors) == min(best + 51, 201)
    assert len(run(2)) < 6


def test_each_series_has_its_own_model(spark):
    """Made-up counts that depend on the hour, one way in ``a`` and the other way in ``b``; ``c`` is never trained."""
    rng = random.Random(3)
    rows = [(s, h % 24, h // 24, sign * (h % 24) + rng.random(), ("train", "valid", "test")[h // 24 // 5])
            for s, sign in (("a", 1), ("b", -1)) for h in range(24 * 15)]
    rows += [("c", 1, 1, 1.0, "test"), ("a", 3, 99, 1e9, "test")]
    df = spark.createDataFrame(rows, "name string, hour int, day int, n double, split string")
    model = fit_series(df, "name", ["hour", "day"], "n", "split", Boosting(100, 4, 0.3, 5)).cache()
    found = predict_series(df.where("split = 'test'"), model, "name", ["hour", "day"]).collect()
    assert len(found) == 2 * 24 * 5 + 1 and all(abs(r.prediction - (r.hour if r.name == "a" else -r.hour)) < 1.5 for r in found)
    weights = {r.feature: r.importance for r in importances(model, ["hour", "day"]).collect()}
    assert sum(weights.values()) == pytest.approx(1) and weights["hour"] > 0.9
    kept = model.where("kept").groupBy("name").count().collect()
    assert {r.name for r in kept} == {"a", "b"} and model.where("NOT kept").count() == 2 * 5
