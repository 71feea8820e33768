"""The quality classifier on made-up texts, good and bad, and on odd rows."""

from __future__ import annotations

import random

import numpy as np

from rodada.llm import quality


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "river", "people", "walk", "wide"]) + str(rng.randrange(40)) for _ in range(n))


def test_unseen_texts_are_told_apart(spark, monkeypatch):
    """Bad texts are filler signs or one word over and over; several learners share the work."""
    monkeypatch.setattr(quality, "SHARE", 60)
    rng = random.Random(1)
    rows = []
    for i in range(400):
        text, good = prose(rng.randrange(20, 80), i), rng.random() < 0.7
        if not good:
            text = text.replace(" ", "%% ") if i % 2 else " ".join(w for w in text.split()[:9] for _ in range(12))
        rows.append((i, text, int(good)))
    odd = [(900, None), (901, ""), (902, " \n"), (903, "x"), (5, rows[5][1]), (None, "the river"), (904, prose(200_000, 3))]
    docs = spark.createDataFrame([(i, t, "p") for i, t, _ in rows] + [(*r, "p") for r in odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i % 4] + [(None, 0), (3000, 1), (7, None)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels, ["doc_id"]).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    held = [(score[i] >= 0.5) == good for i, _, good in rows if i % 4 == 0]
    assert np.mean(held) > 0.95
    assert score[900] == score[901] == score[902] and score[904] > 0.5
    again = quality.score_quality(docs.repartition(3), labels, ["doc_id"]).collect()
    assert all(abs(r.score - score[r.doc_id]) < 1e-6 for r in again)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_quality(docs, none, ["doc_id"]).collect()] == [0.5]
    assert quality.score_quality(docs.limit(0), none, ["doc_id"]).count() == 0
