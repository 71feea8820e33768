"""The cleaning stages on small made-up tables, odd rows and clashing columns included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "river", "people", "walk", "wide"]) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Toxic texts (the insult is made up), copies, a shared passage, a benchmark item, nulls and repeated rows."""
    path = str(tmp_path_factory.mktemp("tables"))
    item, passage = prose(20, 900), prose(60, 901)
    rows = [(i, prose(60, i) + (" you zorkel zorkel" if i % 4 == 0 else "")) for i in range(200)]
    rows += [(300, rows[1][1]), (301, rows[1][1] + " end"), (302, prose(50, 302) + passage), (303, passage + prose(50, 303)),
             (304, prose(30, 304) + " " + item), (305, None), (305, None), (None, prose(40, 305)), (306, "")]
    docs = [(i, t, ("a", "b", None)[n % 3], len(t or ""), 1.0, n, 2) for n, (i, t) in enumerate(rows)]
    schema = "doc_id long, text string, source string, n_chars long, score double, size long, taken int"
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        kept.append({r.doc_id: r for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "score", "size", "taken"]
    clean = {i for i in range(200) if i % 4}
    assert set(kept[0]) == clean | {300, 301, 302, 303, 304, 305, 306, None}
    assert len({1, 300, 301} & set(kept[1])) == 1 and set(kept[1]) >= clean - {1} | {302, 303, 304, 305, 306, None}
    assert set(kept[2]) == set(kept[1])
    assert kept[2][302].text == kept[1][302].text and len(kept[2][303].text) < len(kept[1][303].text) - 200
    assert kept[2][303].n_chars == len(kept[2][303].text)
    assert set(kept[3]) == set(kept[2]) - {304}
    mixed = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    total = sum(len((r.text or "").split()) for r in kept[3].values())
    assert abs(sum(r.mix_words for r in mixed.collect()) - 1.5 * total) <= 3


def test_empty_tables_pass_through(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
