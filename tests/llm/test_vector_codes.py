"""Vector codes against plain whole-number clustering of all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from rodada.llm import vector_codes


def apart(parts, entries):
    return ((parts[:, None, :] - entries[None, :, :]) ** 2).sum(2)


@pytest.mark.parametrize("block", [1, 7, vector_codes.BLOCK])
def test_trie_finds_the_nearest_entries(monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    rng = np.random.default_rng(3)
    parts = rng.integers(-3, 3, (400, 4)).astype(np.int32)
    entries = rng.integers(-3, 3, (6, 4))
    rows, counts, places = vector_codes.trie_order(parts)
    code, error = vector_codes.nearest_entries(rows, entries)
    assert (rows[places] == parts).all() and counts.sum() == 400 and len(np.unique(parts, axis=0)) == len(rows)
    assert (code[places] == apart(parts, entries).argmin(1)).all() and (error[places] == apart(parts, entries).min(1)).all()


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8)], i % 3 or None) for i in range(200, 0, -1)]
    rows += [(300, rows[3][1], 1)] * 40 + [(3, rows[197][1], 1)]
    odd = [(301, None, 1), (302, [None] * 8, 1), (303, [float("nan")] * 8, 1), (304, [float("inf")] + [0.0] * 7, 2)]
    schema = "vec_id long, embedding array<float>, label int, codes int"
    table = spark.createDataFrame([(*r, 5) for r in rows + odd + [(305, [1.0], 2)]], schema).repartition(4)
    coded, books = vector_codes.compress(table, parts=4, entries=5, rounds=3)

    matrix = np.floor(4096 * np.array([v for _, v, _ in rows])).astype(np.int64)
    first = {i: m for (i, _, _), m in zip(rows, matrix, strict=True)}
    want, errors = [], np.zeros(len(rows), np.int64)
    for p in range(4):
        part = matrix[:, 2 * p : 2 * p + 2]
        book = np.array([first[i][2 * p : 2 * p + 2] for i in range(1, 6)])
        for _ in range(3):
            code = apart(part, book).argmin(1)
            book = np.array([part[code == e].sum(0) // (code == e).sum() if (code == e).any() else book[e] for e in range(5)])
        assert (books[p] == book).all()
        want.append(apart(part, book).argmin(1))
        errors += apart(part, book).min(1)
    found = coded.collect()
    key = lambda r: str(r)
    whole = [(i, l, c, e) for (i, _, l), c, e in zip(rows, np.column_stack(want).tolist(), errors.tolist(), strict=True)]
    assert sorted(map(tuple, found), key=key) == sorted([*whole, (305, 2, None, None)], key=key)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress(table)
    assert coded.count() == 0 and books.size == 0
