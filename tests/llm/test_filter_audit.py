"""The filter audit against applying the filters one by one, in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from rodada.llm import filter_audit


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier,
    }


def test_shares_are_the_mean_over_all_orders():
    rng = random.Random(5)
    for players in (1, 2, 3, 5):
        worth = [rng.randrange(-9, 50) for _ in range(1 << players)]
        orders = list(permutations(range(players)))
        want = [0] * players
        for order in orders:
            before = 0
            for i in order:
                want[i] += worth[before | 1 << i] - worth[before]
                before |= 1 << i
        assert [share * len(orders) for share in filter_audit.coalition_shares(worth, players)] == want


def test_audit_equals_filtering_in_every_order(spark):
    """Made-up texts that fail any of the filters; null ids, texts and parts, repeated rows and repeated labels."""
    rng = random.Random(2)
    texts = []
    for _ in range(60):
        n, pool = rng.choice([30, 205, 260]), rng.choice([20, 4000])
        words = [("Big" if rng.random() < 0.05 * (pool == 20) else "w") + str(rng.randrange(pool)) for _ in range(n)]
        texts.append(rng.choice([" ", "\n", "\x0b \t"]).join(words) + rng.choice(["", "", " #", "|", "é "]))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(150)]
    rows += [(7, rows[7][1], "en"), (7, rows[7][1], "de"), rows[8], (None, rows[0][1], "en"), (None, "only here", "en"), (None, "only here", "en"),
             (400, None, "en"), (401, "", "en"), (402, None, "de")]
    labels = [(i, int(rng.random() < 0.6), int(rng.random() < 0.3)) for i in range(0, 150, 2)] + [(7, 1, 0), (7, 0, 1), (None, 1, 1), (9, None, None)]
    docs = [(i, t, p, 1, 2) for i, t, p in rows]
    found = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string, good int, mask int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), "lang", filter_audit.text_failures(F.col("text")), "E",
    ).collect()

    rank = lambda i: float("inf") if i is None else i
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    whole = [
        (i, part or "", fails(text or "", any((t or "") == (text or "") and rank(j) < rank(i) for j, t, _ in rows))) for i, text, part in rows
    ]
    want = {}
    for part in {p for _, p, _ in whole}:
        mine = [(i, failed) for i, p, failed in whole if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i, failed in left if failed[name]]
                left = [(i, failed) for i, failed in left if not failed[name]]
                total[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[name] for _, f in mine) - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                    len([i for i in gone if i in good]), len([i for i in gone if i in toxic]), name,
                ]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    assert len(found) == len(want) == 3 * 600
    assert {
        (r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley] for r in found
    } == want


def test_empty_tables_have_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels, "lang", filter_audit.text_failures(F.col("text")), "E").count() == 0
