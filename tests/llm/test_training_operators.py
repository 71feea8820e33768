"""Each operator against a plain version on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rodada.llm import (
    benchmarks, components, jaccard, language_model, mixing, passages, topk, toxicity, transcripts, urls,
)

DOCS = "doc_id long, text string, source string"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeated rows, nulls, white space, one long text. Made up."""
    base, passage = words(80, 1), words(60, 2)
    rows = [(1, base), (2, base), (3, base + " end"), (4, words(40, 3) + " " + passage), (5, passage + " " + words(50, 4)),
            (6, None), (7, ""), (8, " \t\n"), (9, "Two words"), (9, "Two words"), (None, base), (10, "é" * 150 + passage),
            (11, passage * 3), (12, "a" * 400), (13, words(5000, 5)), (14, "A b c d e"), (15, "a B c d e")]
    return [(i, t, "s") for i, t in rows]


def test_components_follow_chains_and_ignore_nulls(spark):
    edges = [(5, 4), (4, 3), (3, 2), (10, 11), (11, 10), (7, 7), (None, 1), (20, 2), *((30, i) for i in range(31, 60))]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 2 for i in (2, 3, 4, 5, 20)} | {10: 10, 11: 10} | {i: 30 for i in range(30, 60)}
    assert sorted(map(tuple, found)) == sorted(want.items())


@pytest.mark.parametrize("often", [passages.OFTEN, 1])
def test_repeated_passages_equal_a_scan_of_all_strings(spark, texts, often):
    texts = texts + [row for row in texts if row[0] in (1, 11, 13)]  # whole rows repeated
    seen, want = set(), {}
    for i, text in sorted({(i if i is not None else 10**9, t or "") for i, t, _ in texts}):
        data = text.encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - passages.LENGTH + 1):
            piece = data[at : at + passages.LENGTH]
            covered[at : at + passages.LENGTH] |= piece in seen
            seen.add(piece)
        rest = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        want[i] = (len(data), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.md5(rest).hexdigest())
    docs = spark.createDataFrame(texts, DOCS).repartition(3)
    found = passages.remove_repeats(docs, often=often).select("doc_id", "n_bytes", "n_removed", "n_spans", F.md5("kept")).collect()
    assert len(found) == len(texts)
    assert all(tuple(r)[1:] == want[r.doc_id if r.doc_id is not None else 10**9] for r in found)


def test_suffix_array_sorts_all_suffixes():
    for data in (b"banana", b"mississippi\xff", b"aaaaab\xffaaaa", b"x", bytes(random.Random(1).choices(b"ab", k=300))):
        array = np.frombuffer(data, np.uint8)
        order = passages.suffix_array(array, passages._words(array)).tolist()
        head = [data[i : i + passages.LENGTH] for i in order]
        assert sorted(order) == list(range(len(data))) and head == sorted(head)


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for i, text, _ in texts:
        w = (text or "").lower().split()
        sets.append((i, {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()))
    component = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    least = {c: min((sets[i][0] for i in range(len(sets)) if component[i] == c and sets[i][0] is not None), default=None) for c in component}
    found = jaccard.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(
        ((i, len(s), least[component[n]] if s else i) for n, (i, s) in enumerate(sets)), key=key
    )


def test_signatures_never_understate_what_sets_share():
    rng = np.random.default_rng(1)
    for n in (1, 3, 40, 700):
        a = np.unique(rng.integers(0, 2**64, n, np.uint64))
        b = np.unique(np.concatenate([a[: n // 2], rng.integers(0, 2**64, n, np.uint64)]))
        assert jaccard.most_shared(jaccard.signature(a), jaccard.signature(b)) >= len(np.intersect1d(a, b))


def test_mix_meets_each_budget_and_repeats_itself(spark):
    rows = [(i, s, i % 7) for s, n in (("a", 400), ("b", 30), (None, 60), ("c", 0)) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = [mixing.mix_sources(d, ["doc_id"]).collect() for d in (df, df.repartition(5))]
    assert sorted(map(str, mixed[0])) == sorted(map(str, mixed[1])) and len(mixed[0]) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in mixed[0] if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    assert abs(sum(r.taken for r in mixed[0]) - 1.5 * sum(r[2] for r in rows)) <= 3
    assert mixing.mix_sources(df.limit(0), ["doc_id"]).count() == 0


def test_url_aliases_share_decisions_and_allow_wins(spark):
    pages = spark.createDataFrame(
        [(1, "http://WWW.bad.net/x.html?a=1"), (2, "http://m.bad.net/x"), (3, "http://free.net/y"), (4, "https://new.net/z"),
         (5, None), (6, "no address"), (7, "http://bad.net/ok/1"), (8, "http://bad.net/x")], "page_id long, url string")
    rules = spark.createDataFrame([("block", "bad.net", "/"), ("allow", "bad.net", "/ok/")], "verdict string, host string, path string")
    links = spark.createDataFrame(
        [("http://free.net/y", "http://bad.net/x"), ("https://new.net/z", "http://free.net/y"), ("https://new.net/z", "http://bad.net/ok/1")],
        "url string, other string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules, links).collect()}
    assert found == {1: ("bad.net/", "block"), 2: ("bad.net/", "block"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"),
                     6: (None, "allow"), 7: ("bad.net/ok/", "allow"), 8: ("bad.net/", "block")}


def test_relative_links_lead_to_addresses_on_the_page_s_host(spark):
    """The pages are made up for this test."""
    want = {"/de/1": "http://a.net/de/1", "//b.net/x": "http://b.net/x", "z?q=1": "http://a.net/en/z?q=1", "../up/./w": "http://a.net/up/w",
            "?p=http://c.net": "http://a.net/en/page?p=http://c.net", "https://d.net/": "https://d.net/", "..": "http://a.net/",
            "mailto:x": None}
    for html in ("<link rel='canonical' href='{}'>", '<meta http-equiv="refresh" content="0; url={}">'):
        rows = [(f"http://a.net/en/page?n={i}", html.format(target)) for i, target in enumerate(want)]
        found = urls.page_links(spark.createDataFrame(rows, "url string, html string")).where("other != 'http://a.net/en/page'").collect()
        assert {r.url: r.other for r in found} == {url: to for (url, _), to in zip(rows, want.values(), strict=True) if to}


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(0, rows[0][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8), (304, []), (None, rows[1][1]), (305, rows[5][1])]
    found = topk.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=4).collect()
    ok = [(i, np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows[:301] + rows[-1:]]
    want = []
    for n, (i, v) in enumerate(ok):
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for m, (j, w) in enumerate(ok) if m != n)[:4]
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_nearest_vectors_sends_no_block_of_queries_through_the_driver(spark):
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    plan = topk.nearest(vectors, F.col("vec_id") % 50 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_reworded_benchmark_items_are_found_if_their_values_agree(spark):
    item = "Tom buys 5 apples for 3 dollars and later sells 5 apples to his old friend Anna near the market"
    changed = item.replace("Tom", "Bob").replace("5", "9").replace("Anna", "Lucy")
    crossed = item.replace("sells 5", "sells 8")
    docs = [(1, words(30, 7) + " " + item + " " + words(9, 8)), (2, changed), (3, crossed), (4, words(90, 9)), (5, None), (6, "")]
    found = benchmarks.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found if r.coverage == 1} == {(1, 7, False), (2, 7, True)}


def leaked(spark, item, docs):
    rows = [(i, f"{words(30, i)} {text} {words(9, i + 50)}") for i, text in enumerate(docs)]
    found = benchmarks.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    )
    return sorted(r.doc_id for r in found.collect())


def test_words_read_together_become_the_template_words_of_each():
    plain = {"the": True, "élan": True, "don't": True, "anna": False}
    # Made up for the test.
    texts = ["The (élan) ÉLAN, -- Anna! don't “the” 3.5 km three", "", "Straße ß\tunknown. " + "long" * 9 + " the\0 ÷ × Ÿ the"]
    each = [word for text in texts for word in text.encode().split()]
    words = benchmarks.Words([text.encode() for text in texts])
    assert [words[i] for i in range(len(words))] == each
    reader, exact = benchmarks._readers(plain)
    assert reader[words].tolist() == [benchmarks.template_word(word, plain) for word in each]
    known = {benchmarks.exact_word(word.encode()) for word in plain}
    assert [code in known for code in exact[words].tolist()] == [benchmarks.exact_word(word) in known for word in each]
    for i in set(range(len(each))) - set(words.special.tolist()):
        first = benchmarks._bare(each[i].decode()) and each[i].decode().strip(benchmarks._PUNCTUATION)[0]
        assert (words.capital[i], words.small[i]) == (first.isupper(), first.islower()) or not words.bare[i]


def test_benchmark_items_are_found_with_words_added_dropped_or_split(spark):
    """The item and its edits are made up for this test."""
    item = "a farmer named Tom sold many apples at the market and then he went home by the river"
    for text in (item, " ".join(item.split()[:16])):
        w = text.split()
        edits = [w[:i] + ["quickly"] + w[i:] for i in range(len(w))] + [w[:i] + w[i + 1 :] for i in range(len(w))]
        edits += [text.replace("Tom", "Anna Maria Smith").split()]
        assert leaked(spark, text, map(" ".join, edits)) == list(range(len(edits)))
        # Both halves, but far apart
        assert leaked(spark, text, [" ".join([*w[:8], words(90, 3), *w[8:]])]) == []


def test_a_contradictory_value_leaves_the_rest_of_a_benchmark_item(spark):
    """The items are made up for this test."""
    item = "every day Tom puts 3 apples and 5 pears into the old basket by the door before he goes to see Anna at the market"
    docs = [item.replace("3 apples and 5", "4 apples and 4"), item.replace("Anna", "Tom"), item.replace("Tom", "Anna")]
    assert leaked(spark, item, docs) == [0, 1, 2]


def test_benchmark_items_are_found_in_any_letter_case(spark):
    """The item is made up for this test."""
    item = "Every day Tom puts apples into the old basket. Then he goes to see Anna in the Große Straße at noon"
    assert leaked(spark, item, [item, item.lower(), item.upper(), item.title()]) == [0, 1, 2, 3]


def test_benchmark_items_of_mere_numbers_and_names_are_found_word_for_word(spark):
    """The items are made up for this test."""
    for item, other in (("Compute 3 + 4", "Compute 5 + 4"), ("Anna met Bob in Paris on 3 May 2010 with Carl", "Eva saw Tom in Rome on 4 June 2011 with Max")):
        assert leaked(spark, item, [item, item.upper(), other, "nothing of it"]) == [0, 1]


def test_disguised_words_count_as_toxic(spark):
    """The insults and their disguises are made up for this test."""
    plain = [words(20, i) + " the people walk and the river is wide" for i in range(240)]
    bad = ["zorkel", "blimfat"]
    rows = [(i, f"{t} you {bad[i // 4 % 2]} and {bad[i // 8 % 2]}" if i % 4 == 0 else t) for i, t in enumerate(plain)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    new = [(900, "you z0rk3l now"), (901, "such a b l i m f a t here"), (902, "zoooorkel"), (903, "the river is wide"), (904, None), (905, ""),
           (906, "y o u z o r k e l"), (907, "t h e p e o p l e b l i m f a t w a l k"), (908, "t h e r i v e r i s w i d e")]
    scores = toxicity.score_toxicity(
        spark.createDataFrame(rows + new, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"), ["doc_id"]
    )
    found = {r.doc_id: r.score >= 0.5 for r in scores.collect()}
    assert [found[i] for i in range(900, 909)] == [True, True, True, False, False, False, True, True, False]
    assert all(found[i] == (i % 4 == 0) for i in range(200, 240))


def test_recurrent_gradients_equal_finite_differences():
    net = language_model.Gru(np.array([[2, 1, 0], [1, 3, 1]]), 4)
    net.w = {k: w.astype(float) for k, w in net.w.items()}
    texts = [np.array([1, 5, 3, 0]), np.array([4, 0])]
    before, after, live, _ = next(language_model.windows(texts))
    loss, grads, _ = net.gradients(before, after, live, np.zeros((2, 4)))
    assert loss == pytest.approx(-net.score(texts).sum(), rel=1e-5)
    for name, w in net.w.items():
        spot = tuple(np.unravel_index(min(3, w.size - 1), w.shape))
        w[spot] += 1e-5
        up = net.gradients(before, after, live, np.zeros((2, 4)))[0]
        w[spot] -= 2e-5
        down = net.gradients(before, after, live, np.zeros((2, 4)))[0]
        w[spot] += 1e-5
        assert grads[name][spot] == pytest.approx((up - down) / 2e-5, rel=1e-3, abs=1e-6)


def test_probabilities_of_all_next_words_add_up_to_one():
    classes = np.array([0, *np.random.default_rng(1).integers(1, 4, 400), 4])
    units = language_model.word_units(classes)
    counts = np.arange(len(units), 0, -1.0)
    mass = np.bincount(units, counts, 5 * language_model.SLOTS)
    net = language_model.Gru(mass.reshape(5, -1))
    net.fit([np.append(units[np.arange(i, i + 90)], 0) for i in range(1, 300)], rate=0.01)
    state = np.tile(np.random.default_rng(2).normal(0, 0.5, (1, language_model.HIDDEN)), (len(units), 1)).astype(np.float32)
    chances = np.exp(net.predict(state, units)[0]) * counts / mass[units]
    assert chances.sum() == pytest.approx(1, abs=1e-4)
    assert len(np.unique(units)) > 3 * language_model.SINGLE


def test_word_frequencies_equal_a_plain_count(spark):
    docs = [(i, " ".join(random.Random(i).choices(["A", "a", "b\u00a0c", "d", f"w{i}"], k=i % 7))) for i in range(40)] + [(40, None), (41, " \n")]
    got = language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 3 != 0).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a")), None] for i, t in docs}
    count = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(count.values())
    for row in got:
        own = tokens[row.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base)
    assert len(got) == 42


def test_language_model_of_an_empty_table_or_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    assert language_model.score_documents(docs.limit(0), F.lit(True)).count() == 0
    assert [r.n_known for r in language_model.score_documents(docs, F.lit(False)).collect()] == [0, 0]


def test_language_model_beats_word_frequencies_on_unseen_texts(spark):
    themes = [[f"{t}{i}" for i in range(40)] for t in "xyz"]
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(themes[i % 3], k=60))) for i in range(300)] + [(999, None), (1000, "unseen words")]
    scored = language_model.score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 10 != 1).toPandas()
    held = scored[(scored.doc_id % 10 == 1) & (scored.doc_id < 300)]
    assert (held.score > held.base_score + 5).all()
    last = scored.set_index("doc_id").loc[1000]
    assert (last.n_tokens, last.n_known) == (3, 3) and np.isfinite(last.score)


def test_roles_are_recovered_and_rendered(spark):
    """Made-up chats in which some turns have no speaker marker."""
    rng = random.Random(4)
    rows = []
    for i in range(200):
        lines, states = [], []
        for turn in range(4):
            role = 1 + turn % 2
            mark = ("User: ", "Bot: ")[role - 1] if turn == 0 or rng.random() < 0.9 else ""
            lines += [mark + (words(4, i + turn) + "?" if role == 1 else words(25, i + turn)), words(20, i)]
            states += [role, role + 3]
        rows.append((i, "\n".join(lines), states))
    raw = spark.createDataFrame([*rows, (500, None, None), (501, " \n", None)], "conv_id long, transcript string, states array<int>")
    parsed = transcripts.parse_transcripts(raw, transcripts.fit_roles(raw.where("conv_id < 100"))).collect()
    right = [[t.role for t in r.turns] == ["user", "assistant"] * 2 for r in parsed if 100 <= r.conv_id < 500]
    assert sum(right) >= 0.9 * len(right)
    assert all(r.chat.count("<|end|>") == len(r.turns) for r in parsed)
    assert {r.conv_id for r in parsed if not r.turns} == {500, 501}
