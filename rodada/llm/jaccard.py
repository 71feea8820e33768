"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Prefix filtering: with the shingles of every set in one fixed order, two sets can
only be similar if the first few of each have one in common. Documents with equal
prefix and set size form one group, so copies are searched once. Groups that share a
prefix shingle are candidates if enough shingles follow it in both, so a passage that
many otherwise different documents hold makes no candidates of them. Members of
candidate groups are compared on whole sets.

The search runs twice so that a family of thousands of near copies needs a few comparisons
for each member: first candidates are compared with the next few of each list they are in,
which connects nearly all of a family, then all candidates that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodada.llm.components import connected_components
from rodada.llm.staging import long_lists, maybe_member, membership_filter, staged
from rodada.llm.text import WorkerCache, raw_texts

WORDS = 5
PERCENT = 75
# Shingles that are ordered last because many documents have them: a table of fixed size.
COMMON = 65_536
# Members of a list that each one is compared with first, whatever they are connected to.
NEIGHBOURS = 16
# Shingles a task gathers before it counts them.
GATHERED = 4_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, word_hash: WorkerCache, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hash.__getitem__, tokens), np.uint64, len(tokens))
    span = min(words, len(tokens))
    runs = np.zeros(len(tokens) - span + 1, np.uint64)
    for i in range(span):
        runs = (runs ^ hashes[i : i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def word_hashes() -> WorkerCache:
    return WorkerCache(xxhash.xxh3_64_intdigest)


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_hash, parts, held = word_hashes(), [], 0
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new = np.concatenate([keys, *parts])
        weight = np.concatenate([counts, np.ones(len(new) - len(keys), np.int64)])
        found, where = np.unique(new, return_inverse=True)
        total = np.bincount(where, weight, len(found)).astype(np.int64)
        top = np.argsort(-total, kind="stable")[: 4 * COMMON]
        top = top[total[top] > 1]
        return found[top], total[top]

    for batch in batches:
        for text in raw_texts(batch):
            parts.append(shingle_hashes(text, word_hash))
            held += len(parts[-1])
            if held > GATHERED:
                keys, counts = merged()
                parts, held = [], 0
    keys, counts = merged()
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys[:COMMON].view(np.int64)), pa.array(counts[:COMMON])], ["shingle", "n"]
    )


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The most widespread shingles over all documents, the rarest of them first."""
    counted = docs.select("text").mapInArrow(_count_common, "shingle long, n long")
    top = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON)
    return np.array([row.shingle for row in top.collect()], np.int64).view(np.uint64)[::-1].copy()


def prefix_length(size: int) -> int:
    """How many first shingles of a set of ``size`` must meet those of any similar set."""
    return size - -(-PERCENT * size // 100) + 1


def signature(grams: np.ndarray) -> bytes:
    """How many shingles fall in each of equal ranges of hashes: one range for every one or two shingles."""
    bits = max(len(grams) // 2, 1).bit_length()
    return np.minimum(np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def most_shared(a: bytes, b: bytes) -> int:
    """No two sets with these signatures have more shingles in common; a full range (255) has no limit."""
    x, y = (np.frombuffer(s, np.uint8).astype(np.int64) for s in (a, b))
    x, y = (np.where(s == 255, 1 << 40, s) for s in (x, y))
    size = min(len(x), len(y))
    return int(np.minimum(x.reshape(size, -1).sum(1), y.reshape(size, -1).sum(1)).sum())


def _profile(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``node`` (hash of the set), ``grp`` (of prefix and size), ``prefix``, ``sig``."""
    order = np.argsort(common)
    known = common[order]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash = word_hashes()
        for batch in batches:
            sizes, nodes, groups, prefixes, signatures = [], [], [], [], []
            for text in raw_texts(batch):
                grams = shingle_hashes(text, word_hash)
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    last = known[at] == grams
                    grams_in_order = np.concatenate([grams[~last], common[np.sort(order[at[last]])]])
                else:
                    grams_in_order = grams
                prefix = grams_in_order[: prefix_length(len(grams))] if len(grams) else grams
                sizes.append(len(grams))
                nodes.append(xxhash.xxh3_64_intdigest(grams.tobytes()))
                groups.append(xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=len(grams)))
                prefixes.append(prefix)
                signatures.append(signature(grams))
            hashes = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (nodes, groups)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *hashes, long_lists(prefixes), pa.array(signatures, pa.binary())],
                ["doc_id", "n", "node", "grp", "prefix", "sig"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n long, node long, grp long, prefix array<long>, sig binary"
    )


def _can_be_similar(a: str, b: str) -> Column:
    """Whether two sets whose first common shingle this is can have enough in common.

    Each has ``n`` shingles, ``rest`` of them from this one on.
    """
    return F.expr(f"{100 + PERCENT} * least({a}rest, {b}rest) >= {PERCENT} * ({a}n + {b}n)")


def _linked(docs: DataFrame, pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``: nodes) whose whole sets are similar enough.

    ``chosen`` has each node's size, signature, and the one document whose set stands
    for it. Signatures sort out most pairs before any whole set is sent.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("n_a", "n_b", "sig_a", "sig_b")]
            yield batch.select(["a", "b"]).filter(pa.array([
                (100 + PERCENT) * most_shared(x, y) >= PERCENT * (n + m) for n, m, x, y in zip(*columns, strict=True)
            ], pa.bool_()))

    side = lambda s: chosen.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("sig").alias(f"sig_{s}"))
    pairs = staged(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(possible, "a long, b long"), "pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(chosen.select("node", "doc_id"), "node")
    key = F.xxhash64("doc_id")
    wanted = docs.sparkSession.sparkContext.broadcast(membership_filter(used, key))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash = word_hashes()
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            batch = batch.take(pa.array(np.flatnonzero(maybe_member(wanted.value, keys))))
            grams = [shingle_hashes(text, word_hash) for text in raw_texts(batch)]
            nodes = np.array([xxhash.xxh3_64_intdigest(g.tobytes()) for g in grams], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes.view(np.int64)), long_lists(grams)], ["doc_id", "node", "grams"]
            )

    found = docs.select("doc_id", "text", key.alias("key")).mapInArrow(sets, "doc_id long, node long, grams array<long>")
    # Copies of one set send it once; a null doc_id equals itself here.
    grams = (
        found.join(used.withColumnRenamed("doc_id", "_first"), "node").where(F.col("doc_id").eqNullSafe(F.col("_first")))
        .select("node", "grams").dropDuplicates(["node"])
    )
    both = pairs.join(grams.select(F.col("node").alias("a"), F.col("grams").alias("_a")), "a").join(
        grams.select(F.col("node").alias("b"), F.col("grams").alias("_b")), "b"
    )
    shared = F.size(F.array_intersect("_a", "_b"))
    return both.where((100 + PERCENT) * shared >= PERCENT * (F.size("_a") + F.size("_b"))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text without words
    has no shingles and stands alone, as its own component. Repeated rows are all
    returned; rows with a null ``doc_id`` link like others and take the component's
    smallest id, null if it has none. Other columns are not read.
    """
    profiles = staged(_profile(docs, common_shingles(docs)), "profiles")
    full = profiles.where("n > 0")
    chosen = staged(full.groupBy("node").agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("grp", "n", "sig"))), "nodes")
    # Lists of the groups that share a prefix shingle.
    # The smaller set of a similar pair has the shingle early, so a list without such a set is no use.
    token = Window.partitionBy("shingle")
    lists = staged(
        full.select("grp", "n", "prefix").dropDuplicates(["grp"])
        .select("grp", "n", F.posexplode("prefix").alias("at", "shingle")).withColumn("rest", F.expr("n - at"))
        .withColumns({
            "many": F.count("*").over(token), "early": F.max(_can_be_similar("", "")).over(token),
        })
        .where("many > 1 AND early").select("shingle", "grp", "n", "rest"),
        "lists",
    )
    # The sets of one group share all of its prefix: they make a list too.
    alike = chosen.select(F.col("grp").alias("shingle"), "node", "n", F.col("n").alias("rest"))
    firsts = chosen.groupBy("grp").agg(F.min("node").alias("node"))
    following = token.orderBy("node").rowsBetween(1, NEIGHBOURS)
    close = (
        lists.join(firsts, "grp").select("shingle", "node", "n", "rest").union(alike)
        .withColumn("next", F.collect_list(F.struct("node", "n", "rest")).over(following)).withColumn("y", F.explode("next"))
        .where(_can_be_similar("", "y.")).select(F.col("node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
    links = staged(_linked(docs, close, chosen), "links")

    # Whatever may still connect: pairs from one list in different components.
    placed = chosen.join(connected_components(links), "node", "left").select(
        "node", "grp", F.coalesce("component", "node").alias("component")
    )
    apart = staged(
        lists.join(placed, "grp").select("shingle", "node", "n", "rest", "component")
        .union(alike.join(placed, "node").select("shingle", "node", "n", "rest", "component"))
        .withColumns({"_low": F.min("component").over(token), "_high": F.max("component").over(token)})
        .where("_low < _high").drop("_low", "_high"), "apart",
    )
    rest = (
        apart.alias("x").join(apart.alias("y"), "shingle")
        .where(F.expr("x.component < y.component") & _can_be_similar("x.", "y."))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
    links = staged(links.union(_linked(docs, rest, chosen)), "links")

    groups = connected_components(links)
    smallest = groups.join(chosen, "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "component_id")
    named = chosen.join(named, "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return profiles.join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
