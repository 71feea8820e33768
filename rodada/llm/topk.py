"""Exact nearest vectors by inner product, pruned with coarse statistics.

An inner product is half of both squared norms less half of the squared distance.
Means and deviations of a vector's segments bound the distance from below, so they
bound the product from above. Candidates pass from few long segments to many short ones,
and only those that could still enter a query's best are multiplied out.

Vectors are packed into chunks, queries into blocks; every block meets every chunk once,
and each task passes on only its best for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rodada.llm.staging import staged

# Vectors in a chunk and queries in a block, at most.
CHUNK = 4096
BLOCK = 1024
SEGMENTS = (1, 4, 16)
# Candidate pairs multiplied out at once.
PAIRS = 200_000


def segment_statistics(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their squared differences add up to a distance."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = np.sqrt([part.shape[1] for part in parts])
    return np.column_stack([p.mean(1) for p in parts]) * scale, np.column_stack([p.std(1) for p in parts]) * scale


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int):
    """Query number, vector id and score of each query's best; ``own`` is the query's own row here, or -1."""
    norms = (queries**2).sum(1)[:, None] + (vectors**2).sum(1)[None, :]
    open_ = np.ones(norms.shape, bool)
    at = np.flatnonzero(own >= 0)
    open_[at, own[at]] = False
    for level, segments in enumerate(SEGMENTS):
        stats = [np.column_stack(segment_statistics(x, segments)) for x in (queries, vectors)]
        apart = (stats[0] ** 2).sum(1)[:, None] + (stats[1] ** 2).sum(1)[None, :] - 2 * stats[0] @ stats[1].T
        most = np.where(open_, (norms - apart) / 2, -np.inf)
        if level == 0 and most.shape[1] > k:
            # The k most promising candidates of each query, multiplied out, give a first bar.
            top = np.argpartition(-most, k - 1, axis=1)[:, :k]
            tried = np.einsum("qd,qkd->qk", queries, vectors[top])
            tried[~np.take_along_axis(open_, top, 1)] = -np.inf
            floor = np.maximum(floor, tried.min(1))
        open_ &= most >= (floor - 1e-6 * (1 + np.abs(floor)))[:, None] - 1e-9 * norms
    query, vector = np.nonzero(open_)
    scores = np.empty(len(query), np.int64)
    for a in range(0, len(query), PAIRS):
        part = slice(a, a + PAIRS)
        scores[part] = np.einsum("nd,nd->n", queries[query[part]].astype(np.int64), vectors[vector[part]].astype(np.int64))
    return query, ids[vector], scores


def _first(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    by = np.lexsort((ids, -scores, query))
    query = query[by]
    rank = np.arange(len(by)) - np.searchsorted(query, query)
    return query[rank < k], ids[by][rank < k], scores[by][rank < k]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        lists = batch.column("v")
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        for dim in np.unique(sizes):
            rows = np.flatnonzero(sizes == dim)
            for part in np.split(rows, range(CHUNK, len(rows), CHUNK)):
                matrix = values[starts[part][:, None] + np.arange(dim)]
                yield pa.RecordBatch.from_pydict({
                    "dim": pa.array([dim], pa.int32()), "ids": [ids[part].astype(np.int64).tobytes()],
                    "vectors": [matrix.astype(np.int64).tobytes()],
                })


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best of all other rows for each query row.

    Components x count as floor(scale * x); the score is the integer inner product and
    ties go to the smaller ``vec_id``. ``is_query`` is a condition on ``vec_id``. Vectors
    that are null, empty, or hold null or non-finite components take no part, nor do rows
    without ``vec_id``; vectors of different length aren't compared. A repeated row is a
    candidate for its copy, and each copy is a query, with the same results. Other
    columns are not read.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(good & (F.size("embedding") > 0) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
    )
    chunks = staged(
        usable.mapInArrow(_pack, "dim int, ids binary, vectors binary")
        .withColumn("chunk", F.monotonically_increasing_id()), "vectors",
    )

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids in zip(batch.column("chunk").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids, "chunk": np.full(len(ids), chunk), "place": np.arange(len(ids)),
                })

    places = chunks.select("chunk", "ids").mapInArrow(rows_of, "vec_id long, chunk long, place long")
    wanted = places.where(is_query).groupBy("chunk").agg(F.sort_array(F.collect_list("place")).alias("places"))

    def take_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(dim: int) -> pa.RecordBatch:
            parts = held.pop(dim)
            return pa.RecordBatch.from_pydict({
                "dim": pa.array([dim], pa.int32()),
                **{name: [b"".join(p[i].tobytes() for p in parts)] for i, name in enumerate(("q_ids", "q_vectors", "q_chunks", "q_places"))},
            })

        for batch in batches:
            for row in batch.to_pylist():
                at = np.array(row["places"])
                for part in np.split(at, range(BLOCK, len(at), BLOCK)):
                    parts = held.setdefault(row["dim"], [])
                    if sum(len(p[0]) for p in parts) + len(part) > BLOCK:
                        yield block(row["dim"])
                        parts = held.setdefault(row["dim"], [])
                    matrix = np.frombuffer(row["vectors"], np.int64).reshape(-1, row["dim"])
                    parts.append((np.frombuffer(row["ids"], np.int64)[part], matrix[part], np.full(len(part), row["chunk"]), part))
        for dim in list(held):
            yield block(dim)

    blocks = staged(
        chunks.join(wanted, "chunk").select("chunk", "dim", "ids", "vectors", "places")
        .mapInArrow(take_queries, "dim int, q_ids binary, q_vectors binary, q_chunks binary, q_places binary")
        .withColumn("block", F.monotonically_increasing_id()), "queries",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}
        names: dict[int, tuple] = {}
        for batch in batches:
            for row in batch.to_pylist():
                dim, block = row["dim"], row["block"]
                queries = np.frombuffer(row["q_vectors"], np.int64).reshape(-1, dim).astype(float)
                matrix = np.frombuffer(row["vectors"], np.int64).reshape(-1, dim).astype(float)
                own = np.where(np.frombuffer(row["q_chunks"], np.int64) == row["chunk"], np.frombuffer(row["q_places"], np.int64), -1)
                none = tuple(np.zeros(0, np.int64) for _ in range(3))
                before = best.get(block, none)
                floor = np.full(len(queries), -np.inf)
                full, count = np.unique(before[0], return_counts=True)
                full = full[count >= k]
                floor[full] = before[2][np.searchsorted(before[0], full, side="right") - 1]
                found = _best(queries, matrix, np.frombuffer(row["ids"], np.int64), own, floor, k)
                best[block] = _first(*(np.concatenate(x) for x in zip(before, found, strict=True)), k)
                names[block] = np.frombuffer(row["q_ids"], np.int64)
        for block, (query, ids, scores) in best.items():
            yield pa.RecordBatch.from_pydict({
                "block": np.full(len(query), block), "number": query, "query_id": names[block][query], "vec_id": ids, "score": scores,
            })

    # A stated set of queries against all rows: each block of queries meets each chunk of vectors.
    # Chunks are dealt to groups and every group gets all blocks, so no task has to take all chunks.
    # Both sides are shuffled: the blocks, once for each group, are far larger than their files suggest.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(
        chunks.withColumn("group", F.pmod(F.xxhash64("chunk"), F.lit(groups)).cast("int")).hint("merge"), ["dim", "group"]
    )
    found = met.mapInArrow(search, "block long, number long, query_id long, vec_id long, score long")
    order = Window.partitionBy("block", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
