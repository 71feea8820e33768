"""Quality of texts, learnt from labelled documents.

A text is the set of its hashed words and word pairs, each weighed by how often it occurs.
A logistic regression on these features is trained by follow-the-regularised-leader
updates, document by document, so that rare features keep a high learning rate and useless
ones a weight of exactly 0.

Several learners train at once, each on its own share of the labelled documents. After
each pass their states are averaged, and the next pass starts from the average. The state
has a fixed size, and no text leaves its task.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodada.llm.staging import sliced, staged
from rodada.llm.text import WorkerCache, raw_texts

# Labelled documents to learn from, at most, chosen by hash of their id.
LABELLED = 100_000
# Labelled documents in each learner's share, about.
SHARE = 10_000
# Texts whose features are held at once.
ROWS = 500
PASSES = 8
# Hash buckets of features; the last weight is the intercept.
BUCKET_BITS = 18
INTERCEPT = 1 << BUCKET_BITS
# Learning rate, its damping, and the gradient a feature must gather before it counts.
ALPHA, BETA, L1 = 3.0, 1.0, 0.05

_TOKENS = re.compile(r"\w+|[^\w\s]+")


def word_codes(word: bytes) -> tuple[int, ...]:
    """Codes of a word's runs of letters or digits and of other signs, such as ``end`` and ``."``."""
    return tuple(zlib.crc32(token.encode()) for token in _TOKENS.findall(word.decode(errors="replace")))


def text_features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's single words and pairs, and how often each occurs.

    A word that follows itself, also after a sign, makes the same pair whatever the word is.
    """
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    pairs[codes[:-1] == codes[1:]] = 1
    pairs[1:][codes[:-2] == codes[2:]] = 2
    mixed = np.concatenate([codes, pairs]) * np.uint32(0x85EBCA6B)
    buckets, counts = np.unique(mixed >> np.uint32(32 - BUCKET_BITS), return_counts=True)
    return buckets.astype(np.int32), counts.astype(np.int32)


def packed_features(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """The features in about a quarter of the space: buckets rise in small steps, and most counts are 1."""
    return zlib.compress(np.stack([np.diff(buckets, prepend=np.int32(0)), counts]).tobytes(), 1)


def unpacked_features(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zlib.decompress(packed), np.int32).reshape(2, -1)
    return np.cumsum(steps), counts


def weighed(buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sparse vector of a text: log counts scaled to length 1, and the intercept."""
    x = np.log1p(counts)
    x /= math.sqrt(x @ x) or 1.0
    return np.append(buckets, INTERCEPT), np.append(x, 1.0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[np.ndarray, np.ndarray]]]]:
    """A few texts at a time with their features."""
    codes = WorkerCache(word_codes, limit=200_000)
    for batch in (part for whole in batches for part in sliced(whole, ROWS)):
        yield batch, (
            text_features(np.fromiter(chain.from_iterable(map(codes.__getitem__, text.split())), np.uint32)) for text in raw_texts(batch)
        )


class Leader:
    """Follow-the-regularised-leader state of a logistic regression: sums ``z`` of gradients, ``n`` of their squares."""

    def __init__(self, z: np.ndarray | None = None, n: np.ndarray | None = None):
        self.z = np.zeros(INTERCEPT + 1) if z is None else z
        self.n = np.zeros(INTERCEPT + 1) if n is None else n

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk * ALPHA / (BETA + np.sqrt(self.n[at]))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = (probability(w @ x) - label) * x
        squares = self.n[at]
        grown = squares + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / ALPHA * w
        self.n[at] = grown


def probability(logit: float) -> float:
    return 1 / (1 + math.exp(-min(max(logit, -30.0), 30.0)))


def _labelled_features(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """The features of the labelled documents, each learner's share together and in random order."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    learners = -(-chosen.count() // SHARE) or 1

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in _features(batches):
            packed = pa.array([packed_features(*found) for found in features], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), packed], ["doc_id", "quality", "features"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    schema = found.select("doc_id", "quality").schema.add("features", "binary")
    order = F.xxhash64("doc_id", F.lit(1))
    shares = found.mapInArrow(extract, schema).withColumns({"learner": F.pmod(order, F.lit(learners)), "place": order})
    return staged(shares.repartition(learners, "learner").sortWithinPartitions("learner", "place", "features"), "quality-features")


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED) -> np.ndarray:
    """Weights of all buckets, the intercept last; see :func:`score_quality`."""
    shares = _labelled_features(docs, labels, most_labelled)
    context = docs.sparkSession.sparkContext
    state = Leader()
    for _ in range(PASSES):
        start = context.broadcast((state.z, state.n))

        def train(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            def changes() -> pa.RecordBatch:
                at = np.flatnonzero(leader.n != start.value[1])
                return pa.RecordBatch.from_pydict({"bucket": at, "z": leader.z[at], "n": leader.n[at]})

            learner = leader = None
            for batch in (part for whole in batches for part in sliced(whole, ROWS)):
                for row in batch.to_pylist():
                    if row["learner"] != learner:
                        if leader:
                            yield changes()
                        learner, leader = row["learner"], Leader(*(x.copy() for x in start.value))
                    leader.learn(*weighed(*unpacked_features(row["features"])), row["quality"])
            if leader:
                yield changes()

        # The average over the learners that met a feature, so that rare ones aren't diluted.
        trained = shares.mapInArrow(train, "bucket long, z double, n double").groupBy("bucket").agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
        mixed = trained.toArrow()
        start.destroy()
        at = mixed["bucket"].to_numpy()
        state.z[at], state.n[at] = mixed["z"].to_numpy(), mixed["n"].to_numpy()
    return state.weights()


def score_quality(docs: DataFrame, labels: DataFrame, columns: list[str], most_labelled: int = LABELLED) -> DataFrame:
    """``columns`` of ``docs`` (without ``text``) with ``score``: the probability that the text is good.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) says what to learn from: at most
    ``most_labelled`` of its documents, chosen by hash; a document labelled both ways
    counts as bad. Whole texts are read, however long. Null, empty and blank texts all get
    the score of a text without features, repeated rows are all returned, and without labels
    every score is 0.5. Further columns of any name aren't read.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, most_labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in _features(batches):
            scores = [probability(model.value[at] @ x) for at, x in (weighed(*found) for found in features)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(scores, pa.float64())], [*columns, "score"])

    return docs.select(*columns, "text").mapInArrow(score, docs.select(columns).schema.add("score", "double"))
