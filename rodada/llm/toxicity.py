"""Toxicity of texts, also of words written to slip past a word list.

A word that mixes in look-alike digits and signs, repeats letters or is spaced out is a
noisy copy of a plain word. Its characters span a lattice of what each may stand for;
the Viterbi path under a character language model of the corpus restores the word. The
restored text is scored by words and word beginnings that labelled documents show to be
toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodada.llm.text import WorkerCache, raw_texts

# Labelled documents the classifier learns from, at most, chosen by hash of their id.
LABELLED = 20_000
# Character triples in the language model, at most: the most frequent of the whole corpus.
TRIPLES = 100_000

LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
_SEPARATORS = " .-_*~'/,"
_NOISY = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+€].*|.*([^\W\d_])\1\1.*|[^\W\d_](?:[-._*~/][^\W\d_]){2,})", re.S)
_PUNCTUATION = "!\"#%&'()*,-./:;<=>?[\\]^_`{}~«»“”„‘’…¿¡–—·"


class CharacterModel:
    """Log-probability of a character after two others, from triple counts with back-off."""

    def __init__(self, triples: dict[str, int]):
        self.triples = triples
        self.pairs: Counter = Counter()
        self.after: Counter = Counter()
        self.single: Counter = Counter()
        for triple, n in triples.items():
            self.pairs[triple[:2]] += n
            self.after[triple[1:]] += n
            self.single[triple[2]] += n
        self.middle: Counter = Counter()
        for pair, n in self.after.items():
            self.middle[pair[0]] += n
        self.total = sum(self.single.values())
        self.known: dict[str, float] = {}

    def cost(self, triple: str) -> float:
        value = self.known.get(triple)
        if value is None:
            one = (self.single[triple[2]] + 0.5) / (self.total + 100)
            two = (self.after[triple[1:]] + 20 * one) / (self.middle[triple[1]] + 20)
            value = -math.log((self.triples.get(triple, 0) + 20 * two) / (self.pairs[triple[:2]] + 20))
            if len(self.known) < 1_000_000:
                self.known[triple] = value
        return value


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest plain word behind a noisy one (lower case)."""
    paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
    for char in word:
        options = [(char, 0.0)] if char not in _SEPARATORS else [(char, 6.0)]
        options += [(other, 1.0) for other in LOOK_ALIKES.get(char, "")]
        reached: dict[str, tuple[float, tuple | None]] = {}
        for state, (cost, path) in paths.items():
            moves = [(state[1] + out, cost + extra + model.cost(state + out), (out, path)) for out, extra in options]
            if char in _SEPARATORS or char == state[1] or state[1] in LOOK_ALIKES.get(char, ""):
                moves.append((state, cost + 1.5, path))  # a separator or a repeated letter stands for nothing
            for to, price, way in moves:
                if to not in reached or price < reached[to][0]:
                    reached[to] = (price, way)
        paths = reached
    _, path = min((cost + model.cost(state + "$"), i, path) for i, (state, (cost, path)) in enumerate(paths.items()))[1:]
    letters = []
    while path:
        letters.append(path[0])
        path = path[1]
    return "".join(reversed(letters))


def _plain(word: bytes) -> str:
    return word.decode().lower().strip(_PUNCTUATION)


def word_features(word: str) -> list[str]:
    """The whole word and its beginnings of three to eight letters."""
    return [word + "$", *(word[:n] for n in range(3, min(8, len(word)) + 1))] if len(word) > 1 else []


def _character_triples(docs: DataFrame) -> dict[str, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        triples: Counter = Counter()

        def flush() -> None:
            for word, n in words.items():
                text = f"^^{_plain(word)}$"
                if len(text) > 3 and text[2:-1].isalpha():
                    for i in range(len(text) - 2):
                        triples[text[i : i + 3]] += n
            words.clear()

        for batch in batches:
            for text in raw_texts(batch):
                words.update(text.split())
                if len(words) > 300_000:
                    flush()
        flush()
        yield pa.RecordBatch.from_pydict({"triple": pa.array(list(triples), pa.string()), "n": pa.array(list(triples.values()), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    return {row.triple: row.n for row in counted.orderBy(F.desc("n"), "triple").limit(TRIPLES).collect()}


def _feature_counts(docs: DataFrame, wanted: frozenset | None) -> DataFrame:
    """In how many documents each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = WorkerCache(
            lambda word: [f for f in word_features(_plain(word)) if wanted is None or f in wanted], limit=100_000
        )
        counts: Counter = Counter()
        for batch in batches:
            for text in raw_texts(batch):
                counts.update({f for word in set(text.split()) for f in features[word]})
        yield pa.RecordBatch.from_pydict(
            {"feature": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    return docs.select("text").mapInArrow(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def _feature_weights(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of the features that occur in toxic documents far more often than chance allows."""
    n = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    if not toxic or not clean:
        return {}
    found = _feature_counts(labelled.where("toxic = 1"), None).where("n > 1")
    hits = {row.feature: row.n for row in found.collect()}
    misses = {row.feature: row.n for row in _feature_counts(labelled.where("toxic = 0"), frozenset(hits)).collect()}
    weights, share = {}, toxic / (toxic + clean)
    for feature, a in hits.items():
        b = misses.get(feature, 0)
        part = a / (a + b)
        surprise = a * math.log(part / share) + (b * math.log((1 - part) / (1 - share)) if b else 0)
        if part > share and surprise > math.log(len(hits)) + 2:
            weight = math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))
            if weight > 3:
                weights[feature] = weight
    return weights


def _evidence(docs: DataFrame, model, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, ``total`` and ``most``: sum and maximum of the restored words' weights."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, triples = model.value
        characters = CharacterModel(triples)
        longest = max(map(len, weights))
        weigh = lambda word: max((weights.get(f, 0.0) for f in word_features(word)), default=0.0)

        def word_weight(word: bytes) -> float:
            plain = _plain(word)
            if len(plain) == 1:
                return -1.0  # perhaps part of a word that is spaced out
            best = weigh(plain)
            return max(best, weigh(restore(plain, characters))) if _NOISY.fullmatch(plain) else best

        cache = WorkerCache(word_weight)
        for batch in batches:
            total, most = [], []
            for text in raw_texts(batch):
                words = text.split()
                found = np.fromiter(map(cache.__getitem__, words), np.float64, len(words))
                single = np.flatnonzero(found < 0)
                if len(single):
                    found[single] = 0
                    for run in np.split(single, np.flatnonzero(np.diff(single) > 1) + 1) if len(single) > 2 else []:
                        if len(run) > 2:
                            # Several words may be spaced out, and each may begin at any letter.
                            spaced = restore(" ".join(_plain(words[i]) for i in run), characters)
                            found[run[0]] = max((weigh(spaced[i : i + longest]) for i in range(len(spaced))), default=0.0)
                total.append(found.sum())
                most.append(found.max(initial=0))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(total, pa.float64()), pa.array(most, pa.float64())],
                [*columns, "total", "most"],
            )

    schema = docs.select(columns).schema.add("total", "double").add("most", "double")
    return docs.select(*columns, "text").mapInArrow(score, schema)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, intercept last."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return beta


def score_toxicity(docs: DataFrame, labels: DataFrame, columns: list[str], most_labelled: int = LABELLED) -> DataFrame:
    """``columns`` of ``docs`` (without ``text``) with ``score``: the probability that the text is toxic.

    ``labels`` (``doc_id``, ``toxic``) says what to learn from: at most
    ``most_labelled`` of its documents, chosen by hash. Character counts cover all
    texts. Null and empty texts get the score of a text without toxic words. Without
    labels of both kinds every score is the share of toxic labels, 0 if there are none.
    Repeated rows are all returned; a document labelled both ways counts as toxic.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    weights = _feature_weights(labelled)
    if not weights:
        rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select(*columns, F.lit(float(rate)).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast((weights, _character_triples(docs)))
    rows = np.array([[r.total, r.most, r.toxic] for r in _evidence(labelled, model, ["toxic"]).collect()], float)
    a, b, c = _fit_logistic(np.column_stack([np.log1p(rows[:, 0]), rows[:, 1]]), rows[:, 2]).tolist()
    logit = F.log1p("total") * a + F.col("most") * b + c
    return _evidence(docs, model, columns).select(*columns, (1 / (1 + F.exp(-logit))).alias("score"))
