"""A small recurrent language model and the log-probability of whole documents.

Frequent words are grouped into classes by the documents they share. A gated recurrent
network reads a text word by word and predicts the class of the next word, then the word
within its class, each with a softmax over its state. A class gives its most frequent words
a slot each; rarer ones share slots by rank and divide a slot by their corpus counts. Words
outside the frequent ones form one more class, whose counts are joined in by Spark.

All training documents train the network: it gets its start from a few of them, then every
partition goes on from there with its own documents, and the weights are averaged. Training
runs in numpy with back-propagation cut at windows; the state goes on from window to window,
so a document of any length is scored as one sequence.
"""

from __future__ import annotations

import copy
import itertools
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rodada.llm.staging import staged
from rodada.llm.text import raw_texts

# Words with a class of their own; all others share the last class.
FREQUENT = 65_536
CLASSES = 32
# Places in a class, and how many of them hold one word only.
SLOTS = 64
SINGLE = 48
HIDDEN = 24
WINDOW = 64
# Documents, about, chosen by hash, that give the network its start before all documents train it.
START = 1_500
# Numbers of a vector that are added up together.
BLOCK = 16_384
# Words a task counts before it passes the counts on.
COUNTED = 500_000
# Texts that are read in step.
IN_STEP = 2_048


class Gru:
    """Gated recurrent network over units (class times slots, plus slot); unit 0 ends a text and also starts it.

    ``counts`` holds how often each unit occurs, by class and slot; units that never occur have no probability.
    """

    def __init__(self, counts: np.ndarray, hidden: int = HIDDEN, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
        start = lambda n: np.where(n > 0, np.log(np.maximum(n, 1)) - np.log(n.sum(-1, keepdims=True) + 1), -1e4).astype(np.float32)
        classes, self.slots = counts.shape
        self.w = {
            "x": small(counts.size, 3 * hidden), "u": small(hidden, 3 * hidden),
            "o": small(hidden, classes) / 4, "b": start(counts.sum(1)),
            "s": small(classes, hidden, self.slots) / 4, "c": start(counts),
        }

    def read(self, units: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States before and after each row of units (time by text); for the gradients, gates with new content, and recurrent input."""
        n = h.shape[1]
        kept = self.w["x"][units]
        states, inner = np.empty((len(units) + 1, *h.shape), h.dtype), np.empty((len(units), *h.shape), h.dtype)
        states[0] = h
        for t, now in enumerate(kept):
            u = states[t] @ self.w["u"]
            gates, new = now[:, : 2 * n], now[:, 2 * n :]
            gates += u[:, : 2 * n]
            np.negative(gates, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            inner[t] = u[:, 2 * n :]
            new += gates[:, n:] * inner[t]
            np.tanh(new, out=new)
            np.subtract(states[t], new, out=states[t + 1])
            states[t + 1] *= gates[:, :n]
            states[t + 1] += new
        return states, kept, inner

    def predict(self, states: np.ndarray, due: np.ndarray, learn: bool = False) -> tuple[np.ndarray, np.ndarray, dict]:
        """Log-probability of the unit due after each state; to learn, also the loss's gradients by state and weight."""
        classes, slots = np.divmod(due, self.slots)
        order = np.argsort(classes.astype(np.int16), kind="stable")
        states, classes, slots = states[order], classes[order], slots[order]
        ends = np.cumsum(np.bincount(classes, minlength=len(self.w["b"])))
        chosen, d = _softmax(states @ self.w["o"] + self.w["b"], classes)
        back, grads = None, {}
        if learn:
            back = d @ self.w["o"].T
            grads = {"o": states.T @ d, "b": d.sum(0), "s": np.zeros_like(self.w["s"]), "c": np.zeros_like(self.w["c"])}
        for c in np.unique(classes):
            part = slice(ends[c - 1] if c else 0, ends[c])
            within, d = _softmax(states[part] @ self.w["s"][c] + self.w["c"][c], slots[part])
            chosen[part] += within
            if learn:
                back[part] += d @ self.w["s"][c].T
                grads["s"][c], grads["c"][c] = states[part].T @ d, d.sum(0)
        logs, ds = np.empty_like(chosen), np.empty_like(states)
        logs[order] = chosen
        if learn:
            ds[order] = back
        return logs, ds, grads

    def gradients(self, before: np.ndarray, after: np.ndarray, live: np.ndarray, h: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Loss and its gradients over one window (time by text), and the state to go on from."""
        n, real = h.shape[1], live > 0
        states, kept, inner = self.read(before, h)
        logs, back, g = self.predict(states[1:][real], after[real], learn=True)
        ds = np.zeros_like(inner)
        ds[real] = back
        z, r, new = np.split(kept, 3, axis=2)
        by_new, by_z, by_r = (1 - z) * (1 - new * new), (states[:-1] - new) * z * (1 - z), inner * r * (1 - r)
        dx, du, dh = np.empty_like(kept), np.empty_like(kept), np.zeros_like(h)
        for t in range(len(before) - 1, -1, -1):
            dh += ds[t]
            dn = dx[t, :, 2 * n :] = dh * by_new[t]
            np.multiply(dh, by_z[t], out=du[t, :, :n])
            np.multiply(dn, by_r[t], out=du[t, :, n : 2 * n])
            np.multiply(dn, r[t], out=du[t, :, 2 * n :])
            dh *= z[t]
            dh += du[t] @ self.w["u"].T
        dx[..., : 2 * n] = du[..., : 2 * n]
        g["u"] = states[:-1].reshape(-1, n).T @ du.reshape(-1, 3 * n)
        read = before.ravel()
        order = np.argsort(read, kind="stable")
        units, first = np.unique(read[order], return_index=True)
        g["x"] = np.zeros_like(self.w["x"])
        g["x"][units] = np.add.reduceat(dx.reshape(-1, 3 * n)[order], first)
        return -float(logs.sum()), g, states[-1]

    def fit(self, texts: list[np.ndarray], passes: int = 1, rate: float = 0.003, together: int = 64) -> None:
        """Adam over windows of texts of like length; the state is carried, the gradient isn't."""
        order = sorted((t for t in texts if len(t)), key=len)
        groups = [order[i : i + together] for i in range(0, len(order), together)]
        m, v = ({k: np.zeros_like(w) for k, w in self.w.items()} for _ in range(2))
        n = 0
        rng = np.random.default_rng(11)
        for epoch in range(passes):
            for group in rng.permutation(len(groups)):
                h = np.zeros((len(groups[group]), self.w["u"].shape[0]), np.float32)
                for before, after, live, active in windows(groups[group]):
                    _, g, h = self.gradients(before, after, live, h[:active])
                    n += 1
                    step = np.float32(rate * (1 - epoch / passes) * np.sqrt(1 - 0.99**n) / (1 - 0.9**n))
                    for k, w in self.w.items():
                        grad = g[k] / np.float32(max(1, live.sum()))
                        m[k] += np.float32(0.1) * (grad - m[k])
                        v[k] += np.float32(0.01) * (grad * grad - v[k])
                        w -= step * m[k] / (np.sqrt(v[k]) + np.float32(1e-8))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text's units."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        total = np.zeros(len(texts))
        for start in range(0, len(order), IN_STEP):
            part = order[start : start + IN_STEP]
            h = np.zeros((len(part), self.w["u"].shape[0]), np.float32)
            for before, after, live, active in windows([texts[i] for i in part]):
                states, _, _ = self.read(before, h[:active])
                h, real = states[-1], live > 0
                logs, _, _ = self.predict(states[1:][real], after[real])
                total[part[:active]] += np.bincount(np.nonzero(real)[1], logs, active)
        return total


def _softmax(logits: np.ndarray, due: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the column due in each row, and the gradient of its negative."""
    logits -= logits.max(1, keepdims=True)
    rows = np.arange(len(due))
    chosen = logits[rows, due]
    np.exp(logits, out=logits)
    total = logits.sum(1, keepdims=True)
    logits /= total
    logits[rows, due] -= 1
    return chosen - np.log(total[:, 0]), logits


def windows(texts: list[np.ndarray]) -> Iterator[tuple]:
    """Windows over texts in step: symbols read, symbols due, which are real, how many texts go on (longest first)."""
    texts = sorted(texts, key=len, reverse=True)
    sizes = np.array([len(t) for t in texts])
    flat, starts = np.concatenate([[0], *texts]).astype(np.int64), np.cumsum(sizes) - sizes + 1
    for at in range(0, int(sizes.max(initial=0)), WINDOW):
        active = int((sizes > at).sum())
        steps = np.arange(at, min(at + WINDOW, sizes[0]))[:, None]
        live = steps < sizes[None, :active]
        places = np.where(live, starts[None, :active] + steps, 0)
        before = np.where(live & (steps > 0), flat[np.maximum(places - 1, 0)], 0)
        yield before, flat[places], live.astype(np.float32), active


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    table = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})
    for batch in batches:
        for text in raw_texts(batch):
            counts.update(text.lower().split())
            if len(counts) > COUNTED:
                yield table()
                counts.clear()
    yield table()


class _Numbers(dict):
    """Word to number; the others share one."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + 1


def frequent_words(counts: DataFrame) -> list[Row]:
    """The ``FREQUENT`` words with the highest counts, highest first.

    Sizes of count ranges tell from which count on words are needed, so tasks pass on few others.
    """
    step = F.floor(8 * F.log2("n"))
    least, held = 0, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        least, held = row.step, held + row.words
        if held >= FREQUENT:
            break
    return counts.where(step >= least).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()


def _signs(words: int) -> np.ndarray:
    return np.random.default_rng(3).normal(0, 1, (words + 2, 32)).astype(np.float32)


def topic_sums(texts: Iterator[np.ndarray], words: int) -> np.ndarray:
    """For each word number, the summed directions of the texts that hold it, and in the last column its count."""
    signs = _signs(words)
    sums = np.zeros((words + 2, signs.shape[1] + 1), np.float32)
    for text in texts:
        if len(text):
            about = signs[text].mean(0)
            number, n = np.unique(text, return_counts=True)
            sums[number] += n[:, None] * np.append(about / (np.linalg.norm(about) + 1e-9), 1).astype(np.float32)
    return sums


def word_classes(sums: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """A class from 1 to ``classes`` for each word number: words of like documents go together."""
    seen = sums[:, -1]
    found = sums[:, :-1] / (np.linalg.norm(sums[:, :-1], axis=1, keepdims=True) + 1e-9)
    often = np.argsort(-seen, kind="stable")[: 50 * classes]
    centres = found[np.random.default_rng(3).choice(often, classes, replace=len(often) < classes)]
    for _ in range(15):
        nearest = np.argmax(found[often] @ centres.T, 1)
        for c in range(classes):
            if (nearest == c).any():
                centre = (found[often[nearest == c]] * np.sqrt(seen[often[nearest == c]])[:, None]).sum(0)
                centres[c] = centre / (np.linalg.norm(centre) + 1e-9)
    return 1 + np.argmax(found @ centres.T, 1)


def word_units(classes: np.ndarray) -> np.ndarray:
    """The unit of each word number, frequent words first: a slot of its own in its class, or one shared by rank."""
    order = np.argsort(classes, kind="stable")
    rank = np.empty(len(classes), np.int64)
    rank[order] = np.arange(len(classes)) - np.searchsorted(classes[order], classes[order])
    shared = SINGLE + (2 * np.log2(np.maximum(rank, SINGLE) / SINGLE)).astype(np.int64)
    return classes * SLOTS + np.where(rank < SINGLE, rank, np.minimum(shared, SLOTS - 1))


def _blocks(vector: np.ndarray) -> pa.RecordBatch:
    parts = range(0, len(vector), BLOCK)
    values = [vector[i : i + BLOCK].astype(np.float32).tobytes() for i in parts]
    return pa.RecordBatch.from_pydict({"at": pa.array(parts, pa.int64()), "numbers": pa.array(values, pa.binary())})


def summed(rows: DataFrame, task: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of the vector that ``task`` makes of a partition's ``numbers``.

    The vectors have a fixed length; they are added up block by block in Spark.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _blocks(task(np.frombuffer(row, np.int32) for batch in batches for row in batch.column("numbers").to_pylist()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, numbers in zip(batch.column("at").to_pylist(), batch.column("numbers").to_pylist()):
                sums[at] = sums.get(at, 0.0) + np.frombuffer(numbers, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({
            "at": pa.array(list(sums), pa.int64()), "numbers": pa.array([v.tobytes() for v in sums.values()], pa.binary()),
        })

    blocks = rows.select("numbers").mapInArrow(make, "at long, numbers binary").repartition("at")
    found = sorted(blocks.mapInArrow(add, "at long, numbers binary").collect())
    return np.concatenate([np.frombuffer(row.numbers) for row in found]) if found else np.zeros(0)


def trained(network: Gru, units: np.ndarray, texts: DataFrame, passes: int, rate: float) -> Gru:
    """The network after every partition has trained it on its own texts, averaged by their tokens."""
    shared = texts.sparkSession.sparkContext.broadcast((network, units))

    def fit(numbers: Iterator[np.ndarray]) -> np.ndarray:
        start, units = shared.value
        network, tokens = copy.deepcopy(start), 0
        while texts := list(itertools.islice(numbers, IN_STEP)):
            network.fit([np.append(units[text], 0) for text in texts], passes, rate)
            tokens += sum(map(len, texts)) + len(texts)
        return np.append(np.concatenate([w.ravel() for w in network.w.values()]).astype(np.float64) * tokens, tokens)

    total = summed(texts, fit)
    if not len(total) or not total[-1]:
        return network
    result, at = copy.deepcopy(network), 0
    for name, w in network.w.items():
        result.w[name] = (total[at : at + w.size] / total[-1]).reshape(w.shape).astype(np.float32)
        at += w.size
    return result


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` for each row of ``docs``.

    Tokens are the words between ASCII white space with A-Z lower-cased, then one end.
    The model learns from the rows where ``training`` (a condition on ``doc_id``) holds.
    ``score`` is the network's log10 probability of the whole text, ``base_score`` that of
    add-one word frequencies. Null and empty texts are their end alone. Repeated rows are
    all counted and returned; without training rows nothing is known. Other columns are
    not read.
    """
    spark = docs.sparkSession
    learnt = docs.where(training).select("doc_id", "text")
    counts = staged(learnt.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    ends = learnt.count()
    words, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = total + ends, words + (ends > 0)
    top = frequent_words(counts)
    numbers = _Numbers((bytes(row.word), i + 1) for i, row in enumerate(top))
    n = np.array([ends, *(row.n for row in top), 0], np.float64)
    rare_total = total - n[1:].sum() + words - len(top) + 1  # add-one counts of the other words, and of one unseen

    shared = spark.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = _Numbers(shared.value).__getitem__
        for batch in batches:
            rows = [np.fromiter(map(get, w := t.lower().split()), np.int32, len(w)).tobytes() for t in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "numbers"])

    texts = staged(learnt.mapInArrow(number, "doc_id long, numbers binary"), "numbers")
    sums = summed(texts, lambda numbers: topic_sums(numbers, len(top)).ravel())
    classes = word_classes(sums.reshape(len(top) + 2, -1) if len(sums) else topic_sums(iter(()), len(top)))
    classes[0], classes[-1] = 0, CLASSES + 1
    units = word_units(classes)
    amounts = np.maximum(n, 1)
    amounts[-1] = rare_total
    by_unit = np.bincount(units, amounts, (CLASSES + 2) * SLOTS)
    within = np.log10(amounts / by_unit[units])
    network = Gru(by_unit.reshape(-1, SLOTS))
    start = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(ends, 1))) < START).repartition(1)
    network = trained(network, units, start, passes=4, rate=0.01)
    network = trained(network, units, texts, passes=1, rate=0.002)
    model = spark.sparkContext.broadcast((network, units, within, np.log10(n + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = _Numbers(shared.value).__getitem__
        network, units, within, base = model.value
        rare = len(units) - 1
        for batch in batches:
            read, inner, plain, sizes, others = [], [], [], [], []
            for text in raw_texts(batch):
                words = text.lower().split()
                found = np.fromiter(map(get, words), np.int32, len(words))
                read.append(np.append(units[found], 0))
                inner.append(within[found].sum() + within[0])
                plain.append(base[found[found != rare]].sum() + base[0])
                sizes.append(len(words) + 1)
                others.append([words[i] for i in np.flatnonzero(found == rare)])
            outer = network.score(read) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(outer + np.array(inner), pa.float64()),
                    pa.array(plain, pa.float64()), pa.array(others, pa.list_(pa.binary())),
                ],
                ["doc_id", "n_tokens", "model", "plain", "others"],
            )

    read = staged(
        docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, model double, plain double, others array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "read",
    )
    rare = (
        read.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare"), F.count_if(F.col("n").isNull()).alias("unknown"))
    )
    log = lambda x: float(np.log10(x))
    amount = F.coalesce("rare", F.lit(0.0))
    return read.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - (0 if ends else 1)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("plain") + amount - F.col("n_tokens") * log(tokens + distinct + 1)).alias("base_score"),
        (F.col("model") + amount - F.size("others") * log(rare_total)).alias("score"),
    )
