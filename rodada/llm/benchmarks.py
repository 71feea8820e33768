"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders, one for a
run of number or name words. Windows of template words are joined by hash with those of
the benchmark. What one stretch of a document, about as long as an item, holds of it counts
together, so words may be added, dropped or changed in between. Within a stretch, each
value of the item must always stand for the same value in the document and the other way
round; windows with values against the most frequent ones do not count.

Letter case does not matter: a word of the benchmark is a name if the texts mostly write
it with a capital inside sentences, and a word that no item has may stand for any name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rodada.llm.staging import maybe_member, membership_filter, sliced, staged
from rodada.llm.text import WorkerCache, raw_texts

# Words in a template window; a shorter item is one window.
WINDOW = 8
# Words in the shortest window of a longer item; all but one of them are plain.
SHORTEST = 4
# Share of an item's windows that one passage must hold.
COVERAGE = 0.5
# Length of a passage at most, in lengths of the item.
STRETCH = 1.5

# Texts read at once.
TEXTS = 200

NUMBER_WORDS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million"
UNITS = "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ml litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees"
_NUMBER = re.compile(r"\d[\d.,:/]*")
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…¿¡–—·€£"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def template_word(word: bytes, plain: dict[str, bool]) -> int:
    """A word's hash in the template: 1 for a number, 2 for a unit, 3 for a name, 0 for mere punctuation.

    The first three are 4 higher if punctuation follows, which ends a run. ``plain`` says
    of each word of the benchmark whether it is no name. Other words are names too, 8
    higher: they make runs of their own, so that text before an item is no part of its names.
    """
    text = word.decode()
    lower = _bare(text)
    if not lower:
        return 0
    closed = 4 * (text[-1] in _PUNCTUATION)
    if _is_number(lower):
        return 1 + closed
    if lower in _units:
        return 2 + closed
    if not plain.get(lower):
        return 3 + closed + 8 * (lower not in plain)
    return xxhash.xxh3_64_intdigest(lower) | 16


def _bare(word: str) -> str:
    return word.strip(_PUNCTUATION).casefold()


def _is_number(lower: str) -> bool:
    return lower in _number_words or _NUMBER.fullmatch(lower) is not None


_number_words, _units = frozenset(NUMBER_WORDS.split()), frozenset(UNITS.split())


def _kinds(*kinds: bytes) -> bytes:
    """A table for ``bytes.translate``: 1 for the first kind, 2 for the second and so on, else 0."""
    return bytes(next((i + 1 for i, kind in enumerate(kinds) if byte in kind), 0) for byte in range(256))


_OUTER = _kinds(b" \t\n\r\v\f", _PUNCTUATION.encode("ascii", "ignore"))
# The accented Latin letters begin with byte 195 in UTF-8; other characters outside ASCII are special.
_ACCENTED = 195
_SPECIAL = _kinds(bytes([*range(48, 58), 194, *range(196, 256)]))
_CAPITALS, _SMALLS = bytes({*range(128, 159)} - {151}), bytes({*range(160, 192)} - {183})
_LETTER = np.frombuffer(_kinds(bytes(range(65, 91)), bytes(range(97, 123))), np.uint8)
_SECOND = np.frombuffer(_kinds(_CAPITALS, _SMALLS), np.uint8)
_SHARP_S = 159  # two small letters if case doesn't matter
# Masks for the first 0 to 8 bytes of a number.
_FIRST = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
# Longer words are looked at one by one.
LONGEST_WORD = 24


class Words:
    """The words of some texts, one text after the other, each with a hash of its bare small letters.

    ``special`` words have digits, rarer characters or great length; their hash,
    ``capital``, ``small`` (of the first letter) and ``closed`` (by punctuation) mean nothing.
    ``bare`` says which words are more than punctuation.
    """

    def __init__(self, texts: list[bytes]):
        self.joined = b" ".join([*texts, b""])
        outer = np.frombuffer(self.joined.translate(_OUTER), np.uint8)
        gap = np.append(True, outer == 1)
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.begin, self.end = edges[::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.starts = np.searchsorted(self.begin, np.cumsum(lengths) - lengths)
        self.sizes = np.diff(np.append(self.starts, len(self.begin)))
        inner = outer == 0
        places, count = np.append(np.flatnonzero(inner), 0), np.cumsum(inner, dtype=np.int32)
        before, upto = count[self.begin] - inner[self.begin], count[self.end - 1]
        self.bare = upto > before
        first = places[before]
        length = np.where(self.bare, places[upto - 1] + 1 - first, 0)
        lower = np.frombuffer(bytearray(self.joined.lower() + bytes(LONGEST_WORD)), np.uint8)
        accented = np.flatnonzero(lower == _ACCENTED) + 1
        special = np.frombuffer(self.joined.translate(_SPECIAL), bool).copy()
        special[accented[lower[accented] == _SHARP_S]] = True
        marked = np.append(0, np.cumsum(special, dtype=np.int32))
        self.special = np.flatnonzero((length > LONGEST_WORD) | (marked[self.end] > marked[self.begin]))
        data = np.frombuffer(self.joined + b" ", np.uint8)
        letter = _LETTER[data[first]]
        other = np.flatnonzero(data[first] == _ACCENTED)
        letter[other] = _SECOND[data[first[other] + 1]]
        self.capital, self.small, self.closed = letter == 1, letter == 2, outer[self.end - 1] == 2
        lower[accented[_SECOND[lower[accented]] == 1]] += 32
        eights = np.ndarray(len(lower) - 7, np.dtype("<u8"), lower, strides=(1,))
        self.hashes, rest = length.astype(np.uint64), np.arange(len(length))
        for at in range(0, LONGEST_WORD, 8):
            rest = rest[length[rest] > at]
            mixed = (self.hashes[rest] ^ (eights[first[rest] + at] & _FIRST[np.minimum(length[rest] - at, 8)])) * _MIX
            self.hashes[rest] = mixed ^ (mixed >> np.uint64(32))

    def __len__(self) -> int:
        return len(self.begin)

    def __getitem__(self, i: int) -> bytes:
        return self.joined[self.begin[i] : self.end[i]]


class WordTable:
    """Values of known words (bare, in small letters); all others have ``other``."""

    def __init__(self, values: dict[str, int], other: int):
        known = Words([word.encode() for word in values])
        usual = np.setdiff1d(np.arange(len(known)), known.special)
        usual = usual[np.argsort(known.hashes[usual])]
        # The last entry is never found: no word has it.
        self.hashes = np.append(known.hashes[usual], np.uint64(0))
        self.values = np.append(np.fromiter(values.values(), np.uint64, len(values))[usual], np.uint64(other))

    def __getitem__(self, words: Words) -> np.ndarray:
        at = np.searchsorted(self.hashes[:-1], words.hashes)
        return self.values[np.where(self.hashes[at] == words.hashes, at, -1)]


class TemplateWords:
    """Template words by ``make``, which is asked for known and special words only; others share one."""

    def __init__(self, make: Callable[[bytes], int], known: Iterable[str], other: int):
        self.cache = WorkerCache(make)
        self.table = WordTable({word: make(word.encode()) for word in known}, other)

    def __getitem__(self, words: Words) -> np.ndarray:
        codes = self.table[words]
        codes += np.uint64(4) * (words.closed & (codes < 16))
        codes[~words.bare] = 0
        codes[words.special] = np.fromiter((self.cache[words[i]] for i in words.special.tolist()), np.uint64, len(words.special))
        return codes


def _readers(plain: dict[str, bool]) -> list[TemplateWords]:
    """Template words of texts, and those of items that are searched as they stand."""
    return [
        TemplateWords(lambda word: template_word(word, plain), {**plain, **dict.fromkeys(_number_words | _units)}, 11),
        TemplateWords(exact_word, plain, 16),
    ]


def _plain_words(docs: DataFrame, benchmark: DataFrame) -> dict[str, bool]:
    """Whether each word of the benchmark is no name, by how all texts write it."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {_bare(word.decode()) for text in raw_texts(batch) for word in text.split()}
            yield pa.RecordBatch.from_pydict({"word": pa.array(sorted(words - {""}), pa.string())})

    words = [row.word for row in benchmark.select("text").mapInArrow(distinct, "word string").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast({word: i + 1 for i, word in enumerate(words)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        table = WordTable(numbers, 0)
        counts = np.zeros(4 * (len(numbers) + 1), np.int64)

        def describe(word: bytes) -> int:
            """Number in the list, whether it has a capital, and whether a capital after it is inside a sentence."""
            text = word.decode()
            bare = text.strip(_PUNCTUATION)
            capital = bare[:1].isupper()
            return 4 * numbers.get(bare.casefold(), 0) + 2 * capital + (bare[:1].islower() and text[-1] not in _PUNCTUATION)

        cache = WorkerCache(describe)
        for batch in (part for whole in batches for part in sliced(whole, TEXTS)):
            found = Words(raw_texts(batch))
            codes = 4 * table[found].astype(np.int64) + 2 * found.capital + (found.small & ~found.closed)
            codes[~found.bare] = 0
            codes[found.special] = [cache[found[i]] for i in found.special.tolist()]
            inside = np.append(0, codes & 1)
            inside[found.starts] = 0  # each text begins a sentence
            inside = inside[:-1]
            counts += np.bincount((codes & ~1 | inside)[codes > 3], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(at, pa.int64()), "n": pa.array(counts[at], pa.int64())})

    texts = docs.select("text").unionByName(benchmark.select("text"))
    totals = np.zeros(4 * (len(words) + 1), np.int64)
    for row in texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        totals[row.slot] = row.n
    small, (start, inside) = totals.reshape(-1, 4)[1:, :2].sum(1), totals.reshape(-1, 4)[1:, 2:].T
    # A word never written small is a name wherever it stands.
    name = (inside > small) | ((small == 0) & (start > 0))
    return dict(zip(words, (~name).tolist(), strict=True))


def exact_word(word: bytes) -> int:
    """The hash of a word in the template of an item that is searched as it stands."""
    lower = _bare(word.decode())
    return xxhash.xxh3_64_intdigest(lower) | 16 if lower else 0


class Template:
    """The template words of some texts, one text after the other.

    ``codes`` are the template words, ``owner`` their text's number, ``begin`` and ``end`` the
    places of each one's words in ``words``; text i begins at ``starts[i]`` there.
    """

    def __init__(self, words: Words, reader: TemplateWords):
        self.words, self.starts = words, words.starts
        codes = reader[words]
        real = np.flatnonzero(codes)
        codes, owner = codes[real], np.repeat(np.arange(len(words.sizes)), words.sizes)[real]
        first = np.ones(len(codes), bool)
        # A placeholder goes on with the next word of its kind, but for units.
        first[1:] = (codes[1:] & ~np.uint64(4) != codes[:-1]) | (codes[:-1] == 2) | (codes[:-1] > 15) | (np.diff(real) > 1)
        first[1:] |= owner[1:] != owner[:-1]
        codes = np.where(codes < 16, codes & 3, codes)
        self.codes, self.owner, self.begin = codes[first], owner[first], real[first]
        self.end = real[np.append(first[1:], True)[: len(first)]] + 1
        self.slot = self.codes <= 3
        self.values: dict[int, int] = {}

    def windows(self, spans: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each span: the hash of each window and its number of placeholders, too many where it leaves its text."""
        before = np.concatenate([[0], np.cumsum(self.slot)])
        runs = np.zeros(len(self.codes), np.uint64)
        for i in range(min(max(spans), len(self.codes))):
            runs = (runs[: len(self.codes) - i] ^ self.codes[i:]) * _MIX
            runs ^= runs >> np.uint64(32)
            if i + 1 in spans:
                within = self.owner[i:] == self.owner[: len(runs)]
                yield i + 1, runs, np.where(within, before[i + 1 :] - before[: -i - 1], i + 2)

    def slots(self, at: int, span: int) -> list[int]:
        """Hashes of what the window's placeholders stand for."""
        return [self._value(j) for j in range(at, at + span) if self.slot[j]]

    def _value(self, j: int) -> int:
        if j not in self.values:
            words = (_bare(self.words[i].decode()) for i in range(self.begin[j], self.end[j]))
            self.values[j] = xxhash.xxh3_64_intdigest(" ".join(filter(None, words))) >> 1
        return self.values[j]


def item_spans(size: int) -> list[int]:
    """Window lengths for an item: short items have shorter ones too, so one changed word leaves enough of them."""
    return list(range(min(WINDOW, max(SHORTEST, (size - WINDOW + 1) // 2)), WINDOW + 1)) if size >= WINDOW else [size]


def _item_windows(benchmark: DataFrame, plain) -> DataFrame:
    """``item_id``, ``version`` (of its text), ``size`` and ``length`` (in template words and words), and its windows.

    An item with too many placeholders in all its windows has ``exact`` ones, of its own words.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = _readers(plain.value)
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), raw_texts(batch), strict=True):
                words = Words([text])
                for exact, reader in enumerate(readers):
                    template, found = Template(words, reader), []
                    size = len(template.codes)
                    held = np.zeros(size, bool)
                    for span, hashes, slots in template.windows(item_spans(size)) if size else ():
                        most = span // 2 if span == min(WINDOW, size) else max(1, span - SHORTEST)
                        for at in np.flatnonzero(slots <= most).tolist():
                            held[at : at + span] = True
                            found.append((bool(exact), span, at, int(hashes[at : at + 1].view(np.int64)[0]), template.slots(at, span)))
                    if found:
                        break
                version = xxhash.xxh3_64_intdigest(text) >> 1
                rows += [(item, version, int(held.sum()), len(template.words), *window) for window in found]
            columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema.names)

    long = pa.int64()
    schema = pa.schema([
        ("item_id", long), ("version", long), ("size", long), ("length", long), ("exact", pa.bool_()), ("span", long), ("at", long), ("hash", long),
        ("slots", pa.list_(long)),
    ])
    return benchmark.select("item_id", "text").mapInArrow(
        windows, "item_id long, version long, size long, length long, exact boolean, span long, at long, hash long, slots array<long>"
    )


def _document_windows(docs: DataFrame, spans: dict[bool, list[int]], wanted, plain) -> DataFrame:
    """``doc_id``, ``begin``, ``end`` (in words), ``hash``, ``slots`` of each window that an item may have too.

    ``spans`` has the window lengths of templates (False) and of exact words (True).
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = _readers(plain.value)
        for batch in (part for whole in batches for part in sliced(whole, TEXTS)):
            rows, begins, ends, found, values = [], [], [], [], []
            words = Words(raw_texts(batch))
            for exact, lengths in spans.items():
                template = Template(words, readers[exact])
                for span, hashes, slots in template.windows(lengths):
                    at = np.flatnonzero((2 * slots <= span) & maybe_member(wanted.value, hashes))
                    owner = template.owner[at]
                    rows.append(owner)
                    begins.append(template.begin[at] - template.starts[owner])
                    ends.append(template.end[at + span - 1] - template.starts[owner])
                    found.append(hashes[at].view(np.int64))
                    values += [template.slots(i, span) for i in at.tolist()]
            whole = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(whole(rows)), whole(begins), whole(ends), whole(found), pa.array(values, pa.list_(pa.int64()))],
                ["doc_id", "begin", "end", "hash", "slots"],
            )

    return docs.select("doc_id", "text").mapInArrow(windows, "doc_id long, begin long, end long, hash long, slots array<long>")


def _held(hits: list[dict], size: int) -> tuple[float, bool]:
    """Share of an item's windows that ``hits`` hold, and whether all values are the item's own."""
    pairs = [list(zip(hit["item"], hit["doc"], strict=True)) for hit in hits]
    counts = Counter(pair for own in pairs for pair in set(own))
    stands_for, taken = {}, set()
    for item, doc in sorted(counts, key=lambda pair: (-counts[pair], pair[0] != pair[1], pair)):
        if item not in stands_for and doc not in taken:
            stands_for[item] = doc
            taken.add(doc)
    covered = lambda own: {j for hit in own for j in range(hit["at"], hit["at"] + hit["span"])}
    kept = [hit for hit, own in zip(hits, pairs, strict=True) if all(stands_for.get(item) == doc for item, doc in own)]
    same = [hit for hit in hits if hit["item"] == hit["doc"]]
    words = covered(kept)
    return _share(len(words), size), covered(hits) == covered(same)


def _share(words: int, size: int) -> float:
    """The windows in so many words of an item, as a share of those in all its ``size`` words."""
    less = min(WINDOW, size) - 1
    return max(0, words - less) / (size - less)


def best_passage(hits: list[dict], size: int, length: int) -> tuple[float, bool]:
    """The highest share of an item that one stretch holds, and whether with the item's own values.

    Each hit is a window found in the document: ``begin`` and ``end`` there, ``at`` and
    ``span`` in the item, and the values on both sides, ``item`` and ``doc``.
    """
    hits = sorted(hits, key=lambda hit: (hit["end"], hit["begin"]))
    best, last = (0.0, False), 0
    for start in sorted({hit["begin"] for hit in hits}):
        inside = [hit for hit in hits if hit["begin"] >= start and hit["end"] <= start + STRETCH * length + WINDOW]
        if inside and inside[-1]["end"] > last:  # else a part of the stretch before
            last = inside[-1]["end"]
            best = max(best, _held(inside, size))
    return best


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("hits", "size", "length")), strict=True)
        best = [best_passage(*row) for row in rows]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("item_id"), pa.array([share for share, _ in best], pa.float64()),
                pa.array([same for _, same in best], pa.bool_()),
            ],
            ["doc_id", "item_id", "coverage", "same"],
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage``, ``changed`` for each document that holds a benchmark item.

    ``coverage`` is the share of the item's windows in the best passage, ``changed``
    whether its values differ from the item's. Null and empty texts hold nothing and are
    not held. An item made mostly of numbers, names or units is searched by its exact
    words. Rows that repeat a ``doc_id`` count as one document. Other columns are not read.
    """
    plain = docs.sparkSession.sparkContext.broadcast(_plain_words(docs, benchmark))
    items = staged(_item_windows(benchmark, plain).distinct(), "items")
    spans: dict[bool, list[int]] = {}
    for row in items.select("exact", "span").distinct().collect():  # at most WINDOW different ones of each kind
        spans.setdefault(row.exact, []).append(row.span)
    wanted = docs.sparkSession.sparkContext.broadcast(membership_filter(items, F.col("hash")))
    found = _document_windows(docs, spans, wanted, plain)
    # Parts of a document twice as long as a passage, each beginning in the middle of the one before.
    part = F.floor(F.col("begin") / F.ceil(F.col("length") * STRETCH + WINDOW))
    hit = F.struct("begin", "end", "at", "span", F.col("i.slots").alias("item"), F.col("d.slots").alias("doc"))
    less = F.least(F.lit(WINDOW), "size") - 1
    return (
        found.alias("d").join(items.alias("i"), F.expr("d.hash = i.hash"))
        .select("doc_id", "item_id", "version", "size", "length", F.explode(F.array(part, part - 1)).alias("part"), hit.alias("hit"))
        .groupBy("doc_id", "item_id", "version", "size", "length", "part").agg(F.collect_set("hit").alias("hits"))
        .where(F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["span"]) >= (F.col("size") - less) * coverage + less)
        .mapInArrow(_judge, "doc_id long, item_id long, coverage double, same boolean")
        .where(F.col("coverage") >= coverage)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "same")).alias("_best"))
        .select("doc_id", "item_id", "_best.coverage", (~F.col("_best.same")).alias("changed"))
    )
