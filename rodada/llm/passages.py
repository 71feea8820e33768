"""Remove passages that occur earlier in the corpus, found with suffix arrays.

Every string of ``LENGTH`` bytes holds one anchor: of its ``GRAM``-byte pieces the one
with the least hash. Neighbouring strings with one anchor form a segment. Equal strings
have equal anchors at equal places, so segments are compared by anchor, as hashes of a few
bytes. One whose anchor occurs once needs no further look. Of equal segments all but the
earliest are repeats as a whole. Each batch of texts settles that for its own segments first,
so a passage that very many documents hold meets its copies once a batch.

What is left are different segments with one anchor, dealt out by it. Each task sorts the
suffixes of its share in two stages: those smaller than their successor directly, the rest
by one scan over the buckets of first bytes. Suffixes with ``LENGTH`` common bytes are then
neighbours, and all but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodada.llm.staging import staged
from rodada.llm.text import raw_texts

LENGTH = 100
GRAM = 24
# Text of one suffix array; it grows only to finish an anchor.
BLOCK = 1_000_000
# An anchor with more different segments has their strings dealt out one by one, by their own hash.
OFTEN = 50_000
# Texts are hashed together up to this many bytes, below 2**24.
CHUNK = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFF)
_LAST = (1 << 63) - 1  # stands for a null doc_id


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position on, by doubling (GRAM = 16 + 8)."""
    joined = lambda a, b: (a[: len(b)] * _MIX) ^ (b + (a[: len(b)] >> np.uint64(29)))
    h = (data.astype(np.uint64) + np.uint64(1)) * _MIX
    for step in (1, 2, 4):
        h = joined(h, h[step:])
    sixteen = joined(h, h[8:])
    h = joined(sixteen, h[16:])
    return (h ^ (h >> np.uint64(32))) * _MIX


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: text number, first and last start, anchor."""
    found = []
    texts = [(i, text) for i, text in enumerate(texts) if len(text) >= LENGTH]
    while texts:
        taken, size = 0, 0
        while taken < len(texts) and (not taken or size + len(texts[taken][1]) <= CHUNK):
            size += len(texts[taken][1])
            taken += 1
        part, texts = texts[:taken], texts[taken:]
        if size > int(_PLACE) - CHUNK:  # one huge text: in overlapping pieces, cut where no run can be split wrongly
            number, text = part[0]
            found += [(number, lo + at, hi + at, a) for at in range(0, len(text) - LENGTH + 1, CHUNK)
                      for lo, hi, a in zip(*anchors([text[at : at + CHUNK + LENGTH - 1]])[1:], strict=True)]
            continue
        data = np.frombuffer(b"".join(text for _, text in part), np.uint8)
        sizes = np.array([len(text) for _, text in part])
        ends = np.cumsum(sizes)
        grams = _gram_hashes(data)
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        span, width = 1, LENGTH - GRAM + 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :]) if width > span else least
        place = (least & _PLACE).astype(np.int64)
        owner = np.repeat(np.arange(len(part)), sizes)[: len(place)]
        valid = np.arange(len(place)) + LENGTH <= ends[owner]
        new = np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]) & valid
        first = np.flatnonzero(new)
        stop = np.minimum(np.append(first[1:], len(place)), ends[owner[first]] - LENGTH + 1)
        offset = (ends - sizes)[owner[first]]
        numbers = np.array([i for i, _ in part])[owner[first]]
        found.append((numbers, first - offset, stop - 1 - offset, grams[place[first]]))
    if not found:
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    numbers, firsts, lasts, hashes = (np.concatenate([np.atleast_1d(f[i]) for f in found]) for i in range(4))
    return numbers.astype(np.int64), firsts.astype(np.int64), lasts.astype(np.int64), hashes.astype(np.uint64)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    return padded


def _sort_directly(starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their first LENGTH bytes, eight bytes a round, as long as any are tied.

    Most ties are equal all the way, so a round sorts only the groups that are out of order.
    """
    order = starts[np.argsort(words[starts])]
    key = words[order]
    new = np.concatenate([[True], key[1:] != key[:-1]]) if len(order) else np.zeros(0, bool)
    for at in range(8, LENGTH, 8):
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        group = np.cumsum(new[tied])
        key = words[order[tied] + at]
        wrong = group[1:][(key[1:] < key[:-1]) & (group[1:] == group[:-1])]
        if len(wrong):
            touched = np.zeros(group[-1] + 1, bool)
            touched[wrong] = True
            part = np.flatnonzero(touched[group])
            by = part[np.lexsort((key[part], group[part]))]
            order[tied[part]], key[part] = order[tied[by]], key[by]
        new[tied[1:]] |= (key[1:] != key[:-1]) | (np.diff(tied) > 1)
    return order


def suffix_array(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All suffixes of ``data``, sorted by their first LENGTH bytes at least, in two stages."""
    n = len(data)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.flatnonzero(data[1:] != data[:-1])
    following = np.append(change, n - 1)[np.searchsorted(change, np.arange(n))]
    smaller = np.zeros(n, bool)
    inner = following < n - 1
    smaller[inner] = data[following[inner]] < data[following[inner] + 1]
    direct = _sort_directly(np.flatnonzero(smaller), words)
    bounds = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(sorted_part: np.ndarray) -> None:
        before = sorted_part - 1
        before = before[before >= 0]
        before = before[~smaller[before]]
        if len(before):
            byte = data[before]
            by = np.argsort(byte, kind="stable")
            before, byte = before[by], byte[by]
            cuts = np.flatnonzero(np.diff(byte)) + 1
            for part in np.split(before, cuts):
                buckets[data[part[0]]].append(part)

    if n:
        induce(np.array([n]))  # the last suffix follows from the empty one
    for byte in range(256):
        for part in buckets[byte]:  # grows while runs of this byte are scanned
            induce(part)
        part = direct[bounds[byte] : bounds[byte + 1]]
        buckets[byte].append(part)
        induce(part)
    return np.concatenate([part for bucket in buckets for part in bucket])


def _repeats(segments: dict[bytes, tuple]) -> Iterator[tuple]:
    """Covered byte ranges: id, key, from, to. ``segments``: each one's earliest place, as id, key, start."""
    firsts = list(segments.values())
    data = np.frombuffer(b"".join(s + b"\xff" for s in segments), np.uint8)
    sizes = np.array([len(s) + 1 for s in segments])
    ends = np.cumsum(sizes)
    words = _words(data)
    order = suffix_array(data, words)
    owner = np.repeat(np.arange(len(segments)), sizes)
    order = order[order + LENGTH < ends[owner[order]]]
    # Neighbours have LENGTH common bytes if all their words up to there are equal.
    same = np.ones(len(order) - 1, bool)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        live = np.flatnonzero(same)
        same[live] = words[order[live] + at] == words[order[live + 1] + at]
    group = np.concatenate([[0], np.cumsum(~same)])
    ranked = {o: i for i, o in enumerate(sorted({f[:2] for f in firsts}))}
    rank = np.array([ranked[f[:2]] for f in firsts])
    start = order - (ends - sizes)[owner[order]] + np.array([f[2] for f in firsts])[owner[order]]
    by = np.lexsort((start, rank[owner[order]], group))
    ordered = group[by]
    earliest = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    lead = by[np.maximum.accumulate(np.where(earliest, np.arange(len(by)), 0))]
    late = (rank[owner[order[by]]] != rank[owner[order[lead]]]) | (start[by] != start[lead])
    covered = np.sort(order[by[late]])
    if len(covered):
        for run in np.split(covered, np.flatnonzero((np.diff(covered) > 1) | np.diff(owner[covered]).astype(bool)) + 1):
            doc, key, at = firsts[owner[run[0]]]
            begin = int(run[0] - (ends - sizes)[owner[run[0]]]) + at
            yield doc, key, begin, begin + len(run) - 1 + LENGTH


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered byte ranges of segments that come by anchor and, within one, by place."""
    held: dict[bytes, tuple] = {}
    size, last = 0, None

    def ranges(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "key", "start", "stop"])

    for batch in batches:
        later = []
        for doc, key, at, anchor, segment in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if anchor != last and size > BLOCK:
                yield ranges(list(_repeats(held)))
                held, size = {}, 0
            last = anchor
            place = (doc, key, at)
            first = held.setdefault(segment, place)
            if first is place:
                size += len(segment)
            elif first != place:
                later.append((*place, at + len(segment)))
        yield ranges(later)
    if held:
        yield ranges(list(_repeats(held)))


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marked segments of each text, or each of their strings where ``split`` says so."""
    for batch in batches:
        rows, places, hashes, parts = [], [], [], []
        for number, (text, marks) in enumerate(zip(raw_texts(batch), batch.column("marks").to_pylist(), strict=True)):
            for mark in marks or []:
                at, size = mark["at"], mark["size"]
                for start in range(at, at + size - LENGTH + 1) if mark["split"] else (at,):
                    part = text[start : start + (LENGTH if mark["split"] else size)]
                    rows.append(number)
                    places.append(start)
                    parts.append(part)
                    hashes.append(xxhash.xxh3_64_intdigest(part) - (1 << 63) if mark["split"] else mark["anchor"])
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "key")),
                pa.array(places, pa.int64()), pa.array(hashes, pa.int64()), pa.array(parts, pa.binary()),
            ],
            ["id", "key", "at", "anchor", "segment"],
        )


def _later_here(anchor: np.ndarray, content: np.ndarray, *place: np.ndarray) -> np.ndarray:
    """Which segments have an equal one at an earlier place among those given."""
    order = np.lexsort((*place[::-1], content, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order[1:]] != anchor[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    late = np.zeros(len(order), bool)
    late[order] = np.any([p[order] != p[first] for p in place], axis=0)
    return late


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All segments of each text; ``copy`` marks those that an earlier text of the batch has too."""
    for batch in batches:
        whole = raw_texts(batch)
        numbers, firsts, lasts, hashes = anchors(whole)
        stops = lasts + LENGTH
        contents = np.fromiter(
            (xxhash.xxh3_64_intdigest(whole[i][a:b]) for i, a, b in zip(numbers.tolist(), firsts.tolist(), stops.tolist(), strict=True)),
            np.uint64, len(numbers),
        )
        ids, keys = (batch.column(c).to_numpy()[numbers] for c in ("id", "key"))
        late = _later_here(hashes, contents, ids, keys, firsts)
        # Settled copies have no use for their anchor; a hash of their place spreads them over all tasks.
        hashes[late] = (keys[late].view(np.uint64) + firsts[late].view(np.uint64)) * _MIX
        contents[late] = 0
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (ids, keys, firsts.astype(np.int32), (stops - firsts).astype(np.int32), hashes.view(np.int64), contents.view(np.int64), late))],
            ["id", "key", "at", "size", "anchor", "content", "copy"],
        )


def _marked_segments(texts: DataFrame, often: int) -> DataFrame:
    """``id``, ``key``, ``copies``, ``marks``: for each text its segments that earlier ones equal, and those to look into."""
    segments = texts.mapInArrow(_list_segments, "id long, key long, at int, size int, anchor long, content long, copy boolean")
    same = Window.partitionBy("anchor", "content").orderBy("id", "key", "at")
    ranked = segments.repartition("anchor").withColumn("copy", F.col("copy") | (F.rank().over(same) > 1))
    kinds = F.count(F.when(~F.col("copy"), 1)).over(Window.partitionBy("anchor"))
    mark = F.when(~F.col("copy"), F.struct("at", "size", "anchor", (F.col("kinds") > often).alias("split")))
    return staged(
        ranked.withColumn("kinds", kinds).where("copy OR kinds > 1").groupBy("id", "key").agg(
            F.collect_list(F.when(F.col("copy"), F.struct(F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("stop")))).alias("copies"),
            F.collect_list(mark).alias("marks"),
        ),
        "segments",
    )


def remove_repeats(docs: DataFrame, also: str | None = None, often: int = OFTEN) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (binary) for each row of ``docs``.

    ``also`` names one more column of ``docs`` to return. ``docs`` is read twice.

    A byte goes if any ``LENGTH`` bytes around it also start earlier: in a smaller
    ``doc_id``, or before in the same text. A null ``doc_id`` comes last. Rows with equal
    ``doc_id`` and text are one document, all returned with the same result; other texts
    of one ``doc_id`` are ordered by hash. Null and empty texts, and all shorter than
    ``LENGTH``, are kept whole. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    more = [also] if also else []
    rows = docs.select("doc_id", text.alias("text"), *more).select(
        F.coalesce("doc_id", F.lit(_LAST)).alias("id"), F.xxhash64("text").alias("key"), "text", *more
    )
    # Both uses below have all columns, so the texts are shuffled once for the two of them.
    marked = rows.join(_marked_segments(rows.select("id", "key", "text"), often), ["id", "key"], "left")
    overlaps = (
        marked.mapInArrow(_cut_segments, "id long, key long, at long, anchor long, segment binary")
        .repartition("anchor").sortWithinPartitions("anchor", "id", "key", "at")
        .mapInArrow(_find_repeats, "id long, key long, start int, stop int")
    ).groupBy("id", "key").agg(F.collect_list(F.struct("start", "stop")).alias("overlaps"))

    def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            lists = (batch.column(c).to_pylist() for c in ("copies", "overlaps"))
            for whole, copies, overlaps in zip(raw_texts(batch), *lists, strict=True):
                kept, at, spans = [], 0, 0
                for cut in sorted([*(copies or []), *(overlaps or [])], key=lambda c: c["start"]):
                    if cut["start"] > at or not spans:
                        kept.append(whole[at : cut["start"]])
                        spans += 1
                    at = max(at, cut["stop"])
                rest = b"".join([*kept, whole[at:]])
                out.append((len(whole), len(whole) - len(rest), spans, rest))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", *more)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                schema.names,
            )

    judged = marked.join(overlaps, ["id", "key"], "left")
    schema = judged.select("id", *more).schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    return judged.mapInArrow(keep_rest, schema).withColumn("id", F.nullif("id", F.lit(_LAST))).withColumnRenamed("id", "doc_id")
