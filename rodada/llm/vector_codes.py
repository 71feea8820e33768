"""Compress vectors to a few bytes each: one code per part of the vector.

Every part position has a small codebook, refined in rounds: each part goes to the nearest
entry, and each entry moves to the mean of its parts. All arithmetic is on whole numbers,
so results don't depend on how the rows are spread.

To find nearest entries, the distinct parts of a chunk of vectors form a trie, one level for
each dimension. Parts that begin alike share the distances summed up so far. The trie is
walked depth first, as many branches at a time as fit a fixed block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rodada.llm.staging import staged

# Trie nodes extended at once.
BLOCK = 16_384
# Largest scaled component; the squares of a whole vector of these still fit 64 bits.
LARGEST = 1 << 27


def trie_order(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, how often each occurs, and the place of each given row."""
    by = np.lexsort(parts.T[::-1])
    ordered = parts[by]
    first = np.append(True, (ordered[1:] != ordered[:-1]).any(1))[: len(parts)]
    place = np.empty(len(parts), np.int32)
    place[by] = np.cumsum(first) - 1
    return ordered[first], np.bincount(place, minlength=first.sum()), place


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry (ties to the lowest) and squared distance, for distinct rows in lexicographic order."""
    rows, depth = parts.shape
    code, error = np.empty(rows, np.int64), np.empty(rows, np.int64)
    # begins[i, d]: row i differs from the row before within its first d + 1 dimensions.
    begins = np.ones((rows, depth), bool)
    np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1, out=begins[1:])
    # Branches still to be walked: level, first row of each node, end of the last, summed distances.
    stack = [(0, np.zeros(1, np.int64), rows, np.zeros((1, len(entries)), np.int64))] if rows else []
    while stack:
        level, nodes, end, sums = stack.pop()
        if level == depth:
            code[nodes] = sums.argmin(1)
            error[nodes] = sums.min(1)
            continue
        start = nodes[0]
        children = start + np.flatnonzero(begins[start:end, level])
        parent = np.searchsorted(nodes, children, side="right") - 1
        for at in range(0, len(children), BLOCK):
            some = children[at : at + BLOCK]
            apart = parts[some, level].astype(np.int64)[:, None] - entries[:, level]
            until = children[at + BLOCK] if at + BLOCK < len(children) else end
            stack.append((level + 1, some, until, sums[parent[at : at + BLOCK]] + apart**2))
    return code, error


def _scaled(vectors: DataFrame, scale: int, label: str) -> DataFrame:
    """``vec_id``, ``label``, ``v``: the usable vectors in whole numbers."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    number = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return vectors.where(good).select("vec_id", F.col(label).alias("label"), F.transform("embedding", number).cast("array<int>").alias("v"))


def _first_vectors(usable: DataFrame, entries: int) -> np.ndarray:
    """The vectors of the smallest ids, one each."""
    ids = [row.vec_id for row in usable.where("vec_id IS NOT NULL").select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    first = usable.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("v").alias("v")).orderBy("vec_id").collect()
    return np.array([row.v for row in first if len(row.v) == len(first[0].v)], np.int64)


def _chunks(usable: DataFrame, parts: int, length: int) -> DataFrame:
    """Batches of vectors as one row each: ids, labels and, for each part position, its trie's rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column("v").flatten().to_numpy().reshape(-1, length)
                tries = zip(*map(trie_order, np.split(matrix, parts, axis=1)), strict=True)
                whole = [0, batch.num_rows]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(whole, batch.column(c)) for c in ("vec_id", "label")),
                     *(pa.array([[x.astype(np.int32).tobytes() for x in column]], pa.list_(pa.binary())) for column in tries)],
                    ["ids", "labels", "rows", "counts", "places"],
                )

    lists = [T.StructField(to, T.ArrayType(usable.schema[c].dataType)) for to, c in (("ids", "vec_id"), ("labels", "label"))]
    binaries = [T.StructField(c, T.ArrayType(T.BinaryType())) for c in ("rows", "counts", "places")]
    return usable.mapInArrow(pack, T.StructType(lists + binaries))


def _tries(chunk: dict, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, counts and places of each part position's trie."""
    for rows, counts, places in zip(chunk["rows"], chunk["counts"], chunk["places"], strict=True):
        yield np.frombuffer(rows, np.int32).reshape(-1, books.shape[2]), np.frombuffer(counts, np.int32), np.frombuffer(places, np.int32)


def _refined(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts nearest to it, rounded down.

    Tasks pass on sums only, a fixed number each.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for chunk in (row for batch in batches for row in batch.select(["rows", "counts", "places"]).to_pylist()):
            for part, (rows, counts, _) in enumerate(_tries(chunk, books)):
                nearest, _ = nearest_entries(rows, books[part])
                np.add.at(sums[part], nearest, np.column_stack([rows, np.ones_like(counts)]) * counts[:, None].astype(np.int64))
        yield pa.RecordBatch.from_pydict({"slot": np.arange(sums.size), "total": sums.ravel()})

    added = chunks.mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[added["slot"].to_numpy()] = added["total"].to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, label: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes``, ``error`` for every usable vector, and the codebooks (part, entry, component).

    Components x count as floor(scale * x), within plus and minus 2^27. Vectors are cut into
    ``parts`` equal parts. The codebooks begin with the vectors of the ``entries`` smallest
    ids, are refined in ``rounds`` rounds, and keep entries that no part is nearest to.
    ``codes`` has the nearest entry of each part and ``error`` the sum of squared distances.

    Vectors that are null or hold null, NaN or infinite components are left out. Repeated
    rows are all coded, but an id gives one first entry only, from its smallest vector.
    Rows without ``vec_id`` are coded but give no first entry. A vector
    whose length isn't that of the first one can't be compared: its ``codes`` and ``error``
    are null. Further columns of any name aren't read. An empty table gives empty codebooks.
    """
    usable = _scaled(vectors, scale, label)
    first = _first_vectors(usable, entries)
    length = first.shape[1] if first.size else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = np.stack(np.split(first, parts, axis=1)) if length else np.zeros((parts, 0, 0), np.int64)
    same = F.size("v") == length if length else F.lit(False)
    chunks = staged(_chunks(usable.where(same), parts, length), "vector-tries")
    for _ in range(rounds if length else 0):
        books = _refined(chunks, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            codes, error = [], 0
            for book, (rows, _, places) in zip(books, _tries(row.to_pylist()[0], books), strict=True):
                nearest, apart = nearest_entries(rows, book)
                codes.append(nearest[places])
                error = error + apart[places]
            ids, labels = row.column("ids").flatten(), row.column("labels").flatten()
            lists = pa.FixedSizeListArray.from_arrays(np.column_stack(codes).ravel(), parts).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, labels, lists, pa.array(error)], ["vec_id", "label", "codes", "error"])

    schema = usable.select("vec_id", "label").schema.add("codes", T.ArrayType(T.LongType())).add("error", "long")
    other = usable.where(~same).select("vec_id", "label", F.lit(None).cast("array<long>").alias("codes"), F.lit(None).cast("long").alias("error"))
    return chunks.mapInArrow(code, schema).unionByName(other), books
