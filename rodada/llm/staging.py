"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rodada.session import scratch_path

# Bits of a membership filter: one megabyte, whatever the number of members.
FILTER_BITS = 23


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that later steps never recompute it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership_filter(keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit table of fixed size that has a bit for every key (64-bit hashes): misses are certain, hits are not."""
    slot = F.shiftrightunsigned(key, 64 - bits)
    words = keys.select(slot.alias("_slot")).groupBy(F.expr("_slot >> 6").alias("w")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_slot & 63 as int)))").alias("bits")
    ).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["w"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def maybe_member(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (unsigned 64-bit) may be in the filter."""
    slot = keys >> np.uint64(65 - (64 * len(table)).bit_length())
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def long_lists(parts: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of lists of 64-bit numbers."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def sliced(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``rows`` rows."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
