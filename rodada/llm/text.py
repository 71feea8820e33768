"""Helpers for reading whole texts inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

# Longer keys are computed anew each time, so a few huge words cannot fill a cache.
LONGEST_KEY = 64


class WorkerCache(dict):
    """A dictionary that computes missing values and keeps the first ones, up to a limit.

    Frequent words come early in any text, so the first ones kept serve nearly all lookups.
    """

    def __init__(self, make: Callable, limit: int = 400_000, known: dict | None = None):
        super().__init__(known or {})
        self.make = make
        self.limit = limit

    def __missing__(self, key: Hashable):
        value = self.make(key)
        if len(self) < self.limit and len(key) <= LONGEST_KEY:
            self[key] = value
        return value


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is empty.

    ``bytes.split()`` splits these at ASCII white space only and
    ``bytes.lower()`` changes A-Z only.
    """
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]
