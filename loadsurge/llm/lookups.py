"""Column expressions for looking values up in tables that a program lists itself."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lookup(entries: list[dict], key: str, schema: str) -> Callable[[Column], Column]:
    """A function from a text column to the array of ``entries`` whose ``key`` equals it.

    The entries become one constant array of buckets chosen by checksum, so a
    lookup reads one short bucket however many entries there are, and no join or
    shuffle is needed.  ``schema`` is the struct type of an entry.
    """
    buckets: list[list[dict]] = [[] for _ in range(2 * len(entries) + 1)]
    for entry in entries:
        buckets[zlib.crc32(entry[key].encode()) % len(buckets)].append(entry)
    table = constant(buckets, f"array<array<{schema}>>")

    def found(text: Column) -> Column:
        bucket = F.get(table, (F.crc32(text.cast("binary")) % F.lit(len(buckets))).cast("int"))
        return F.filter(bucket, lambda e: e[key] == text)

    return found


def constant(value: list, schema: str) -> Column:
    """A constant column holding nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), schema)
