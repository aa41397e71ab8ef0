"""Small Arrow batches for functions over texts of very different lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame


def slices(batches: Iterable[pa.RecordBatch], column: str, budget: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``budget`` bytes or elements in each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(column))
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = measure(values)
        start = held = 0
        for i, size in enumerate(sizes.to_pylist()):
            if held and held + (size or 0) > budget:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        yield batch.slice(start)


def by_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """How to follow sequences side by side that lie one after another in an array.

    Their order with the longest first, their starts in this order, and how many
    of them go on at each step.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    going = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    return order, starts, going.tolist()


def map_slices(
    df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, budget: int = 8 << 20
) -> DataFrame:
    """``df.mapInArrow`` with batches of about ``budget`` bytes of ``column``."""

    def run(batches):
        for part in slices(batches, column, budget):
            yield function(part)

    return df.mapInArrow(run, schema)
