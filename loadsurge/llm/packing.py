"""Packing of tokenised documents into training sequences with as little padding as possible.

Documents longer than a sequence are cut; full pieces stand alone.  All other
pieces are dealt evenly into groups of a fixed size, and each group is packed by
bin completion: take the longest piece left, enumerate the fillings of the room
beside it that no other filling dominates, and search depth-first with the best
packing so far as the incumbent.  A branch ends when its waste already rules out
a better packing.  Groups lose at most about one sequence each, so the loss does
not grow with their number relative to the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm import bpe
from loadsurge.llm.batches import map_slices
from loadsurge.operators.ordering import stable
from loadsurge.sources.tables import read_table

SEQUENCE = 2048
END = 0  # identifier written after each document


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length, longest first, goes where it leaves the least room."""
    by_room: dict[int, list[list[int]]] = {}
    rooms = np.zeros(capacity + 1, bool)
    bins = []
    for length in np.sort(lengths)[::-1].tolist():
        room = int(rooms[length:].argmax()) + length
        if rooms[room]:
            filled = by_room[room].pop()
            rooms[room] = bool(by_room[room])
        else:
            room, filled = capacity, []
            bins.append(filled)
        filled.append(length)
        by_room.setdefault(room - length, []).append(filled)
        rooms[room - length] = True
    return bins


def fullest(counts: np.ndarray, room: int) -> tuple[int, ...]:
    """The lengths that fill ``room`` as far as any number of them can, long ones first."""
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    within = (1 << (room + 1)) - 1
    sums = [1]  # bit s: some of the lengths so far add up to s
    for x in lengths:
        reached, copies, width = sums[-1], min(int(counts[x]), room // x), 1
        while copies:  # 1, 2, 4... copies at a time reach every number of them
            width = min(width, copies)
            reached |= reached << (x * width) & within
            copies -= width
            width *= 2
        sums.append(reached)
    left, found = sums[-1].bit_length() - 1, []
    for x, before in zip(reversed(lengths), reversed(sums[:-1])):
        copies = min(int(counts[x]), left // x)
        while not before >> (left - copies * x) & 1:
            copies -= 1
        found += [x] * copies
        left -= copies * x
    return tuple(found)


def fillings(counts: np.ndarray, room: int, most: int = 8) -> list[tuple[int, ...]]:
    """Undominated sets of lengths that fit in ``room``, least waste first.

    A single length that fits exactly dominates every other filling.  Sets that
    waste more than a smaller set of longer pieces are dominated by it; larger
    sets are only looked for where three lengths leave room.
    """
    if room == 0 or not counts[1 : room + 1].any():
        return [()]
    if counts[room]:
        return [(room,)]
    there = np.append(0, np.flatnonzero(counts[: room + 1]))  # 0: nothing
    single = int(there[-1])
    found = [(single,)]

    def pairs(space: int, longest: int) -> tuple[int, np.ndarray]:
        """The fullest sum of two lengths within ``space`` and the longer lengths that reach it."""
        first = there[(there > 0) & (there <= min(longest, space))]
        at = np.searchsorted(there, np.minimum(space - first, first), "right") - 1
        at -= (there[at] == first) & (counts[first] < 2)
        second = there[at]
        total = np.where(second > 0, first + second, 0)
        best = int(total.max(initial=0))
        return best, first[total == best] if best else first[:0]

    two, longer = pairs(room, single)
    if two > single:
        found = [(int(a), two - int(a)) for a in longer[::-1][:most]] + found
    if two < room:
        three = two
        for a in there[::-1][:most].tolist():
            best, longer = pairs(room - a, a)
            for b in longer[::-1][:1].tolist():
                c = best - b
                enough = all(counts[x] >= (a, b, c).count(x) for x in (a, b, c))
                if enough and a + best > three:
                    three = a + best
                    found.insert(0, (a, b, c))
            if three == room:
                break
        if three < room:
            full = fullest(counts, room)
            if sum(full) > max(three, single):
                found.insert(0, full)
    return found


def complete(lengths: np.ndarray, capacity: int = SEQUENCE, steps: int = 2_000) -> list[list[int]]:
    """Pack ``lengths`` into few bins by branch and bound over bin completions.

    Stops when the packing meets the lower bound (total length over capacity) or
    after ``steps`` beyond the first descent; the best packing found is returned.
    """
    if not len(lengths):
        return []
    total = int(lengths.sum())
    least = math.ceil(total / capacity)
    best = best_fit(lengths, capacity)
    counts = np.bincount(lengths, minlength=capacity + 1)
    left, waste = len(lengths), 0
    taken: list[tuple[tuple[int, ...], int]] = []
    branches: list[Iterator[tuple[int, ...]]] = []
    steps += len(lengths)

    def open_branch() -> None:
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        options = fillings(counts, capacity - longest)
        counts[longest] += 1
        branches.append(iter([(longest, *o) for o in options]))

    if len(best) > least:
        open_branch()
    while branches and len(best) > least and steps:
        steps -= 1
        if len(taken) == len(branches):  # back from below: undo this level's choice
            chosen, lost = taken.pop()
            for x in chosen:
                counts[x] += 1
            left, waste = left + len(chosen), waste - lost
        chosen = next(branches[-1], None)
        if chosen is None:
            branches.pop()
            continue
        lost = capacity - sum(chosen)
        if waste + lost > (len(best) - 1) * capacity - total:
            continue
        for x in chosen:
            counts[x] -= 1
        taken.append((chosen, lost))
        left, waste = left - len(chosen), waste + lost
        if left:
            open_branch()
        else:
            best = [list(c) for c, _ in taken]
    return best


def cut(df: DataFrame, path: str, sequence: int = SEQUENCE, text: str = "text") -> DataFrame:
    """Pieces of at most ``sequence`` tokens: piece, start, length and a checksum of their identifiers.

    A document is its tokens and one end token, so an empty or null text gives a
    piece of one token.  The columns of ``df`` other than the text are kept.
    """
    spec = bpe.broadcast_vocabulary(df.sparkSession, path)
    at = df.columns.index(text)
    added = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    kept = [c for c in df.columns if c != text and c not in added]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = bpe.loaded(spec)
        rows, pieces = [], []
        for row, value in enumerate(batch.column(at).to_pylist()):
            ids = np.append(encoder.encode(value or ""), END).astype("<u4")
            for piece, start in enumerate(range(0, len(ids), sequence)):
                part = ids[start : start + sequence]
                rows.append(row)
                pieces.append((piece, start, len(part), zlib.crc32(part)))
        columns = [pa.array(x) for x in zip(*pieces)]
        columns[0] = columns[0].cast(pa.int32())
        others = batch.select(kept).take(pa.array(rows))
        return pa.RecordBatch.from_arrays([*others.columns, *columns], [*kept, *added])

    schema = df.select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).schema
    return map_slices(df, text, run, schema)


def pack(pieces: DataFrame, sequence: int = SEQUENCE, group_rows: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each row's ``length`` in a sequence.

    Lengths must lie between 1 and ``sequence``.  Every row is placed, repeated
    rows too; offsets in a sequence have no gaps and start at 0.
    """
    numbered = stable(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    alone = numbered.filter(F.col("length") == sequence)
    rest = numbered.filter(F.col("length") < sequence)
    groups = max(1, math.ceil(rest.count() / group_rows))

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "_row"], ignore_index=True)
        lengths = part["length"].to_numpy()
        waiting = {int(n): iter(rows) for n, rows in part.groupby("length").indices.items()}
        bins, offsets = np.zeros(len(part), "int64"), np.zeros(len(part), "int64")
        for number, filled in enumerate(complete(lengths, sequence)):
            offset = 0
            for length in filled:
                row = next(waiting[length])
                bins[row], offsets[row] = number, offset
                offset += length
        group = int(part["_group"].iloc[0])
        return part.drop(columns="_group").assign(sequence_id=-1 - (bins * groups + group), offset=offsets)

    # evenly dealt whatever the documents are: row numbers are scattered by their hash
    grouped = rest.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    schema = numbered.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    packed = grouped.groupBy("_group").applyInPandas(place, schema)
    full = alone.withColumns({"sequence_id": F.col("_row"), "offset": F.lit(0).cast("long")})
    return full.unionByName(packed).drop("_row")


def packed_sequences(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(cut(documents, path or bpe.vocabulary_path()))
