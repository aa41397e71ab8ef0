"""Near-duplicate documents by order MinHash.

A text is its sequence of five-word shingles, repeated ones numbered.  Each of
several sketches takes the shingles with the smallest hashes and keeps them in
text order, so two texts share a sketch only if they share these shingles and
their order: the chance falls with edit distance, not just with common content.
Texts that share a sketch are compared by aligning their shingles within a band
as wide as the wanted similarity allows.

Equal texts are one node.  In each set of texts with a common sketch all are
compared with one leader, the text that shares most sketches with others: of many
edited copies that is the original, to which they are closer than to each other.

Texts that this leaves apart, though they share a sketch, are compared under their
rarest shingles.  Two similar texts differ in so few shingles that the rarest of
those they share stands near the front of both when each is sorted by rarity; how
near follows from their sizes.  Texts that differ more meet there only by chance,
also in large families of edited copies or where many texts quote one passage, so
every similar pair that shares a sketch ends up in one group, and few pairs are
compared for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsurge.llm.batches import map_slices
from loadsurge.llm.components import components
from loadsurge.operators.ordering import stable
from loadsurge.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
KEPT = 5  # shingles in a sketch
SHORT = 40  # up to so many shingles a text is also filed under single ones
CROWD = 64  # texts that share a shingle beyond this number are also told apart by size
_SEEDS = np.random.default_rng(20240601).integers(1, 2**63, SKETCHES, dtype="uint64")
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_EDGES = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")


class _Hashes(dict):
    """Hashes of words without case and outer signs, 0 for signs alone; emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 250_000:
            self.clear()
        plain = _EDGES.sub("", word).lower()
        value = xxhash.xxh3_64_intdigest(plain) | 1 if plain else 0
        if len(word) < 100:
            self[word] = value
        return value


_HASHES = _Hashes()


def shingles(text: str) -> np.ndarray:
    """Hashes of the five-word shingles in text order; a shorter text is one shingle, one without words none."""
    words = np.fromiter(map(_HASHES.__getitem__, text.split()), "uint64")
    words = words[words != 0]
    if not len(words):
        return words
    size = min(WORDS, len(words))
    found = np.zeros(len(words) - size + 1, "uint64")
    for i in range(size):
        found = (found ^ (found >> np.uint64(29))) * _STEP + words[i : len(words) - size + 1 + i]
    return found


def numbered(found: np.ndarray) -> np.ndarray:
    """The shingles with repeated ones told apart by their number."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    if not fresh.all():
        begins = np.flatnonzero(fresh)
        number = np.arange(len(found)) - np.repeat(begins, np.diff(np.append(begins, len(found))))
        found = found.copy()
        found[order] += number.astype("uint64") * _MIX
    return found


def sketch(found: np.ndarray) -> np.ndarray:
    """One hash a sketch: its smallest shingles, repeats numbered, in the order of the text."""
    found = numbered(found)
    mixed = (found[None, :] ^ _SEEDS[:, None]) * _MIX
    mixed ^= mixed >> np.uint64(31)
    mixed *= _STEP
    n = min(KEPT, len(found))
    places = np.sort(np.argpartition(mixed, n - 1, axis=1)[:, :n], axis=1)
    total = np.arange(1, SKETCHES + 1, dtype="uint64")
    for i in range(n):
        total = (total ^ (total >> np.uint64(31))) * _MIX + found[places[:, i]]
    return total.view("int64")


def filed(found: np.ndarray, similarity: float) -> np.ndarray:
    """The sketches of a text, and for a short one single shingles too.

    Two short texts may be similar and yet have no sketch in common, as one more
    shingle changes many sketches.  They share at least ``similarity`` of the
    shingles of each, so in any order common to all texts the first shared one is
    among the single ones filed here.
    """
    if not len(found):
        return np.zeros(0, "int64")
    if len(found) > SHORT:
        return sketch(found)
    first = np.sort(numbered(found))[: len(found) - int(np.ceil(similarity * len(found) - 1e-9)) + 1]
    return np.append(sketch(found), first.view("int64"))


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the aligned shingles are at least ``similarity`` of all shingles of both texts.

    Only places that differ by no more than the allowed number of unmatched
    shingles can be aligned, so matches outside that band are not looked at.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    wanted = similarity * total / (1 + similarity) - 1e-9
    shortest = min(len(a), len(b))
    differs = np.flatnonzero(a[:shortest] != b[:shortest])
    head = int(differs[0]) if len(differs) else shortest
    a, b, shortest = a[head:], b[head:], shortest - head
    differs = np.flatnonzero(a[::-1][:shortest] != b[::-1][:shortest])
    tail = int(differs[0]) if len(differs) else shortest
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if head + tail >= wanted:
        return True
    if head + tail + min(len(a), len(b)) < wanted:
        return False
    band = int(total - 2 * wanted) + 1
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    free, window = full, (1 << (2 * band + 1)) - 1
    for j, x in enumerate(b.tolist()):
        if x in places:  # one bit a place of a: longest common subsequence, a row of the table at a time
            near = window << (j - band) if j >= band else window >> (band - j)
            hit = free & places[x] & near
            free = ((free + hit) | (free - hit)) & full
    return head + tail + len(a) - free.bit_count() >= wanted


def content(text: Column) -> Column:
    """Identifies a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _sketched(batch: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    ids, texts = batch.columns
    found = [filed(shingles(t), similarity) for t in texts.to_pylist()]
    offsets = pa.array(np.cumsum([0, *map(len, found)], dtype="int32"))
    return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found)))], ["content", "sketches"])


def _shingled(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, texts = batch.columns
    return pa.RecordBatch.from_arrays([ids, pa.array([shingles(t).astype("uint32").tobytes() for t in texts.to_pylist()])], ["content", "shingles"])


def _verify(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts align."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        read = lambda x: np.frombuffer(x, "uint32")
        same = [aligned(read(x), read(y), similarity) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        return batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    rows = pairs.join(texts.select(F.col("content").alias("a"), F.col("shingles").alias("_a")), "a")
    rows = rows.join(texts.select(F.col("content").alias("b"), F.col("shingles").alias("_b")), "b")
    return map_slices(rows.select("a", "b", "_a", "_b"), "_a", run, "a binary, b binary", budget=1 << 20)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``group_id``, the smallest key among the near-duplicates of each row.

    Every row returns once.  Equal texts always share a group, null and empty ones
    too; texts without any word are only grouped with equal ones.  Groups join
    through links, so two members may be less similar than ``similarity``.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("key", content(F.col("text")).alias("content"), "text")
    nodes = stable(rows.groupBy("content").agg(F.min("key").alias("first")))
    sketches = stable(map_slices(rows.select("content", "text"), "text", lambda batch: _sketched(batch, similarity), "content binary, sketches array<long>")
                      .dropDuplicates(["content"]))
    waiting = stable(_shared(sketches.select("content", F.explode("sketches").alias("sketch")).distinct()))
    groups = nodes.select("content", F.col("first").alias("group_id"))
    if not waiting.isEmpty():
        involved = nodes.join(waiting.select("content").distinct(), "content", "left_semi").toDF("_content", "_first")
        # one row for each text, so that a text with many copies is not gathered in one task
        chosen = rows.join(involved, (F.col("content") == F.col("_content")) & F.col("key").eqNullSafe(F.col("_first")))
        chosen = map_slices(chosen.select("content", "text"), "text", _shingled, "content binary, shingles binary")
        links = _links(waiting, stable(chosen.dropDuplicates(["content"])), similarity)
        rooted = _rooted(nodes, components(links))
        groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("group_id")), "root").select("content", "group_id")
    return rows.select("key", "content").join(groups, "content").select(F.col("key").alias(key), "group_id")


def _links(waiting: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Verified links ``a``-``b`` that join all similar texts among those ``waiting`` under a common sketch."""
    led = _led(waiting)
    links = stable(_verify(led.select(F.col("content").alias("a"), "b").distinct(), texts, similarity))
    rooted = stable(_rooted(waiting, components(links)))
    left = stable(_apart(rooted).select("content", "root").distinct())
    if left.isEmpty():
        return links
    return links.union(_verify(_candidates(left, texts, similarity), texts, similarity))


def _candidates(left: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of texts with different roots, among them all that can be similar.

    Texts of ``size`` and ``other`` shingles must share ``similarity * (size + other)
    / (1 + similarity)``.  With each text's shingles sorted by rarity, the first
    shared one then has at least that many places from itself to the end in both.
    """
    front = stable(_front(left, texts, similarity))
    width = -np.log(similarity) / 8
    band = lambda size: F.floor(F.log(size) / width).cast("int")
    crowded = F.col("n") > CROWD
    # the size of the longest text that the longer text can be similar to, if this is the first shingle they share
    longest = F.least(F.col("size") + F.lit(0.0), F.col("after") * (1 + 1 / similarity) - F.col("size") + 1e-6)
    bands = F.when(crowded, F.sequence(band(F.col("size") * similarity - 1e-6), band(longest))).otherwise(F.array(F.lit(0)))
    longer = front.filter(longest >= F.col("size") * similarity - 1e-6).withColumn("band", F.explode(bands))
    shorter = front.select(
        "shingle", F.when(crowded, band(F.col("size"))).otherwise(0).alias("band"), F.col("content").alias("b"),
        F.col("root").alias("_root"), F.col("size").alias("_size"), F.col("after").alias("_after"))
    shared = (F.col("size") + F.col("_size")) * (similarity / (1 + similarity)) - 1e-6
    met = longer.join(shorter, ["shingle", "band"]).filter(
        (F.col("root") != F.col("_root")) & (F.least("after", "_after") >= shared)
        & ((F.col("size") > F.col("_size")) | ((F.col("size") == F.col("_size")) & (F.col("content") > F.col("b")))))
    return met.select(F.col("content").alias("a"), "b").distinct()


def _front(left: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each text, as far as texts with another root have them too.

    ``n`` texts hold the ``shingle``; ``after`` counts the places from it to the
    end of its text of ``size`` shingles.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [numbered(np.frombuffer(x, "uint32").astype("uint64")).view("int64") for x in batch.column(2).to_pylist()]
        offsets = pa.array(np.cumsum([0, *map(len, keys)], dtype="int32"))
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys)))], ["content", "root", "shingles"])

    rows = map_slices(left.join(texts, "content").select("content", "root", "shingles"), "shingles", run,
                      "content binary, root binary, shingles array<long>", budget=1 << 20)
    # one row a shingle is many times the size of the texts, so these rows are made twice rather than stored
    rows = rows.select("content", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("root").alias("_low"), F.max("root").alias("_high"))
    # shingles of a single text come first in it and need no place of their own
    ordered = rows.join(counts.filter("n > 1"), "shingle")
    backwards = Window.partitionBy("content").orderBy(F.desc("n"), F.desc("shingle"))
    ordered = ordered.withColumn("after", F.row_number().over(backwards))
    return ordered.filter((F.col("after") >= F.col("size") * similarity - 1e-6) & (F.col("_low") != F.col("_high"))).drop("_low", "_high")


def _apart(filed: DataFrame) -> DataFrame:
    """Rows whose sketch is shared by texts of several components."""
    several = filed.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    return filed.join(several.select("sketch"), "sketch", "left_semi")


def _led(waiting: DataFrame) -> DataFrame:
    """Each row's leader ``b`` under its sketch, for all rows but the leader's."""
    sizes = waiting.groupBy("sketch").agg(F.count("*").alias("n"))
    company = waiting.join(sizes, "sketch").groupBy("content").agg(F.sum("n").alias("n"))
    best = waiting.join(company, "content").groupBy("sketch").agg(F.max(F.struct("n", "content")).alias("best"))
    return waiting.join(best.select("sketch", F.col("best.content").alias("b")), "sketch").filter("content <> b")


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the root of their component; a text without links is its own."""
    joined = rows.join(roots.withColumnRenamed("node", "content"), "content", "left")
    return joined.withColumn("root", F.coalesce("root", "content"))


def _shared(filed: DataFrame) -> DataFrame:
    """Rows whose sketch another text has too."""
    shared = filed.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1")
    return filed.join(shared.select("sketch"), "sketch").select("content", "sketch")


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
