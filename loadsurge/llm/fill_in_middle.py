"""Fill-in-middle rewriting of training texts.

A text is cut at two random places between its units (runs of letters, or single
other characters) and written so that a model learns to fill the gap:
``<P>prefix<S>suffix<M>middle``, or with the suffix first.  Whole batches are
rewritten by Arrow functions: units become lists, each unit gets its place in its
text, and the units of one part are filtered out and joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.batches import map_slices
from loadsurge.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_UNIT = r"([A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"  # over the bytes of UTF-8
_GAP = b"\xff"  # never part of UTF-8
_ADDED = {"n": "long", "form": "string", "output": "string", "prefix_chars": "long", "middle_chars": "long"}


def _draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend only on the seed and the row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"_h{i + 1}") for i in range(4)]


def units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, and one empty unit after them."""
    return pc.split_pattern(pc.replace_substring_regex(texts.cast(pa.binary()), _UNIT, b"\\1" + _GAP), _GAP)


def parts(lists: pa.ListArray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Each text's units before place ``low``, those before ``high``, and the rest, joined again."""
    sizes = pc.list_value_length(lists).to_numpy()
    starts = np.cumsum(sizes) - sizes
    owners = pc.list_parent_indices(lists).to_numpy()
    ordinals = np.arange(len(owners)) - starts[owners]
    role = (ordinals >= low[owners]).astype("int8") + (ordinals >= high[owners])
    found = []
    for number, counts in enumerate((low, high - low, sizes - high)):
        chosen = pc.list_flatten(lists).filter(pa.array(role == number))
        offsets = pa.array(np.append(0, np.cumsum(counts)).astype("int32"))
        found.append(pc.binary_join(pa.ListArray.from_arrays(offsets, chosen), b"").cast(pa.string()))
    return found


def transform(
    documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` of every row.

    ``percent`` of the texts are rewritten, ``suffix_first`` percent of them as
    ``spm`` (suffix, prefix, middle), the others as ``psm``.  Texts that are empty
    or already hold a mark stay ``plain``, with null for the sizes of their parts.
    A null text counts as empty, a null key as an empty one; repeated rows give
    repeated results, and no other column of ``documents`` is read or returned.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1)
        lists = units(texts)
        n = pc.list_value_length(lists).to_numpy().astype("int64") - 1
        first, second, kept, order = (c.to_numpy() for c in batch.columns[2:])
        cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
        prefix, middle, suffix = parts(lists, *cuts)
        marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
        plain = pa.array((n == 0) | marked | (kept % 100 >= percent))
        last = pa.array(order % 100 < suffix_first)
        psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
        spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
        sizes = [pc.if_else(plain, None, pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pc.if_else(plain, "plain", pc.if_else(last, "spm", "psm")),
             pc.if_else(plain, texts, pc.if_else(last, spm, psm)), *sizes], [key, *_ADDED])

    rows = documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"), *_draws(key, seed))
    schema = rows.select(key, *[F.lit(None).cast(t).alias(c) for c, t in _ADDED.items()]).schema
    return map_slices(rows, "_text", run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``transform`` turned into ``output``."""
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    before = F.split_part(output, F.lit(MIDDLE), F.lit(1))
    second = {mark: F.split_part(before, F.lit(mark), F.lit(2)) for mark in (PREFIX, SUFFIX)}
    first = {mark: F.substr(F.split_part(before, F.lit(mark), F.lit(1)), F.lit(4)) for mark in (PREFIX, SUFFIX)}
    return (
        F.when(form == "psm", F.concat(first[SUFFIX], middle, second[SUFFIX]))
        .when(form == "spm", F.concat(second[PREFIX], middle, first[PREFIX]))
        .otherwise(output)
    )


def rewritten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, sizes and digests of every document rewritten for fill-in-middle training."""
    moved = transform(read_table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
