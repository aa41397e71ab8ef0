"""Every piece is placed once, sequences have no gaps, and their number is near the lower bound."""

import itertools
import math
import zlib

import numpy as np
from tokenizers import Tokenizer

from loadsurge.llm import bpe, packing


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """By trying every assignment in turn."""
    for n in range(1, len(lengths) + 1):
        for places in itertools.product(range(n), repeat=len(lengths)):
            if all(sum(x for x, p in zip(lengths, places) if p == b) <= capacity for b in range(n)):
                return n
    return 0


def test_small_sets_are_packed_optimally():
    random = np.random.default_rng(3)
    for _ in range(25):
        lengths = random.integers(1, 21, 7)
        bins = packing.complete(lengths, 20)
        assert sorted(x for b in bins for x in b) == sorted(lengths.tolist())
        assert max(map(sum, bins)) <= 20
        assert len(bins) == fewest_bins(lengths.tolist(), 20)


def test_large_sets_come_near_the_bound():
    lengths = np.random.default_rng(5).integers(1, 1500, 4000)
    bins = packing.complete(lengths)
    assert max(map(sum, bins)) <= packing.SEQUENCE
    assert len(bins) <= math.ceil(lengths.sum() / packing.SEQUENCE) * 1.005 + 1


def test_sequences_of_five_short_pieces_are_found():
    lengths = np.random.default_rng(1).integers(300, 501, 3000)
    bins = packing.complete(lengths)
    assert sorted(x for b in bins for x in b) == sorted(lengths.tolist())
    assert len(bins) < 0.97 * len(packing.best_fit(lengths, packing.SEQUENCE))


def test_fullest_filling_equals_trying_all():
    draw = np.random.default_rng(4)
    for _ in range(60):
        lengths, room = draw.integers(1, 30, 8), int(draw.integers(1, 90))
        found = packing.fullest(np.bincount(lengths, minlength=91), room)
        sums = {sum(c) for n in range(9) for c in itertools.combinations(lengths.tolist(), n)}
        assert sum(found) == max(x for x in sums if x <= room)
        assert all((lengths == x).sum() >= found.count(x) for x in found)


def test_documents_fill_sequences_without_gaps(spark):
    # Made-up texts: null, empty, repeated rows and one longer than two sequences.
    rows = [(1, None), (1, None), (2, ""), (3, "one two three"), (3, "one two three"), (4, "word " * 5000), (None, "x " * 2047)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' as offset")
    out = packing.pack(packing.cut(df, bpe.vocabulary_path()), group_rows=3).toPandas()
    assert len(out) == 6 + 3
    assert out.groupby(["doc_id", "piece"], dropna=False).size().sum() == len(out)
    for _, sequence in out.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= packing.SEQUENCE
    ids = Tokenizer.from_file(bpe.vocabulary_path()).encode("one two three", add_special_tokens=False).ids + [0]
    assert set(out[out.doc_id == 3].ids_crc32) == {zlib.crc32(np.array(ids, "<u4").tobytes())}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut(df, bpe.vocabulary_path())).count() == 0
