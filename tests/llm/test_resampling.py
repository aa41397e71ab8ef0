"""Importance resampling against a plain version that sorts everything."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadsurge.llm import resampling
from loadsurge.operators.ordering import stable


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_version(rows, target):
    found = [(key, *features(text)) for key, text in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    wide, aimed = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * wide / ((s[b] + 1) * aimed))) for b in s}
    out = []
    for key, n, f in found:
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append((key, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((-r[4], r[0] is None, r[0] or 0) for r in out if r[1] >= 20)
    drawn = {key: i + 1 for i, (_, _, key) in enumerate(order[: 5 * len(order) // 100])}
    return {r[0]: (*r[2:], drawn.get(r[0])) for r in out}


def test_equals_the_plain_version(spark):
    draw = random.Random(2)
    # Texts made up for the test: random words, null and empty texts, copies, wide characters, signs.
    rows = [(i, " ".join(draw.choice(("Öl", "the", "a1", "Cat", "dog!", "of", "漢", "x\x00y")) for _ in range(draw.randrange(15, 60)))) for i in range(700)]
    rows += [(1000, None), (1001, ""), (1002, "..."), (None, "the cat " * 40)] + [(2000 + i, "dog of the cat " * 9) for i in range(80)]
    target = ["the cat of the dog", None, "Cat cat"]
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, score int")
    found = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == plain_version(rows, target)


def test_documents_of_a_folder(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    found = resampling.resampled_documents(spark, sf001).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == plain_version(rows, target)


@pytest.mark.parametrize("scores", [[5] * 300, list(range(300)), [0] * 290 + [9] * 10])
def test_ties_at_the_cutoff_go_by_key(spark, scores):
    rows = stable(spark.createDataFrame([*((i, s) for i, s in enumerate(scores)), (None, 5), (None, 5)], "doc_id long, score long"))
    drawn = resampling.draw(rows, 25, F.lit(True)).filter("rank is not null").orderBy("rank").collect()
    order = sorted([*enumerate(scores)], key=lambda r: (-r[1], r[0]))
    expected = sorted([*((i, s) for i, s in order), (999, 5), (999, 5)], key=lambda r: (-r[1], r[0]))[:25]
    assert [(999 if r.doc_id is None else r.doc_id, r.score) for r in drawn] == expected
    assert [r["rank"] for r in drawn] == list(range(1, 26))


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "few words"), (1, "few words")], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(df, df.limit(0)).collect()] == [None, None]
    assert resampling.resample(df.limit(0), df).count() == 0
