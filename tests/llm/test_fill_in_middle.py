"""Rewriting for fill-in-middle training against a plain version, and the exact way back."""

import hashlib
import re

from pyspark.sql import functions as F

from loadsurge.llm import fill_in_middle

# Texts made up for the test: nulls, marks of the format, wide characters, a joint that looks like a mark.
ODD = [None, "", "a", "one two,  three", "has <S> inside", "<P", "P> <M <S", "é漢字\U0001f600 mixé\x00\n", "\x7f\x80\xff ÿ", "word, " * 3000]


def plain_version(key, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return len(units), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_equals_the_plain_version_and_restores(spark):
    rows = [(i * 10 + j, t, "x") for i in range(8) for j, t in enumerate(ODD)] + [(None, "no key here", "y")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")
    moved = fill_in_middle.transform(df).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    texts = {key: text for key, text, _ in rows}
    assert len(moved) == len(rows)
    for r in moved:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == plain_version(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in moved} == {"plain", "psm", "spm"}
    assert fill_in_middle.transform(df.limit(0)).count() == 0


def test_digests_of_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    found = fill_in_middle.rewritten_documents(spark, sf001).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {r.doc_id: (r.output_sha256, r.restored_sha256) for r in found} == {
        k: (digest(plain_version(k, t)[2]), digest(t or "")) for k, t in texts.items()}
