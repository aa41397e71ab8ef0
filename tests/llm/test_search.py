"""Searches, archives and groups against brute force on small rows."""

import base64
import hashlib
import random

import numpy as np

from loadsurge.llm import captures, hamming_search, near_duplicates
from loadsurge.operators.ordering import shared_folder


def test_nearest_codes_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice((7, draw.randrange(16))) for _ in range(3)]) for i in range(150)]
    df = spark.createDataFrame([*rows, *rows[:5], (None, [1, 2, 3]), (999, None)], "id long, code array<int>")
    found = {}
    for r in hamming_search.nearest(df, df.filter("id % 30 = 0"), 4, 4).collect():
        found.setdefault(r.id, []).append((r["rank"], r.distance, r.neighbour))
    for i, code in rows[::30]:
        order = sorted((sum((a ^ b).bit_count() for a, b in zip(code, c)), j) for j, c in rows if j != i)[:4]
        assert sorted(found[i]) == [(n + 1, *x) for n, x in enumerate(order)]


def test_sign_codes(spark):
    df = spark.createDataFrame([([1.0, -1.0, 0.5, 2.0, 0.0],), ([],), (None,)], "v array<float>")
    assert [r[0] for r in df.select(hamming_search.sign_code(df.v, 2)).collect()] == [[0b10, 0b11, 0b0], None, None]


def test_pages_under_one_key_are_all_read_back(spark, monkeypatch):
    """Rows that share an address and a page number, more of them than an index block has lines."""
    monkeypatch.setattr(captures, "BLOCK", 3)
    pages = [(1, "http://a.org/", "one"), (2, "http://a.org/", "two"), *[(3, "http://a.org/", f"text {i}") for i in range(8)],
             *[(None, None, f"none {i % 2}") for i in range(5)], (4, "http://b.org/", "last")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = captures.write(df, shared_folder(spark))
    keys = df.select(captures.capture_key(df.url, df.page_id).alias("key"))
    found = captures.look_up(archive, keys, payload=False).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert sorted((r.page_id or 0, r.payload_digest) for r in found) == sorted((i or 0, digest(text)) for i, _, text in pages)


def test_an_empty_table_gives_an_empty_archive(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    archive = captures.write(df, shared_folder(spark))
    assert archive.files == () and captures.look_up(archive, spark.createDataFrame([("x",)], "key string")).count() == 0


def test_pages_read_back_from_archives(spark):
    pages = [(1, "http://a.org/x", "<p>é</p>"), (2, "http://a.org/x", "<p>é</p>"), (3, None, None), (4, "b", ""), (5, "http://b.org/", "\r\n\r\nWARC/1.1"), (5, "http://b.org/", "\r\n\r\nWARC/1.1")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = captures.write(df, shared_folder(spark))
    keys = df.select(captures.capture_key(df.url, df.page_id).alias("key"))
    found = {r.page_id: r for r in captures.look_up(archive, keys).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    assert bytes(found[5].payload) == b"\r\n\r\nWARC/1.1"
    assert found[2].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert captures.look_up(archive, keys.selectExpr("concat(key, 'x') as key")).count() == 0


def test_alignment_equals_the_full_table():
    draw = np.random.default_rng(2)
    for _ in range(200):
        a = draw.integers(0, 30, draw.integers(1, 40)).astype("uint32")
        b = np.delete(a, draw.integers(0, len(a), draw.integers(0, 4))) if draw.random() < 0.8 else draw.permutation(a)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        common = table[-1, -1]
        assert near_duplicates.aligned(a, b, 0.8) == (common >= 0.8 * (len(a) + len(b) - common) - 1e-6)


def test_near_copies_share_a_group(spark):
    draw = random.Random(1)
    text = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    first, other = text(300), text(300)
    edited = first[:100] + ["new"] + first[101:]
    rows = [(5, " ".join(first)), (3, " ".join(edited)), (9, " ".join(first)), (4, " ".join(other)), (6, None), (7, ""), (8, "short text"), (8, "short text")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.group_id) for r in near_duplicates.near_duplicates(df).collect())
    assert found == [(3, 3), (4, 4), (5, 3), (6, 6), (7, 6), (8, 8), (8, 8), (9, 3)]
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_copies_of_copies_share_a_group(spark):
    """Families in which each text is an edited copy of a random earlier one, and strangers that quote one passage."""
    draw = random.Random(3)

    def word():
        return f"w{draw.randrange(10**6)}"

    family = [[word() for _ in range(200)]]
    while len(family) < 500:
        family.append(list(draw.choice(family)))
        for at in draw.sample(range(200), 4):
            family[-1][at] = word()
    passage = [word() for _ in range(100)]
    family += [passage + [word() for _ in range(60)] for _ in range(100)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(family)], "doc_id long, text string")
    group = dict(near_duplicates.near_duplicates(df).collect())
    found = [near_duplicates.shingles(" ".join(t)) for t in family]
    sketches = [near_duplicates.sketch(f) for f in found]
    for i in range(len(family)):
        for j in range(i):
            if group[i] != group[j] and (sketches[i] == sketches[j]).any():
                assert not near_duplicates.aligned(found[i], found[j], 0.8), (i, j)
    assert all(group[i] == i for i in range(500, 600))


def test_short_near_copies_share_a_group(spark):
    words = "one two three four five six seven eight nine".split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:8])), (3, " ".join(words[:6]))]
    assert not set(near_duplicates.sketch(near_duplicates.shingles(rows[0][1]))) & set(near_duplicates.sketch(near_duplicates.shingles(rows[1][1])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(near_duplicates.near_duplicates(df).collect()) == {1: 1, 2: 1, 3: 3}
