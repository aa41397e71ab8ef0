"""Languages of held-out texts, and the parts of the method on small rows."""

import numpy as np

from loadsurge.llm import languages


def test_held_out_documents(spark, sf01):
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = languages.identified_documents(spark, sf01).join(truth, "doc_id").toPandas()
    assert len(rows) == truth.count()
    rows = rows[rows.held_out & rows.lang.notna()]
    assert (rows.lang_pred == rows.lang).mean() > 0.97
    assert rows.score.between(0, 1).all()
    assert rows.accepted.mean() > 0.95


def test_grams_ignore_case_signs_and_spacing():
    assert sorted(languages.grams("Ab  c!")) == sorted(languages.grams("1ab, C"))
    assert len(languages.grams("é")) == 3 + 2 + 1
    assert not len(languages.grams("12 ?!")) and not len(languages.grams(None))


def test_clusters_find_separate_groups():
    draw = np.random.default_rng(1)
    middle = np.eye(languages.SLOTS, dtype="float32")[:3]
    points = np.repeat(middle, 50, 0) + draw.normal(0, 0.001, (150, languages.SLOTS)).astype("float32")
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centres = languages.clusters(points, 3)
    assert np.allclose(np.sort((centres @ middle.T).max(1)), 1, atol=0.01)
    assert len(set((centres @ middle.T).argmax(1))) == 3


def test_far_texts_are_rejected_and_odd_rows_defined(spark):
    # Sentences made up for the test, and one in a script that no language here uses.
    known = [("the cat and the dog are in the house", "en"), ("der hund und die katze sind in dem haus", "de")] * 20
    rows = [(i, t, lang) for i, (t, lang) in enumerate(known)] + [(90, None, "en"), (91, "text", None), (None, "der hund", "de")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(df)
    asked = spark.createDataFrame(
        [(1, None, "x"), (2, " 12!", "x"), (3, "the dog and the cat are in the house", "x"), (4, "собака и кошка", "x"), (5, "die katze und der hund sind in dem haus", "x")],
        "doc_id long, text string, score string")
    found = {r.doc_id: r for r in languages.identify(asked, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 5)] == ["und", "und", "en", "de"]
    assert [found[i].accepted for i in (1, 2, 4)] == [False, False, False]
    assert found[1].score == found[2].score == 0
    empty = languages.train(df.limit(0))
    assert {r.lang_pred for r in languages.identify(asked, empty).collect()} == {"und"}
    assert languages.identify(asked.limit(0), model).count() == 0
