"""The corpus pipeline as a whole, and its stages on odd rows."""

import random

import pytest

import corpus_pipeline


def test_packs_what_its_filters_keep(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < documents.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


@pytest.fixture()
def stored(spark, scratch):
    """Made-up documents with repeated and null keys, null and empty texts, and columns that the stages use themselves."""
    draw = random.Random(5)
    text = lambda: " ".join(f"w{draw.randrange(10**5)}" for _ in range(80))
    one, two = text(), text()
    rows = [(1, one), (1, one), (2, one), (None, one), (1, two), (None, None), (4, ""), (4, "")]
    df = spark.createDataFrame([(*r, "mine", "x", 7, 0.5) for r in rows], "doc_id long, text string, score string, spans string, n_words int, group_id double")
    df.coalesce(1).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


def test_stages_on_odd_rows(spark, sf001, stored):
    stages = dict(corpus_pipeline.STAGES)
    own = {"mine", "x", 7, 0.5}
    calm = stages["toxicity"](spark, stored, sf001)
    assert calm.schema == stored.schema and sorted(map(str, calm.collect())) == sorted(map(str, stored.collect()))
    good = stages["quality"](spark, stored, sf001)
    assert good.schema == stored.schema and good.count() == 5 and {v for r in good.collect() for v in r[2:]} == own
    single = stages["near_duplicates"](spark, stored, sf001)
    assert single.schema == stored.schema
    assert [r.text for r in single.collect()].count(stored.first().text) == 1 and single.count() == 3
    assert stages["packing"](spark, stored, sf001).count() == stored.count()


def test_stages_on_an_empty_table(spark, sf001, stored):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, stored.limit(0), sf001).count() == 0
