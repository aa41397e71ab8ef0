"""Trained models: exact parts by brute force, the rest on held-out rows."""

import itertools
import math

import numpy as np

import corpus_pipeline
from loadsurge.llm import language_model, toxicity


def test_likelihood_sums_over_all_state_paths():
    draw = np.random.default_rng(0)
    k = 3
    share = lambda *s: (x := draw.random(s)) / x.sum(-1, keepdims=True)
    model = language_model.Model(np.arange(4), np.ones(5), 10, 6, share(k), share(k, k), share(k, 6).T)
    sequences = [[0, 3, 4], [5], [1, 1, 2, 4]]
    found = language_model.likelihoods(model, np.concatenate(sequences), np.array([len(s) for s in sequences]))
    for value, ids in zip(found, sequences):
        total = 0
        for path in itertools.product(range(k), repeat=len(ids)):
            p = model.start[path[0]] * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
            total += p * math.prod(model.emits[i, s] for i, s in zip(ids, path))
        assert math.isclose(value, math.log(total), rel_tol=1e-9)


def test_expected_counts_sum_over_all_state_paths():
    draw = np.random.default_rng(6)
    k = 2
    share = lambda *s: (x := draw.random(s)) / x.sum(-1, keepdims=True)
    model = language_model.Model(np.arange(2), np.ones(3), 5, 3, share(k), share(k, k), share(k, 4).T)
    sequences = [[0, 3, 1, 2], [2], [1, 0, 2]]
    start, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros((4, k))
    for ids in sequences:
        paths = list(itertools.product(range(k), repeat=len(ids)))
        chances = np.array([model.start[p[0]] * math.prod(model.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(model.emits[i, s] for i, s in zip(ids, p)) for p in paths])
        for path, chance in zip(paths, chances / chances.sum()):
            start[path[0]] += chance
            for a, b in zip(path, path[1:]):
                moves[a, b] += chance
            for i, s in zip(ids, path):
                emits[i, s] += chance
    found = language_model.expected(model, np.concatenate(sequences), np.array([len(s) for s in sequences]))
    for got, wanted in zip(found, (start, moves, emits)):
        assert np.allclose(got, wanted, atol=1e-5)


def test_marginals_sum_over_all_state_paths():
    draw = np.random.default_rng(8)
    moves = draw.normal(size=(2, 2))
    texts = [draw.normal(size=n) * 3 for n in (4, 0, 1, 7)]
    found, pairs = toxicity.marginals(np.concatenate(texts), np.array([len(t) for t in texts]), moves)
    wanted, steps = [], np.zeros((2, 2))
    for scores in texts:
        total, words = 0, np.zeros(len(scores))
        joint = np.zeros((2, 2))
        for path in itertools.product((0, 1), repeat=len(scores)):
            chance = math.exp(sum(s for s, p in zip(scores, path) if p) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += chance
            words += chance * np.array(path)
            for a, b in zip(path, path[1:]):
                joint[a, b] += chance
        wanted += (words / total).tolist()
        steps += joint / total
    assert np.allclose(found, wanted) and np.allclose(pairs, steps)


def test_marginals_follow_a_long_text_to_its_end():
    """A word gets the same probability as by multiplying transfer matrices over the whole text."""
    scores, moves = np.random.default_rng(9).normal(-1, 1, 200), np.array([[1.0, -3.0], [-3.0, 2.0]])
    steps = [np.exp(moves) * np.array([1, np.exp(s)]) for s in scores]
    for at in (0, 63, 64, 65, 128, 199):
        ahead = np.array([1, np.exp(scores[0])])
        for step in steps[1 : at + 1]:
            ahead = ahead @ step / ahead.sum()
        back = np.ones(2)
        for step in reversed(steps[at + 1 :]):
            back = step @ back / back.sum()
        chance = ahead * back
        assert math.isclose(toxicity.marginals(scores, np.array([200]), moves)[0][at], chance[1] / chance.sum(), rel_tol=1e-9)


def test_model_beats_word_counts_on_held_out_texts(spark, sf01):
    scores = language_model.scored_documents(spark, sf01).filter("held_out").toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()


def test_empty_corpus_and_null_texts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "A b")], "doc_id long, text string")
    model, counts = language_model.train(df.select("text").limit(0))
    rows = language_model.score(df, model, counts).collect()
    assert sorted((r.n_tokens, r.n_known, r.base_score) for r in rows) == [(1, 0, 0.0), (1, 0, 0.0), (3, 0, 0.0)]


def test_toxic_documents_are_found_in_held_out_rows(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.scored_documents(spark, sf01).filter("held_out").join(labels, "doc_id").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() > 0.6
    assert rows[rows.toxic == 0].predicted.mean() < 0.03


def test_tags_of_null_and_empty_texts(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y")], "doc_id long, text string, score string")
    rows = toxicity.tag(df, toxicity.fit([], [])).collect()
    assert [(r.score, r.spans) for r in rows] == [(0.5, []), (0.5, [])]
