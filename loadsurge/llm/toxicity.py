"""Toxic passages by a linear-chain conditional random field.

Labels exist per document, so tokens are labelled first: in a toxic document,
those whose word or word beginning sets toxic documents apart beyond chance.  The
field learns from these tokens what a toxic word looks like and how toxic words
follow one another.  Forward-backward marginals then give each word of any text
its probability; their sum and density decide the document's score, and the words
above one half are the offending spans.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.batches import by_step, map_slices
from loadsurge.sources.tables import read_table

SLOTS = 1 << 18  # weights for hashed word features
_LETTERS = re.compile(r"[\W\d_]+")
_CHUNK = re.compile(r"\S+")
_SPAN = "array<struct<start:int,end:int,probability:float>>"


def features(word: str) -> list[str]:
    """The word without signs and case, and its beginnings."""
    plain = _LETTERS.sub("", word).lower()
    return ["=" + plain, *(plain[:n] for n in range(3, min(7, len(plain) + 1)))] if plain else [""]


def slots(word: str) -> list[int]:
    return [zlib.crc32(f.encode()) % SLOTS for f in features(word)]


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of a toxic word at each place, and the expected counts of the four moves between states.

    ``scores`` holds log-potentials of the toxic state against the other, for texts
    one after another; ``moves`` those of going from one state to the next.  A
    message over two states is kept as the toxic state's share over the other's.
    """
    factor, step = np.exp(np.clip(scores, -30, 30)), np.exp(moves).astype(scores.dtype)
    _, starts, going = by_step(lengths)
    ahead, back = factor.copy(), np.ones_like(factor)
    for t, n in enumerate(going[1:], 1):
        at = starts[:n] + t
        before = ahead[at - 1]
        ahead[at] *= (step[0, 1] + step[1, 1] * before) / (step[0, 0] + step[1, 0] * before)
    for t in range(len(going) - 1, 0, -1):
        at = starts[: going[t]] + t
        later = back[at] * factor[at]
        back[at - 1] = (step[1, 0] + step[1, 1] * later) / (step[0, 0] + step[0, 1] * later)
    both = ahead * back
    on = follows(lengths)
    before, later = ahead[:-1][on], (back * factor)[1:][on]
    total = step[0, 0] + step[0, 1] * later + step[1, 0] * before + step[1, 1] * before * later
    joint = [[(1 / total).sum(), (later / total).sum()], [(before / total).sum(), (before * later / total).sum()]]
    return both / (1 + both), np.exp(moves) * joint


def follows(lengths: np.ndarray) -> np.ndarray:
    """Whether each word but the last is followed by another of its text, for texts one after another."""
    on = np.ones(max(int(lengths.sum()) - 1, 0), bool)
    ends = np.cumsum(lengths)[:-1]
    on[ends[(ends > 0) & (ends <= len(on))] - 1] = False
    return on


def summary(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the document score is made of: a constant, expected toxic words, and their share."""
    return np.stack([np.ones(len(sums)), np.log1p(4 * sums), np.log1p(1000 * sums / np.maximum(lengths, 20))], 1)


@dataclass
class Tagger:
    """A fitted field with its document score; its size does not depend on the corpus."""

    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def potential(self, word: str) -> float:
        return float(self.weights[slots(word)].sum() + self.weights[0])

    def words(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each word, for texts whose word potentials follow one another."""
        return marginals(scores, lengths, self.moves)[0]

    def score(self, probabilities: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ends = np.cumsum(lengths)
        running = np.append(0.0, np.cumsum(probabilities, dtype="float64"))
        return 1 / (1 + np.exp(-summary(running[ends] - running[ends - lengths], lengths) @ self.document))


def _surprising(counts: tuple[Counter, Counter], share: float, bound: float) -> set[str]:
    """Names counted far more often in the toxic class than its ``share`` of all counts explains."""
    found = set()
    for name, hits in counts[1].items():
        others = counts[0][name]
        seen = hits + others
        surprise = hits * np.log(hits / (seen * share)) + (others * np.log(others / (seen * (1 - share))) if others else 0)
        if name and surprise > bound and hits * (1 - share) > 9 * others * share:
            found.add(name)
    return found


def telling_features(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Word features that set toxic documents apart beyond chance.

    They are found by the documents that hold them and confirmed by the different
    words they follow: what copies of one toxic document share follows the same
    words each time and so counts once.
    """
    share = toxic.mean() if len(toxic) else 0
    if not 0 < share < 1:
        return set()
    documents = (Counter(), Counter())
    for words in (w for w, label in zip(texts, toxic) if label):
        documents[1].update({f for w in set(words) for f in features(w)})
    bound = np.log(2 * len(documents[1]) + 1) + 2
    several = {f for f, n in documents[1].items() if n > 2}  # no other can be surprising, so no other is counted
    for words in (w for w, label in zip(texts, toxic) if not label):
        documents[0].update(several.intersection(f for w in set(words) for f in features(w)))
    candidates = _surprising(documents, share, bound)
    contexts: tuple[set, set] = (set(), set())
    for words, label in zip(texts, toxic):
        for before, word in zip(["", *words], words):
            contexts[int(label)].update((f, before) for f in candidates.intersection(features(word)))
    return _surprising(tuple(Counter(f for f, _ in c) for c in contexts), share, bound)


def fit(texts: list[str], toxic: list[int], rounds: int = 60, decay: float = 1e-4) -> Tagger:
    """Fit the field and the document score on labelled texts held in memory."""
    split = [(t or "").split() for t in texts]
    labels = np.array(toxic, "int8")
    lengths = np.array([len(w) for w in split], "int64")
    telling = telling_features(split, labels)
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for words in split for w in words), "int32", int(lengths.sum()))
    del split  # the words as separate strings take most of the memory
    each = [slots(w) for w in numbers]
    owner = np.repeat(np.arange(len(each)), [len(s) for s in each])
    slot = np.array([s for word in each for s in word], "int64")
    marked = np.array([not telling.isdisjoint(features(w)) for w in numbers], bool)
    truth = (marked[ids] if len(ids) else np.zeros(0, bool)) & np.repeat(labels == 1, lengths)
    weights, moves = np.zeros(SLOTS), np.zeros((2, 2))
    weights[0] = -4.0
    speed, move_speed = np.full(SLOTS, 1e-6), np.full((2, 2), 1e-6)
    on = follows(lengths)
    seen = np.bincount(2 * truth[:-1][on] + truth[1:][on], minlength=4).reshape(2, 2)
    for _ in range(rounds if truth.any() else 0):
        potential = np.bincount(owner, weights[slot], len(each)) + weights[0]
        found, pairs = marginals(potential.astype("float32")[ids], lengths, moves)
        gap = np.bincount(ids, truth - found, len(each))
        slope = np.bincount(slot, gap[owner], SLOTS) - decay * len(ids) * 1e-3 * weights
        slope[0] += gap.sum()
        speed += slope**2
        weights += 0.7 * slope / np.sqrt(speed)
        move_slope = seen - pairs
        move_speed += move_slope**2
        moves += 0.2 * move_slope / np.sqrt(move_speed)
    tagger = Tagger(weights.astype("float32"), moves)
    potential = np.bincount(owner, weights[slot], len(each)) + weights[0]
    probabilities = tagger.words(potential[ids] if len(ids) else np.zeros(0), lengths)
    ends, running = np.cumsum(lengths), np.append(0.0, np.cumsum(probabilities))
    inputs = summary(running[ends] - running[ends - lengths], lengths) if len(lengths) else np.ones((0, 3))
    for _ in range(30):  # Newton steps of a lightly regularised logistic regression
        chance = 1 / (1 + np.exp(-inputs @ tagger.document))
        slope = inputs.T @ (labels - chance) - 0.1 * tagger.document
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(3)
        tagger.document = tagger.document + np.linalg.solve(bend, slope)
    return tagger


def fit_documents(documents: DataFrame, labels: DataFrame, each: int = 2000, longest: int = 20_000) -> Tagger:
    """Fit on a bounded sample: at most ``each`` labelled rows a class, texts of up to ``longest`` characters."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for c in (0, 1)]
    texts = documents.select("doc_id", "text").filter(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic").limit(4 * each).toPandas()
    rows = rows.sort_values(["toxic", "text"])  # the same model whatever order the rows arrive in
    return fit(rows["text"].tolist(), rows["toxic"].tolist())


class _Potentials(dict):
    """Potentials of the words met so far; emptied when full."""

    def __init__(self, tagger: Tagger, entries: int = 600_000):
        self.tagger, self.entries = tagger, entries

    def __missing__(self, word: str) -> float:
        if len(self) >= self.entries:
            self.clear()
        value = self.tagger.potential(word)
        if len(word) < 100:
            self[word] = value
        return value


_KEPT: dict[int, _Potentials] = {}


def tag(df: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans``, the character offsets of words that are likely toxic.

    Every row is scored by its whole text; null and empty texts get the score of
    a text without toxic words and no spans.  Columns of these names are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(tagger)
    key = zlib.crc32(tagger.weights.tobytes())
    kept = df.drop("score", "spans")
    at = kept.columns.index(text)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if key not in _KEPT:
            _KEPT.clear()
            _KEPT[key] = _Potentials(sent.value)
        of, model = _KEPT[key].__getitem__, sent.value
        texts = batch.column(at).to_pylist()
        parts = [np.fromiter(map(of, (t or "").split()), "float32") for t in texts]
        lengths = np.array([len(p) for p in parts], "int64")
        chance = model.words(np.concatenate(parts), lengths)
        score = model.score(chance, lengths)
        spans, start = [], 0
        for value, n in zip(texts, lengths.tolist()):
            hits = np.flatnonzero(chance[start : start + n] > 0.5)
            places = [m.span() for m in _CHUNK.finditer(value)] if len(hits) else []
            spans.append([{"start": places[i][0], "end": places[i][1], "probability": float(chance[start + i])} for i in hits.tolist()])
            start += n
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float32())]))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(spans, kind)], [*batch.schema.names, "score", "spans"])

    schema = kept.select("*", F.lit(0.0).alias("score"), F.lit(None).cast(_SPAN).alias("spans")).schema
    return map_slices(kept, text, run, schema)


def held_out(key: str = "doc_id"):
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted(spark: SparkSession, documents: DataFrame, data_dir: str) -> Tagger:
    """A tagger for ``documents`` from the labels of the folder, held-out rows left aside."""
    return fit_documents(documents, read_table(spark, data_dir, "labels").filter(~held_out()))


def scored_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score, decision and offending offsets of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagged = tag(documents, fitted(spark, documents, data_dir))
    return tagged.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
