"""Language of texts by their nearest centroid.

A text is the normalised TF-IDF vector of its hashed letter n-grams.  Each language
has several centroids, as plain prose, headlines or lists of names differ within
one language; the centroid with the highest cosine gives the language, and a text
that lies farther from it than nearly all training texts did is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.batches import map_slices, slices
from loadsurge.sources.tables import read_table

SLOTS = 1 << 13  # dimensions of a vector
CENTROIDS = 4  # for each language
UNKNOWN = "und"
_SPACE = 32
_BLOCK = 256  # texts whose vectors are held at a time
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "uint64")


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of each code point, a space for all that are no letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else _SPACE for i in range(0x110000)], "uint64")


def grams(text: str | None) -> np.ndarray:
    """Slots of all runs of one to three letters, word ends marked by a space; none if the text has no letter."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "uint32")]
    codes = np.concatenate([[np.uint64(_SPACE)], codes, [np.uint64(_SPACE)]])
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    if len(codes) < 3:
        return np.zeros(0, "int64")
    found, parts = np.zeros(len(codes), "uint64"), []
    for n in range(3):
        found = (found[: len(codes) - n] + codes[n:]) * _FACTORS[n]
        parts.append(found >> np.uint64(64 - SLOTS.bit_length() + 1))
    return np.concatenate(parts).astype("int64")


def counted(texts: list[str | None]) -> np.ndarray:
    return np.stack([np.bincount(grams(t), minlength=SLOTS) for t in texts]).astype("float32")


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors; a text without letters is all zeros."""
    found = np.log1p(counts) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass
class Centroids:
    """Fitted centroids; their size depends on the number of languages only."""

    weights: np.ndarray  # inverse document frequency of each slot
    languages: list[str] = field(default_factory=list)  # of each centroid
    centres: np.ndarray = field(default_factory=lambda: np.zeros((0, SLOTS), "float32"))
    reach: np.ndarray = field(default_factory=lambda: np.zeros(0, "float32"))  # least cosine that is accepted


def clusters(points: np.ndarray, most: int = CENTROIDS, rounds: int = 15) -> np.ndarray:
    """Centres of unit vectors by k-means under the cosine, begun from points far from each other."""
    centres = points.mean(0, keepdims=True)
    nearest = np.full(len(points), np.inf)
    chosen = [int((points @ centres[0]).argmax())]
    while len(chosen) < most:
        nearest = np.minimum(nearest, 1 - points @ points[chosen[-1]])
        if nearest.max() < 1e-6:
            break
        # an outlier at the very edge would keep a centre for itself
        chosen.append(int(np.argsort(nearest, kind="stable")[int(0.9 * (len(points) - 1))]))
    centres = points[chosen]
    for _ in range(rounds):
        owner = (points @ centres.T).argmax(1)
        sums = np.stack([points[owner == k].sum(0) for k in range(len(centres))])
        centres = np.where(np.abs(sums).sum(1, keepdims=True) > 0, sums, centres)
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres.astype("float32")


def fit(texts: list[str], languages: list[str], weights: np.ndarray, rejected: float = 0.005) -> Centroids:
    """Centroids of labelled texts held in memory; a share ``rejected`` of them lies beyond the reach."""
    names = np.array(languages, object)
    points = np.concatenate([vectors(counted(texts[i : i + _BLOCK]), weights) for i in range(0, len(texts), _BLOCK)]) if texts else np.zeros((0, SLOTS))
    lettered = np.abs(points).sum(1) > 0
    model = Centroids(weights)
    for name in sorted(set(names[lettered].tolist())):
        own = points[lettered & (names == name)]
        centres = clusters(own)
        closest = (own @ centres.T).max(1)
        model.languages += [name] * len(centres)
        model.centres = np.concatenate([model.centres, centres])
        model.reach = np.append(model.reach, np.full(len(centres), np.quantile(closest, rejected), "float32"))
    return model


def inverse_frequencies(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Logarithm of the number of texts over those that hold each slot, over all rows."""
    def run(batches):
        held, number = np.zeros(SLOTS, "int64"), 0
        for batch in slices(batches, text, 4 << 20):
            for value in batch.column(0).to_pylist():
                held += np.bincount(grams(value), minlength=SLOTS) > 0
                number += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1)), pa.array(np.append(held, number))], ["slot", "n"])

    parts = texts.select(text).mapInArrow(run, "slot long, n long")
    summed = parts.groupBy("slot").agg(F.sum("n").alias("n")).toPandas()  # one row a slot
    held = np.zeros(SLOTS + 1)
    held[summed["slot"]] = summed["n"]
    return np.log((held[-1] + 1) / (held[:-1] + 1)).astype("float32")


def train(
    labelled: DataFrame, each: int = 500, longest: int = 20_000, most: int = 1000, text: str = "text", language: str = "lang"
) -> Centroids:
    """Centroids from the rows of ``labelled`` whose text and language are not null.

    Frequencies count every row.  The centroids come from a bounded sample: about
    ``each`` texts of up to ``longest`` characters in each of the ``most`` commonest
    languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    weights = inverse_frequencies(rows)
    short = rows.filter(F.length("text") <= longest)
    sizes = short.groupBy("lang").agg(F.count("*").alias("_n")).orderBy(F.desc("_n"), "lang").limit(most)
    # equal texts are told apart by their place in the table, or a crowd of copies would be taken as a whole
    chance = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    chosen = short.withColumn("_chance", chance).join(F.broadcast(sizes), "lang").filter(F.col("_chance") * F.col("_n") < each)
    sample = chosen.select("text", "lang").toPandas().sort_values(["lang", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist(), weights)


def identify(df: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``accepted``; the text is dropped.

    ``accepted`` is false where the text lies beyond its centroid's reach.  Null
    texts, texts without letters and all texts under an empty model are ``und``
    with score 0 and not accepted.  Columns of these names in ``df`` are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": "string", "score": "double", "accepted": "boolean"}
    kept = [c for c in df.columns if c != text and c not in added]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, texts = sent.value, batch.column(len(kept)).to_pylist()
        names, scores, accepted = [], [], []
        for start in range(0, len(texts), _BLOCK):
            points = vectors(counted(texts[start : start + _BLOCK]), model.weights)
            near = points @ model.centres.T if model.languages else np.zeros((len(points), 1))
            best = near.argmax(1)
            cosine = near[np.arange(len(near)), best]
            known = (np.abs(points).sum(1) > 0) & bool(model.languages)
            names += [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            scores.append(np.where(known, np.clip(cosine, 0, 1), 0).astype("float64"))
            accepted.append(known & (cosine >= model.reach[best]) if model.languages else known)
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(names), pa.array(np.concatenate(scores)), pa.array(np.concatenate(accepted))], [*kept, *added])

    schema = df.select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).schema
    return map_slices(df.select(*kept, text), text, run, schema)


def held_out(key: str = "doc_id") -> Column:
    """The quarter of all documents that the centroids do not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents.filter(~held_out()))
    return identify(documents.select("doc_id", held_out().alias("held_out"), "text"), model)
