"""Draw the documents that look most like a target distribution.

Texts are bags of hashed word runs.  A bucket's gain is the logarithm of its share
among target texts over its share in the corpus; a document's weight is the sum of
the gains of its features, looked up in one array.  With Gumbel noise added, the
highest scores are a sample without replacement in which importance decides.

The cutoff is found without sorting the corpus: a quantile sketch gives a narrow
bracket of scores around it, exact counts outside the bracket confirm that the
cutoff lies within (or widen it), and only the rows of the bracket are sorted.
"""

from __future__ import annotations

import math
import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm.batches import map_slices, slices
from loadsurge.operators.ordering import running_totals, stable
from loadsurge.sources.tables import read_table

BUCKETS = 10_000
RUN = 3  # words in the longest feature
# A-Z become lower case; of ASCII only 0-9 and a-z belong to words, of other bytes all
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def buckets(found: list[bytes]) -> np.ndarray:
    """Bucket of every run of up to RUN words: the checksum of a run goes on from that of the run without its last word."""
    sums = list(map(zlib.crc32, found))
    runs = [sums]
    for n in range(1, min(RUN, len(found))):
        sums = list(map(zlib.crc32, found[n:], map(zlib.crc32, repeat(b" "), sums)))
        runs.append(sums)
    return np.concatenate([np.array(r, "int64") for r in runs]) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Number of features in each bucket over all rows."""
    def run(batches):
        total = np.zeros(BUCKETS, "int64")
        for batch in slices(batches, text, 4 << 20):
            for value in batch.column(0).to_pylist():
                total += np.bincount(buckets(words(value)), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    parts = texts.select(text).mapInArrow(run, "bucket long, n long")
    summed = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row a bucket
    total = np.zeros(BUCKETS, "int64")
    total[summed["bucket"]] = summed["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's smoothed share in ``target`` over that in ``corpus``, rounded down."""
    wide, aimed = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * wide / ((s + 1.0) * aimed))) for s, t in zip(corpus.tolist(), target.tolist())], "int64")


def noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends only on the seed and the key, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(share)))


def weighted(documents: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every row."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for value in batch.column(1).to_pylist():
            found = words(value)
            features = buckets(found)
            rows.append((len(found), len(features), int(gain[features].sum())))
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))], [key, "n_words", "n_features", "weight"])

    schema = documents.select(key, *[F.lit(0).cast("long").alias(c) for c in ("n_words", "n_features", "weight")]).schema
    return map_slices(documents.select(key, text), text, run, schema, budget=4 << 20)


def bracket(rows: DataFrame, wanted: int, total: int, error: float = 0.001) -> tuple[int, int, int]:
    """Scores ``low`` and ``high`` around the ``wanted``-th highest of ``total``, and the number of rows above ``high``."""
    width = 2 * error
    while True:
        ends = [max(0.0, 1 - wanted / total - width), min(1.0, 1 - wanted / total + width)]
        low, high = rows.agg(F.percentile_approx("score", ends, int(1 / error))).first()[0]
        above, reached = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < wanted <= reached:
            return low, high, above
        width *= 4


def draw(rows: DataFrame, wanted: int, eligible: Column, key: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1 for the highest ``score`` among ``eligible`` rows and so on up to ``wanted``, null for all others.

    Equal scores go by the smaller key, a null key last.  ``rows`` must be stored,
    as they are read several times.
    """
    unranked = F.lit(None).cast("long")
    total = rows.filter(eligible).count() if wanted > 0 else 0
    if not total:
        return rows.withColumn("rank", unranked)
    low, high, above = bracket(rows.filter(eligible), min(wanted, total), total)
    order = [F.desc("score"), F.asc_nulls_last(key), F.asc("_tie")]
    # rows equal in score and key are told apart by their place in the stored table
    tied = rows.filter(eligible).withColumns({"_tie": F.monotonically_increasing_id(), "_one": F.lit(1).cast("long")})
    top = running_totals(tied.filter(F.col("score") > high), order, {"rank": "_one"})
    edge = running_totals(tied.filter(F.col("score").between(low, high)), order, {"_place": "_one"})
    edge = edge.withColumn("rank", F.when(F.col("_place") <= wanted - above, F.col("_place") + above))
    rest = rows.filter(~eligible | (F.col("score") < low)).withColumn("rank", unranked)
    return rest.unionByName(top.select(*rest.columns)).unionByName(edge.select(*rest.columns))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``documents``.

    ``percent`` of the rows with at least ``least_words`` words are drawn by their
    likeness to the texts of ``target``; the others have no rank.  Null and empty
    texts have no features and weight 0, and an empty ``target`` favours rare
    features.  Repeated rows count and are drawn each for itself; no other column
    of ``documents`` is read or returned.
    """
    gain = gains(bucket_counts(documents, text), bucket_counts(target))
    rows = weighted(documents, gain, key, text).withColumn("score", F.col("weight") + noise(F.col(key), seed))
    rows = stable(rows)
    enough = F.col("n_words") >= least_words
    drawn = draw(rows, percent * rows.filter(enough).count() // 100, enough, key)
    return drawn.select(key, "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document drawn towards the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
