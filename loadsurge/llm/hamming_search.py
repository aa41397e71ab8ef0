"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each filed under its own value.  If two codes differ
in fewer than ``m * (r + 1)`` bits, then one of their ``m`` segments differs in at
most ``r``.  The search therefore looks up all segment values within radius 0, 1,
2, ... of a query's own, checks what it finds by full distance, and stops for a
query as soon as its k-th distance is covered by the radius searched.

Equal codes are one entry with their smallest identifiers, so a vector that many
rows share costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsurge.llm.lookups import constant
from loadsurge.operators.ordering import stable
from loadsurge.sources.tables import read_table


def sign_code(vector: Column, bits: int) -> Column:
    """One bit a dimension, set where the vector is positive, as an array of ``bits``-bit segments.

    Null and empty vectors have no code (null).
    """
    signs = F.array_join(F.transform(vector, lambda x: F.when(x > 0, "1").otherwise("0")), "")
    starts = F.sequence(F.lit(1), F.greatest(F.length(signs), F.lit(1)), F.lit(bits))
    return F.when(F.size(vector) > 0, F.transform(starts, lambda at: F.conv(F.substr(signs, at, F.lit(bits)), 2, 10).cast("int")))


def _differing(a: Column, b: Column) -> Column:
    """Number of differing bits in each segment of two codes."""
    return F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))


def _first(rows: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each key; Spark cuts each task's share to ``n`` before the shuffle."""
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.filter(F.col("_rank") <= n).drop("_rank")


def nearest(codes: DataFrame, queries: DataFrame, k: int, bits: int) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``, itself left out.

    Both have ``id`` and ``code`` (an array of ``bits``-bit segments, all of one
    length).  Returns ``id``, ``neighbour``, ``distance`` and ``rank``; equal
    distances are ranked by identifier.  Rows with a null id or code take no part;
    repeated ids count once; fewer than ``k`` other rows give fewer neighbours.
    """
    there = F.col("id").isNotNull() & F.col("code").isNotNull()
    # one more than k, as a query finds itself among the nearest
    entries = _first(codes.filter(there).select("id", "code").distinct(), "code", ["id"], k + 1)
    entries = stable(entries.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = queries.filter(there).select("id", "code").distinct()
    active = stable(asked.select(F.col("code").alias("query")).distinct())
    filed = entries.select("ids", F.col("code").alias("found"), F.posexplode("code").alias("segment", "value"))
    best = None
    for radius in range(bits + 1):
        flips = constant([x for x in range(1 << bits) if x.bit_count() == radius], "array<int>")
        probes = active.select("query", F.posexplode("query").alias("segment", "own"))
        probes = probes.select("query", "segment", F.explode(flips).alias("flip"), "own")
        probes = probes.select("query", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
        pairs = probes.join(filed, ["segment", "value"]).withColumn("_bits", _differing(F.col("query"), F.col("found")))
        # a pair counts where its closest segment is first met
        pairs = pairs.filter((F.array_min("_bits") == radius) & (F.array_position("_bits", F.lit(radius)) == F.col("segment") + 1))
        distance = F.aggregate("_bits", F.lit(0), lambda total, n: total + n)
        rows = pairs.select("query", distance.alias("distance"), F.explode("ids").alias("neighbour"))
        if best is not None:
            rows = rows.unionByName(best)
        best = stable(_first(rows, "query", ["distance", "neighbour"], k + 1))
        covered = F.size("query") * (radius + 1) - 1
        done = best.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("last"))
        done = done.filter((F.col("n") == k + 1) & (F.col("last") <= covered)).select("query")
        active = stable(active.join(done, "query", "left_anti"))
        if active.isEmpty():
            break
    found = asked.join(best.withColumnRenamed("query", "code"), "code").filter(F.col("neighbour") != F.col("id"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("id", "neighbour", "distance", "rank")


def segment_bits(rows: int, dimensions: int) -> int:
    """Bits of segments of equal width whose values are each shared by about one of ``rows`` codes."""
    segments = max(1, round(dimensions / math.log2(rows + 2)))
    return min(16, max(1, math.ceil(dimensions / segments)))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten nearest vectors by sign code of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    size = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    bits = segment_bits(*size)
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding"), bits).alias("code"))
    found = nearest(codes, codes.filter(F.col("id") % 100 == 0), k, bits)
    return found.withColumnRenamed("id", "vec_id")
