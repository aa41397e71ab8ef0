"""Prepare a document corpus for training: four stages, each stored before the next begins.

Toxic documents go, then those that fail the quality policy, then all but one of
each group of near-duplicates; what is left is packed into training sequences.
Each stage reads everything that the stage before it kept.  Stored stages lie in
the session's shared folder, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.llm import bpe, near_duplicates, packing, quality, toxicity
from loadsurge.operators.ordering import shared_folder
from loadsurge.sources.tables import read_table


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps, with their own columns even where it adds some of the same name."""
    private = {c: f"_column{i}" for i, c in enumerate(docs.columns) if c != "text"}
    kept = judge(docs.withColumnsRenamed(private))
    return kept.select(*[F.col(private.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7.

    Null and empty texts are not toxic and stay; repeated rows are judged alike.
    """
    tagger = toxicity.fitted(spark, docs, sf_dir)
    return _judged(docs, lambda rows: toxicity.tag(rows, tagger).filter(F.col("score") < 0.7))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every rule of the current quality policy.

    Null and empty texts have too few words and go; repeated rows are judged alike.
    """
    return _judged(docs, lambda rows: quality.ledger(rows).filter(quality.passes("v1")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each near-duplicate group.

    Rows are told apart by their place in the stored table, so repeated and null
    ``doc_id`` do no harm: of equal rows one stays.  Null and empty texts are one
    group.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    groups = near_duplicates.near_duplicates(placed.select("_place", "text"), key="_place")
    others = groups.filter(F.col("_place") != F.col("group_id")).select("_place")
    return placed.join(others, "_place", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    A null or empty text is one end token; repeated rows are packed each for itself.
    """
    return packing.pack(packing.cut(docs.select("doc_id", "text"), bpe.vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
