"""Does the surge classifier keep its quality over time?  Retrained before each of several holdouts.

Each period is searched, fitted and tested on its own, side by side with the
others, and its result is stored as soon as it is there: a run that was stopped
goes on with the periods that are missing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from loadsurge.columns import CLASSIFIER_FEATURES
from loadsurge.operators import models as m
from loadsurge.operators.evaluation import roc_auc
from loadsurge.plans.models import DECISION_THRESHOLD, DEPTH, RATE, ROUND_GRID, classifier_rows, model_folder
from loadsurge.sources.tables import path_exists

# Weekdays early in August and late in August; each holdout is two days long.
TEST_STARTS = tuple(datetime(2024, 8, day) for day in (6, 7, 22, 23))
TEST_DAYS = timedelta(days=2)
RESULT = ("test_start timestamp_ntz, train_rows long, train_surges long, test_rows long, test_surges long, "
          "tp long, fp long, fn long, tn long, roc_auc double")


def test_period(rows: DataFrame, start: datetime, path: str, grid: list[int], depth: int, rate: float) -> None:
    """Search, fit and test one period; its row of ``RESULT`` is stored at ``path`` once."""
    spark = rows.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    surge, is_test = F.col("is_surge"), F.col("ts") >= F.lit(start)
    counts = rows.agg(F.count_if(~is_test), F.count_if(~is_test & surge), F.count_if(is_test), F.count_if(is_test & surge)).first()
    outcome = (None,) * 5
    if 0 < counts[1] < counts[0]:
        train = rows.filter(~is_test)
        found = m.summarize_search(m.search_rounds(train, CLASSIFIER_FEATURES, grid, depth=depth, rate=rate))
        model = m.fit_gbt(train, CLASSIFIER_FEATURES, found.filter("best").first()["rounds"], depth=depth, rate=rate)
        scored = m.probability(model, m.assemble(rows.filter(is_test), CLASSIFIER_FEATURES))
        scored.select(surge.alias("label"), F.col("probability").alias("score")).write.mode("overwrite").parquet(f"{path}-scores")
        scores = spark.read.parquet(f"{path}-scores")
        hit, label = F.col("score") >= DECISION_THRESHOLD, F.col("label")
        cells = scores.agg(*[F.count_if(c) for c in (hit & label, hit & ~label, ~hit & label, ~hit & ~label)]).first()
        outcome = (*cells, roc_auc(scores).first()["auc"])
    spark.createDataFrame([(start, *counts, *outcome)], RESULT).coalesce(1).write.mode("overwrite").parquet(path)


def backtest(rows: DataFrame, folder: str, starts: tuple[datetime, ...] = TEST_STARTS, grid: list[int] = ROUND_GRID,
             depth: int = DEPTH, rate: float = RATE) -> DataFrame:
    """One row of ``RESULT`` per start: trained on all ``rows`` before it, tested on the two days from it.

    Rows are stored once, in parts by the first period that uses them, so files
    that a period reads hold no later rows and cannot depend on them.  Periods whose
    training rows lack a class have no outcome; the AUC also needs both classes
    among the test rows.  ``folder`` keeps the results.
    """
    spark, stored, starts = rows.sparkSession, f"{folder}/rows", sorted(starts)
    if not path_exists(spark, f"{stored}/_SUCCESS"):
        period = sum((F.col("ts") >= F.lit(s + TEST_DAYS)).cast("int") for s in starts)
        used = rows.filter(F.col("ts") < F.lit(starts[-1] + TEST_DAYS)).withColumn("period", period)
        used.repartition(spark.sparkContext.defaultParallelism, "building_id", "ts").sortWithinPartitions(
            "period", "building_id", "ts").write.mode("overwrite").partitionBy("period").parquet(stored)
    kept = spark.read.schema(StructType([*rows.schema, StructField("period", IntegerType())])).parquet(stored)
    with ThreadPoolExecutor(len(starts)) as pool:
        list(pool.map(lambda n: test_period(kept.filter(F.col("period") <= n), starts[n], f"{folder}/results/{starts[n]:%Y%m%d}", grid, depth, rate),
                      range(len(starts))))
    return spark.read.schema(RESULT).parquet(*[f"{folder}/results/{s:%Y%m%d}" for s in starts])


def backtest_surge_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, confusion and AUC of the surge classifier on four two-day holdouts, retrained before each."""
    rows = classifier_rows(spark, data_dir).select("building_id", "ts", "is_surge", *CLASSIFIER_FEATURES)
    return backtest(rows, model_folder(spark, data_dir, f"backtest-{DEPTH}-{RATE}-{'-'.join(map(str, ROUND_GRID))}"))
