"""Inputs shared by the jobs: the cleaned panel and the labelled readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsurge.operators.features import build_surge_features
from loadsurge.operators.panel import clean_panel, measure_panel
from loadsurge.operators.surge import label_surges
from loadsurge.sources.tables import read_table

# Holdout days of the hourly classifiers: train before, test on 22 and 23 August.
TEST_START = "2024-08-22 00:00:00"
TEST_END = "2024-08-24 00:00:00"
# Holdout start of the three-hour models.
BLOCK_TEST_START = "2024-08-17 00:00:00"


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full cleaned panel, location and arrival time included."""
    return clean_panel(raw_readings(spark, data_dir))


def numeric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel measures and flags only: narrower rows for the numeric jobs."""
    return measure_panel(raw_readings(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings: the panel rows that have a baseline and complete weather."""
    return label_surges(numeric_panel(spark, data_dir))


def labelled_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled readings carrying the classifier features, with no join.

    Features are computed first on every panel row (dropped rows still feed
    lags and means), then the surge rule filters.  The per-building window's
    shuffle also serves the baseline window, whose partition keys extend it.
    """
    return label_surges(build_surge_features(numeric_panel(spark, data_dir)))
