"""Saved models belong to the files they were fitted on, and no reading is lost on the way to a result."""

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from loadsurge.operators.evaluation import roc_auc
from loadsurge.operators.forecast import forecast_per_building
from loadsurge.plans.panel import interpolate_usage


def write_readings(spark, folder, usage):
    rows = [(1, datetime(2024, 7, 1, i), v) for i, v in enumerate(usage)]
    df = spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, kwh double")
    for name in ("temp_c", "wind_ms", "humidity_pct", "precip_mm", "sunshine_hr", "has_nonelectric_cooling", "has_solar"):
        df = df.withColumn(name, F.lit(0.0))
    df.withColumns({"location": F.lit("a/b"), "received_at": F.col("ts")}).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "meter_readings.parquet"))


def test_usage_is_filled_between_known_neighbours(spark, scratch):
    write_readings(spark, scratch, [None, 2.0, None, None, 8.0, None])
    rows = interpolate_usage(spark, scratch).orderBy("ts").collect()
    assert [r.kwh_filled for r in rows] == [None, 2.0, 4.0, 6.0, 8.0, 8.0]
    assert [r.filled for r in rows] == [False, False, True, True, False, True]


def test_building_without_training_rows_keeps_its_rows(spark):
    rows = [(7, datetime(2024, 7, 1), 1.0, True, 20.0)]
    df = spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, y double, is_test boolean, temp_c double")
    (row,) = forecast_per_building(df, ["temp_c"]).collect()
    assert (row.building_id, row.y, row.is_test, row.yhat, row.trend) == (7, 1.0, True, None, None)


def test_area_under_curve_of_four_scores(spark):
    df = spark.createDataFrame([(False, 0.1), (False, 0.4), (True, 0.35), (True, 0.8)], "label boolean, score double")
    assert roc_auc(df).first().auc == 0.75
