"""Series jobs: seasonal-trend decomposition and additive forecasting per building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.operators.ordering import stable
from loadsurge.plans import common


def decompose_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, daily seasonal and residual usage of every gapless run of two days or more."""
    from loadsurge.operators.decompose import decompose_runs, gapless_runs

    return decompose_runs(gapless_runs(common.numeric_panel(spark, data_dir)))


# Forecast regressors: four weather measures, the weekend flag, the daily mean
# temperature and the degree-two terms of temperature, wind and humidity.
FORECAST_REGRESSORS = ["temp_c", "wind_ms", "humidity_pct", "precip_mm", "is_weekend", "temp_ma24"]


def forecast_surge_additive(spark: SparkSession, data_dir: str, holdout_days: int = 2) -> DataFrame:
    """Per building: additive trend, weekly, daily and regressor parts of the surge flag, trailing days held out."""
    from loadsurge.operators.forecast import forecast_per_building
    from loadsurge.operators.splits import split_trailing
    from loadsurge.operators.transforms import degree_two_terms

    rows = common.labelled_with_features(spark, data_dir)
    terms = degree_two_terms(["temp_c", "wind_ms", "humidity_pct"], style="column")
    rows = rows.select("building_id", "ts", F.col("is_surge").cast("double").alias("y"),
                       *FORECAST_REGRESSORS, *[c.alias(n) for n, c in terms])
    rows = split_trailing(rows, holdout_days)
    return forecast_per_building(rows, FORECAST_REGRESSORS + [n for n, _ in terms])


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Held-out accuracy of surge forecasts per building, and for all buildings where ``building_id`` is null.

    ``base_mse`` is the error of forecasting the building's share of surges in training.
    """
    from loadsurge.operators.evaluation import roc_auc

    share = forecasts.groupBy("building_id").agg(F.avg(F.when(~F.col("is_test"), F.col("y"))).alias("_share"))
    test = forecasts.where("is_test").join(share, "building_id")
    scored = F.col("yhat").isNotNull()
    inside = (F.col("lower") <= F.col("y")) & (F.col("y") <= F.col("upper"))
    measured = test.rollup("building_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("y") == 1).alias("surges"), F.count_if(scored).alias("scored"),
        F.avg((F.col("yhat") - F.col("y")) ** 2).alias("mse"),
        F.avg(F.when(scored, (F.col("_share") - F.col("y")) ** 2)).alias("base_mse"),
        F.avg(F.when(scored, inside.cast("double"))).alias("coverage"))
    ranked = test.where(scored).select("building_id", "yhat", (F.col("y") == 1).alias("label"))
    everyone = roc_auc(ranked, score="yhat").select(F.lit(None).cast("long").alias("_b"), "auc")
    areas = roc_auc(ranked, score="yhat", by=["building_id"]).select(F.col("building_id").alias("_b"), "auc").union(everyone)
    return measured.join(areas, F.col("building_id").eqNullSafe(F.col("_b")), "left").drop("_b").withColumnRenamed(
        "auc", "roc_auc")


def forecast_surge_additive_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the additive forecast foretells the surges of each building's last two days."""
    return forecast_accuracy(stable(forecast_surge_additive(spark, data_dir)))
