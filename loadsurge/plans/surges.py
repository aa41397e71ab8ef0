"""Surge labelling jobs: baselines, labels, rankings and surge calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.operators.ordering import with_position
from loadsurge.operators.surge import LABEL_COLUMNS, seasonal_baseline as add_baseline
from loadsurge.plans import common
from loadsurge.plans.sql import LABELLED_CTE, PANEL_CTE


def label_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled reading with its baseline, change and surge flag."""
    return common.labelled(spark, data_dir).select(*LABEL_COLUMNS)


LABEL_SURGES_SQL = f"WITH {LABELLED_CTE} SELECT * FROM labelled"


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel reading's baseline and the number of earlier slot rows it took."""
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts", "kwh")
    return add_baseline(p, frame_col="frame_rows").select(
        "building_id", "ts", "kwh", "frame_rows", "baseline_kwh")


SEASONAL_BASELINE_SQL = f"""WITH {PANEL_CTE},
based AS (
    SELECT building_id, ts, kwh,
        list_sort(list(kwh) FILTER (WHERE kwh IS NOT NULL) OVER w) AS frame_,
        CAST(count(*) OVER w AS INTEGER) AS frame_rows
    FROM panel
    WINDOW w AS (PARTITION BY building_id, isodow(ts), hour(ts) ORDER BY ts
                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT building_id, ts, kwh, frame_rows, CASE
    WHEN len(frame_) = 0 THEN NULL
    WHEN len(frame_) % 2 = 1 THEN frame_[(len(frame_) + 1) // 2]
    ELSE (frame_[len(frame_) // 2] + frame_[len(frame_) // 2 + 1]) / 2 END AS baseline_kwh
FROM based"""


def surge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges and labelled rows per building, ranked by surge count; zeros included."""
    buildings = common.raw_readings(spark, data_dir).select("building_id").distinct()
    counts = common.labelled(spark, data_dir).groupBy("building_id").agg(
        F.count_if("is_surge").alias("surge_count"), F.count(F.lit(1)).alias("labelled_rows"))
    report = buildings.join(counts, "building_id", "left").select(
        "building_id",
        F.coalesce("surge_count", F.lit(0)).cast("bigint").alias("surge_count"),
        F.coalesce("labelled_rows", F.lit(0)).cast("bigint").alias("labelled_rows"),
    )
    return with_position(report, [F.desc("surge_count"), F.asc("building_id")])


SURGE_REPORT_SQL = f"""WITH {LABELLED_CTE},
counts AS (
    SELECT b.building_id,
           CAST(count(l.building_id) FILTER (WHERE l.is_surge) AS BIGINT) AS surge_count,
           CAST(count(l.building_id) AS BIGINT) AS labelled_rows
    FROM (SELECT DISTINCT building_id FROM meter_readings) b
    LEFT JOIN labelled l USING (building_id)
    GROUP BY b.building_id
)
SELECT building_id, surge_count, labelled_rows,
       CAST(row_number() OVER (ORDER BY surge_count DESC, building_id) AS INTEGER) AS position
FROM counts"""
