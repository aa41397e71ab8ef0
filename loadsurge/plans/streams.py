"""Streaming jobs: meter rows consumed as a stream, the kept tables read back at the end.

Each job runs its stream to the end of the input (``availableNow``) and
returns the table it keeps; the result is the same however the input is cut
into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadsurge.plans import common
from loadsurge.plans.sql import LABELLED_CTE, PANEL_CTE
from loadsurge.sources.tables import table_path
from loadsurge.streaming.meter_feed import run_feed
from loadsurge.streaming.slot_feed import run_slot_feed
from loadsurge.streaming.upload_feed import run_upload_feed


def stream_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly panel upserted batch by batch from streamed meter rows."""
    return run_feed(spark, table_path(data_dir, "meter_readings"), keep=("panel",)).panel(spark)


def stream_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly usage per weather site, kept current as late rows and corrections stream in."""
    return run_feed(spark, table_path(data_dir, "meter_readings"), keep=("location_load",)).location_load(spark)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per building: distinct messages, late messages, corrected hours and the largest delay."""
    return run_feed(spark, table_path(data_dir, "meter_readings"), keep=("late_by_day",)).late_arrivals(spark)


def stream_surge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges and labelled rows per building, revised as late rows move baselines."""
    return run_slot_feed(spark, table_path(data_dir, "meter_readings")).surge_counts(spark)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A surge alert for each message that was one when it arrived, and whether later data upheld it."""
    return run_slot_feed(spark, table_path(data_dir, "meter_readings")).alerts(spark)


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel with streamed meter uploads merged in: latest received row per building and hour."""
    feed = run_upload_feed(spark, table_path(data_dir, "meter_uploads"), common.panel(spark, data_dir))
    return feed.panel(spark).select("building_id", "ts", "kwh", "received_at", "source")


STREAM_PANEL_UPSERT_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"

STREAM_LOCATION_LOAD_SQL = f"""WITH {PANEL_CTE}
SELECT location, ts, CAST(count(*) AS BIGINT) AS buildings, CAST(count(kwh) AS BIGINT) AS reporting,
       sum(kwh) AS total_kwh
FROM panel GROUP BY location, ts"""

STREAM_LATE_ARRIVALS_SQL = """
WITH m AS (SELECT DISTINCT building_id, ts, received_at FROM meter_readings),
h AS (SELECT building_id, ts, count(*) AS n,
             count(*) FILTER (WHERE received_at > ts + INTERVAL 25 HOUR) AS late,
             max(floor(date_diff('second', ts, received_at) / 3600)) AS delay
      FROM m GROUP BY building_id, ts)
SELECT building_id, CAST(sum(n) AS BIGINT) AS messages, CAST(sum(late) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS corrected_hours, CAST(max(delay) AS BIGINT) AS max_delay_hours
FROM h GROUP BY building_id"""

STREAM_SURGE_COUNTS_SQL = f"""WITH {LABELLED_CTE}
SELECT b.building_id, CAST(count(l.building_id) FILTER (WHERE l.is_surge) AS BIGINT) AS surge_count,
       CAST(count(l.building_id) AS BIGINT) AS labelled_rows
FROM (SELECT DISTINCT building_id FROM meter_readings) b LEFT JOIN labelled l USING (building_id)
GROUP BY b.building_id"""
