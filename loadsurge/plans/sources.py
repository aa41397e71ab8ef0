"""Source jobs: raw uploads and weather-station files to typed tables, and the upload merge."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.functions.scalars import trim_unicode
from loadsurge.operators.ordering import shared_folder
from loadsurge.operators.panel import latest_per_key, standardize
from loadsurge.operators.upserts import building_locations, merge_uploads
from loadsurge.sources import uploads as up
from loadsurge.sources import weather
from loadsurge.sources.tables import read_table, table_path
from loadsurge.plans import common


# Part of the folder name of the kept lines; raise it when the rules for a valid line change.
LINE_RULES = 1


def kept_uploads(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid and invalid lines of the uploaded files, parsed once and kept.

    They are kept below ``root``, by default the folder that ``spark.checkpoint.dir``
    names, where later sessions find them again.
    """
    root = root or spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    tag = hashlib.sha1(table_path(data_dir, "meter_uploads").encode()).hexdigest()[:12]
    return up.ingest_kept(read_table(spark, data_dir, "meter_uploads"), f"{root.rstrip('/')}/loadsurge-lines-{LINE_RULES}-{tag}")


def ingest_meter_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid line of the uploaded meter files, files sent twice counted once."""
    parsed, _ = kept_uploads(spark, data_dir)
    return parsed.select(*up.UPLOAD_COLUMNS)


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid upload lines with their raw text and the reason."""
    _, quarantine = kept_uploads(spark, data_dir)
    return quarantine


def parse_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long hourly weather table of every site and variable."""
    return weather.parse_weather_lines(read_table(spark, data_dir, "weather_lines"))


# City, district, variable and first month from the path; month from the file's markers.
_POINTS_CTE = r"""
l AS (
    SELECT path, line_no, trim(line) AS t,
           regexp_extract(path, '^(?:.*/)?([^/]+)/([^/_]+)_([^_]+)_(\d{6})_(\d{6})\.csv$', 1) AS city,
           regexp_extract(path, '^(?:.*/)?([^/]+)/([^/_]+)_([^_]+)_(\d{6})_(\d{6})\.csv$', 2) AS district,
           regexp_extract(path, '^(?:.*/)?([^/]+)/([^/_]+)_([^_]+)_(\d{6})_(\d{6})\.csv$', 3) AS variable,
           regexp_extract(path, '^(?:.*/)?([^/]+)/([^/_]+)_([^_]+)_(\d{6})_(\d{6})\.csv$', 4) AS first_
    FROM weather_lines
),
m AS (
    SELECT *, coalesce(last_value(CASE WHEN regexp_matches(t, '^\s*Start\s*:\s*\d{8}\s*$')
                                       THEN substr(regexp_extract(t, '\d{8}'), 1, 6) END IGNORE NULLS)
                       OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                       first_) AS ym
    FROM l
),
pts AS (
    SELECT city, district, variable, line_no,
           make_timestamp(CAST(substr(ym, 1, 4) AS BIGINT), CAST(substr(ym, 5, 2) AS BIGINT),
                          CAST(regexp_extract(t, '^(\d+),(\d+),(.*)$', 1) AS BIGINT),
                          CAST(regexp_extract(t, '^(\d+),(\d+),(.*)$', 2) AS BIGINT) // 100,
                          CAST(regexp_extract(t, '^(\d+),(\d+),(.*)$', 2) AS BIGINT) % 100, 0) AS ts,
           trim(regexp_extract(t, '^(\d+),(\d+),(.*)$', 3)) AS raw_
    FROM m WHERE line_no > 1 AND regexp_matches(t, '^(\d+),(\d+),(.*)$')
)"""

PARSE_WEATHER_LINES_SQL = f"""WITH {_POINTS_CTE}
SELECT city, district, variable, ts, CAST(raw_ AS DOUBLE) AS value FROM pts WHERE raw_ <> ''"""


def merge_weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site and hour with temperature, precipitation, humidity and wind side by side."""
    return weather.merge_weather_wide(read_table(spark, data_dir, "weather_lines"))


MERGE_WEATHER_WIDE_SQL = f"""WITH {_POINTS_CTE},
v AS (SELECT city, district, variable, ts, CASE WHEN raw_ <> '' THEN CAST(raw_ AS DOUBLE) END AS value FROM pts)
SELECT city, district, ts, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour,
       max(value) FILTER (WHERE variable = '기온') AS temp_c,
       max(value) FILTER (WHERE variable = '강수') AS precip_mm,
       max(value) FILTER (WHERE variable = '습도') AS humidity_pct,
       max(value) FILTER (WHERE variable = '풍속') AS wind_ms
FROM v GROUP BY city, district, ts"""


def merge_into_messages(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merge upload rows into the panel of raw meter messages, without making the panel first.

    The latest row of an hour is the same whether or not earlier messages are dropped before.
    """
    theirs = raw.join(parsed.select("building_id").distinct(), "building_id", "left_semi")
    latest = latest_per_key(theirs, ["building_id", "ts"], "received_at", ["location"])
    homes = building_locations(latest.select("building_id", trim_unicode("location").alias("location")))
    return merge_uploads(standardize(raw), parsed, homes)


def upsert_meter_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel with the valid upload rows merged in, latest received row winning."""
    parsed, _ = kept_uploads(spark, data_dir)
    return merge_into_messages(common.raw_readings(spark, data_dir), parsed)


def compare_usage(files: DataFrame, panel: DataFrame) -> DataFrame:
    """Usage in operators' files against the collector's, hour by hour, summed up per building.

    ``files`` holds valid upload lines with ``received_at``; of an hour sent several
    times the latest arrival counts, then the larger upload, then the later line.
    ``panel`` has one row per ``building_id`` and ``ts``.
    """
    last = F.max_by("kwh", F.struct("received_at", "upload_id", "line_no"))
    theirs = files.groupBy("building_id", "ts").agg(last.alias("theirs"))
    pairs = theirs.join(panel.select("building_id", "ts", F.col("kwh").alias("ours")), ["building_id", "ts"], "left")
    matched = F.col("ours").isNotNull()
    return pairs.groupBy("building_id").agg(
        F.count("*").alias("file_hours"), F.count_if(matched).alias("matched_hours"), F.count_if(~matched).alias("missed_hours"),
        F.count_if(F.abs(F.col("theirs") - F.col("ours")) < 0.0005).alias("equal_hours"),
        F.percentile(F.when(F.col("ours") > 0, F.col("theirs") / F.col("ours")), F.lit(0.5)).alias("median_ratio"))


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings whose files and collector disagree: a steady ratio tells a wrong unit, missed hours a gap in collection."""
    parsed, _ = up.ingest_uploads(read_table(spark, data_dir, "upload_archive"))
    return compare_usage(parsed, common.numeric_panel(spark, data_dir))
