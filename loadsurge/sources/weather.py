"""Weather-station files, read as lines: a long hourly table and its wide form.

Each file is ``{city}/{district}_{variable}_{first month}_{last month}.csv``.
Line 1 is a header, data lines are ``day,HHMM,value``, and a marker line
``Start : YYYYMMDD`` switches the month for the lines that follow it in the
same file; lines before any marker belong to the first month of the path.

A file has one marker per month, so each file's markers fit in one small
array, kept with the file's path parts in a one-row-per-file table joined to
its lines; no sort of the lines is needed.  The wide form is
one pivot aggregation keyed by site and hour, which keeps an hour that any
variable has: the same rows as a full outer join of the four variables, in
one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsurge.functions.scalars import trim_unicode

# Variable names as written in the file paths, and our column for each:
# temperature, precipitation, humidity and wind speed.
VARIABLES = {"기온": "temp_c", "강수": "precip_mm", "습도": "humidity_pct", "풍속": "wind_ms"}

_PATH = r"^(?:.*/)?([^/]+)/([^/_]+)_([^_]+)_(\d{6})_(\d{6})\.csv$"
_MARKER = r"^\s*Start\s*:\s*(\d{4})(\d{2})(\d{2})\s*$"
_DATA = r"^(\d+),(\d+),(.*)$"


def weather_points(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(city, district, variable, ts, value, path, line_no)`` of the data lines.

    Lines with an empty value are dropped unless ``keep_empty``, which keeps
    them with a NULL value (the hour is present in the file).
    """
    # One row per file: its path parts and its few month markers, gathered by
    # one aggregation (combined map-side) and joined to the lines by path, so
    # the path is parsed once per file and no sort of the lines is needed.
    # A line takes the last marker above it, else the path's first month.
    t = trim_unicode("line")
    ym = F.concat(F.regexp_extract(t, _MARKER, 1), F.regexp_extract(t, _MARKER, 2))
    mark = F.when(t.rlike(_MARKER), F.struct(F.col("line_no").alias("n"), ym.alias("ym")))
    p = F.col("path")
    files = lines.groupBy("path").agg(F.sort_array(F.collect_list(mark)).alias("_marks")).select(
        "path", "_marks",
        F.regexp_extract(p, _PATH, 1).alias("city"),
        F.regexp_extract(p, _PATH, 2).alias("district"),
        F.regexp_extract(p, _PATH, 3).alias("variable"),
        F.regexp_extract(p, _PATH, 4).alias("_first"),
    )
    staged = lines.select("path", "line_no", t.alias("_t"))
    data = staged.where((F.col("line_no") > 1) & F.col("_t").rlike(_DATA)).join(files, "path", "left")
    above = F.filter(F.coalesce("_marks", F.array()), lambda mk: mk["n"] < F.col("line_no"))
    month = F.coalesce(F.try_element_at(above, F.lit(-1))["ym"], F.col("_first"))
    dated = data.withColumn("_ym", month)
    hhmm = F.regexp_extract("_t", _DATA, 2).cast("int")
    raw_value = trim_unicode(F.regexp_extract("_t", _DATA, 3))
    ts = F.make_timestamp_ntz(
        F.substring("_ym", 1, 4).cast("int"), F.substring("_ym", 5, 2).cast("int"),
        F.regexp_extract("_t", _DATA, 1).cast("int"), (hhmm / 100).cast("int"), hhmm % 100, F.lit(0))
    out = dated.select("city", "district", "variable", ts.alias("ts"),
                       F.when(raw_value != "", raw_value.try_cast("double")).alias("value"), "path", "line_no")
    return out if keep_empty else out.where(raw_value != "")


def parse_weather_lines(lines: DataFrame) -> DataFrame:
    """The long weather table: one row per data line with a value."""
    return weather_points(lines).select("city", "district", "variable", "ts", "value")


def merge_weather_wide(lines: DataFrame) -> DataFrame:
    """One row per site and hour that any variable's file has, a column per variable."""
    pts = weather_points(lines, keep_empty=True)
    wide = pts.groupBy("city", "district", "ts").pivot("variable", list(VARIABLES)).agg(
        F.max_by("value", "line_no"))
    return wide.select(
        "city", "district", "ts", F.month("ts").alias("month"), F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"), *[F.col(k).alias(v) for k, v in VARIABLES.items()],
    ).select("city", "district", "ts", "month", "day", "hour", "temp_c", "precip_mm", "humidity_pct", "wind_ms")


def station_hours(lines: DataFrame) -> DataFrame:
    """One row per ``location`` (``city/district``) and hour with its station's temperature, rain, humidity and wind.

    An hour given several times takes the last value by path, then line.
    """
    points = weather_points(lines).where(F.col("value").isNotNull())
    wide = points.groupBy(F.concat_ws("/", "city", "district").alias("location"), "ts").pivot(
        "variable", list(VARIABLES)).agg(F.max_by("value", F.struct("path", "line_no")))
    return wide.select("location", "ts", *[F.col(k).alias(v) for k, v in VARIABLES.items()])
