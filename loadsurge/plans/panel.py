"""Panel jobs: the cleaned panel, features, three-hour blocks, slices and reshapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsurge.columns import MEASURES, PANEL_COLUMNS, WEATHER
from loadsurge.functions.scalars import cyclic_hour, hour_block_start, weekday_monday0
from loadsurge.operators.features import FEATURE_COLUMNS, build_surge_features as add_features
from loadsurge.operators.surge import label_surges as label
from loadsurge.plans import common
from loadsurge.plans.sql import PANEL_CTE
from loadsurge.sources.tables import read_table


def clean_meter_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per building and hour: the latest received message, standardized."""
    return common.panel(spark, data_dir)


CLEAN_METER_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM panel"


def build_surge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, lag, rolling-weather and comfort features of every panel row."""
    return add_features(common.numeric_panel(spark, data_dir)).select(*FEATURE_COLUMNS)


BUILD_SURGE_FEATURES_SQL = f"""WITH {PANEL_CTE},
w AS (
    SELECT *,
        lag(temp_c, 1) OVER b AS temp_lag1, lag(temp_c, 24) OVER b AS temp_lag24,
        CASE WHEN count(temp_c) OVER (b ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
             THEN avg(temp_c) OVER (b ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS temp_ma3,
        CASE WHEN count(temp_c) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24
             THEN avg(temp_c) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS temp_ma24,
        CASE WHEN count(wind_ms) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24
             THEN avg(wind_ms) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS wind_ma24,
        CASE WHEN count(sunshine_hr) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24
             THEN avg(sunshine_hr) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS sunshine_ma24,
        CASE WHEN count(precip_mm) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) = 24
             THEN avg(precip_mm) OVER (b ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS precip_ma24
    FROM panel
    WINDOW b AS (PARTITION BY building_id ORDER BY ts)
)
SELECT building_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS dow,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       temp_lag1, temp_lag24, temp_ma3, temp_ma24, wind_ma24, sunshine_ma24, precip_ma24,
       13.12 + 0.6215 * temp_c - 11.37 * pow(wind_ms, 0.16) + 0.3965 * temp_c * pow(wind_ms, 0.16) AS apparent_temp,
       0.81 * temp_c + 0.01 * humidity_pct * (0.99 * temp_c - 14.3) + 46.3 AS discomfort_index
FROM w"""


def three_hour_blocks(panel: DataFrame, hours: int = 3) -> DataFrame:
    """Mean usage and weather per building and block of ``hours`` hours starting at midnight.

    ``hour_sin`` and ``hour_cos`` are means of the rows' values, not recomputed;
    ``rows`` counts panel rows; flags are the building's constants.
    """
    hour_sin, hour_cos = cyclic_hour(F.hour("ts"))
    staged = panel.withColumns({"_block": hour_block_start("ts", hours), "_sin": hour_sin, "_cos": hour_cos})
    return staged.groupBy("building_id", "_block").agg(
        *[F.avg(c).alias(c) for c in MEASURES],
        F.avg("_sin").alias("hour_sin"), F.avg("_cos").alias("hour_cos"),
        F.count(F.lit(1)).alias("rows"),
        F.max("has_nonelectric_cooling").alias("has_nonelectric_cooling"),
        F.max("has_solar").alias("has_solar"),
    ).withColumnRenamed("_block", "ts")


BLOCK_COLUMNS = ["building_id", "ts", *MEASURES, "hour_sin", "hour_cos", "rows", "has_nonelectric_cooling", "has_solar"]


def downsample_three_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour block means of the hourly panel per building."""
    return three_hour_blocks(common.numeric_panel(spark, data_dir)).select(*BLOCK_COLUMNS)


BLOCKS_CTE = PANEL_CTE + """,
blocks AS (
    SELECT building_id,
           date_trunc('day', ts) + to_hours(CAST(hour(ts) // 3 * 3 AS INTEGER)) AS ts,
           avg(kwh) AS kwh, avg(temp_c) AS temp_c, avg(wind_ms) AS wind_ms,
           avg(humidity_pct) AS humidity_pct, avg(precip_mm) AS precip_mm, avg(sunshine_hr) AS sunshine_hr,
           avg(sin(2 * pi() * hour(ts) / 24)) AS hour_sin, avg(cos(2 * pi() * hour(ts) / 24)) AS hour_cos,
           CAST(count(*) AS BIGINT) AS rows,
           bool_or(has_nonelectric_cooling) AS has_nonelectric_cooling, bool_or(has_solar) AS has_solar
    FROM panel
    GROUP BY building_id, date_trunc('day', ts) + to_hours(CAST(hour(ts) // 3 * 3 AS INTEGER))
)"""

DOWNSAMPLE_THREE_HOURS_SQL = f"WITH {BLOCKS_CTE} SELECT * FROM blocks"


def labelled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-hour blocks labelled by the surge rule, the block's start hour as the slot."""
    return label(three_hour_blocks(common.numeric_panel(spark, data_dir)))


def label_surges_three_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge labels of the three-hour panel."""
    return labelled_blocks(spark, data_dir).select(
        "building_id", "ts", "kwh", "baseline_kwh", "change_pct", "is_surge")


LABEL_SURGES_THREE_HOURS_SQL = f"""WITH {BLOCKS_CTE},
based AS (
    SELECT *, list_sort(list(kwh) FILTER (WHERE kwh IS NOT NULL) OVER (
        PARTITION BY building_id, isodow(ts), hour(ts) ORDER BY ts
        ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) AS frame_
    FROM blocks
),
b2 AS (
    SELECT *, CASE WHEN len(frame_) = 0 THEN NULL
        WHEN len(frame_) % 2 = 1 THEN frame_[(len(frame_) + 1) // 2]
        ELSE (frame_[len(frame_) // 2] + frame_[len(frame_) // 2 + 1]) / 2 END AS baseline_kwh
    FROM based
),
c AS (
    SELECT *, CASE WHEN baseline_kwh = 0 AND kwh > 0 THEN 'inf'::DOUBLE
        WHEN baseline_kwh = 0 AND kwh < 0 THEN '-inf'::DOUBLE
        WHEN baseline_kwh = 0 THEN 'nan'::DOUBLE
        ELSE ((kwh - baseline_kwh) / baseline_kwh) * 100 END AS change_pct
    FROM b2
    WHERE kwh IS NOT NULL AND baseline_kwh IS NOT NULL AND temp_c IS NOT NULL AND wind_ms IS NOT NULL
      AND humidity_pct IS NOT NULL AND precip_mm IS NOT NULL AND sunshine_hr IS NOT NULL
)
SELECT building_id, ts, kwh, baseline_kwh, change_pct, change_pct > 30 AS is_surge
FROM c WHERE NOT isnan(change_pct)"""


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One time-ordered usage array per building (NULL usage kept as a NULL element).

    A building's series is bounded by the span of its hours, one value per hour.
    """
    p = common.numeric_panel(spark, data_dir)
    arr = F.sort_array(F.collect_list(F.struct("ts", "kwh")))
    return p.groupBy("building_id").agg(arr.alias("_s")).select(
        "building_id", F.size("_s").alias("n"),
        F.col("_s.ts").alias("ts_list"), F.col("_s.kwh").alias("kwh_list"))


COLLECT_SERIES_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, CAST(count(*) AS INTEGER) AS n, list(ts ORDER BY ts) AS ts_list,
       list(kwh ORDER BY ts) AS kwh_list
FROM panel GROUP BY building_id"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows without any missing value."""
    return common.panel(spark, data_dir).na.drop("any")


DROP_INCOMPLETE_SQL = f"""WITH {PANEL_CTE}
SELECT * FROM panel WHERE {' AND '.join(f'{c} IS NOT NULL' for c in PANEL_COLUMNS)}"""


def filter_calendar(spark: SparkSession, data_dir: str, start: str = "2024-08-22 00:00:00",
                    end: str = "2024-08-24 00:00:00", hours: tuple[int, ...] = (6, 7, 8)) -> DataFrame:
    """Panel readings with ``start <= ts < end`` at the listed hours."""
    p = common.panel(spark, data_dir)
    t = F.col("ts")
    return p.where((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))
                   & F.hour(t).isin(list(hours))).select("building_id", "ts", "kwh")


FILTER_CALENDAR_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, ts, kwh FROM panel
WHERE ts >= TIMESTAMP '2024-08-22 00:00:00' AND ts < TIMESTAMP '2024-08-24 00:00:00' AND hour(ts) IN (6, 7, 8)"""


def filter_segment(spark: SparkSession, data_dir: str, cooling: bool = True, solar: bool = False,
                   weekend: bool = False) -> DataFrame:
    """Readings of one equipment group on weekdays or on weekends."""
    p = common.panel(spark, data_dir)
    is_weekend = weekday_monday0("ts") >= 5
    return p.where((F.col("has_nonelectric_cooling") == cooling) & (F.col("has_solar") == solar)
                   & (is_weekend == weekend)).select("building_id", "ts", "kwh", "temp_c")


FILTER_SEGMENT_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, ts, kwh, temp_c FROM panel
WHERE has_nonelectric_cooling AND NOT has_solar AND isodow(ts) < 6"""


def slice_readings(spark: SparkSession, data_dir: str, offset: int = 100, n: int = 5) -> DataFrame:
    """Rows at positions ``offset`` to ``offset + n - 1`` of the panel in key order.

    ``offset`` plus ``limit`` after a sort plans as a top-k, so only
    ``offset + n`` rows per task survive the sort.
    """
    p = common.panel(spark, data_dir).select("building_id", "ts", "kwh")
    page = p.orderBy("building_id", "ts").offset(offset).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy("building_id", "ts")
    return page.select((F.row_number().over(w) - 1 + offset).cast("bigint").alias("position"),
                       "building_id", "ts", "kwh")


SLICE_READINGS_SQL = f"""WITH {PANEL_CTE},
r AS (SELECT CAST(row_number() OVER (ORDER BY building_id, ts) - 1 AS BIGINT) AS position,
             building_id, ts, kwh FROM panel)
SELECT * FROM r WHERE position >= 100 AND position < 105"""


def readings_sorted_by_usage(spark: SparkSession, data_dir: str, building_id: int | None = None,
                             day: str = "2024-07-15") -> DataFrame:
    """One building-day's readings by usage ascending (the smallest building by default)."""
    p = common.numeric_panel(spark, data_dir)
    target = F.lit(building_id) if building_id is not None else p.select(F.min("building_id")).scalar()
    rows = p.where((F.col("building_id") == target) & (F.to_date("ts") == F.lit(day).cast("date"))
                   & F.col("kwh").isNotNull())
    w = Window.partitionBy("building_id").orderBy("kwh", "ts")
    return rows.select(F.row_number().over(w).alias("position"), "building_id", "ts", "kwh")


READINGS_SORTED_BY_USAGE_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY kwh, ts) AS INTEGER) AS position, building_id, ts, kwh
FROM panel WHERE building_id = (SELECT min(building_id) FROM panel)
  AND CAST(ts AS DATE) = DATE '2024-07-15' AND kwh IS NOT NULL"""


def interpolate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL usage linearly by row position between a building's neighbouring readings.

    Trailing NULLs take the last value; leading NULLs stay NULL.
    """
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts", "kwh")
    w = Window.partitionBy("building_id").orderBy("ts")
    pos = p.withColumn("_pos", F.row_number().over(w))
    known = F.when(F.col("kwh").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("kwh").alias("v")))
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    # the next known value is the last one seen when reading backwards
    after = Window.partitionBy("building_id").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, 0)
    nb = pos.withColumns({"_prev": F.last(known, ignorenulls=True).over(before),
                          "_next": F.last(known, ignorenulls=True).over(after)})
    interp = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (
        (F.col("_pos") - F.col("_prev.p")) / (F.col("_next.p") - F.col("_prev.p")))
    filled = (F.when(F.col("kwh").isNotNull(), F.col("kwh"))
              .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), interp)
              .when(F.col("_prev").isNotNull(), F.col("_prev.v")))
    return nb.select("building_id", "ts", "kwh", filled.alias("kwh_filled"),
                     (F.col("kwh").isNull() & filled.isNotNull()).alias("filled"))


def sequence_windows(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Each reading with the feature rows of the previous ``length`` rows, oldest first."""
    p = common.numeric_panel(spark, data_dir)
    return windows_of(p, MEASURES, "kwh", length)


def windows_of(df: DataFrame, cols: list[str], target: str, length: int, key: str = "building_id",
               ts: str = "ts", keep: list[str] | None = None) -> DataFrame:
    """``window``: the ``cols`` arrays of the ``length`` previous rows of the key; ``target`` the current value."""
    w = Window.partitionBy(key).orderBy(ts)
    feat = F.array(*[F.col(c).cast("double") for c in cols])
    staged = df.withColumns({"_f": feat, "_rn": F.row_number().over(w)})
    window = F.array(*[F.lag("_f", k).over(w) for k in range(length, 0, -1)])
    out = staged.withColumns({"window": window, "target": F.col(target).cast("double")})
    return out.where(F.col("_rn") > length).select(key, ts, "window", "target", *(keep or []))


SEQUENCE_WINDOWS_SQL = f"""WITH {PANEL_CTE},
f AS (SELECT building_id, ts, kwh, [kwh, temp_c, wind_ms, humidity_pct, precip_mm, sunshine_hr] AS f_,
             row_number() OVER (PARTITION BY building_id ORDER BY ts) AS rn_
      FROM panel)
SELECT building_id, ts,
       [lag(f_, 3) OVER b, lag(f_, 2) OVER b, lag(f_, 1) OVER b] AS window, kwh AS target
FROM f
WINDOW b AS (PARTITION BY building_id ORDER BY ts)
QUALIFY rn_ > 3"""


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reading, rows and missing hours in between, per building."""
    p = common.numeric_panel(spark, data_dir)
    agg = p.groupBy("building_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                       F.count(F.lit(1)).alias("rows"))
    span = F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1
    return agg.withColumn("missing_hours", (span - F.col("rows")).cast("bigint"))


TIME_EXTENT_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(*) AS BIGINT) AS rows,
       CAST(date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS BIGINT) AS missing_hours
FROM panel GROUP BY building_id"""


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date in the panel's extent with its label and reading count (zeros included)."""
    p = common.numeric_panel(spark, data_dir)
    daily = p.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    lo = daily.select(F.min("day")).scalar()
    hi = daily.select(F.max("day")).scalar()
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    return days.join(daily, "day", "left").select(
        "day", F.date_format("day", "yyyy-MM-dd EEE").alias("label"),
        (F.dayofmonth("day") == 1).alias("month_start"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


DATE_SPINE_SQL = f"""WITH {PANEL_CTE},
d AS (SELECT CAST(ts AS DATE) AS day, count(*) AS rows FROM panel GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d)::TIMESTAMP, (SELECT max(day) FROM d)::TIMESTAMP,
                                         INTERVAL 1 DAY)) AS DATE) AS day)
SELECT s.day, strftime(s.day, '%Y-%m-%d %a') AS label, day(s.day) = 1 AS month_start,
       CAST(coalesce(d.rows, 0) AS BIGINT) AS rows
FROM s LEFT JOIN d USING (day)"""


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each building and forecast hour, the most recently issued forecast."""
    f = read_table(spark, data_dir, "weather_forecasts")
    picked = F.max_by(F.struct("issued_at", *WEATHER), "issued_at")
    return f.groupBy("building_id", "ts").agg(picked.alias("_r"), F.count(F.lit(1)).alias("issues")).select(
        "building_id", "ts", "_r.issued_at", "issues", *[F.col(f"_r.{c}").alias(c) for c in WEATHER])


LATEST_FORECASTS_SQL = """
SELECT building_id, ts, issued_at, CAST(count(*) OVER k AS BIGINT) AS issues,
       temp_c, wind_ms, humidity_pct, precip_mm, sunshine_hr
FROM weather_forecasts
WINDOW k AS (PARTITION BY building_id, ts)
QUALIFY row_number() OVER (PARTITION BY building_id, ts ORDER BY issued_at DESC) = 1"""


def future_frame(spark: SparkSession, data_dir: str, periods: int = 48) -> DataFrame:
    """Each building's panel hours plus the next ``periods`` hours with forecast regressors."""
    regs = ["temp_c", "wind_ms", "humidity_pct", "precip_mm"]
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts", *regs)
    last = p.groupBy("building_id").agg(F.max("ts").alias("_last"))
    steps = F.sequence(F.lit(1), F.lit(periods))
    future = last.select("building_id", "_last", F.explode(steps).alias("_h")).select(
        "building_id", (F.col("_last") + F.make_dt_interval(F.lit(0), F.col("_h"))).alias("ts"))
    fc = latest_forecasts(spark, data_dir).select("building_id", "ts", *regs)
    fut = future.join(fc, ["building_id", "ts"], "left").withColumn("is_future", F.lit(True))
    hist = p.withColumn("is_future", F.lit(False))
    cols = ["building_id", "ts", "is_future", *regs]
    return hist.select(*cols).unionByName(fut.select(*cols))
