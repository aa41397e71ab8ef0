"""Reports over the panel and the labelled readings: surge calendars, profiles and summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsurge.columns import FLAGS, MEASURES, PANEL_COLUMNS, WEATHER
from loadsurge.functions.scalars import trim_unicode, weekday_monday0
from loadsurge.operators.runs import flag_runs
from loadsurge.operators.ordering import stable
from loadsurge.operators.stats import exact_quantiles, unpivot_values
from loadsurge.plans import common
from loadsurge.plans.sql import LABELLED_CTE, PANEL_CTE


def surge_rate_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surges, rows, buildings and surge rate per equipment-flag pair."""
    lab = common.labelled(spark, data_dir)
    return lab.groupBy(*FLAGS).agg(
        F.count_if("is_surge").alias("surges"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("building_id").alias("buildings"),
    ).withColumn("surge_rate", F.col("surges") / F.col("rows"))


SURGE_RATE_BY_EQUIPMENT_SQL = f"""WITH {LABELLED_CTE}
SELECT has_nonelectric_cooling, has_solar, CAST(count(*) FILTER (WHERE is_surge) AS BIGINT) AS surges,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT building_id) AS BIGINT) AS buildings,
       count(*) FILTER (WHERE is_surge) / count(*) AS surge_rate
FROM labelled GROUP BY 1, 2"""


def surge_count_in_period(spark: SparkSession, data_dir: str, start: str = "2024-08-17 00:00:00",
                          end: str = "2024-08-24 00:00:00") -> DataFrame:
    """Surges and labelled rows per building inside a half-open candidate holdout."""
    lab = common.labelled(spark, data_dir)
    t = F.col("ts")
    inside = (t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz"))
    return lab.groupBy("building_id").agg(
        F.count_if(inside & F.col("is_surge")).alias("surges"), F.count_if(inside).alias("rows"))


SURGE_COUNT_IN_PERIOD_SQL = f"""WITH {LABELLED_CTE}
SELECT building_id,
       CAST(count(*) FILTER (WHERE is_surge AND ts >= TIMESTAMP '2024-08-17' AND ts < TIMESTAMP '2024-08-24') AS BIGINT) AS surges,
       CAST(count(*) FILTER (WHERE ts >= TIMESTAMP '2024-08-17' AND ts < TIMESTAMP '2024-08-24') AS BIGINT) AS rows
FROM labelled GROUP BY building_id"""


def surge_counts_sliding(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """Surges and rows per building in overlapping spans of ``days`` days stepping one day.

    Daily counts are formed first, each day then feeds the ``days`` spans that
    hold it, and a per-building spine of span starts keeps empty spans.
    """
    lab = common.labelled(spark, data_dir)
    daily = lab.groupBy("building_id", F.to_date("ts").alias("d")).agg(
        F.count_if("is_surge").alias("s"), F.count(F.lit(1)).alias("r"))
    spans = daily.select("building_id", "s", "r",
                         F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "d") \
        .select("building_id", F.date_sub("d", F.col("_k")).alias("span_day"), "s", "r") \
        .groupBy("building_id", "span_day").agg(F.sum("s").alias("surges"), F.sum("r").alias("rows"))
    bounds = daily.groupBy("building_id").agg(F.min("d").alias("_lo"), F.max("d").alias("_hi"))
    spine = bounds.where(F.date_diff("_hi", "_lo") >= days - 1).select(
        "building_id", F.explode(F.sequence("_lo", F.date_sub("_hi", days - 1))).alias("span_day"))
    out = spine.join(spans, ["building_id", "span_day"], "left")
    start = F.col("span_day").cast("timestamp_ntz")
    return out.select(
        "building_id", start.alias("span_start"), (start + F.make_dt_interval(F.lit(days))).alias("span_end"),
        F.coalesce("surges", F.lit(0)).cast("bigint").alias("surges"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


SURGE_COUNTS_SLIDING_SQL = f"""WITH {LABELLED_CTE},
b AS (SELECT building_id, min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM labelled GROUP BY 1),
s AS (SELECT building_id, CAST(unnest(generate_series(lo::TIMESTAMP, (hi - 1)::TIMESTAMP, INTERVAL 1 DAY)) AS TIMESTAMP) AS span_start
      FROM b WHERE hi - lo >= 1)
SELECT s.building_id, s.span_start, s.span_start + INTERVAL 2 DAY AS span_end,
       CAST(count(l.ts) FILTER (WHERE l.is_surge) AS BIGINT) AS surges, CAST(count(l.ts) AS BIGINT) AS rows
FROM s LEFT JOIN labelled l ON l.building_id = s.building_id AND l.ts >= s.span_start
     AND l.ts < s.span_start + INTERVAL 2 DAY
GROUP BY 1, 2, 3"""


def surge_days(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Building-days with at least ``min_count`` surges and their peak change."""
    lab = common.labelled(spark, data_dir).where("is_surge")
    return lab.groupBy("building_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("surges"), F.max("change_pct").alias("peak_change_pct")
    ).where(F.col("surges") >= min_count)


SURGE_DAYS_SQL = f"""WITH {LABELLED_CTE}
SELECT building_id, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS surges, max(change_pct) AS peak_change_pct
FROM labelled WHERE is_surge GROUP BY 1, 2 HAVING count(*) >= 3"""


def surge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contiguous runs of surge hours per building, with their peaks."""
    lab = common.labelled(spark, data_dir)
    return flag_runs(lab, F.col("is_surge"), {"peak_kwh": "kwh", "peak_change_pct": "change_pct"})


SURGE_RUNS_SQL = f"""WITH {LABELLED_CTE},
m AS (SELECT *, CASE WHEN is_surge AND (lag(ts) OVER b IS NULL OR lag(ts) OVER b <> ts - INTERVAL 1 HOUR
                                        OR NOT lag(is_surge) OVER b) THEN 1 ELSE 0 END AS st
      FROM labelled WINDOW b AS (PARTITION BY building_id ORDER BY ts)),
n AS (SELECT *, sum(st) OVER (PARTITION BY building_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT building_id, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS hours,
       max(kwh) AS peak_kwh, max(change_pct) AS peak_change_pct
FROM n WHERE is_surge GROUP BY building_id, run"""


def flag_above_limit(spark: SparkSession, data_dir: str, limit: float = 1500.0) -> DataFrame:
    """Runs of readings above an absolute usage limit at consecutive hours."""
    p = common.numeric_panel(spark, data_dir)
    return flag_runs(p, F.col("kwh") > limit, {"peak_kwh": "kwh"})


FLAG_ABOVE_LIMIT_SQL = f"""WITH {PANEL_CTE},
m AS (SELECT *, coalesce(kwh > 1500, false) AS f_ FROM panel),
m2 AS (SELECT *, CASE WHEN f_ AND (lag(ts) OVER b IS NULL OR lag(ts) OVER b <> ts - INTERVAL 1 HOUR
                                   OR NOT lag(f_) OVER b) THEN 1 ELSE 0 END AS st
       FROM m WINDOW b AS (PARTITION BY building_id ORDER BY ts)),
n AS (SELECT *, sum(st) OVER (PARTITION BY building_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM m2)
SELECT building_id, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS BIGINT) AS hours, max(kwh) AS peak_kwh
FROM n WHERE f_ GROUP BY building_id, run"""


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage and weather per calendar month, labelled by the month's last day."""
    p = common.numeric_panel(spark, data_dir)
    return p.groupBy(F.last_day("ts").alias("month_end")).agg(*[F.avg(c).alias(c) for c in MEASURES])


MONTHLY_MEAN_SQL = f"""WITH {PANEL_CTE}
SELECT last_day(ts) AS month_end, avg(kwh) AS kwh, avg(temp_c) AS temp_c, avg(wind_ms) AS wind_ms,
       avg(humidity_pct) AS humidity_pct, avg(precip_mm) AS precip_mm, avg(sunshine_hr) AS sunshine_hr
FROM panel GROUP BY 1"""


def weather_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation across buildings of each weather measure per hour."""
    p = common.numeric_panel(spark, data_dir)
    return p.groupBy("ts").agg(
        F.stddev_samp("temp_c").alias("temp_sd"), F.stddev_samp("wind_ms").alias("wind_sd"),
        F.stddev_samp("humidity_pct").alias("humidity_sd"), F.stddev_samp("precip_mm").alias("precip_sd"),
        F.count(F.lit(1)).alias("buildings"))


WEATHER_DISPERSION_SQL = f"""WITH {PANEL_CTE}
SELECT ts, stddev_samp(temp_c) AS temp_sd, stddev_samp(wind_ms) AS wind_sd,
       stddev_samp(humidity_pct) AS humidity_sd, stddev_samp(precip_mm) AS precip_sd,
       CAST(count(*) AS BIGINT) AS buildings
FROM panel GROUP BY ts"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of each measure."""
    long = unpivot_values(stable(common.numeric_panel(spark, data_dir).select(*MEASURES)), [], MEASURES)
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "column", "value", [0.25, 0.5, 0.75]).groupBy("column").pivot(
        "q_index", [0, 1, 2]).agg(F.first("value"))
    q = q.select("column", F.col("0").alias("q25"), F.col("1").alias("q50"), F.col("2").alias("q75"))
    return moments.join(q, "column").select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


DESCRIBE_COLUMNS_SQL = f"""WITH {PANEL_CTE},
l AS (UNPIVOT (SELECT kwh, temp_c, wind_ms, humidity_pct, precip_mm, sunshine_hr FROM panel)
      ON kwh, temp_c, wind_ms, humidity_pct, precip_mm, sunshine_hr INTO NAME "column" VALUE value)
SELECT "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY 1"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, nulls, NaNs and non-null count of every column of the raw meter table."""
    raw = common.raw_readings(spark, data_dir)
    fields = raw.schema.fields
    floating = {"double", "float"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        nan = F.count_if(F.isnan(f.name)) if f.dataType.simpleString() in floating else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"x_{f.name}"))
    wide = raw.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                              F.col(f"n_{f.name}").alias("nulls"), F.col(f"x_{f.name}").alias("nans"))
                     for f in fields])
    return wide.select("_rows", F.explode(rows).alias("_c")).select(
        "_c.column", "_c.type", F.col("_rows").alias("rows"), "_c.nulls", "_c.nans",
        (F.col("_rows") - F.col("_c.nulls")).alias("non_null"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per panel column, a missing value counting as one more."""
    p = common.panel(spark, data_dir)
    aggs = []
    for c in PANEL_COLUMNS:
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c))
    wide = p.agg(*aggs)
    return wide.unpivot([], PANEL_COLUMNS, "column", "distinct_values").select(
        "column", F.col("distinct_values").cast("bigint"))


DISTINCT_COUNTS_SQL = f"""WITH {PANEL_CTE},
c AS (SELECT {', '.join(f'count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS {c}' for c in PANEL_COLUMNS)}
      FROM panel)
SELECT "column", CAST(distinct_values AS BIGINT) AS distinct_values
FROM (UNPIVOT c ON {', '.join(PANEL_COLUMNS)} INTO NAME "column" VALUE distinct_values)"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the category columns as text, with their panel row counts."""
    p = common.panel(spark, data_dir)
    cats = ["building_id", "location", *FLAGS]
    long = p.select(*[F.col(c).cast("string").alias(c) for c in cats]).unpivot([], cats, "column", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


DISTINCT_VALUES_SQL = f"""WITH {PANEL_CTE},
l AS (UNPIVOT (SELECT CAST(building_id AS VARCHAR) AS building_id, location,
                      CAST(has_nonelectric_cooling AS VARCHAR) AS has_nonelectric_cooling,
                      CAST(has_solar AS VARCHAR) AS has_solar FROM panel)
      ON building_id, location, has_nonelectric_cooling, has_solar INTO NAME "column" VALUE value)
SELECT "column", value, CAST(count(*) AS BIGINT) AS rows FROM l WHERE value IS NOT NULL GROUP BY 1, 2"""


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-null values per column of the stored table (trimmed location).

    HyperLogLog++ sketches give every estimate in one pass.  Columns whose
    estimate is small are then counted exactly, which is cheap because their
    distinct sets are small.
    """
    raw = common.raw_readings(spark, data_dir).withColumn("location", trim_unicode("location"))
    cols = raw.columns
    est = raw.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols]).first().asDict()
    small = [c for c in cols if est[c] <= exact_below]
    exact = raw.agg(*[F.count_distinct(c).alias(c) for c in small]).first().asDict() if small else {}
    rows = [(c, int(exact.get(c, est[c]))) for c in cols]
    return spark.createDataFrame(rows, "column string, distinct_estimate bigint")


def approx_usage_quantiles(spark: SparkSession, data_dir: str,
                           quantiles: tuple[float, ...] = (0.05, 0.5, 0.95, 0.99)) -> DataFrame:
    """Approximate usage percentiles per building (rank error far below 1% of n)."""
    p = common.numeric_panel(spark, data_dir).where(F.col("kwh").isNotNull())
    qs = list(quantiles)
    agg = p.groupBy("building_id").agg(
        F.percentile_approx("kwh", qs, 10000).alias("_v"), F.count(F.lit(1)).alias("n"))
    return agg.select("building_id", "n", F.posexplode("_v").alias("_i", "kwh")).select(
        "building_id", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"),
        "kwh", "n")


def count_zero_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, negative, missing usage and weekend rows per building."""
    p = common.numeric_panel(spark, data_dir)
    return p.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("kwh") == 0).alias("zero_kwh"),
        F.count_if(F.col("kwh") < 0).alias("negative_kwh"), F.count_if(F.col("kwh").isNull()).alias("null_kwh"),
        F.count_if(weekday_monday0("ts") >= 5).alias("weekend_rows"))


COUNT_ZERO_USAGE_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE kwh = 0) AS BIGINT) AS zero_kwh,
       CAST(count(*) FILTER (WHERE kwh < 0) AS BIGINT) AS negative_kwh,
       CAST(count(*) FILTER (WHERE kwh IS NULL) AS BIGINT) AS null_kwh,
       CAST(count(*) FILTER (WHERE isodow(ts) >= 6) AS BIGINT) AS weekend_rows
FROM panel GROUP BY building_id"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of usage and weather columns.

    All 15 pairs and 6 diagonals come from one aggregation; a pair counts the
    rows where both values exist and is NULL without variance.
    """
    p = common.numeric_panel(spark, data_dir)
    cols = MEASURES
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
            corr = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            if x == y:
                corr = F.when(sxx > 0, F.lit(1.0))
            aggs += [corr.alias(f"c|{x}|{y}"), F.regr_count(y, x).alias(f"n|{x}|{y}")]
    wide = p.agg(*aggs)
    structs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = (x, y) if i <= j else (y, x)
            structs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                    F.col(f"`c|{a}|{b}`").alias("corr"), F.col(f"`n|{a}|{b}`").alias("pairs")))
    return wide.select(F.explode(F.array(*structs)).alias("_p")).select("_p.x", "_p.y", "_p.corr", "_p.pairs")


def timeline_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage per hour for each building, each flag value and overall, with a 95% band.

    One grouping-sets aggregation computes all four groupings with a single shuffle.
    """
    p = common.numeric_panel(spark, data_dir).where(F.col("kwh").isNotNull())
    g = p.select(F.col("building_id").cast("string").alias("b"),
                 F.col("has_nonelectric_cooling").cast("string").alias("c"),
                 F.col("has_solar").cast("string").alias("s"), "ts", "kwh")
    agg = g.groupingSets([["b", "ts"], ["c", "ts"], ["s", "ts"], ["ts"]], "b", "c", "s", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.avg("kwh").alias("mean_kwh"), F.stddev_samp("kwh").alias("_sd"),
        F.grouping("b").alias("_gb"), F.grouping("c").alias("_gc"), F.grouping("s").alias("_gs"))
    category = (F.when(F.col("_gb") == 0, F.lit("building_id")).when(F.col("_gc") == 0, F.lit("has_nonelectric_cooling"))
                .when(F.col("_gs") == 0, F.lit("has_solar")).otherwise(F.lit("all")))
    value = (F.when(F.col("_gb") == 0, F.col("b")).when(F.col("_gc") == 0, F.col("c"))
             .when(F.col("_gs") == 0, F.col("s")))
    half = F.lit(1.96) * F.col("_sd") / F.sqrt("n")
    return agg.select(category.alias("category"), value.alias("value"), "ts", "n", "mean_kwh",
                      F.when(F.col("n") >= 2, F.col("mean_kwh") - half).alias("lo"),
                      F.when(F.col("n") >= 2, F.col("mean_kwh") + half).alias("hi"))


TIMELINE_BY_CATEGORY_SQL = f"""WITH {PANEL_CTE},
p AS (SELECT * FROM panel WHERE kwh IS NOT NULL),
g AS (
    SELECT 'building_id' AS category, CAST(building_id AS VARCHAR) AS value, ts, count(*) AS n, avg(kwh) AS m, stddev_samp(kwh) AS sd FROM p GROUP BY 2, 3
    UNION ALL SELECT 'has_nonelectric_cooling', CAST(has_nonelectric_cooling AS VARCHAR), ts, count(*), avg(kwh), stddev_samp(kwh) FROM p GROUP BY 2, 3
    UNION ALL SELECT 'has_solar', CAST(has_solar AS VARCHAR), ts, count(*), avg(kwh), stddev_samp(kwh) FROM p GROUP BY 2, 3
    UNION ALL SELECT 'all', NULL, ts, count(*), avg(kwh), stddev_samp(kwh) FROM p GROUP BY 3
)
SELECT category, value, ts, CAST(n AS BIGINT) AS n, m AS mean_kwh,
       CASE WHEN n >= 2 THEN m - 1.96 * sd / sqrt(n) END AS lo, CASE WHEN n >= 2 THEN m + 1.96 * sd / sqrt(n) END AS hi
FROM g"""


def mean_sunshine_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sunshine at each observed temperature value."""
    p = common.numeric_panel(spark, data_dir).where(F.col("temp_c").isNotNull())
    return p.groupBy("temp_c").agg(F.avg("sunshine_hr").alias("mean_sunshine_hr"), F.count(F.lit(1)).alias("rows"))


MEAN_SUNSHINE_BY_TEMPERATURE_SQL = f"""WITH {PANEL_CTE}
SELECT temp_c, avg(sunshine_hr) AS mean_sunshine_hr, CAST(count(*) AS BIGINT) AS rows
FROM panel WHERE temp_c IS NOT NULL GROUP BY 1"""


# A Gaussian term exp(-d^2 / 2) is exactly 0.0 in double once |d| exceeds about 38.6,
# so grid points farther than this many bandwidths from a value receive nothing from it.
_KERNEL_REACH = 38.7


def usage_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each measure per equipment group on a ``points`` grid.

    Bandwidth ``h = s * n^(-1/5)``; the grid runs from ``min - 3h`` to ``max + 3h``.
    Values are counted per distinct value first; each distinct value only visits
    the grid points its kernel reaches, so the work grows with the data, not
    with data times grid size.
    """
    p = common.numeric_panel(spark, data_dir)
    long = unpivot_values(p, FLAGS, MEASURES)
    keys = ["column", *FLAGS]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n"), F.lit(-0.2))
    stats = stats.withColumn("h", h).withColumns({
        "x0": F.col("lo") - 3 * F.col("h"),
        "step": ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h"))) / (points - 1),
    })
    per_value = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
    # One row per column and group: a proven small table.
    joined = per_value.join(F.broadcast(stats), keys)
    reach = _KERNEL_REACH * F.col("h")
    first = F.greatest(F.ceil((F.col("value") - reach - F.col("x0")) / F.col("step")), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("value") + reach - F.col("x0")) / F.col("step")), F.lit(points - 1)).cast("int")
    grid = joined.select(*keys, "value", "cnt", "n", "h", "x0", "step",
                         F.explode(F.sequence(first, last)).alias("point"))
    x = F.col("x0") + F.col("point") * F.col("step")
    term = F.col("cnt") * F.exp(-F.pow((x - F.col("value")) / F.col("h"), 2) / 2)
    dens = grid.groupBy(*keys, "point").agg(F.sum(term).alias("_sum"))
    full = stats.select(*keys, "n", "h", "x0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = full.join(dens, [*keys, "point"], "left")
    return out.select(
        "column", *FLAGS, "point", (F.col("x0") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce("_sum", F.lit(0.0)) / F.col("n") / (F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def baseline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For Wednesday 09:00 readings, the comparable readings at fixed offsets back."""
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts", "kwh")
    targets = p.where((weekday_monday0("ts") == 2) & (F.hour("ts") == 9))
    offsets = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(h).alias("offset_hours"))
                        for k, h in [("week", 168), ("week", 336), ("week", 504), ("week", 672),
                                     ("day", 24), ("day", 48), ("hour", 1), ("hour", 2)]])
    probes = targets.select("building_id", "ts", "kwh", F.explode(offsets).alias("_o")).select(
        "building_id", "ts", "kwh", "_o.kind", "_o.offset_hours",
        (F.col("ts") - F.make_dt_interval(F.lit(0), F.col("_o.offset_hours"))).alias("ref_ts"))
    refs = p.select("building_id", F.col("ts").alias("ref_ts"), F.col("kwh").alias("ref_kwh"))
    return probes.join(refs, ["building_id", "ref_ts"], "left").select(
        "building_id", "ts", "kind", "offset_hours", "ref_ts", "kwh", "ref_kwh")


BASELINE_AUDIT_SQL = f"""WITH {PANEL_CTE},
t AS (SELECT building_id, ts, kwh FROM panel WHERE isodow(ts) = 3 AND hour(ts) = 9),
o AS (SELECT * FROM (VALUES ('week', 168), ('week', 336), ('week', 504), ('week', 672),
                            ('day', 24), ('day', 48), ('hour', 1), ('hour', 2)) v(kind, offset_hours))
SELECT t.building_id, t.ts, o.kind, CAST(o.offset_hours AS INTEGER) AS offset_hours,
       t.ts - to_hours(o.offset_hours) AS ref_ts, t.kwh, p.kwh AS ref_kwh
FROM t CROSS JOIN o LEFT JOIN panel p ON p.building_id = t.building_id AND p.ts = t.ts - to_hours(o.offset_hours)"""
