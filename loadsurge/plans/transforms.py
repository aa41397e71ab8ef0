"""Scaling, bands, bins, splits, folds and class weights over the panel and labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.columns import MEASURES, WEATHER
from loadsurge.functions.bands import BAND_COLUMNS
from loadsurge.operators import splits, transforms
from loadsurge.operators.selection import boxcox_lambda as fit_boxcox
from loadsurge.operators.ordering import stable
from loadsurge.operators.stats import unpivot_values
from loadsurge.plans import common
from loadsurge.plans.sql import LABELLED_CTE, PANEL_CTE


def zscore_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage z-scores over the whole panel (population deviation)."""
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts", "kwh")
    return transforms.zscore(p, "kwh")


ZSCORE_USAGE_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, ts, kwh, CASE WHEN kwh IS NULL THEN NULL
    WHEN (SELECT stddev_pop(kwh) FROM panel) = 0 THEN 0
    ELSE (kwh - (SELECT avg(kwh) FROM panel)) / (SELECT stddev_pop(kwh) FROM panel) END AS z
FROM panel"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and weather scaled by the range of the training rows (before the test days)."""
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts", *MEASURES)
    train = p.where(F.col("ts") < F.lit(common.TEST_START).cast("timestamp_ntz"))
    return transforms.minmax_scale(p, train, MEASURES)


MINMAX_SCALE_SQL = f"""WITH {PANEL_CTE},
r AS (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in MEASURES)}
      FROM panel WHERE ts < TIMESTAMP '2024-08-22')
SELECT building_id, ts, {', '.join(f'CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}' for c in MEASURES)}
FROM panel, r"""


def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's usage at zero mean and unit population variance."""
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts", "kwh")
    return transforms.normalize_per_key(p, "kwh").select("building_id", "ts", "kwh_norm")


NORMALIZE_SERIES_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, ts, CASE WHEN kwh IS NULL THEN NULL
    WHEN stddev_pop(kwh) OVER b = 0 THEN 0
    ELSE (kwh - avg(kwh) OVER b) / stddev_pop(kwh) OVER b END AS kwh_norm
FROM panel WINDOW b AS (PARTITION BY building_id)"""


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two terms of temperature, wind and humidity."""
    p = common.numeric_panel(spark, data_dir)
    terms = transforms.degree_two_terms(["temp_c", "wind_ms", "humidity_pct"], style="column")
    return p.select("building_id", "ts", *[c.alias(n) for n, c in terms])


POLYNOMIAL_FEATURES_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, ts, temp_c * temp_c AS temp_c_2, temp_c * wind_ms AS temp_c_wind_ms,
       temp_c * humidity_pct AS temp_c_humidity_pct, wind_ms * wind_ms AS wind_ms_2,
       wind_ms * humidity_pct AS wind_ms_humidity_pct, humidity_pct * humidity_pct AS humidity_pct_2
FROM panel"""


def weather_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed named weather bands of every panel row."""
    p = common.numeric_panel(spark, data_dir)
    return transforms.weather_bands(p).select("building_id", "ts", *BAND_COLUMNS.values())


def _band_sql(c: str, edges: list[float], labels: list[str]) -> str:
    parts = [f"WHEN {c} > {float(lo)!r} AND {c} <= {float(hi)!r} THEN '{lab}'"
             for lo, hi, lab in zip(edges[:-1], edges[1:], labels)]
    return "CASE " + " ".join(parts) + " END"


def _bands_select() -> str:
    from loadsurge.functions.bands import BANDS
    return ", ".join(f"{_band_sql(c, *BANDS[c])} AS {BAND_COLUMNS[c]}" for c in BANDS)


WEATHER_BANDS_SQL = f"WITH {PANEL_CTE} SELECT building_id, ts, {_bands_select()} FROM panel"


def decile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile bin of every non-null weather value, edges interpolated and merged."""
    p = stable(common.numeric_panel(spark, data_dir).select("building_id", "ts", *WEATHER))
    long = unpivot_values(p, ["building_id", "ts"], WEATHER)
    edges = transforms.decile_edges(p, WEATHER)
    return transforms.assign_bins(long, edges).select("building_id", "ts", "column", "bin", "lower", "upper")


def boxcox_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox exponents of skewed measures after a shift of one."""
    columns = ["kwh", "wind_ms", "precip_mm", "sunshine_hr"]
    return fit_boxcox(unpivot_values(stable(common.numeric_panel(spark, data_dir).select(*columns)), [], columns), shift=1.0)


def boxcox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewed measures of the panel brought near a normal shape by Box-Cox after a shift of one.

    Values of -1 or less have no transform; they give null and do not affect the fit.
    """
    columns = ["kwh", "wind_ms", "precip_mm", "sunshine_hr"]
    p = stable(common.numeric_panel(spark, data_dir).select(
        "building_id", "ts", *[F.when((F.col(c) > -1) & ~F.isnan(c), F.col(c)).alias(c) for c in columns]))
    fitted = {r["column"]: r["lambda"] for r in fit_boxcox(unpivot_values(p, [], columns), shift=1.0).collect()}
    return p.select("building_id", "ts", *[
        transforms.boxcox(F.col(c), fitted.get(c)).alias(f"boxcox_{c}") for c in columns])


def split_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training, test or neither for each labelled row by date."""
    lab = common.labelled(spark, data_dir)
    return splits.split_calendar(lab, common.TEST_START, common.TEST_END).select("building_id", "ts", "split")


SPLIT_CALENDAR_SQL = f"""WITH {LABELLED_CTE}
SELECT building_id, ts, CASE WHEN ts < TIMESTAMP '2024-08-22' THEN 'train'
                             WHEN ts < TIMESTAMP '2024-08-24' THEN 'test' END AS split
FROM labelled"""


def split_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's last two days held out, boundary hour included."""
    p = common.numeric_panel(spark, data_dir).select("building_id", "ts")
    return splits.split_trailing(p, 2).select("building_id", "ts", "is_test")


SPLIT_TRAILING_SQL = f"""WITH {PANEL_CTE}
SELECT building_id, ts, ts >= max(ts) OVER (PARTITION BY building_id) - INTERVAL 2 DAY AS is_test FROM panel"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled rows decided by key and seed alone."""
    lab = common.labelled(spark, data_dir).select("building_id", "ts")
    return splits.split_random(lab, 0.2, 42)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window time folds of each building's training rows."""
    lab = common.labelled(spark, data_dir).where(F.col("ts") < F.lit(common.TEST_START).cast("timestamp_ntz"))
    return splits.expanding_folds(lab.select("building_id", "ts"), 5).select("building_id", "ts", "fold", "role")


EXPANDING_FOLDS_SQL = f"""WITH {LABELLED_CTE},
r AS (SELECT building_id, ts, row_number() OVER (PARTITION BY building_id ORDER BY ts) - 1 AS pos,
             count(*) OVER (PARTITION BY building_id) AS n
      FROM labelled WHERE ts < TIMESTAMP '2024-08-22'),
f AS (SELECT r.*, fold, n // 6 AS t FROM r, range(5) g(fold))
SELECT building_id, ts, CAST(fold AS INTEGER) AS fold,
       CASE WHEN pos < n - (5 - fold) * t THEN 'train' ELSE 'valid' END AS role
FROM f WHERE pos < n - (4 - fold) * t"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three unshuffled folds per building and class in time order."""
    lab = common.labelled(spark, data_dir).where(F.col("ts") < F.lit(common.TEST_START).cast("timestamp_ntz"))
    return splits.stratified_folds(lab.select("building_id", "ts", "is_surge")).select(
        "building_id", "ts", "is_surge", "fold")


STRATIFIED_FOLDS_SQL = f"""WITH {LABELLED_CTE}
SELECT building_id, ts, is_surge,
       CAST(ntile(3) OVER (PARTITION BY building_id, is_surge ORDER BY ts) - 1 AS INTEGER) AS fold
FROM labelled WHERE ts < TIMESTAMP '2024-08-22'"""


def class_weight_table(train: DataFrame, label: str = "is_surge") -> DataFrame:
    """Per class: rows, ratio weight (negatives/positives for the positive class, 1 else) and balanced weight.

    A class without rows has a row too, with null where its weight would divide by 0.
    """
    totals = train.agg(F.count_if(F.col(label)).alias("_pos"), F.count_if(~F.col(label)).alias("_neg"))
    each = totals.withColumn(label, F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "rows", F.when(F.col(label), F.col("_pos")).otherwise(F.col("_neg")))
    ratio = F.when(F.col(label), F.when(F.col("_pos") > 0, F.col("_neg") / F.col("_pos"))).otherwise(F.lit(1.0))
    balanced = F.when(F.col("rows") > 0, (F.col("_pos") + F.col("_neg")) / (2 * F.col("rows")))
    return each.select(label, "rows", ratio.alias("ratio_weight"), balanced.alias("balanced_weight"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights of the training rows for surge classifiers."""
    lab = common.labelled(spark, data_dir).where(F.col("ts") < F.lit(common.TEST_START).cast("timestamp_ntz"))
    return class_weight_table(lab)


CLASS_WEIGHTS_SQL = f"""WITH {LABELLED_CTE},
t AS (SELECT * FROM labelled WHERE ts < TIMESTAMP '2024-08-22'),
c AS (SELECT s.is_surge, count(t.is_surge) AS rows FROM (VALUES (true), (false)) s(is_surge) LEFT JOIN t USING (is_surge) GROUP BY 1)
SELECT is_surge, CAST(rows AS BIGINT) AS rows,
       CASE WHEN is_surge THEN (SELECT count(*) FILTER (WHERE NOT is_surge) FROM t) / nullif((SELECT count(*) FILTER (WHERE is_surge) FROM t), 0)
            ELSE 1e0 END AS ratio_weight,
       (SELECT count(*) FROM t) / nullif(2 * rows, 0) AS balanced_weight
FROM c"""
