"""Classifier-evaluation jobs on a transparent stand-in score.

The evaluation operators take any ``(label, score)`` table.  These jobs feed
them a score anyone can recompute, so the metrics are checkable without a
trained model: the label is ``kwh > 1500`` (the absolute surge limit) and the
score rises linearly with temperature from 15 to 40 degrees, clipped to [0, 1].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.operators import evaluation as ev
from loadsurge.plans import common
from loadsurge.plans.sql import PANEL_CTE

ABOVE_LIMIT_KWH = 1500.0


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(building_id, ts, label, score)`` over panel rows with usage and temperature."""
    p = common.numeric_panel(spark, data_dir).where(F.col("kwh").isNotNull() & F.col("temp_c").isNotNull())
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("temp_c") - 15) / 25))
    return p.select("building_id", "ts", (F.col("kwh") > ABOVE_LIMIT_KWH).alias("label"), score.alias("score"))


SCORES_CTE = PANEL_CTE + """,
scores AS (
    SELECT building_id, ts, kwh > 1500 AS label, least(1e0, greatest(0e0, (temp_c - 15) / 25)) AS score
    FROM panel WHERE kwh IS NOT NULL AND temp_c IS NOT NULL
)"""


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """``tn, fp, fn, tp`` of the stand-in score at ``threshold`` (score >= threshold is positive)."""
    return ev.confusion_counts(stand_in_scores(spark, data_dir), threshold)


CONFUSION_MATRIX_SQL = f"""WITH {SCORES_CTE}
SELECT CAST(count_if(score < 5e-1 AND NOT label) AS BIGINT) AS tn,
       CAST(count_if(score >= 5e-1 AND NOT label) AS BIGINT) AS fp,
       CAST(count_if(score < 5e-1 AND label) AS BIGINT) AS fn,
       CAST(count_if(score >= 5e-1 AND label) AS BIGINT) AS tp
FROM scores"""


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per building: confusion counts, precision, recall, F1 and false-positive rate."""
    counts = ev.confusion_counts(stand_in_scores(spark, data_dir), threshold, by=["building_id"])
    return ev.with_rates(counts).select("building_id", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "fpr")


BINARY_METRICS_SQL = f"""WITH {SCORES_CTE},
c AS (
    SELECT building_id,
           CAST(count_if(score >= 5e-1 AND label) AS BIGINT) AS tp,
           CAST(count_if(score >= 5e-1 AND NOT label) AS BIGINT) AS fp,
           CAST(count_if(score < 5e-1 AND label) AS BIGINT) AS fn,
           CAST(count_if(score < 5e-1 AND NOT label) AS BIGINT) AS tn
    FROM scores GROUP BY building_id
)
SELECT building_id, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS fpr
FROM c"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rates and the overall AUC at thresholds 0, 0.1, ..., 1."""
    sweep = ev.threshold_sweep(stand_in_scores(spark, data_dir))
    return sweep.select("threshold", "tp", "actual_pos", "tn", "actual_neg", "precision", "recall", "f1",
                        "fpr", "roc_auc")


# Exact AUC over all scores: positives times (negatives strictly below + half the tied negatives).
_AUC_SQL = """
    SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(pos * (neg_below + neg / 2e0)) / (sum(pos) * sum(neg)) END AS auc
    FROM (SELECT score, pos, neg,
                 coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                     AS neg_below
          FROM (SELECT score, count_if(label) AS pos, count_if(NOT label) AS neg FROM scores GROUP BY score))"""

THRESHOLD_SWEEP_SQL = f"""WITH {SCORES_CTE},
t AS (SELECT i * 1e-1 AS threshold FROM range(11) r(i)),
a AS ({_AUC_SQL}),
c AS (
    SELECT threshold,
           CAST(count_if(score >= threshold AND label) AS BIGINT) AS tp,
           CAST(count_if(label) AS BIGINT) AS actual_pos,
           CAST(count_if(score < threshold AND NOT label) AS BIGINT) AS tn,
           CAST(count_if(NOT label) AS BIGINT) AS actual_neg,
           CAST(count_if(score >= threshold AND NOT label) AS BIGINT) AS fp,
           CAST(count_if(score < threshold AND label) AS BIGINT) AS fn
    FROM t, scores GROUP BY threshold
)
SELECT threshold, tp, actual_pos, tn, actual_neg,
       CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS fpr,
       (SELECT auc FROM a) AS roc_auc
FROM c"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per building, plus one row with a NULL building for all rows."""
    s = stand_in_scores(spark, data_dir)
    per = ev.roc_auc(s, by=["building_id"])
    overall = ev.roc_auc(s).select(F.lit(None).cast("bigint").alias("building_id"), "positives", "negatives", "auc")
    return per.select("building_id", "positives", "negatives", "auc").unionByName(overall)


ROC_AUC_SQL = f"""WITH {SCORES_CTE},
g AS (
    SELECT building_id, score, count_if(label) AS pos, count_if(NOT label) AS neg FROM scores GROUP BY ALL
    UNION ALL
    SELECT NULL, score, count_if(label), count_if(NOT label) FROM scores GROUP BY score
),
b AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY building_id ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM g
)
SELECT building_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2e0)) / (sum(pos) * sum(neg)) END AS auc
FROM b GROUP BY building_id"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points by descending score, collinear inner points dropped, from the origin."""
    return ev.roc_curve(stand_in_scores(spark, data_dir))


# Per distinct score, descending: cumulative tp and fp of rows scoring at or above it.
_CUM_SQL = """
cum AS (
    SELECT score, sum(pos) OVER d AS tp, sum(neg) OVER d AS fp,
           row_number() OVER (ORDER BY score DESC) - 1 AS i
    FROM (SELECT score, count_if(label) AS pos, count_if(NOT label) AS neg FROM scores GROUP BY score)
    WINDOW d AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tot AS (SELECT count_if(label) AS p, count_if(NOT label) AS n FROM scores)"""

_ROC_POINTS_SQL = f"""{_CUM_SQL},
kept AS (
    SELECT score, tp, fp FROM (
        SELECT *, lag(tp) OVER o AS ptp, lead(tp) OVER o AS ntp, lag(fp) OVER o AS pfp, lead(fp) OVER o AS nfp
        FROM cum WINDOW o AS (ORDER BY i))
    WHERE ptp IS NULL OR ntp IS NULL OR ntp - 2 * tp + ptp <> 0 OR nfp - 2 * fp + pfp <> 0
    UNION ALL SELECT 'inf'::DOUBLE, 0, 0
),
roc AS (
    SELECT CAST(row_number() OVER (ORDER BY score DESC) - 1 AS INTEGER) AS position, score AS threshold,
           CASE WHEN (SELECT n FROM tot) = 0 THEN NULL ELSE fp / (SELECT n FROM tot) END AS fpr,
           CASE WHEN (SELECT p FROM tot) = 0 THEN NULL ELSE tp / (SELECT p FROM tot) END AS tpr
    FROM kept
)"""

ROC_CURVE_SQL = f"WITH {SCORES_CTE}, {_ROC_POINTS_SQL} SELECT * FROM roc"


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of ``tpr - fpr`` over the ROC points."""
    return ev.gain_curve(roc_curve(spark, data_dir))


GAIN_CURVE_SQL = f"""WITH {SCORES_CTE}, {_ROC_POINTS_SQL}
SELECT position, threshold,
       sum(tpr - fpr) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gain
FROM roc"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at each distinct score."""
    return ev.pr_curve(stand_in_scores(spark, data_dir))


PR_CURVE_SQL = f"""WITH {SCORES_CTE}, {_CUM_SQL}
SELECT score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN (SELECT p FROM tot) = 0 THEN NULL ELSE tp / (SELECT p FROM tot) END AS recall
FROM cum"""


def f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class F1 at each distinct score."""
    return ev.f1_curve(stand_in_scores(spark, data_dir))


F1_CURVE_SQL = f"""WITH {SCORES_CTE}, {_CUM_SQL}
SELECT score AS threshold,
       CASE WHEN tp + fp + (SELECT p FROM tot) = 0 THEN 0e0
            ELSE 2 * tp / (tp + fp + (SELECT p FROM tot)) END AS f1
FROM cum"""


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error, cross-entropy and accuracy of the stand-in score."""
    return ev.loss_metrics(stand_in_scores(spark, data_dir))


LOSS_METRICS_SQL = f"""WITH {SCORES_CTE},
s AS (SELECT score, CASE WHEN label THEN 1e0 ELSE 0e0 END AS y, label,
             least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM scores)
SELECT CAST(count(*) AS BIGINT) AS rows, avg((score - y) ^ 2) AS mse,
       avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS cross_entropy,
       avg(CASE WHEN (score > 5e-1) = label THEN 1e0 ELSE 0e0 END) AS accuracy
FROM s"""
