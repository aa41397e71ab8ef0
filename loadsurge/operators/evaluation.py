"""Binary-classifier evaluation over any ``(label, score)`` table.

Every metric is computed from the counts of positives and negatives per
distinct score, so one aggregation pass shrinks the input before any curve
is built.  Curves over all rows use distributed running totals; curves per
group use windows partitioned by the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsurge.operators.ordering import running_totals, with_position

# Sweep thresholds 0.0, 0.1, ..., 1.0, each computed as i * 0.1 in double.
SWEEP_THRESHOLDS = [i * 0.1 for i in range(11)]


def _safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """``num / den``; ``zero`` (0 or NULL) when the denominator is 0."""
    fallback = F.lit(zero).cast("double")
    return F.when(den == 0, fallback).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score",
                     by: list[str] | None = None, inclusive: bool = True) -> DataFrame:
    """``tn, fp, fn, tp`` with predicted = ``score >= threshold`` (``>`` when not inclusive)."""
    by = by or []
    pred = (F.col(score) >= threshold) if inclusive else (F.col(score) > threshold)
    lab = F.col(label)
    aggs = [
        F.count_if(~pred & ~lab).alias("tn"),
        F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & lab).alias("fn"),
        F.count_if(pred & lab).alias("tp"),
    ]
    return df.groupBy(*by).agg(*aggs)


def with_rates(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the positive class (0 when undefined) and the FPR (NULL when undefined)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns({
        "precision": _safe_ratio(tp, tp + fp),
        "recall": _safe_ratio(tp, tp + fn),
        "f1": _safe_ratio(2 * tp, 2 * tp + fp + fn),
        "fpr": _safe_ratio(fp, fp + tn, zero=None),
    })


def score_counts(df: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score (and group)."""
    by = by or []
    return df.groupBy(*by, score).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg"))


def _class_totals(counts: DataFrame) -> tuple[int, int]:
    """Positives and negatives summed over a table of ``pos``/``neg`` counts (one small job)."""
    row = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return int(row["p"] or 0), int(row["n"] or 0)


def cumulative_from_top(counts: DataFrame, score: str = "score", by: list[str] | None = None) -> DataFrame:
    """Add ``tp``, ``fp``: positives and negatives with score at or above each distinct score."""
    if by:
        w = Window.partitionBy(*by).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
        return counts.withColumns({"tp": F.sum("pos").over(w), "fp": F.sum("neg").over(w)})
    return running_totals(counts, [F.desc(score)], {"tp": "pos", "fp": "neg"})


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counting half; NULL without both classes.

    Returns ``(by..., positives, negatives, auc)``.  The area is
    ``sum_s pos_s * (negatives below s + neg_s / 2) / (P * N)`` over distinct scores.
    """
    by = by or []
    cum = cumulative_from_top(score_counts(df, label, score, by), score, by)
    counts = [F.count_if(F.col(label)).alias("positives"), F.count_if(~F.col(label)).alias("negatives")]
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_won") / (F.col("positives").cast("double") * F.col("negatives")))
    if by:
        totals = df.groupBy(*by).agg(*counts)
        won = F.col("pos") * (F.col("negatives") - F.col("fp") + F.col("neg") / 2.0)
        area = cum.join(totals, by).groupBy(*by).agg(F.sum(won).alias("_won"))
        return totals.join(area, by, "left").select(*by, "positives", "negatives", auc.alias("auc"))
    # Over all rows: sum_s pos_s * (N - fp_s + neg_s / 2) = P*N - sum(pos*fp) + sum(pos*neg)/2.
    sums = cum.agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * F.col("fp")).alias("_pf"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_pn"))
    won = F.col("positives").cast("double") * F.col("negatives") - F.col("_pf") + F.col("_pn") / 2.0
    return sums.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        won.cast("double").alias("_won"),
    ).select("positives", "negatives", auc.alias("auc"))


def roc_auc_of_large_groups(df: DataFrame, by: str, label: str = "label", score: str = "score") -> DataFrame:
    """``(by, auc)`` as from ``roc_auc``, for few groups of many rows: no group is gathered in one task.

    All groups are one running total, ordered by group and falling score; what
    stood before a group is taken off its own part.
    """
    counts = running_totals(score_counts(df, label, score, [by]), [F.col(by), F.desc(score)], {"fp": "neg"})
    pos = F.col("pos").cast("double")
    sums = counts.groupBy(by).agg(
        F.sum(pos).alias("_p"), F.sum("neg").cast("double").alias("_n"), F.min(F.col("fp") - F.col("neg")).alias("_before"),
        F.sum(pos * F.col("fp")).alias("_pf"), F.sum(pos * F.col("neg")).alias("_pn"))
    won = F.col("_p") * (F.col("_n") + F.col("_before")) - F.col("_pf") + F.col("_pn") / 2.0
    return sums.select(by, F.when((F.col("_p") > 0) & (F.col("_n") > 0), won / (F.col("_p") * F.col("_n"))).alias("auc"))


def threshold_sweep(df: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS, label: str = "label",
                    score: str = "score") -> DataFrame:
    """Confusion counts and rates at each threshold (predicted = score >= t), plus the AUC.

    Each row falls in the bucket of the largest threshold at or below its score,
    so one aggregation pass over the rows serves every threshold.
    """
    spark = df.sparkSession
    bucket = sum((F.col(score) >= F.lit(t)).cast("int") for t in thresholds) - 1
    per_bucket = df.groupBy(bucket.alias("_i")).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg"))
    grid = spark.createDataFrame([(i, float(t)) for i, t in enumerate(thresholds)], "_i int, threshold double")
    # Predicted positive at threshold i: the rows of buckets i and above.  Both
    # tables have one row per threshold, so the window over them is tiny.
    from_top = Window.orderBy(F.desc("_i")).rowsBetween(Window.unboundedPreceding, 0)
    counts = grid.join(F.broadcast(per_bucket), "_i", "left").select(
        "_i", "threshold",
        F.coalesce(F.sum("pos").over(from_top), F.lit(0)).alias("tp"),
        F.coalesce(F.sum("neg").over(from_top), F.lit(0)).alias("fp"),
    )
    # Totals read the same per-bucket aggregate, so its shuffle is reused.
    actual_pos = per_bucket.select(F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint")).scalar()
    actual_neg = per_bucket.select(F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint")).scalar()
    auc = roc_auc(df, label, score).select("auc").scalar()
    return (
        counts.withColumns({"actual_pos": actual_pos, "actual_neg": actual_neg, "roc_auc": auc})
        .withColumns({"fn": F.col("actual_pos") - F.col("tp"), "tn": F.col("actual_neg") - F.col("fp")})
        .transform(with_rates)
    )


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", drop_intermediate: bool = True) -> DataFrame:
    """ROC points by descending distinct score, starting at (0, 0) with threshold +Infinity.

    Inner points where both the false- and true-positive counts have a zero
    second difference are dropped when ``drop_intermediate``.  Returns
    ``(position, threshold, fpr, tpr)`` with a 0-based position.
    """
    cum = cumulative_from_top(score_counts(df, label, score), score)
    pts = with_position(cum.select(F.col(score).alias("threshold"), "tp", "fp"),
                        [F.desc("threshold")], name="_i", start=0)
    if drop_intermediate:
        prev = pts.select((F.col("_i") + 1).alias("_i"), F.col("tp").alias("_ptp"), F.col("fp").alias("_pfp"))
        nxt = pts.select((F.col("_i") - 1).alias("_i"), F.col("tp").alias("_ntp"), F.col("fp").alias("_nfp"))
        ends = pts.join(prev, "_i", "left").join(nxt, "_i", "left")
        keep = (
            F.col("_ptp").isNull() | F.col("_ntp").isNull()
            | (F.col("_ntp") - 2 * F.col("tp") + F.col("_ptp") != 0)
            | (F.col("_nfp") - 2 * F.col("fp") + F.col("_pfp") != 0)
        )
        pts = ends.where(keep).select("_i", "threshold", "tp", "fp")
    origin = df.sparkSession.createDataFrame([(float("inf"), 0, 0)], "threshold double, tp long, fp long")
    allpts = origin.unionByName(pts.select("threshold", "tp", "fp"))
    ranked = with_position(allpts, [F.desc("threshold")], name="position", start=0)
    positives, negatives = _class_totals(cum)
    ranked = ranked.withColumns({"_P": F.lit(positives), "_N": F.lit(negatives)})
    return ranked.select(
        "position", "threshold",
        _safe_ratio(F.col("fp"), F.col("_N"), None).alias("fpr"),
        _safe_ratio(F.col("tp"), F.col("_P"), None).alias("tpr"),
    )


def gain_curve(roc: DataFrame) -> DataFrame:
    """Running sum of ``tpr - fpr`` over ROC points in position order."""
    diffs = roc.withColumn("_d", F.col("tpr") - F.col("fpr"))
    return running_totals(diffs, [F.asc("position")], {"gain": "_d"}).select("position", "threshold", "gain")


def per_score_rates(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """At each distinct score s (predicted = score >= s): tp, fp, fn, tn and the rates."""
    cum = cumulative_from_top(score_counts(df, label, score), score)
    positives, negatives = _class_totals(cum)
    return (
        cum.withColumns({"_P": F.lit(positives), "_N": F.lit(negatives)})
        .withColumns({"fn": F.col("_P") - F.col("tp"), "tn": F.col("_N") - F.col("fp")})
        .transform(with_rates)
        .withColumn("threshold", F.col(score))
        .withColumn("recall_or_null", _safe_ratio(F.col("tp"), F.col("_P"), None))
    )


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at each distinct score; recall NULL without positives."""
    r = per_score_rates(df, label, score)
    return r.select("threshold", _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"), None).alias("precision"),
                    F.col("recall_or_null").alias("recall"))


def f1_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positive-class F1 at each distinct score threshold."""
    return per_score_rates(df, label, score).select("threshold", "f1")


def loss_metrics(df: DataFrame, label: str = "label", score: str = "score", eps: float = 1e-7) -> DataFrame:
    """Mean squared error, binary cross-entropy (clipped probabilities) and accuracy at 0.5."""
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    ce = -(y * F.ln(p) + (1 - y) * F.ln(1 - p))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(score) - y) ** 2).alias("mse"),
        F.avg(ce).alias("cross_entropy"),
        F.avg(((F.col(score) > 0.5) == F.col(label)).cast("double")).alias("accuracy"),
    )
