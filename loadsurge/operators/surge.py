"""Seasonal baselines and the surge rule.

A reading's baseline is the median usage of the up to four latest earlier
readings of the same building at the same weekday and hour (the readings that
exist, not calendar weeks).  Its change is ``(kwh - baseline) / baseline * 100``
and it is a surge when the change is strictly above 30.

The baseline is one window partitioned by ``(building_id, dow, hour)`` and
framed on the four preceding rows, so all buildings are labelled by a single
shuffle and a sort; the per-row work is a sort of at most four values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsurge.columns import WEATHER
from loadsurge.functions.scalars import SURGE_THRESHOLD_PCT, change_pct, surge_flag, weekday_monday0


def median_of_sorted(s: Column) -> Column:
    """Median of a sorted numeric array without NULLs; the middle two are averaged; NULL when empty."""
    n = F.size(s)
    mid_odd = F.element_at(s, ((n - 1) / 2 + 1).cast("int"))
    lo = F.element_at(s, (n / 2).cast("int"))
    hi = F.element_at(s, (n / 2 + 1).cast("int"))
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, mid_odd).otherwise((lo + hi) / 2)


def seasonal_baseline(
    df: DataFrame,
    value: str = "kwh",
    periods: int = 4,
    key: str = "building_id",
    ts: str = "ts",
    baseline_col: str = "baseline_kwh",
    frame_col: str | None = None,
) -> DataFrame:
    """Add the median of ``value`` over the ``periods`` latest earlier rows of the same slot.

    The slot is the key, the weekday (Monday = 0) and the hour of ``ts``.  A NULL
    value keeps its place in the frame but is left out of the median; the current
    row never counts.  ``frame_col``, when given, receives the number of earlier
    rows taken.
    """
    w = (
        Window.partitionBy(key, weekday_monday0(ts), F.hour(ts))
        .orderBy(ts)
        .rowsBetween(-periods, -1)
    )
    framed = df.withColumn("_frame", F.sort_array(F.collect_list(value).over(w)))
    if frame_col:
        framed = framed.withColumn(frame_col, F.count(F.lit(1)).over(w).cast("int"))
    return framed.withColumn(baseline_col, median_of_sorted(F.col("_frame"))).drop("_frame")


def label_surges(
    df: DataFrame,
    threshold: float = SURGE_THRESHOLD_PCT,
    value: str = "kwh",
    required: list[str] | None = None,
    key: str = "building_id",
    ts: str = "ts",
    periods: int = 4,
) -> DataFrame:
    """Label every reading against its seasonal baseline and keep the labelled rows.

    Adds ``baseline_kwh``, ``change_pct`` and ``is_surge``.  Rows with a NULL
    value, a NULL ``required`` column (the weather by default) or no baseline are
    dropped after the baselines are taken, so they still feed later baselines.
    A zero baseline gives +Infinity for positive usage; zero usage over a zero
    baseline is dropped.  Other columns pass through.
    """
    required = WEATHER if required is None else required
    based = seasonal_baseline(df, value=value, periods=periods, key=key, ts=ts)
    change = change_pct(value, "baseline_kwh")
    keep = F.col(value).isNotNull() & F.col("baseline_kwh").isNotNull()
    for c in required:
        keep = keep & F.col(c).isNotNull()
    return (
        based.where(keep)
        .withColumn("change_pct", change)
        .where(~F.isnan("change_pct"))
        .withColumn("is_surge", surge_flag("change_pct", threshold))
    )


LABEL_COLUMNS = [
    "building_id", "ts", "kwh", *WEATHER, "has_nonelectric_cooling", "has_solar",
    "baseline_kwh", "change_pct", "is_surge",
]
