"""Contiguous runs of flagged hourly readings, per building."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _gap(ts: str, w: Window, hours: int = 1) -> Column:
    """True when the previous row is not exactly ``hours`` earlier (or there is none)."""
    prev = F.lag(ts, 1).over(w)
    return prev.isNull() | (F.col(ts) != prev + F.make_dt_interval(F.lit(0), F.lit(hours)))


def number_runs(df: DataFrame, state: list[str], key: str = "building_id", ts: str = "ts",
                name: str = "run_id") -> DataFrame:
    """Number each key's maximal runs of consecutive hours with equal ``state`` (1-based).

    A missing hour or a change of any state column starts a new run.
    """
    w = Window.partitionBy(key).orderBy(ts)
    changed = _gap(ts, w)
    for c in state:
        changed = changed | ~F.equal_null(F.col(c), F.lag(c, 1).over(w))
    starts = df.withColumn("_start", changed.cast("int"))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return starts.withColumn(name, F.sum("_start").over(upto).cast("int")).drop("_start")


def flag_runs(df: DataFrame, flag: Column, peaks: dict[str, str], key: str = "building_id",
              ts: str = "ts") -> DataFrame:
    """Runs of rows where ``flag`` is true at consecutive hours.

    Returns ``(key, start_ts, end_ts, hours, <peak outputs>)`` where ``peaks`` maps
    output names to the columns whose maximum over the run they hold.  A missing
    hour or a row without the flag ends a run.
    """
    w = Window.partitionBy(key).orderBy(ts)
    flagged = df.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    starts = flagged.withColumn(
        "_start", (F.col("_flag") & (_gap(ts, w) | ~F.lag("_flag", 1).over(w))).cast("int"))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    numbered = starts.withColumn("_run", F.sum("_start").over(upto)).where("_flag")
    return numbered.groupBy(key, "_run").agg(
        F.min(ts).alias("start_ts"),
        F.max(ts).alias("end_ts"),
        F.count(F.lit(1)).alias("hours"),
        *[F.max(src).alias(out) for out, src in peaks.items()],
    ).drop("_run")
