"""Surge alerts and surge counts kept current from streamed meter messages.

A reading is judged against readings of the same building, weekday and hour only.
The messages of each building and weekday are stream state, and a batch works on
the slots it brings messages for, however long the history of the others is.

Every message is judged on what was known when it was received, also if it is read
much later: a message counts from its own arrival until the next one for the same
hour arrives.  A slot's results replace those it gave before, so neither the order
of messages nor the cut into batches shows in the end.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from statistics import median

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.columns import WEATHER
from loadsurge.functions.scalars import SURGE_THRESHOLD_PCT, weekday_monday0
from loadsurge.operators.ordering import shared_folder
from loadsurge.streaming.meter_feed import overwrite_partitions, table_stream

SLOT = ["building_id", "dow", "hour"]
PERIODS = 4
_HOUR = 3_600_000_000  # microseconds
BATCH = "batch"
_MESSAGE = np.dtype([("ts", "i8"), ("received_at", "i8"), ("kwh", "f8"), ("complete", "?")])
_RESULT = ("building_id long, dow int, hour int, ts timestamp_ntz, received_at timestamp_ntz, kwh double, "
           "baseline_kwh double, change_pct double, stands boolean, surges long, labelled long")
_COLUMNS = [column.split()[0] for column in _RESULT.split(", ")]


def change(kwh: float, values: list[float]) -> tuple[float, float] | None:
    """Baseline and change in percent of a reading, or None where the rule gives no change."""
    known = [v for v in values if v == v]
    if kwh != kwh or not known:
        return None
    baseline = median(known)
    if baseline:
        return baseline, (kwh - baseline) / baseline * 100
    return (baseline, float("inf") if kwh > 0 else float("-inf")) if kwh else None


def judged_slot(messages: np.ndarray, threshold: float = SURGE_THRESHOLD_PCT) -> tuple[list[tuple], int, int]:
    """Alerts of one slot's messages, and its surges and labelled readings on the final panel.

    ``messages`` are sorted by hour and arrival, without copies.  An alert is
    ``(ts, received_at, kwh, baseline, change, stands)``.
    """
    hours: list[tuple[int, list[int], list[float], bool]] = []
    for ts, received, kwh, complete in messages.tolist():
        if hours and hours[-1][0] == ts:
            hours[-1] = (ts, [*hours[-1][1], received], [*hours[-1][2], kwh], complete)
        else:
            hours.append((ts, [received], [kwh], complete))
    alerts, surges, labelled = [], 0, 0
    for i, (ts, arrivals, values, complete) in enumerate(hours):
        last = change(values[-1], [h[2][-1] for h in hours[max(0, i - PERIODS) : i]])
        stands = last is not None and last[1] > threshold
        surges += stands and complete
        labelled += last is not None and complete
        for received, kwh in zip(arrivals, values):
            frame = []
            for _, earlier, usages, _ in reversed(hours[:i]):
                at = bisect_right(earlier, received)
                if at:
                    frame.append(usages[at - 1])
                if len(frame) == PERIODS:
                    break
            found = change(kwh, frame)
            if found is not None and found[1] > threshold:
                alerts.append((ts, received, kwh, *found, stands))
    return alerts, surges, labelled


def _update(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add a batch's messages to their building and weekday, and give the results of the slots they belong to anew."""
    fresh = pd.concat(list(parts))
    rows = np.empty(len(fresh), _MESSAGE)
    for name in ("ts", "received_at"):
        rows[name] = fresh[name].to_numpy("datetime64[us]").astype("i8")
    rows["kwh"], rows["complete"] = fresh["kwh"].to_numpy("f8"), fresh["complete"].to_numpy(bool)
    touched = np.unique(rows["ts"] // _HOUR % 24).tolist()
    if state.exists:
        rows = np.concatenate([np.frombuffer(state.get[0], _MESSAGE), rows])
    order = np.lexsort((rows["received_at"], rows["ts"]))
    rows = rows[order]
    same = (rows["ts"][1:] == rows["ts"][:-1]) & (rows["received_at"][1:] == rows["received_at"][:-1])
    rows = rows[np.append(True, ~same)]
    state.update((rows.tobytes(),))
    hours, found = rows["ts"] // _HOUR % 24, []
    for hour in touched:
        alerts, surges, labelled = judged_slot(rows[hours == hour])
        found += [(*key, hour, *alert, None, None) for alert in alerts]
        # one row without an hour carries the counts, and shows that a slot has no alerts any more
        found.append((*key, hour, None, None, None, None, None, None, surges, labelled))
    result = pd.DataFrame(found, columns=_COLUMNS)
    yield result.assign(**{name: result[name].astype("Int64").astype("datetime64[us]") for name in ("ts", "received_at")})


class SlotFeed:
    """Results per slot under ``root``, one partition for each batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write_batch(self, results: DataFrame, batch_id: int) -> None:
        """Store one batch's results; a batch repeated after a stop replaces its own partition only."""
        overwrite_partitions(results.withColumn(BATCH, F.lit(batch_id)), BATCH, f"{self.root}/slots")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The results that each slot gave last."""
        rows = spark.read.schema(f"{_RESULT}, {BATCH} int").parquet(f"{self.root}/slots")
        last = rows.filter("ts is null").groupBy(*SLOT).agg(F.max(BATCH).alias(BATCH))
        return rows.join(last, [*SLOT, BATCH], "left_semi")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """One row per alert; ``stands`` tells whether the final panel still flags the hour."""
        return self.latest(spark).filter("ts is not null").select(
            "building_id", "ts", "received_at", "kwh", "baseline_kwh", "change_pct", "stands")

    def surge_counts(self, spark: SparkSession) -> DataFrame:
        """Surges and labelled readings per building on the panel so far."""
        return self.latest(spark).groupBy("building_id").agg(
            F.coalesce(F.sum("surges"), F.lit(0)).alias("surge_count"), F.coalesce(F.sum("labelled"), F.lit(0)).alias("labelled_rows"))


def run_slot_feed(spark: SparkSession, source: str, root: str | None = None, batch_bytes: int = 1 << 30) -> SlotFeed:
    """Consume every file of the meter table at ``source`` and return the kept results.

    ``root`` holds the results and the stream's state; rerunning with the same
    ``root`` goes on where the last run stopped.  By default a new folder under the
    session's shared checkpoint location is used.
    """
    feed = SlotFeed(root or f"{shared_folder(spark).rstrip('/')}/loadsurge-slots/{uuid.uuid4().hex}")
    complete = F.lit(True)
    for column in WEATHER:
        complete = complete & F.col(column).isNotNull()
    messages = table_stream(spark, source, batch_bytes).select(
        "building_id", weekday_monday0("ts").cast("int").alias("dow"), "ts", "received_at", "kwh", complete.alias("complete"))
    results = messages.groupBy("building_id", "dow").applyInPandasWithState(_update, _RESULT, "messages binary", "append", "NoTimeout")
    query = (results.writeStream.outputMode("append").foreachBatch(feed.write_batch)
             .option("checkpointLocation", f"{feed.root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return feed
