"""Seasonal-trend decomposition by loess (STL; Cleveland et al., 1990) of gapless runs.

Each building's hourly usage is cut into maximal runs of consecutive hours
with a value; each run of at least two periods is decomposed on its own.
``applyInPandas`` takes a building's runs together, so the work spreads over
the cluster building by building and a group never exceeds the span of the data.

The inner loop is the published one: detrend, smooth each cycle-subseries by
loess (extended one period at both ends), low-pass filter the result (moving
averages of period, period and 3, then loess), remove it from the smoothed
cycles to get the seasonal part, then smooth the deseasonalized series into
the trend.  Without robustness weights two inner passes are made.  Loess uses
tricube weights over the ``q`` nearest points and a local line.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _odd(x: float) -> int:
    n = int(np.ceil(x))
    return n if n % 2 == 1 else n + 1


def default_spans(period: int, seasonal: int) -> tuple[int, int]:
    """``(trend, low_pass)`` spans: the usual defaults for a period and seasonal smoother."""
    trend = _odd(1.5 * period / (1.0 - 1.5 / seasonal))
    low_pass = _odd(period + 1)
    return trend, low_pass


def loess_weights(n: int, q: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What local-line loess of ``n`` values (at positions 1..n) multiplies them by, for each position in ``at``.

    Returns the 0-based place of each position's first neighbour and the weights of the ``min(q, n)`` values from there on.
    """
    x = np.arange(1, n + 1, dtype=float)
    at = np.asarray(at, dtype=float)
    if q >= n:
        left = np.zeros(len(at), dtype=int)
        width = n
        h = np.maximum(at - 1, n - at) + (q - n) / 2.0
    else:
        left = np.clip(np.round(at).astype(int) - (q - 1) // 2 - 1, 0, n - q)
        width = q
        h = np.maximum(at - x[left], x[left + q - 1] - at)
    xs = x[left[:, None] + np.arange(width)[None, :]]
    r = np.abs(xs - at[:, None])
    hh = np.maximum(h, 1e-12)[:, None]
    w = np.where(r <= 0.001 * hh, 1.0, np.where(r > 0.999 * hh, 0.0, (1 - (r / hh) ** 3) ** 3))
    sw = w.sum(axis=1, keepdims=True)
    w = w / np.where(sw > 0, sw, 1.0)
    a = (w * xs).sum(axis=1, keepdims=True)
    b = (w * (xs - a) ** 2).sum(axis=1, keepdims=True)
    rng = (n - 1.0)
    tilt = np.where(np.sqrt(b) > 0.001 * rng, (at[:, None] - a) / np.where(b > 0, b, 1.0), 0.0)
    return left, w * (1.0 + tilt * (xs - a))


def loess(y: np.ndarray, q: int, at: np.ndarray) -> np.ndarray:
    """Local-line loess of ``y`` (at positions 1..n) evaluated at positions ``at``."""
    left, w = loess_weights(len(y), q, at)
    return (w * y[left[:, None] + np.arange(w.shape[1])[None, :]]).sum(axis=1)


@lru_cache(64)
def _smoother(n: int, q: int, beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights for positions near the start, for any position between, and for those near the end."""
    half = q // 2
    at = np.concatenate([np.arange(1 - beyond, half + 2), np.arange(n - half + 1, n + beyond + 1)])
    _, w = loess_weights(n, q, at)
    return w[: half + beyond], w[half + beyond], w[half + beyond + 1 :]


def smooth(y: np.ndarray, q: int, beyond: int = 0) -> np.ndarray:
    """Loess of each row of ``y`` at all its positions and ``beyond`` more at both ends; ``q`` is odd.

    Weights depend on places only, and away from the ends they are the same everywhere.
    """
    n = y.shape[-1]
    if q >= n:
        return y @ loess_weights(n, q, np.arange(1 - beyond, n + beyond + 1))[1].T
    start, between, end = _smoother(n, q, beyond)
    return np.concatenate([y[..., :q] @ start.T, sliding_window_view(y, q, axis=-1) @ between, y[..., n - q :] @ end.T], axis=-1)


def _moving_average(v: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate([[0.0], np.cumsum(v)])
    return (c[length:] - c[:-length]) / length


def stl(y: np.ndarray, period: int = 24, seasonal: int = 7, inner: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """``(trend, seasonal)`` of ``y``; the residual is ``y - trend - seasonal``."""
    n = len(y)
    nt, nl = default_spans(period, seasonal)
    trend = np.zeros(n)
    season = np.zeros(n)
    for _ in range(inner):
        # one column per hour of the cycle; the first ``more`` of them have one value more than the others
        whole, more = divmod(n, period)
        columns = np.zeros((whole + 1, period))
        columns.flat[:n] = y - trend
        cycles = np.zeros((whole + 3, period))
        if more:
            cycles[:, :more] = smooth(columns[:, :more].T, seasonal, beyond=1).T
        cycles[:-1, more:] = smooth(columns[:-1, more:].T, seasonal, beyond=1).T
        cycle = cycles.ravel()[: n + 2 * period]
        low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
        season = cycle[period: period + n] - smooth(low, nl)
        trend = smooth(y - season, nt)
    return trend, season


DECOMPOSED_SCHEMA = ("building_id long, ts timestamp_ntz, run_start timestamp_ntz, kwh double, "
                     "trend double, seasonal double, resid double")


def gapless_runs(df: DataFrame, value: str = "kwh", key: str = "building_id", ts: str = "ts",
                 min_rows: int = 48) -> DataFrame:
    """Rows of maximal runs of consecutive hours with a value, tagged by ``run_start``; short runs dropped."""
    rows = df.where(F.col(value).isNotNull()).select(key, ts, value)
    w = Window.partitionBy(key).orderBy(ts)
    prev = F.lag(ts).over(w)
    start = prev.isNull() | (F.col(ts) != prev + F.make_dt_interval(F.lit(0), F.lit(1)))
    marked = rows.withColumn("_s", F.when(start, F.col(ts)))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    runs = marked.withColumn("run_start", F.last("_s", ignorenulls=True).over(upto)).drop("_s")
    size = F.count(F.lit(1)).over(Window.partitionBy(key, "run_start"))
    return runs.withColumn("_n", size).where(F.col("_n") >= min_rows).drop("_n")


def decompose_runs(runs: DataFrame, period: int = 24, seasonal: int = 7) -> DataFrame:
    """STL of each run of a building."""

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["run_start", "ts"])
        y, starts = pdf["kwh"].to_numpy(dtype=float), pdf["run_start"].to_numpy()
        parts = [stl(run, period, seasonal) for run in np.split(y, np.flatnonzero(starts[1:] != starts[:-1]) + 1)]
        trend, season = (np.concatenate(part) for part in zip(*parts))
        return pd.DataFrame({
            "building_id": pdf["building_id"].to_numpy(), "ts": pdf["ts"].to_numpy(),
            "run_start": starts, "kwh": y,
            "trend": trend, "seasonal": season, "resid": y - trend - season,
        })

    return runs.groupBy("building_id").applyInPandas(one, DECOMPOSED_SCHEMA)
