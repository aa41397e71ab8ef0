"""Additive trend-plus-seasonality regression per building, fitted on executors.

The model is the decomposable one of Taylor and Letham (2018): a piecewise
linear trend with changepoints, Fourier terms for the weekly and daily
cycles, and linear terms for extra regressors (standardized on the training
rows):

    yhat(t) = trend(t) + weekly(t) + daily(t) + extra(t)

Each building is fitted alone by ridge-penalized least squares (the
changepoint slopes carry a stronger penalty, playing the part of the sparse
prior on rate changes).  The uncertainty band is the fitted value plus and
minus the normal quantile of the band times the training residual deviation.
Buildings are independent groups of ``applyInPandas``; a group holds one
building's rows, bounded by the span of the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

HOUR = 3600.0
DAY_SECONDS = 24 * HOUR
WEEK_SECONDS = 7 * DAY_SECONDS
# Two-sided normal quantile of an 80% band.
Z80 = 1.2815515655446004

FORECAST_SCHEMA = ("building_id long, ts timestamp_ntz, is_test boolean, y double, yhat double, trend double, "
                   "weekly double, daily double, extra double, lower double, upper double")


def fourier(seconds: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns ``sin(2 pi k t / P), cos(2 pi k t / P)`` for ``k = 1..order``."""
    angle = 2 * np.pi * seconds[:, None] * np.arange(1, order + 1)[None, :] / period
    return np.concatenate([np.sin(angle), np.cos(angle)], axis=1)


def fit_additive(pdf: pd.DataFrame, regressors: list[str], changepoints: int = 25, weekly_order: int = 3,
                 daily_order: int = 4, ridge: float = 1e-3, changepoint_ridge: float = 1.0,
                 band_z: float = Z80) -> pd.DataFrame:
    """Fit one building's ``(ts, y, is_test, regressors...)`` rows and return the components."""
    pdf = pdf.sort_values("ts").reset_index(drop=True)
    secs = (pd.to_datetime(pdf["ts"]).astype("int64").to_numpy() / 1e9).astype(float)
    train = ~pdf["is_test"].to_numpy(dtype=bool)
    y = pdf["y"].to_numpy(dtype=float)
    t0, t1 = secs[train].min(), secs[train].max()
    span = max(t1 - t0, 1.0)
    t = (secs - t0) / span
    # Changepoints evenly over the first 80% of the training history.
    hist = np.sort(t[train])
    cut = hist[: max(1, int(np.floor(0.8 * len(hist))))]
    cps = np.quantile(cut, np.linspace(0, 1, changepoints + 2)[1:-1]) if len(cut) > 1 else np.array([])
    trend_x = np.column_stack([np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in cps])
    week_x = fourier(secs, WEEK_SECONDS, weekly_order)
    day_x = fourier(secs, DAY_SECONDS, daily_order)
    raw = pdf[regressors].to_numpy(dtype=float)
    mu = np.nanmean(np.where(train[:, None], raw, np.nan), axis=0)
    sd = np.nanstd(np.where(train[:, None], raw, np.nan), axis=0)
    mu = np.where(np.isfinite(mu), mu, 0.0)
    sd = np.where(np.isfinite(sd) & (sd > 0), sd, 1.0)
    extra_x = np.nan_to_num((raw - mu) / sd, nan=0.0)
    x = np.concatenate([trend_x, week_x, day_x, extra_x], axis=1)
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 0.0
    penalty[2: trend_x.shape[1]] = changepoint_ridge
    xt = x[train]
    beta = np.linalg.solve(xt.T @ xt + np.diag(penalty), xt.T @ y[train])
    a, b, c = trend_x.shape[1], trend_x.shape[1] + week_x.shape[1], trend_x.shape[1] + week_x.shape[1] + day_x.shape[1]
    trend = trend_x @ beta[:a]
    weekly = week_x @ beta[a:b]
    daily = day_x @ beta[b:c]
    extra = extra_x @ beta[c:]
    yhat = trend + weekly + daily + extra
    resid = y[train] - yhat[train]
    half = band_z * (float(np.std(resid, ddof=1)) if len(resid) > 1 else 0.0)
    return pd.DataFrame({
        "building_id": pdf["building_id"].to_numpy(), "ts": pdf["ts"].to_numpy(),
        "is_test": ~train, "y": y, "yhat": yhat, "trend": trend, "weekly": weekly, "daily": daily,
        "extra": extra, "lower": yhat - half, "upper": yhat + half,
    })


def forecast_per_building(rows: DataFrame, regressors: list[str]) -> DataFrame:
    """Fit and evaluate the additive model for every building of ``rows``.

    ``rows`` holds ``building_id, ts, y, is_test`` and the regressor columns;
    rows of buildings without training rows have null model columns.
    """
    cols = ["building_id", "ts", "y", "is_test", *regressors]

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["is_test"].all():
            return pdf.reindex(columns=[c.split()[0] for c in FORECAST_SCHEMA.split(", ")])
        return fit_additive(pdf, regressors)

    return rows.select(*cols).groupBy("building_id").applyInPandas(one, FORECAST_SCHEMA)
