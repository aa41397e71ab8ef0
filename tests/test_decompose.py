"""Seasonal-trend decomposition: exact identity and recovery of a planted wave."""

import datetime

import numpy as np
import pytest

from loadsurge.operators.decompose import decompose_runs, gapless_runs, loess, smooth, stl


def test_loess_reproduces_a_line():
    y = 3.0 + 0.5 * np.arange(1, 41)
    assert np.allclose(loess(y, 7, np.arange(0, 42, dtype=float)), 3.0 + 0.5 * np.arange(0, 42))


def test_linear_plus_wave_gives_the_wave():
    t = np.arange(24 * 10)
    wave = np.sin(2 * np.pi * t / 24) + 0.5 * np.cos(4 * np.pi * t / 24)
    y = 100 + 0.3 * t + wave
    trend, season = stl(y)
    assert np.allclose(season, wave, atol=1e-6)
    assert np.allclose(trend, 100 + 0.3 * t, atol=1e-6)


def test_runs_are_split_and_decomposed_alone(spark):
    # Made-up hourly readings for the test: two 3-day runs split by a missing
    # hour, a short run, and a null reading.
    start = datetime.datetime(2024, 6, 1)
    rows = []
    for h in range(24 * 7):
        ts = start + datetime.timedelta(hours=h)
        if h in (72, 150):
            continue
        kwh = None if h == 160 else float(50 + np.sin(2 * np.pi * h / 24) + 0.1 * h)
        rows.append((1, ts, kwh))
    rows.append((2, start, 5.0))
    df = spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, kwh double")
    out = decompose_runs(gapless_runs(df)).toPandas()
    assert set(out["building_id"]) == {1}
    assert sorted(out.groupby("run_start").size().tolist()) == [72, 77]
    assert np.allclose(out["trend"] + out["seasonal"] + out["resid"], out["kwh"])


@pytest.mark.parametrize("n", [3, 7, 8, 30, 200])
def test_rows_are_smoothed_as_each_alone(n):
    rows = np.random.default_rng(n).normal(size=(4, n))
    for q, beyond in ((7, 1), (25, 0)):
        at = np.arange(1 - beyond, n + beyond + 1, dtype=float)
        assert np.allclose(smooth(rows, q, beyond), [loess(y, q, at) for y in rows], atol=1e-12)
