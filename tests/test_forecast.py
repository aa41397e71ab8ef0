"""Additive forecast: a planted trend, cycles and regressor effect are recovered."""

import datetime

import numpy as np
import pandas as pd

from loadsurge.operators.forecast import fit_additive, forecast_per_building


def _planted(n_hours=24 * 28):
    # Made-up hourly series for the test: linear trend, daily and weekly waves, one regressor.
    start = datetime.datetime(2024, 6, 3)
    ts = [start + datetime.timedelta(hours=h) for h in range(n_hours)]
    h = np.arange(n_hours)
    reg = np.cos(h / 5.0)
    y = 0.2 + 0.001 * h + 0.3 * np.sin(2 * np.pi * h / 24) + 0.1 * np.cos(2 * np.pi * h / 168) + 0.05 * reg
    return pd.DataFrame({"building_id": 1, "ts": ts, "y": y, "is_test": h >= n_hours - 49, "r": reg})


def test_components_add_up_and_fit_planted_series():
    out = fit_additive(_planted(), ["r"])
    parts = out["trend"] + out["weekly"] + out["daily"] + out["extra"]
    assert np.allclose(parts, out["yhat"])
    assert (out["lower"] <= out["yhat"]).all() and (out["yhat"] <= out["upper"]).all()
    assert np.abs(out["yhat"] - out["y"]).max() < 0.02
    assert out["is_test"].sum() == 49


def test_buildings_fit_separately(spark):
    a = _planted()
    b = _planted().assign(building_id=2, y=lambda d: d["y"] * 3)
    df = spark.createDataFrame(pd.concat([a, b]))
    out = forecast_per_building(df, ["r"]).toPandas()
    alone = fit_additive(b, ["r"])
    got = out[out["building_id"] == 2].sort_values("ts")
    assert np.allclose(got["yhat"].to_numpy(), alone["yhat"].to_numpy())
