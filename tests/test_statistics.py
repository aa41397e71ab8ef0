"""Profiles, densities and feature selection against plain NumPy and pandas on the same rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from loadsurge.columns import FLAGS, MEASURES
from loadsurge.plans import common, reports


@pytest.fixture(scope="module")
def panel(spark, odd):
    return common.numeric_panel(spark, odd).toPandas()


def test_column_profile(spark, odd):
    raw = common.raw_readings(spark, odd)
    rows = raw.collect()
    found = {r.column: r for r in reports.column_profile(spark, odd).collect()}
    assert set(found) == set(raw.columns)
    for name, r in found.items():
        values = [row[name] for row in rows]
        nulls, nans = sum(v is None for v in values), sum(isinstance(v, float) and v != v for v in values)
        assert (r.rows, r.nulls, r.nans, r.non_null) == (len(rows), nulls, nans, len(rows) - nulls), name


def test_approximate_reports(spark, odd, panel):
    raw = common.raw_readings(spark, odd).toPandas()
    raw["location"] = raw["location"].str.strip()
    for name, n in reports.approx_distinct_counts(spark, odd).collect():
        assert abs(n - raw[name].nunique()) <= (0 if raw[name].nunique() <= 100 else 0.05 * raw[name].nunique()), name
    for r in reports.approx_usage_quantiles(spark, odd).collect():
        usage = panel.loc[panel["building_id"] == r.building_id, "kwh"].dropna()
        assert r.n == len(usage)
        assert (usage < r.kwh).mean() - 0.01 <= r["quantile"] <= (usage <= r.kwh).mean() + 0.01


def test_correlations(spark, odd, panel):
    expected = panel[MEASURES].astype(float).corr()
    found = reports.correlation_matrix(spark, odd).collect()
    assert len(found) == len(MEASURES) ** 2
    for x, y, corr, n in found:
        assert corr == pytest.approx(expected.loc[x, y], abs=1e-9) and n == len(panel[[x, y]].dropna() if x != y else panel[x].dropna())


def test_densities(spark, odd, panel):
    found = reports.usage_density(spark, odd, points=20).toPandas()
    for (column, *flags), part in found.groupby(["column", *FLAGS]):
        own = panel[(panel[FLAGS] == flags).all(axis=1)][column].dropna().to_numpy(float)
        h = own.std(ddof=1) * len(own) ** -0.2
        part = part.sort_values("point")
        grid = np.linspace(own.min() - 3 * h, own.max() + 3 * h, 20)
        density = np.exp(-(((grid[:, None] - own) / h) ** 2) / 2).sum(axis=1) / len(own) / h / np.sqrt(2 * np.pi)
        assert np.allclose(part["x"], grid) and np.allclose(part["density"], density)
