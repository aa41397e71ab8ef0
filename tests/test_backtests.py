"""A backtest looks at no later reading, and its counts and AUC follow from plain rules."""

import random
from datetime import datetime, timedelta

import pytest

from loadsurge.columns import CLASSIFIER_FEATURES
from loadsurge.operators import evaluation
from loadsurge.plans import backtests

STARTS = (datetime(2024, 8, 2), datetime(2024, 8, 9), datetime(2024, 8, 12))


@pytest.fixture(scope="module")
def readings():
    """Made-up readings of two buildings: from 3 August on, heat (the first feature) means a surge; none before."""
    draw, rows = random.Random(8), []
    for building in (1, 2):
        for hour in range(24 * 16):
            ts = datetime(2024, 8, 1) + timedelta(hours=hour)
            features = [draw.random() for _ in CLASSIFIER_FEATURES]
            rows.append((building, ts, ts >= datetime(2024, 8, 3) and features[0] > 0.8, *features))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, is_surge boolean, " + ", ".join(f"{c} double" for c in CLASSIFIER_FEATURES))


def test_periods(spark, readings, scratch):
    small = dict(grid=[2, 4], depth=2, rate=0.3)
    found = {r.test_start: r for r in backtests.backtest(frame(spark, readings), f"{scratch}/all", STARTS, **small).collect()}
    assert set(found) == set(STARTS)
    for start, r in found.items():
        train = [x[2] for x in readings if x[1] < start]
        test = [x[2] for x in readings if start <= x[1] < start + timedelta(days=2)]
        assert (r.train_rows, r.train_surges, r.test_rows, r.test_surges) == (len(train), sum(train), len(test), sum(test))
    first, second, third = (found[s] for s in STARTS)
    assert (first.train_surges, first.tp, first.roc_auc) == (0, None, None)
    for r in (second, third):
        assert r.tp + r.fn == r.test_surges and r.fp + r.tn == r.test_rows - r.test_surges and r.roc_auc > 0.95
    # readings after the second period's test days change nothing in its row
    earlier = [x for x in readings if x[1] < STARTS[1] + timedelta(days=2)]
    cut = {r.test_start: r for r in backtests.backtest(frame(spark, earlier), f"{scratch}/cut", STARTS, **small).collect()}
    assert cut[STARTS[1]] == second and cut[STARTS[2]].test_rows == 0 and cut[STARTS[2]].roc_auc is None


def test_auc_of_large_groups(spark):
    draw = random.Random(2)
    rows = [(g, draw.random() < 0.3, draw.randrange(12) / 4) for g in (20, 50, 100) for _ in range(90)] + [(7, True, 0.5), (7, True, 0.1)]
    found = dict(evaluation.roc_auc_of_large_groups(spark.createDataFrame(rows, "rounds int, label boolean, score double"), "rounds").collect())
    for g in (20, 50, 100):
        ups, downs = ([s for h, label, s in rows if h == g and label is want] for want in (True, False))
        assert found[g] == pytest.approx(sum((u > d) + (u == d) / 2 for u in ups for d in downs) / len(ups) / len(downs), abs=1e-12)
    assert found[7] is None
