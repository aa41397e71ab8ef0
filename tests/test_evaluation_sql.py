"""Evaluation jobs against their reference SQL in DuckDB."""

import pytest

from loadsurge.plans import evaluation
from tests.oracle import assert_same, duck

CASES = [
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL, None),
    (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL, ["building_id"]),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL, ["threshold"]),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL, ["building_id"]),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL, ["position"]),
    (evaluation.gain_curve, evaluation.GAIN_CURVE_SQL, ["position"]),
    (evaluation.pr_curve, evaluation.PR_CURVE_SQL, ["threshold"]),
    (evaluation.f1_curve, evaluation.F1_CURVE_SQL, ["threshold"]),
    (evaluation.loss_metrics, evaluation.LOSS_METRICS_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key, rel=1e-7)
