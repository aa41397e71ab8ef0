import pytest
from pyspark.sql import functions as F

from loadsurge.plans import surges
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_label_surges_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(surges.label_surges(spark, d), duck(d, surges.LABEL_SURGES_SQL), ["building_id", "ts"])


def test_seasonal_baseline_matches_sql(spark, odd):
    assert_same(surges.seasonal_baseline(spark, odd), duck(odd, surges.SEASONAL_BASELINE_SQL), ["building_id", "ts"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_surge_report_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(surges.surge_report(spark, d), duck(d, surges.SURGE_REPORT_SQL), ["building_id"])
