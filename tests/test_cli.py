"""The command-line runner writes a job's result and never replaces an existing table."""

import os

import pytest
from pyspark.errors import AnalysisException

from loadsurge.__main__ import main
from loadsurge.plans import surges


def test_runner_writes_result_once(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    main(["surges.surge_report", "--data", sf001, "--out", out])
    written = spark.read.parquet(out)
    expected = surges.surge_report(spark, sf001)
    assert written.count() == expected.count()
    assert written.exceptAll(expected).count() == 0
    with pytest.raises(AnalysisException):
        main(["surges.surge_report", "--data", sf001, "--out", out])
