"""Peak shares of weather sites, and operators' files held against the collector."""

import datetime

from loadsurge.plans.sites import SITE_PEAK_SHARES_SQL, peak_shares, site_peak_shares
from loadsurge.plans.sources import compare_usage, reconcile_uploads
from tests.oracle import assert_same, duck

T = [datetime.datetime(2024, 6, 1, hour) for hour in range(6)]


def test_peak_shares_match_sql(spark, odd):
    assert_same(site_peak_shares(spark, odd), duck(odd, SITE_PEAK_SHARES_SQL), ["location", "building_id"])


def test_earliest_of_equal_peaks(spark):
    rows = [(1, T[0], "a", 3.0), (2, T[0], "a", 1.0), (1, T[1], "a", 4.0), (3, T[2], "a", 2.0), (3, T[1], "a", None), (4, T[3], "b", 0.0)]
    got = {r["building_id"]: tuple(r)[2:] for r in peak_shares(
        spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, location string, kwh double")).collect()}
    assert got == {1: (T[0], 3.0, 0.75, T[1], 4.0), 2: (T[0], 1.0, 0.25, T[0], 1.0),
                   3: (T[0], None, None, T[2], 2.0), 4: (T[3], 0.0, None, T[3], 0.0)}


def test_files_against_the_collector(spark):
    # the file of building 1 is in another unit; its first hour was sent three times
    files = [(1, T[0], 9.0, T[0], 5, 2), (1, T[0], 10.0, T[1], 4, 2), (1, T[0], 20.0, T[1], 4, 3), (1, T[1], 30.0, T[1], 4, 4),
             (1, T[2], 7.0, T[1], 4, 5), (1, T[3], 5.0, T[1], 4, 6), (1, T[4], 0.0, T[1], 4, 7), (2, T[0], 1.0, T[0], 6, 2)]
    panel = [(1, T[0], 2.0), (1, T[1], 2.0), (1, T[2], None), (1, T[4], 0.0), (3, T[0], 1.0)]
    got = compare_usage(
        spark.createDataFrame(files, "building_id long, ts timestamp_ntz, kwh double, received_at timestamp_ntz, upload_id long, line_no int"),
        spark.createDataFrame(panel, "building_id long, ts timestamp_ntz, kwh double"))
    assert sorted(map(tuple, got.collect())) == [(1, 5, 3, 2, 1, 12.5), (2, 1, 0, 1, 0, None)]


def test_archive_hours_add_up(spark, sf001):
    rows = reconcile_uploads(spark, sf001).collect()
    assert rows and all(r.matched_hours + r.missed_hours == r.file_hours and r.equal_hours <= r.matched_hours for r in rows)
