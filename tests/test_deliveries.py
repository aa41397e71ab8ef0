"""Delivery progress: estimates near the exact numbers, the same day by day as all at once."""

import datetime

from loadsurge.plans.deliveries import add_deliveries, progress


def test_days_added_one_by_one(spark, scratch):
    start = datetime.datetime(2024, 6, 1)
    rows = [(b, start + datetime.timedelta(hours=h), start + datetime.timedelta(days=d, hours=b % 24))
            for d in (0, 1, 2, 9) for b in range(60) for h in range(d * 5, d * 5 + 10)]  # half of each day's hours come again
    rows += rows[:50]
    messages = spark.createDataFrame(rows, "building_id long, ts timestamp_ntz, received_at timestamp_ntz")
    at_once = sorted(map(tuple, progress(add_deliveries(messages, f"{scratch}/once")).collect()))
    for last in ("2024-06-02", "2024-06-03 12:00:00", "2024-06-03 12:00:00", "2024-07-01"):
        found = add_deliveries(messages.where(f"received_at < '{last}'"), f"{scratch}/daily")
    assert sorted(map(tuple, progress(found).collect())) == at_once
    assert [r[0].day for r in at_once] == [1, 2, 3, 10]
    for day, messages_, *estimates in at_once:
        def exact(first):
            return len({(b, ts) for b, ts, received in rows if first <= received.date() <= day})
        assert messages_ == sum(r[2].date() == day for r in rows)
        for estimate, first in zip(estimates, (day, day - datetime.timedelta(days=6), start.date())):
            assert abs(estimate - exact(first)) <= 0.05 * exact(first)
