"""Alerts judged on what was known at arrival, against a plain replay of the messages in order of arrival."""

import random
from datetime import datetime, timedelta
from statistics import median

import pytest

from loadsurge.streaming.slot_feed import SlotFeed, run_slot_feed

NAN = float("nan")
WEATHER = "temp_c double, wind_ms double, humidity_pct double, precip_mm double, sunshine_hr double"


@pytest.fixture(scope="module")
def messages():
    """Made-up messages of two buildings over ten weeks: late rows, corrections, copies, missing, zero and negative usage."""
    draw = random.Random(11)
    rows = []
    for building in (1, 2):
        for week in range(10):
            for day, hour in ((0, 5), (0, 6), (3, 5)):
                ts = datetime(2024, 6, 3) + timedelta(weeks=week, days=day, hours=hour)
                delay = timedelta(hours=1) if draw.random() < 0.6 else timedelta(days=draw.randrange(1, 30), hours=2)
                for again in range(draw.choice((1, 1, 2, 3))):
                    kwh = draw.choice((100.0, 110.0, 90.0, 150.0, 200.0, 0.0, 0.0, None, NAN, -5.0))
                    rows += [(building, ts, ts + delay + timedelta(days=5 * again), kwh)] * draw.choice((1, 1, 2))
    return rows


def flagged(panel, building, ts):
    """Baseline and change of one hour on a panel, by the rule as stated; None where it is no surge."""
    usage = panel[building, ts]
    slot = sorted(t for b, t in panel if b == building and t < ts and (t.weekday(), t.hour) == (ts.weekday(), ts.hour))
    known = [v for v in (panel[building, t] for t in slot[-4:]) if v is not None and v == v]
    if usage is None or usage != usage or not known:
        return None
    base = median(known)
    change = (usage - base) / base * 100 if base else (float("inf") if usage > 0 else 0)
    return (base, change) if change > 30 else None


def replayed(messages):
    ordered = sorted(set(messages), key=lambda m: m[2]) if not any(m[3] is not None and m[3] != m[3] for m in messages) else sorted(
        {m[:3]: m for m in messages}.values(), key=lambda m: m[2])
    panel, alerts = {}, []
    arrivals = sorted({m[2] for m in ordered})
    for at in arrivals:
        now = [m for m in ordered if m[2] == at]
        panel.update({m[:2]: m[3] for m in now})
        alerts += [(m, found) for m in now if (found := flagged(panel, *m[:2]))]
    return {(*m, *found, flagged(panel, *m[:2]) is not None) for m, found in alerts}


def stored(spark, rows, folder, files):
    for i in range(files):
        part = spark.createDataFrame([(*r, 1.0, 1.0, 1.0, 1.0, 1.0) for r in rows[i::files]],
                                     f"building_id long, ts timestamp_ntz, received_at timestamp_ntz, kwh double, {WEATHER}")
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("seed, files", [(1, 1), (2, 5)])
def test_alerts_equal_a_replay(spark, scratch, messages, seed, files):
    rows = random.Random(seed).sample(messages, len(messages))
    feed = run_slot_feed(spark, stored(spark, rows, f"{scratch}/in", files), f"{scratch}/out", 1)
    found = feed.alerts(spark).collect()
    expected = replayed(messages)
    assert len(found) == len(expected) > 10
    assert {tuple(r) for r in found} == expected
    assert {r.stands for r in found} == {True, False}


def test_stop_in_the_middle_loses_and_repeats_nothing(spark, scratch, messages, monkeypatch):
    source = stored(spark, messages, f"{scratch}/in", 4)
    write = SlotFeed.write_batch

    def stop(self, results, batch_id):
        write(self, results, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped after the results were written, before the batch was done")

    monkeypatch.setattr(SlotFeed, "write_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        run_slot_feed(spark, source, f"{scratch}/out", 1)
    monkeypatch.setattr(SlotFeed, "write_batch", write)
    found = run_slot_feed(spark, source, f"{scratch}/out", 1).alerts(spark).collect()
    assert len(found) == len(replayed(messages)) and {tuple(r) for r in found} == replayed(messages)
