"""Tables that change together: a stop in mid-write loses nothing and repeats nothing."""

import datetime
import os

import pytest

from loadsurge.operators.panel import clean_panel
from loadsurge.operators.upserts import merge_uploads
from loadsurge.sources import uploads as up
from loadsurge.sources.kept import KeptTables
from loadsurge.streaming.upload_feed import run_upload_feed


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "day date, n int"), ["day"]


D1, D2 = datetime.date(2024, 6, 1), datetime.date(2024, 6, 2)


def _found(df):
    return sorted((r.day, r.n) for r in df.collect())


def test_partitions_are_replaced_and_others_stay(spark, scratch):
    tables = KeptTables(scratch)
    assert tables.refresh(spark).read(spark, "a") is None
    tables.replace(spark, {"a": _rows(spark, (D1, 1), (D2, 2)), "b": _rows(spark, (D1, 9))})
    tables.replace(spark, {"a": _rows(spark, (D2, 3), (D2, 4))})
    again = KeptTables(scratch).refresh(spark)
    assert _found(again.read(spark, "a")) == [(D1, 1), (D2, 3), (D2, 4)]
    assert _found(again.read(spark, "b")) == [(D1, 9)]
    assert _found(again.read(spark, "a", ["day=2024-06-01", "day=2030-01-01"])) == [(D1, 1)]
    assert again.read(spark, "a", ["day=2030-01-01"]) is None
    for n in range(5, 8):  # what was replaced is cleared one change later
        tables.replace(spark, {"a": _rows(spark, (D2, n))})
    assert _found(tables.read(spark, "a")) == [(D1, 1), (D2, 7)]


def test_second_writer_changes_nothing(spark, scratch):
    one, two = KeptTables(scratch).refresh(spark), KeptTables(scratch).refresh(spark)
    one.replace(spark, {"a": _rows(spark, (D1, 1))})
    with pytest.raises(FileExistsError):
        two.replace(spark, {"a": _rows(spark, (D1, 2))})
    assert _found(two.refresh(spark).read(spark, "a")) == [(D1, 1)]


def _stop_before_switch(monkeypatch, at):
    """Let the job fail after writing its ``at``-th change and before it takes effect."""
    switch, calls = KeptTables._switch, []

    def stopped(self, spark, parts):
        calls.append(1)
        if len(calls) == at:
            raise RuntimeError("stopped for the test")
        switch(self, spark, parts)

    monkeypatch.setattr(KeptTables, "_switch", stopped)


HEADER = "num,date_time,usage,t,w,h,p,s,c,v"


def _upload(spark, *files):
    # Made-up uploads for the test: (id, name, arrival hour, data lines as bytes).
    rows = [(i, 7, name, datetime.datetime(2024, 6, 2, hour), bytearray(b"\n".join([HEADER.encode(), *lines])))
            for i, name, hour, lines in files]
    return spark.createDataFrame(rows, "upload_id long, building_id long, file_name string, received_at timestamp_ntz, content binary")


def _line(hour, kwh=b"1.5"):
    return b"7,2024-06-01 %02d,%s,20,1,70,0,0,1,0" % (hour, kwh)


def _ids(df):
    return sorted((r.upload_id, r.line_no) for r in df.collect())


def test_each_upload_is_parsed_once(spark, scratch, monkeypatch):
    first = _upload(spark, (1, "a", 5, [_line(1), b"\xff\xff" + _line(2), _line(3)]))
    with monkeypatch.context() as patch:
        _stop_before_switch(patch, 1)
        with pytest.raises(RuntimeError):
            up.ingest_kept(first, scratch)
    for _ in range(2):  # the second run finds every line there
        valid, invalid = up.ingest_kept(first, scratch)
        assert _ids(valid) == [(1, 2), (1, 4)]
        assert [(r.line_no, r.reason) for r in invalid.collect()] == [(3, "encoding")]
    assert KeptTables(scratch).refresh(spark).number == 1

    # a new file, and an earlier copy of the first that takes its place
    more = first.unionByName(_upload(spark, (2, "b", 6, [_line(4)]), (3, "a", 4, [_line(1), b"\xff\xff" + _line(2), _line(3)])))
    valid, invalid = up.ingest_kept(more, scratch)
    assert _ids(valid) == [(2, 2), (3, 2), (3, 4)] and _ids(invalid) == [(3, 3)]
    # an upload whose content is another now is parsed anew
    valid, invalid = up.ingest_kept(_upload(spark, (1, "a", 5, [_line(9, b"-")]), (2, "b", 6, [_line(4)])), scratch)
    assert _ids(valid) == [(2, 2)] and _ids(invalid) == [(1, 2)]


def test_no_uploads(spark, scratch):
    valid, invalid = up.ingest_kept(_upload(spark, (1, "a", 5, [])).limit(0), scratch)
    assert valid.count() == invalid.count() == 0


def test_stopped_upload_stream_recovers(spark, odd, scratch, monkeypatch):
    panel = clean_panel(spark.read.parquet(os.path.join(odd, "meter_readings.parquet")).where("ts < '2024-06-01 12:00:00'"))
    files = _upload(spark, (1, "a", 5, [_line(1), _line(2, b"-")]), (2, "b", 6, [_line(1, b"8"), _line(3)]), (3, "a", 4, [_line(1), _line(2, b"-")]))
    for i in (1, 2, 3):
        files.where(f"upload_id = {i}").coalesce(1).write.parquet(f"{scratch}/in/file={i}")
    with monkeypatch.context() as patch:
        _stop_before_switch(patch, 2)
        with pytest.raises(Exception, match="stopped for the test"):
            run_upload_feed(spark, f"{scratch}/in", panel, root=f"{scratch}/feed", batch_bytes=1)
    feed = run_upload_feed(spark, f"{scratch}/in", panel, root=f"{scratch}/feed", batch_bytes=1)
    valid, invalid = up.ingest_uploads(files)
    expected = merge_uploads(panel, valid)
    assert sorted(map(str, feed.panel(spark).select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    assert _ids(feed.upload_rows(spark)) == _ids(valid) == [(2, 2), (2, 3), (3, 2)]
    assert _ids(feed.quarantine(spark)) == _ids(invalid) == [(3, 3)]
