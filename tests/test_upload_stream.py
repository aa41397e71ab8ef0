"""Streamed uploads end equal to the batch upload merge, whatever the batch order, and survive a restart."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from loadsurge.operators.upserts import merge_uploads
from loadsurge.plans import common
from loadsurge.sources import uploads as up
from loadsurge.streaming.upload_feed import run_upload_feed


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def uploads(spark, sf01):
    # The delivered uploads plus two resent copies made for the test: one of the
    # smallest upload a day later (it must be skipped) and one of the largest an
    # hour earlier (it must displace the original and take its place).
    raw = spark.read.parquet(os.path.join(sf01, "meter_uploads.parquet"))
    ids = sorted(r[0] for r in raw.select("upload_id").collect())
    later = raw.where(F.col("upload_id") == ids[0]).withColumns({
        "upload_id": F.lit(10_001).cast("bigint"), "received_at": F.col("received_at") + F.expr("INTERVAL 1 DAY")})
    earlier = raw.where(F.col("upload_id") == ids[-1]).withColumns({
        "upload_id": F.lit(10_002).cast("bigint"), "received_at": F.col("received_at") - F.expr("INTERVAL 1 HOUR")})
    return raw.unionByName(later).unionByName(earlier)


@pytest.fixture(scope="module")
def feed(spark, sf01, uploads, tmp_path_factory):
    # One file per upload, written latest arrival first, one file per batch:
    # copies reach the stream both before and after their originals.
    folder = str(tmp_path_factory.mktemp("upload-stream"))
    order = [r[0] for r in uploads.orderBy(F.desc("received_at")).select("upload_id").collect()]
    for i, upload_id in enumerate(order):
        uploads.where(F.col("upload_id") == upload_id).coalesce(1).write.parquet(f"{folder}/in/file={i:02d}")
    return run_upload_feed(spark, f"{folder}/in", common.panel(spark, sf01), root=f"{folder}/tables",
                           batch_bytes=1)


def test_panel_equals_batch_merge(spark, sf01, uploads, feed):
    parsed, _ = up.ingest_uploads(uploads)
    expected = merge_uploads(common.panel(spark, sf01), parsed)
    got = feed.panel(spark).select(*expected.columns)
    _same(got, expected)
    assert got.where(F.col("source") == "upload").count() > 0
    assert got.groupBy("building_id", "ts").count().where("count > 1").count() == 0


def test_copies_counted_once(spark, feed):
    kept = {r[0] for r in feed.upload_rows(spark).select("upload_id").distinct().collect()}
    assert 10_001 not in kept and 10_002 in kept


def test_quarantine_equals_batch(spark, uploads, feed):
    _, quarantine = up.ingest_uploads(uploads)
    _same(feed.quarantine(spark), quarantine)


def test_restart_repeats_nothing(spark, sf01, uploads, feed):
    before = feed.panel(spark).count()
    again = run_upload_feed(spark, feed.root.rsplit("/", 1)[0] + "/in", common.panel(spark, sf01), root=feed.root)
    assert again.panel(spark).count() == before
    rows = again.upload_rows(spark)
    assert rows.count() == rows.select("upload_id", "line_no").distinct().count()
    parsed, _ = up.ingest_uploads(uploads)
    _same(rows.select(*up.UPLOAD_COLUMNS), parsed.select(*up.UPLOAD_COLUMNS))
