"""The upload merge on made-up rows: which value of an hour wins."""

import datetime

from loadsurge.operators.upserts import merge_uploads
from loadsurge.plans.sources import merge_into_messages
from loadsurge.streaming.upload_feed import UploadFeed

T = datetime.datetime(2024, 6, 1, 12)
VALUES = "kwh double, temp_c double, wind_ms double, humidity_pct double, precip_mm double, sunshine_hr double, has_nonelectric_cooling boolean, has_solar boolean"
REST = (1.0, 1.0, 1.0, 1.0, 1.0, True, False)


def test_latest_arrival_then_upload_then_line_wins(spark):
    late = T + datetime.timedelta(hours=1)
    panel = spark.createDataFrame(
        [(1, T, "a", 10.0, *REST, T), (2, T, "b", 20.0, *REST, late)],
        f"building_id long, ts timestamp_ntz, location string, {VALUES}, received_at timestamp_ntz")
    uploads = spark.createDataFrame(
        [(7, 3, 1, T, 12.0, *REST, T), (7, 2, 1, T, 11.0, *REST, T), (6, 9, 1, T, 13.0, *REST, T), (7, 4, 2, T, 21.0, *REST, T), (7, 5, 3, T, 30.0, *REST, T)],
        f"upload_id long, line_no int, building_id long, ts timestamp_ntz, {VALUES}, received_at timestamp_ntz")
    got = {r["building_id"]: (r["kwh"], r["source"], r["location"]) for r in merge_uploads(panel, uploads).collect()}
    assert got == {1: (12.0, "upload", "a"), 2: (20.0, "panel", "b"), 3: (30.0, "upload", None)}


def test_earlier_messages_of_an_hour_change_nothing(spark):
    # made-up messages: building 1 was moved from "a" to "b" by a correction, building 2 sent no files
    late, next_hour = T + datetime.timedelta(hours=2), T + datetime.timedelta(hours=1)
    flags = (1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0)
    raw = spark.createDataFrame(
        [(1, T, "a", 10.0, *flags, T), (1, T, " b ", 11.0, *flags, late), (2, T, "c", 20.0, *flags, T), (2, T, "c", float("nan"), *flags, late)],
        f"building_id long, ts timestamp_ntz, location string, {VALUES.replace('boolean', 'double')}, received_at timestamp_ntz")
    uploads = spark.createDataFrame(
        [(7, 1, 1, T, 12.0, *REST, next_hour), (7, 2, 1, next_hour, 13.0, *REST, next_hour)],
        f"upload_id long, line_no int, building_id long, ts timestamp_ntz, {VALUES}, received_at timestamp_ntz")
    got = {(r["building_id"], r["ts"]): (r["kwh"], r["source"], r["location"]) for r in merge_into_messages(raw, uploads).collect()}
    assert got == {(1, T): (11.0, "panel", "b"), (1, next_hour): (13.0, "upload", "b"), (2, T): (None, "panel", "c")}


def test_starting_panel_is_computed_once(spark, scratch):
    rows = [(b, T, "a", 10.0, *REST, T) for b in range(5)]
    panel = spark.createDataFrame(rows, f"building_id long, ts timestamp_ntz, location string, {VALUES}, received_at timestamp_ntz")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    UploadFeed(scratch).start(panel.mapInArrow(counted, panel.schema))
    assert seen.value == len(rows)
    assert spark.read.parquet(f"{scratch}/homes").count() == len(rows)
