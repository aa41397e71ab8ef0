"""Odd input costs no more than its own rows: bad bytes, tabs, and a class without rows."""

from datetime import datetime

from loadsurge.plans.transforms import class_weight_table
from loadsurge.sources import uploads, weather

HEADER = "num,date_time,전력사용량(kWh),기온(°C),풍속(m/s),습도(%),강수량(mm),일조(hr),비전기냉방설비운영,태양광보유"


def test_a_bad_byte_costs_one_line(spark):
    # A file made up for the test; its second data line holds a byte that no CP949 text holds.
    lines = [HEADER.encode("cp949"), b"5,2024-07-01 00,1.5,20,1,50,0,0,1,0", b"5,2024-07-01 01,2.5,\xff20,1,50,0,0,1,0", b"5,2024-07-01 02,3.5,20,1,50,0,0,1,0"]
    df = spark.createDataFrame([(1, "a.csv", datetime(2024, 7, 2), b"\n".join(lines))],
                               "upload_id long, file_name string, received_at timestamp_ntz, content binary")
    parsed, quarantine = uploads.ingest_uploads(df)
    assert [(r.line_no, r.kwh) for r in parsed.orderBy("line_no").collect()] == [(2, 1.5), (4, 3.5)]
    assert [(r.line_no, r.reason) for r in quarantine.collect()] == [(3, "encoding")]


def test_weather_lines_with_tabs(spark):
    rows = [("a/b_기온_202406_202408.csv", i + 1, line) for i, line in enumerate(["head", "\t1,0100,20.5\t", " 1,0200,\t21.5 ", "\tStart : 20240701\t", "2,0000,3"])]
    found = weather.parse_weather_lines(spark.createDataFrame(rows, "path string, line_no int, line string")).orderBy("ts").collect()
    assert [(r.ts, r.value) for r in found] == [
        (datetime(2024, 6, 1, 1), 20.5), (datetime(2024, 6, 1, 2), 21.5), (datetime(2024, 7, 2, 0), 3.0)]


def test_weights_of_an_absent_class(spark):
    df = spark.createDataFrame([(False,)] * 4, "is_surge boolean")
    found = {r.is_surge: tuple(r)[1:] for r in class_weight_table(df).collect()}
    assert found == {True: (0, None, None), False: (4, 1.0, 0.5)}
    assert {tuple(r) for r in class_weight_table(df.limit(0)).collect()} == {(True, 0, None, None), (False, 0, 1.0, None)}
