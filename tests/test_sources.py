"""Source jobs: weather files against DuckDB, uploads against a plain-Python parse."""

import datetime
import re

import pytest

from loadsurge.plans import sources
from loadsurge.sources import uploads as up
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql,key", [
    (sources.parse_weather_lines, sources.PARSE_WEATHER_LINES_SQL, ["city", "district", "variable", "ts"]),
    (sources.merge_weather_wide, sources.MERGE_WEATHER_WIDE_SQL, ["city", "district", "ts"]),
], ids=["parse_weather_lines", "merge_weather_wide"])
def test_weather_matches_sql(spark, odd, job, sql, key):
    assert_same(job(spark, odd), duck(odd, sql), key, rel=1e-9)


def _num(s):
    return re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s) is not None


def _flag(s):
    return {"1": True, "1.0": True, "0": False, "0.0": False}.get(s)


def _parse_line(line):
    f = [x.strip() for x in line.split(",")]
    if len(f) != 10 or not re.fullmatch(r"[+-]?\d+", f[0]):
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2})(?::(\d{2}):(\d{2}))?", f[1])
    if not m:
        return None
    try:
        ts = datetime.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5] or 0), int(m[6] or 0))
    except ValueError:
        return None
    if not _num(f[2]) or any(x != "" and not _num(x) for x in f[3:8]):
        return None
    if _flag(f[8]) is None or _flag(f[9]) is None:
        return None
    weather = [float(x) if x != "" else None for x in f[3:8]]
    return (int(f[0]), ts, float(f[2]), *weather, _flag(f[8]), _flag(f[9]))


def brute_force_uploads(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["upload_id"])):
        first.setdefault((r["file_name"], bytes(r["content"])), r)
    out = []
    for r in first.values():
        text = bytes(r["content"]).decode("cp949")
        for i, line in enumerate(text.split("\n"), start=1):
            line = line.rstrip("\r")
            if i == 1 or line.strip() == "":
                continue
            p = _parse_line(line)
            if p:
                out.append((r["upload_id"], i, *p))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_ingest_matches_plain_python(spark, request, folder):
    d = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{d}/meter_uploads.parquet").collect()
    expected = sorted(brute_force_uploads([r.asDict() for r in raw]), key=lambda t: (t[0], t[1]))
    got = sorted((tuple(r) for r in sources.ingest_meter_uploads(spark, d).collect()), key=lambda t: (t[0], t[1]))
    assert got == expected


def test_ingest_quarantines_bad_lines(spark):
    # Made-up upload for the test: a good line, a cut line, an impossible date,
    # an empty usage, an extended Hangul header and a CRLF ending.
    header = "num,date_time,전력사용량(kWh),기온(°C),풍속(m/s),습도(%),강수량(mm),일조(hr),비전기냉방설비운영,태양광보유 똠"
    body = "\r\n".join([
        header,
        "7,2024-06-01 05,10.5,20.1,,70,0.0,0.5,1,0.0",
        "7,2024-06-01 06,11.0,20.1,1.0",
        "7,2024-02-30 07,12.0,20.1,1.0,70,0.0,0.5,1,0",
        "7,2024-06-01 08,,20.1,1.0,70,0.0,0.5,1,0",
        "7,2024-06-01 09:00:00,-,20.1,1.0,70,0.0,0.5,1,0",
        "",
    ])
    df = spark.createDataFrame(
        [(1, 7, "meter_7_20240601_20240601.csv", datetime.datetime(2024, 6, 2), bytearray(body.encode("cp949")))],
        "upload_id bigint, building_id bigint, file_name string, received_at timestamp_ntz, content binary")
    parsed, quarantine = up.ingest_uploads(df)
    rows = parsed.collect()
    assert [(r.line_no, r.ts, r.kwh, r.wind_ms, r.has_nonelectric_cooling, r.has_solar) for r in rows] == [
        (2, datetime.datetime(2024, 6, 1, 5), 10.5, None, True, False)]
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {3: "field count", 4: "time", 5: "usage", 6: "usage"}
