"""Raw meter CSV uploads: decode, split, validate and type every line.

Operators send CP949-encoded CSV files with one header row and one row per
hour.  Decoding uses the JVM's ``x-windows-949`` charset (the full Unified
Hangul Code, extended syllables included); the plain ``cp949`` name rejects
them.  Every line becomes one row keyed by ``(upload_id, line_no)``; valid
lines are typed, the others go to a quarantine table with the reason.

The parse is a per-row projection after one ``explode`` of the file's lines,
so files are parsed in parallel and a large file costs no more than its size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.columns import WEATHER
from loadsurge.operators.ordering import stable
from loadsurge.sources.kept import KeptTables

CHARSET = "x-windows-949"

# Parsed upload rows, in the order of the CSV fields.
UPLOAD_COLUMNS = [
    "upload_id", "line_no", "building_id", "ts", "kwh", *WEATHER, "has_nonelectric_cooling", "has_solar",
]
QUARANTINE_COLUMNS = ["upload_id", "line_no", "line", "reason"]

_TIME_HOUR = r"^(\d{4}-\d{2}-\d{2}) (\d{2})$"
_TIME_FULL = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_INTEGER = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def enable_charset(spark: SparkSession) -> None:
    """Allow Java charsets such as CP949 in ``decode``, and let it mark bytes it cannot read (session settings)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def first_uploads(uploads: DataFrame) -> DataFrame:
    """Drop files sent twice: per equal name and content keep the earliest upload, then the smaller id.

    Only the name, a content digest and the choice cross the shuffle; the
    chosen ids select the files with a join.
    """
    digest = uploads.select("upload_id", "file_name", "received_at", F.sha2("content", 256).alias("_digest"))
    chosen = digest.groupBy("file_name", "_digest").agg(
        F.min(F.struct("received_at", "upload_id")).alias("_first")).select(F.col("_first.upload_id").alias("upload_id"))
    return uploads.join(chosen, "upload_id", "left_semi")


def upload_lines(uploads: DataFrame) -> DataFrame:
    """``(upload_id, received_at, line_no, line)``: one row per line, 1-based, CR of CRLF removed."""
    text = F.decode(F.col("content"), CHARSET)
    lines = uploads.select("upload_id", "received_at", F.posexplode(F.split(text, "\n")).alias("_pos", "_line"))
    return lines.select("upload_id", "received_at", (F.col("_pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("_line", "\r$", "").alias("line"))


def _number(field: Column, pattern: str, kind: str) -> Column:
    return F.when(field.rlike(pattern), field.try_cast(kind))


def _flag(field: Column) -> Column:
    return F.when(field.isin("1", "1.0"), F.lit(True)).when(field.isin("0", "0.0"), F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type the data lines (line 2 on, blank lines skipped) and give each a ``reason`` (NULL when valid)."""
    data = lines.where((F.col("line_no") > 1) & (F.trim("line") != ""))
    fields = F.split("line", ",", -1)
    f = [F.trim(F.get(F.col("_f"), i)) for i in range(10)]
    staged = data.withColumn("_f", fields)
    t = f[1]
    hour_only = F.regexp_extract(t, _TIME_HOUR, 1) != ""
    full = F.regexp_extract(t, _TIME_FULL, 1) != ""
    day = F.when(hour_only, F.regexp_extract(t, _TIME_HOUR, 1)).when(full, F.regexp_extract(t, _TIME_FULL, 1))
    hh = F.when(hour_only, F.regexp_extract(t, _TIME_HOUR, 2)).when(full, F.regexp_extract(t, _TIME_FULL, 2)).cast("int")
    mm = F.when(full, F.regexp_extract(t, _TIME_FULL, 3).cast("int")).otherwise(F.lit(0))
    ss = F.when(full, F.regexp_extract(t, _TIME_FULL, 4).cast("int")).otherwise(F.lit(0))
    date = F.try_to_date(day, "yyyy-MM-dd")
    time_ok = date.isNotNull() & hh.between(0, 23) & mm.between(0, 59) & ss.between(0, 59)
    ts = date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hh, mm, ss.cast("decimal(8,6)"))
    weather = [F.when(x == "", F.lit(None).cast("double")).otherwise(_number(x, _NUMBER, "double")) for x in f[3:8]]
    weather_bad = [(x != "") & ~x.rlike(_NUMBER) for x in f[3:8]]
    reason = (
        F.when(F.contains("line", F.lit("\ufffd")), F.lit("encoding"))
        .when(F.size("_f") != 10, F.lit("field count"))
        .when(~f[0].rlike(_INTEGER) | f[0].try_cast("bigint").isNull(), F.lit("building number"))
        .when(~time_ok, F.lit("time"))
        .when(~f[2].rlike(_NUMBER), F.lit("usage"))
        .when(F.greatest(*[b.cast("int") for b in weather_bad]) > 0, F.lit("weather value"))
        .when(_flag(f[8]).isNull() | _flag(f[9]).isNull(), F.lit("equipment flag"))
    )
    return staged.select(
        "upload_id", "received_at", "line_no", "line", reason.alias("reason"),
        f[0].try_cast("bigint").alias("building_id"),
        F.when(time_ok, ts).alias("ts"),
        _number(f[2], _NUMBER, "double").alias("kwh"),
        *[w.alias(c) for w, c in zip(weather, WEATHER)],
        _flag(f[8]).alias("has_nonelectric_cooling"), _flag(f[9]).alias("has_solar"),
    )


def ingest_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)`` of a table of uploads, files sent twice counted once.

    ``parsed`` has the valid lines with their upload's ``received_at``;
    ``quarantine`` has ``upload_id, line_no, line, reason`` of the others.
    """
    enable_charset(uploads.sparkSession)
    typed = parse_lines(upload_lines(first_uploads(uploads)))
    parsed = typed.where(F.col("reason").isNull()).select(*UPLOAD_COLUMNS, "received_at")
    quarantine = typed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return parsed, quarantine


_FILE = ["upload_id", "file_name", "received_at", "digest"]
RUN = "run"


def ingest_kept(uploads: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """As ``ingest_uploads``, with the lines kept in tables below ``root``: each file is parsed once.

    A later run over the same uploads and new ones parses the new ones only, and
    adds no line twice.  A run that stops half-way has added nothing.  The result
    always holds the lines of ``uploads`` as they are now: a file sent again with
    an earlier arrival takes the place of its copy.
    """
    spark = uploads.sparkSession
    enable_charset(spark)
    named = uploads.select("upload_id", "file_name", "received_at", F.sha2("content", 256).alias("digest"))
    first = F.min(F.struct("received_at", "upload_id")).alias("_first")
    counted = stable(named.groupBy("file_name", "digest").agg(first).select(
        "_first.upload_id", "file_name", "_first.received_at", "digest"))
    tables = KeptTables(root)
    while True:
        known = tables.refresh(spark).read(spark, "files")
        new = counted if known is None else stable(counted.join(known, _FILE, "left_anti"))
        if new.isEmpty():
            break
        typed = parse_lines(upload_lines(uploads.join(new, "upload_id", "left_semi")))
        # the text of a line is needed only where it is invalid
        typed = typed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        run = F.lit(f"r{uuid.uuid4().hex}")
        try:
            tables.replace(spark, {"files": (new.withColumn(RUN, run), [RUN]), "lines": (typed.withColumn(RUN, run), [RUN])})
        except FileExistsError:
            continue  # another run added files meanwhile: look again which are new
    lines = tables.read(spark, "lines")
    if lines is None:
        return ingest_uploads(uploads)
    chosen = tables.read(spark, "files").join(counted, _FILE, "left_semi").select(RUN, "upload_id")
    lines = lines.join(chosen, [RUN, "upload_id"], "left_semi")
    return (lines.where(F.col("reason").isNull()).select(*UPLOAD_COLUMNS, "received_at"),
            lines.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))
