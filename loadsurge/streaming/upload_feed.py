"""Meter upload files as a stream, validated and merged into the hourly panel.

Operators' CSV uploads arrive one by one.  Each micro-batch of uploads is
decoded and validated line by line; invalid lines go to a quarantine table,
valid ones to an upload-rows table, and the panel partitions those rows touch
are recomputed from the meter panel and every kept upload row.  Tables live
under one root folder:

``base``
    The cleaned meter panel the uploads merge into, written once at start.
``homes``
    Each building's most frequent panel location, written once at start.
``files``
    One row per upload seen: id, name, content digest and arrival.  A file
    sent twice (equal name and content) counts once: the earliest arrival,
    then the smaller id, is kept and the others are *displaced*.
``upload_rows``
    Valid lines of the kept uploads.
``quarantine``
    Invalid lines of every upload with the reason, per micro-batch.
``merged``
    The recomputed partitions of the panel: per building and hour the
    latest received row, the upload winning a tie.  Read together with the
    ``base`` partitions no upload touched, it is the merged panel.

Row tables are partitioned by a hash bucket of the building and the day of
``ts``; an upload covers one building and at most a week, so a batch rewrites
only a few small partitions, however large the panel.  A batch replaces whole
partitions with rows recomputed from stored rows plus the batch, in all tables at
once, so a stop in mid-batch leaves the tables as they were, a batch replayed after
a restart gives the same rows again, and the final tables do not depend on how the
uploads were cut into batches or in which order the batches came.  The stream's
checkpoint records the consumed files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsurge.columns import PANEL_COLUMNS
from loadsurge.operators.ordering import shared_folder, stable
from loadsurge.operators.upserts import building_locations, merge_uploads
from loadsurge.sources import uploads as up
from loadsurge.sources.kept import KeptTables
from loadsurge.sources.tables import path_exists
from loadsurge.streaming.meter_feed import table_stream

BUILDING_BUCKETS = 64
ROW_PARTS = ["bucket", "day"]
FILE_PART = "file_bucket"
BATCH_PART = "batch"


def _bucket(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(BUILDING_BUCKETS)).cast("int")


def with_row_parts(df: DataFrame) -> DataFrame:
    """Add the partition columns of the row tables: building bucket and day."""
    return df.withColumns({"bucket": _bucket("building_id"), "day": F.to_date("ts")})


def _distinct_values(df: DataFrame, column: str) -> list:
    """The few distinct values of a partition column in one batch."""
    return [r[0] for r in df.select(column).distinct().collect()]


class UploadFeed:
    """The merged panel under ``root``, kept current by a stream of meter uploads."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.tables = KeptTables(f"{self.root}/tables")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def start(self, panel: DataFrame) -> None:
        """Write the starting panel and the building locations, unless a previous run did."""
        if not path_exists(panel.sparkSession, self.path("base") + "/_SUCCESS"):
            # one file per partition, written by as many tasks as a shuffle has
            tasks = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            with_row_parts(panel.select(*PANEL_COLUMNS)).repartition(tasks, *ROW_PARTS).write.mode("overwrite").partitionBy(
                *ROW_PARTS).parquet(self.path("base"))
        if not path_exists(panel.sparkSession, self.path("homes") + "/_SUCCESS"):
            base = panel.sparkSession.read.parquet(self.path("base"))
            building_locations(base).write.mode("overwrite").parquet(self.path("homes"))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Validate one micro-batch of uploads and merge its valid rows into the panel.

        The batch (files of up to ``batch_bytes``) is kept in memory while
        its digests and its lines are read, instead of reading the files twice.
        """
        batch = batch.persist()
        try:
            self._merge(batch, batch_id)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        up.enable_charset(spark)
        # 1. Record the files and decide, per name and content, which upload counts.
        files = batch.select("upload_id", "file_name", "received_at", F.sha2("content", 256).alias("digest"),
                             _bucket("file_name").alias(FILE_PART))
        file_buckets = _distinct_values(files, FILE_PART)
        if not file_buckets:
            return
        stored = self.tables.refresh(spark).read(spark, "files", [f"{FILE_PART}={n}" for n in file_buckets])
        seen = stable((files if stored is None else stored.unionByName(files)).dropDuplicates(["upload_id"]))
        first = seen.groupBy("file_name", "digest").agg(
            F.min(F.struct("received_at", "upload_id")).alias("_first")).select(
            F.col("_first.upload_id").alias("upload_id"))
        displaced = seen.select("upload_id").join(first, "upload_id", "left_anti")
        kept = batch.join(first, "upload_id", "left_semi")
        # 2. Parse the kept uploads; quarantine the invalid lines of this batch.
        typed = stable(up.parse_lines(up.upload_lines(kept)))
        quarantine = typed.where(F.col("reason").isNotNull()).select(*up.QUARANTINE_COLUMNS)
        changes = {"files": (seen, [FILE_PART]),
                   "quarantine": (quarantine.withColumn(BATCH_PART, F.lit(batch_id)), [BATCH_PART])}
        parsed = with_row_parts(typed.where(F.col("reason").isNull()).select(*up.UPLOAD_COLUMNS, "received_at"))
        touched = parsed.select(*ROW_PARTS).distinct().collect()
        if touched:
            # 3. Upload rows of the touched partitions: stored plus new, displaced copies removed.
            parts = [f"bucket={r.bucket}/day={r.day}" for r in touched]
            stored = self.tables.read(spark, "upload_rows", parts)
            rows = parsed if stored is None else stored.unionByName(parsed).dropDuplicates(["upload_id", "line_no"])
            rows = stable(rows.join(displaced, "upload_id", "left_anti"))
            # 4. Recompute the merged panel of the touched partitions from the base rows and all upload rows.
            base = spark.read.parquet(self.path("base")).where(
                F.col("bucket").isin([*{r.bucket for r in touched}]) & F.col("day").isin([*{r.day for r in touched}]))
            base = base.join(F.broadcast(spark.createDataFrame(touched, "bucket int, day date")), ROW_PARTS, "left_semi")
            merged = merge_uploads(base.drop(*ROW_PARTS), rows.drop(*ROW_PARTS),
                                   homes=spark.read.parquet(self.path("homes")))
            changes |= {"upload_rows": (rows, ROW_PARTS), "merged": (with_row_parts(merged), ROW_PARTS)}
        self.tables.replace(spark, changes)

    # Reading the kept tables.

    def panel(self, spark: SparkSession) -> DataFrame:
        """The merged panel: base rows of untouched partitions plus the recomputed partitions."""
        base = spark.read.parquet(self.path("base")).withColumn("source", F.lit("panel"))
        merged = self.tables.refresh(spark).read(spark, "merged")
        if merged is None:
            return base.drop(*ROW_PARTS)
        untouched = base.join(merged.select(*ROW_PARTS).distinct(), ROW_PARTS, "left_anti")
        return untouched.unionByName(merged).drop(*ROW_PARTS)

    def upload_rows(self, spark: SparkSession) -> DataFrame | None:
        """The valid lines of the kept uploads; None before the first one."""
        return self.tables.refresh(spark).read(spark, "upload_rows")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Invalid lines of the kept uploads: ``upload_id, line_no, line, reason``."""
        invalid = self.tables.refresh(spark).read(spark, "quarantine")
        if invalid is None:
            return spark.createDataFrame([], "upload_id bigint, line_no int, line string, reason string")
        files = self.tables.read(spark, "files")
        first = files.groupBy("file_name", "digest").agg(
            F.min(F.struct("received_at", "upload_id")).alias("_first")).select(
            F.col("_first.upload_id").alias("upload_id"))
        return invalid.join(first, "upload_id", "left_semi").select(*up.QUARANTINE_COLUMNS)


def run_upload_feed(spark: SparkSession, source: str, panel: DataFrame, root: str | None = None,
                    batch_bytes: int = 1 << 28) -> UploadFeed:
    """Consume every upload file at ``source``, merging into ``panel``; return the kept tables.

    ``root`` holds the tables and the stream checkpoint; rerunning with the
    same ``root`` resumes where the checkpoint stopped and adds nothing twice.
    By default a new folder under the session's shared checkpoint location
    is used.
    """
    root = root or f"{shared_folder(spark).rstrip('/')}/loadsurge-uploads/{uuid.uuid4().hex}"
    feed = UploadFeed(root)
    feed.start(panel)
    query = (table_stream(spark, source, batch_bytes).writeStream.foreachBatch(feed.merge_batch)
             .option("checkpointLocation", feed.path("_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return feed
