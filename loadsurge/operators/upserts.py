"""Upserts into the hourly panel: per building and hour the latest received row wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsurge.columns import PANEL_COLUMNS


def building_locations(panel: DataFrame) -> DataFrame:
    """Each building's most frequent panel location, ties to the smaller string."""
    counts = panel.groupBy("building_id", "location").agg(F.count(F.lit(1)).alias("_n"))
    pick = F.min_by("location", F.struct((-F.col("_n")).alias("n"), F.col("location").alias("l")))
    return counts.groupBy("building_id").agg(pick.alias("location"))


def merge_uploads(panel: DataFrame, parsed: DataFrame, homes: DataFrame | None = None) -> DataFrame:
    """Merge parsed upload rows into the panel: per building and hour the latest received row wins.

    On equal ``received_at`` the upload wins, and among uploads the larger
    ``upload_id``, then the later line.  Upload rows take the building's most frequent panel
    location, taken from ``homes`` (``building_id, location``) when given,
    else from ``panel``.  One aggregation shuffle on the key does the whole
    merge; with ``homes``, ``panel`` may still hold several messages of an hour.
    """
    values = [c for c in PANEL_COLUMNS if c not in ("building_id", "ts", "received_at", "location")]
    from_panel = panel.select("building_id", "ts", "location", *values, "received_at",
                              F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("upload_id"), F.lit(None).cast("int").alias("line_no"))
    homes = building_locations(panel) if homes is None else homes
    located = parsed.join(homes.withColumnRenamed("location", "_home"), "building_id", "left")
    from_uploads = located.select("building_id", "ts", F.col("_home").alias("location"), *values,
                                  "received_at", F.lit(1).alias("_src"), "upload_id", "line_no")
    both = from_panel.unionByName(from_uploads)
    order = F.struct("received_at", "_src", F.coalesce("upload_id", F.lit(-1)), F.coalesce("line_no", F.lit(-1)))
    row = F.struct("location", *values, "received_at", "_src")
    won = both.groupBy("building_id", "ts").agg(F.max_by(row, order).alias("_w")).select(
        "building_id", "ts", "_w.*")
    return won.select(
        "building_id", "ts", "location", *values, "received_at",
        F.when(F.col("_src") == 1, F.lit("upload")).otherwise(F.lit("panel")).alias("source"),
    )
