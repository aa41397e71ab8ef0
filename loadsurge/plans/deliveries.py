"""How much of the fleet's hours the collector has delivered, from one small sketch per delivery day.

Sketches of different days can be united, so an hour sent again on another day
counts once in a week or in the total, and earlier deliveries are never read again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsurge.operators.ordering import shared_folder
from loadsurge.plans import common
from loadsurge.sources.kept import KeptTables
from loadsurge.sources.tables import table_path, table_state

# 2**14 registers, 16 KB at most: a standard error below one percent.
SKETCH_BITS = 14


def day_sketches(messages: DataFrame) -> DataFrame:
    """``day, messages, sketch``: the messages of each delivery day and a sketch of their building-hours."""
    return messages.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("messages"), F.hll_sketch_agg(F.xxhash64("building_id", "ts"), SKETCH_BITS).alias("sketch"))


def progress(days: DataFrame) -> DataFrame:
    """Different building-hours delivered on each day, in the seven days up to it, and until then.

    ``days`` has one row per delivery day, few enough for one ordered window.
    """
    until = Window.orderBy(F.unix_date("day"))

    def hours(start: int):
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(until.rangeBetween(start, Window.currentRow)))

    return days.select("day", "messages", F.hll_sketch_estimate("sketch").alias("day_hours"),
                       hours(-6).alias("week_hours"), hours(Window.unboundedPreceding).alias("total_hours"))


def add_deliveries(messages: DataFrame, root: str) -> DataFrame:
    """Add the days of ``messages`` that are new to the sketches kept below ``root`` and return all of them.

    The last day kept is read again, as it may have gone on since; earlier ones are not.
    """
    spark = messages.sparkSession
    tables = KeptTables(root)
    known = tables.refresh(spark).read(spark, "days")
    if known is not None:
        last = known.agg(F.max("day")).first()[0]
        messages = messages.where(F.col("received_at") >= F.lit(last).cast("timestamp_ntz"))
    tables.replace(spark, {"days": (day_sketches(messages), ["day"])})
    days = tables.read(spark, "days")
    return day_sketches(messages) if days is None else days


def delivery_progress(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Building-hours delivered per day, week and in all.

    With ``root``, a folder kept from one delivery to the next, only new days are
    read; without it, sketches are kept for the table as it is now.
    """
    if root is None:
        tag = hashlib.sha1(table_state(spark, table_path(data_dir, "meter_readings")).encode()).hexdigest()[:12]
        root = f"{shared_folder(spark).rstrip('/')}/loadsurge-deliveries/{tag}"
    return progress(add_deliveries(common.raw_readings(spark, data_dir), root))
