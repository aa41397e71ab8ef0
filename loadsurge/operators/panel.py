"""The cleaned hourly meter panel.

Raw meter messages carry exact re-sends and later corrections of the same
building and hour.  The panel keeps, per ``(building_id, ts)``, the message with
the latest ``received_at``.  The choice is an aggregate, so Spark combines
copies map-side before the shuffle: a hot group of copies shrinks to one row
per key and task before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsurge.columns import FLAGS, MEASURES, PANEL_COLUMNS, WEATHER
from loadsurge.functions.scalars import nan_to_null, trim_unicode


def flag_to_bool(c: str | Column) -> Column:
    """Equipment flag sent as 1.0 / 0.0 to boolean; other values become NULL."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x == 1.0, F.lit(True)).when(x == 0.0, F.lit(False))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the largest ``order_col``.

    Rows equal in ``keys`` and ``order_col`` must be copies of one message.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols + [order_col]]), F.col(order_col))
    return df.groupBy(*keys).agg(picked.alias("_latest")).select(*keys, "_latest.*")


def standardize(raw: DataFrame) -> DataFrame:
    """Trim locations, turn NaN usage into NULL and flags into booleans."""
    return raw.select(
        "building_id",
        "ts",
        trim_unicode("location").alias("location"),
        nan_to_null("kwh").alias("kwh"),
        *WEATHER,
        *[flag_to_bool(f).alias(f) for f in FLAGS],
        "received_at",
    )


def clean_panel(raw: DataFrame) -> DataFrame:
    """Deduplicate raw meter messages into the hourly panel.

    One row per ``(building_id, ts)``: the message with the latest
    ``received_at``; trimmed location, NaN usage as NULL, boolean flags.
    Missing hours stay missing.
    """
    values = ["location"] + MEASURES + FLAGS
    latest = latest_per_key(raw, ["building_id", "ts"], "received_at", values)
    return standardize(latest).select(*PANEL_COLUMNS)


def measure_panel(raw: DataFrame) -> DataFrame:
    """The panel without location and arrival time, for the numeric jobs.

    Skipping the location string keeps the shuffled rows narrow.
    """
    values = MEASURES + FLAGS
    latest = latest_per_key(raw, ["building_id", "ts"], "received_at", values)
    return latest.select(
        "building_id", "ts", nan_to_null("kwh").alias("kwh"), *WEATHER,
        *[flag_to_bool(f).alias(f) for f in FLAGS],
    )
