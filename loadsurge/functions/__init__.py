"""Column-level rules: calendar parts, comfort indices, the surge test and bands."""

from loadsurge.functions.scalars import (
    apparent_temperature,
    change_pct,
    cyclic_hour,
    discomfort_index,
    hour_block_start,
    nan_to_null,
    surge_flag,
    trim_unicode,
    weekday_monday0,
    weekend_flag,
)
from loadsurge.functions.bands import BANDS, band

__all__ = [
    "BANDS",
    "apparent_temperature",
    "band",
    "change_pct",
    "cyclic_hour",
    "discomfort_index",
    "hour_block_start",
    "nan_to_null",
    "surge_flag",
    "trim_unicode",
    "weekday_monday0",
    "weekend_flag",
]
