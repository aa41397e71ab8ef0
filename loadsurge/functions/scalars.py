"""Scalar Column expressions.  All stay inside Spark's generated code."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SURGE_THRESHOLD_PCT = 30.0

# Leading and trailing white space, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def trim_unicode(c: str | Column) -> Column:
    """Strip leading and trailing white space, including Unicode spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def weekday_monday0(ts: str | Column) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(ts))


def weekend_flag(dow: str | Column) -> Column:
    """1 on Saturday and Sunday (``dow >= 5`` with Monday = 0), else 0."""
    return F.when(_col(dow) >= 5, F.lit(1)).otherwise(F.lit(0))


def cyclic_hour(hour: str | Column) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*hour/24``."""
    angle = F.lit(2 * math.pi) * _col(hour) / F.lit(24.0)
    return F.sin(angle), F.cos(angle)


def apparent_temperature(t: str | Column, v: str | Column) -> Column:
    """Wind-chill style apparent temperature with the wind speed in m/s.

    ``13.12 + 0.6215*t - 11.37*v^0.16 + 0.3965*t*v^0.16``.
    """
    t, v = _col(t), _col(v)
    vp = F.pow(v, F.lit(0.16))
    return F.lit(13.12) + F.lit(0.6215) * t - F.lit(11.37) * vp + F.lit(0.3965) * t * vp


def discomfort_index(t: str | Column, h: str | Column) -> Column:
    """Temperature-humidity discomfort index ``0.81*t + 0.01*h*(0.99*t - 14.3) + 46.3``."""
    t, h = _col(t), _col(h)
    return F.lit(0.81) * t + F.lit(0.01) * h * (F.lit(0.99) * t - F.lit(14.3)) + F.lit(46.3)


def change_pct(x: str | Column, base: str | Column) -> Column:
    """``((x - base) / base) * 100`` with IEEE semantics at a zero base.

    A zero base gives +Infinity for positive usage, -Infinity for negative
    usage and NaN for zero usage (the caller drops NaN rows).  The order of
    operations is kept, since it decides values at the 30 percent boundary.
    """
    x, base = _col(x), _col(base)
    zero_base = (
        F.when(x > 0, F.lit(float("inf")))
        .when(x < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    return F.when(base == 0, zero_base).otherwise(((x - base) / base) * F.lit(100.0))


def surge_flag(change: str | Column, threshold: float = SURGE_THRESHOLD_PCT) -> Column:
    """Strict ``change > threshold`` on the unrounded value; NULL and NaN are not surges."""
    c = _col(change)
    return F.coalesce((c > F.lit(float(threshold))) & ~F.isnan(c), F.lit(False))


def hour_block_start(ts: str | Column, hours: int = 3) -> Column:
    """Start of the ``hours``-long block of the day holding ``ts`` (blocks start at midnight)."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts),
        F.hour(ts) - F.hour(ts) % F.lit(hours), F.lit(0), F.lit(0),
    )
