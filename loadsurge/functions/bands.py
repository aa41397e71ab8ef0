"""Fixed weather bands used in analysis.

Bins are right-closed ``(lo, hi]``.  A value on the lowest edge, outside the
edges or NULL gets a NULL band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges and labels per weather column, in ascending order.
BANDS: dict[str, tuple[list[float], list[str]]] = {
    "temp_c": ([15.3, 21.9, 24.8, 28.2, 36.3], ["cold", "normal", "hot", "very_hot"]),
    "wind_ms": ([-1, 1.1, 1.9, 2.8, 8.3], ["low", "medium_low", "medium", "high"]),
    "humidity_pct": ([-1, 58, 74, 89, 100], ["low", "medium_low", "medium", "high"]),
    "precip_mm": ([-1, 1, 5, 10, 15, 27.5], ["none", "low", "medium", "high", "downpour"]),
    "sunshine_hr": ([-1, 0.1, 0.4, 1], ["low", "medium", "high"]),
}

# Output column of each banded measure.
BAND_COLUMNS = {
    "temp_c": "temp_band",
    "wind_ms": "wind_band",
    "humidity_pct": "humidity_band",
    "precip_mm": "precip_band",
    "sunshine_hr": "sunshine_band",
}


def band(c: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed bin ``(edges[i], edges[i+1]]`` holding ``c``."""
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > F.lit(float(lo))) & (x <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
