"""Electricity-surge analytics for building meter panels, built on Spark DataFrames.

A reading is a *surge* when its usage is more than 30 percent above its
seasonal baseline: the median usage of the same building at the same weekday
and hour over up to four earlier readings.  Around that rule the package
offers cleaning of raw meter feeds, calendar and weather features, profiling
reports, classifier training and evaluation, load-shape clustering, seasonal
decomposition and forecasting.  Every function takes and returns DataFrames,
so jobs compose with ``DataFrame.transform`` and run unchanged on a laptop or a
cluster.
"""

from loadsurge.columns import FLAGS, KEY, MEASURES, WEATHER

__all__ = ["FLAGS", "KEY", "MEASURES", "WEATHER"]
