"""Parquet tables of the collection system, one folder holding all of them.

``meter_readings``
    Hourly meter messages with site weather, stored in arrival order; copies,
    corrections and late rows included.
``meter_uploads``
    Raw CP949 CSV files sent by building operators.
``weather_lines``
    Lines of the weather-station files, one row per line.
``weather_forecasts``
    Issued weather forecasts per building and hour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("meter_readings", "meter_uploads", "weather_lines", "weather_forecasts")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def share_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this package from where the driver found it.

    Jobs with pandas functions run them in Python workers, which start from
    the environment the session hands them, not from the driver's
    ``sys.path``.  On a cluster whose nodes do not share this folder, ship the
    package with ``--py-files`` instead; the extra path is then unused.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder ``data_dir``."""
    share_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of a table's files; another text means other data."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():  # partitions included
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
