"""Run one job over a folder of tables and write its result as a table.

    python -m loadsurge surges.label_surges --data hdfs:///meters/tables --out hdfs:///meters/labelled

The job is named ``module.function`` under ``loadsurge.plans``; it reads the
tables of ``--data`` and its result is written to ``--out``, which must not
exist yet (an existing table is never replaced).  Session settings come from
``spark-submit`` or the cluster defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loadsurge", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under loadsurge.plans, e.g. surges.label_surges")
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="where to write the result; must not exist")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--partition-by", nargs="*", default=[], help="columns to partition the output by")
    args = parser.parse_args(argv)
    module, function = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"loadsurge.plans.{module}"), function)
    spark = SparkSession.builder.appName(f"loadsurge {args.job}").getOrCreate()
    writer = job(spark, args.data).write.mode("errorifexists").format(args.format)
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.save(args.out)


if __name__ == "__main__":
    main()
