"""Positions in a total order without funnelling rows through one task.

A window with no partition would move every row to a single task.  Instead the
rows are range-partitioned on the order, numbered inside each partition, and
each partition's offset is the running sum of the sizes of the partitions
before it: a table with one row per partition, broadcast back.

Range partitioning samples its input, and a shuffle delivers rows in no fixed
order, so two evaluations of one sort may cut partitions differently.  The
numbered rows are therefore checkpointed once (to the session's checkpoint
folder) and both the partition sizes and the final rows read that copy.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def shared_folder(spark) -> str:
    """The session's checkpoint folder, shared by all executors.

    Uses the folder set on the SparkContext, else the ``spark.checkpoint.dir``
    setting; a cluster must point either at shared storage.  Only a local-mode
    session, where every task runs on this machine, falls back to a new
    temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            folder = tempfile.mkdtemp(prefix="loadsurge-checkpoint-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def stable(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, so every later use sees the same rows."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def _numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows sorted by ``order`` with their partition number and index inside it, checkpointed."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    return stable(ordered.withColumns({
        "_part": F.shiftright("_mid", _ROW_BITS),
        "_idx": F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    }))


def with_position(df: DataFrame, order: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: the place of each row in ``order``, counting from ``start``.

    ``order`` must be a total order (end with a unique key) for positions to be
    reproducible.
    """
    tagged = _numbered(df, order)
    sizes = tagged.groupBy("_part").agg((F.max("_idx") + 1).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(start)).cast("int"))
        .drop("_mid", "_part", "_idx", "_offset")
    )


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Add running sums (current row included) of columns in a total order over all rows.

    ``sums`` maps each output column to the column it sums.  Rows are
    range-partitioned on the order; each partition sums locally and adds the
    totals of the partitions before it, taken from a one-row-per-partition table.
    """
    tagged = _numbered(df, order)
    upto = Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumns({out: F.sum(src).over(upto) for out, src in sums.items()})
    totals = tagged.groupBy("_part").agg(*[F.sum(src).alias(f"_t_{out}") for out, src in sums.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[
        F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}") for out in sums
    ])
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumns({
        out: F.col(out) + F.col(f"_o_{out}") for out in sums
    }).drop("_mid", "_part", "_idx", *[f"_o_{out}" for out in sums])
