"""Parquet tables whose partitions are replaced together.

New partitions are written into folders of their own.  A small list names the
folder in force for every partition of every table, and a change takes effect when
the next list appears, by one rename.  A job stopped at any moment before that
leaves the old tables whole, and readers never see half a change.

The list has one short entry per partition, so tables should be partitioned by
values that grow slowly, such as days and a fixed number of buckets.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class KeptTables:
    """The tables below ``root``, as they were at the last ``refresh``.

    One job at a time should change them: of two that start from the same state,
    the later one gets ``FileExistsError`` and has changed nothing.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.number, self.parts = 0, {}
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _files(self, spark: SparkSession, path: str):
        """The Hadoop file system of ``path`` and the path itself."""
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _list(self, number: int) -> str:
        return f"{self.root}/lists/{number:012d}.json"

    def refresh(self, spark: SparkSession) -> KeptTables:
        """Look up which partitions are in force now."""
        files, folder = self._files(spark, f"{self.root}/lists")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        self.number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[0] != "."), default=0)
        if self.number:
            stream = files.open(self._files(spark, self._list(self.number))[1])
            self.parts = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
        return self

    def read(self, spark: SparkSession, name: str, partitions: Iterable[str] | None = None) -> DataFrame | None:
        """A table, or only its ``partitions`` (such as ``"day=2024-06-01"``); None where it has none of them."""
        found = self.parts.get(name, {})
        wanted = found if partitions is None else [p for p in partitions if p in found]
        if not wanted:
            return None
        base = f"{self.root}/{name}"
        return spark.read.option("basePath", base).parquet(*[f"{base}/{found[p]}/{p}" for p in wanted]).drop("version")

    def replace(self, spark: SparkSession, changes: dict[str, tuple[DataFrame, list[str]]],
                derived: dict[str, Callable[[dict[str, DataFrame]], tuple[DataFrame, list[str]]]] | None = None) -> None:
        """Replace the partitions that occur in the new rows, in all tables at once.

        ``changes`` holds the rows and the partition columns of each table;
        partitions without a new row stay as they are.  ``derived`` makes further
        tables from the new rows of ``changes``, which are read back from where
        they were written instead of being computed again.
        """
        changes = dict(changes)
        version = f"version=v{uuid.uuid4().hex}"

        def write(name: str) -> list[str]:
            rows, columns = changes[name]
            folder = f"{self.root}/{name}/{version}"
            # rows of a partition are gathered first, else every task writes a file into each
            rows.hint("rebalance", *columns).write.partitionBy(*columns).parquet(folder)
            return self._written(spark, folder, len(columns))

        with ThreadPoolExecutor(len(changes)) as pool:
            written = dict(zip(changes, pool.map(write, changes)))
        if derived:
            new = {name: spark.read.option("basePath", f"{self.root}/{name}").parquet(f"{self.root}/{name}/{version}").drop("version")
                   for name in written}
            changes |= {name: make(new) for name, make in derived.items()}
            with ThreadPoolExecutor(len(derived)) as pool:
                written |= dict(zip(derived, pool.map(write, derived)))
        parts = {name: dict(found) for name, found in self.parts.items()}
        replaced = []
        for name, partitions in written.items():
            kept = parts.setdefault(name, {})
            replaced += [f"{self.root}/{name}/{kept[p]}/{p}" for p in partitions if p in kept]
            kept.update(dict.fromkeys(partitions, version))
            self._made.update(f"{self.root}/{name}/{version}/{p}" for p in partitions)
        self._switch(spark, parts)
        self._clear(spark, replaced)

    def _written(self, spark: SparkSession, folder: str, depth: int) -> list[str]:
        """The partitions below a folder just written."""
        files, pattern = self._files(spark, folder + "/*=*" * depth)
        return ["/".join(found.getPath().toString().split("/")[-depth:]) for found in files.globStatus(pattern)]

    def _switch(self, spark: SparkSession, parts: dict[str, dict[str, str]]) -> None:
        """Put the new list in force, unless another job has changed the tables since ``refresh``."""
        jvm = spark.sparkContext._jvm
        files, draft = self._files(spark, f"{self.root}/lists/.draft-{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(json.dumps(parts).encode())
        out.close()
        target = self._files(spark, self._list(self.number + 1))[1]
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        plain = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(draft, target, plain)  # never replaces a list that is there
        except Py4JJavaError as error:
            files.delete(draft, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise FileExistsError(f"{self.root} was changed by another job") from error
            raise
        self.number, self.parts = self.number + 1, parts

    def _clear(self, spark: SparkSession, replaced: list[str]) -> None:
        """Delete what this run wrote itself and replaced one change ago; readers of the last state may go on."""
        def delete(path: str) -> None:
            files, old = self._files(spark, path)
            files.delete(old, True)

        with ThreadPoolExecutor(8) as pool:
            list(pool.map(delete, self._replaced))
        self._made.difference_update(self._replaced)
        self._replaced = [path for path in replaced if path in self._made]
