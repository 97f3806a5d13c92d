"""Result tables of a ``foreachBatch`` job: every micro-batch adds a few rows, readers add them up.

A table is split into parts, such as event days. A micro-batch writes what it adds to a part into a folder
of its own, so its cost follows its own rows and not what is stored. Its commit is one small file, written
last, that lists for each part the folders that hold it. A batch that failed and runs again starts from the
commit before it and overwrites its own folders only.

Once a part consists of many folders, the batch that made them so also writes the part's merged rows as one
folder. Replaced folders stay on disk for readers that still use them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders a part may have before they are merged.
MOST_FOLDERS = 32


@dataclass(frozen=True)
class PartTable:
    """``part`` is SQL that names a row's part, and ``merge`` turns all stored rows of some parts into current ones."""

    columns: str
    part: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def names(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(", ")]


def sum_counts(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rows by adding ``click_count`` per key; keys whose clicks were all taken back are gone."""
    return lambda rows: (rows.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))
                         .where("click_count > 0"))


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _list(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names inside ``folder``."""
    p, fs = _hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


class BatchStore:
    """The tables under ``root`` and their commits."""

    def __init__(self, root: str, tables: dict[str, PartTable]):
        self.root, self.tables = root, tables
        self._newest: Batch | None = None

    def newest(self, spark: SparkSession, before: int | None = None) -> Batch:
        """The state after the newest committed batch, or after the newest one ``before`` a batch."""
        if self._newest and (before is None or self._newest.number < before):
            return self._newest
        done = [int(name) for name in _list(spark, os.path.join(self.root, "_commits"), "batch=")]
        number = max((n for n in done if before is None or n < before), default=None)
        if number is None:
            return Batch(self, -1, {}, {})
        p, fs = _hadoop_path(spark, os.path.join(self.root, "_commits", f"batch={number}"))
        stream = fs.open(p)
        try:
            stored = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Batch(self, number, stored["parts"], stored["notes"])

    def begin(self, spark: SparkSession, number: int) -> Batch:
        """A new batch on top of the newest one before it."""
        last = self.newest(spark, before=number)
        return Batch(self, number, {table: dict(parts) for table, parts in last.parts.items()}, dict(last.notes))

    def commit(self, spark: SparkSession, batch: Batch) -> None:
        """Make a batch visible, after everything in it was written."""
        p, fs = _hadoop_path(spark, os.path.join(self.root, "_commits", f"batch={batch.number}"))
        stream = fs.create(p, True)
        stream.write(bytearray(json.dumps({"parts": batch.parts, "notes": batch.notes}).encode()))
        stream.close()
        self._newest = batch


class Batch:
    """The tables as one micro-batch leaves them. ``notes`` holds small values for the next batch."""

    def __init__(self, store: BatchStore, number: int, parts: dict[str, dict[str, list[str]]], notes: dict):
        self.store, self.number, self.parts, self.notes = store, number, parts, notes
        #: The parts that this batch wrote to, by table.
        self.changed: dict[str, set[str]] = {}
        self._added: dict[str, int] = {}

    def _rows(self, spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
        table = self.store.tables[name]
        if not folders:
            nothing = [f"CAST(NULL AS {column.split()[1]}) AS {column.split()[0]}" for column in table.columns.split(", ")]
            return spark.range(0).selectExpr(*nothing)
        return spark.read.schema(table.columns).parquet(*[os.path.join(self.store.root, name, f) for f in folders])

    def read(self, spark: SparkSession, name: str, parts: set[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its parts."""
        folders = [folder for part, own in self.parts.get(name, {}).items() if parts is None or part in parts
                   for folder in own]
        return self.store.tables[name].merge(self._rows(spark, name, folders))

    def _write(self, rows: DataFrame, name: str, folder: str) -> dict[str, str]:
        """Write rows by part; returns each part's folder."""
        table, path = self.store.tables[name], os.path.join(self.store.root, name, folder)
        (rows.select(*table.names(), F.expr(f"CAST({table.part} AS string)").alias("part")).hint("rebalance", "part")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(path))
        return {part: f"{folder}/part={part}" for part in _list(rows.sparkSession, path, "part=")}

    def _next(self, name: str) -> int:
        """Numbers what this batch adds to a table, from 0."""
        self._added[name] = self._added.get(name, -1) + 1
        return self._added[name]

    def add(self, rows: DataFrame, name: str) -> DataFrame:
        """Add rows to a table and return just these, as stored."""
        spark = rows.sparkSession
        written = self._write(rows, name, f"b={self.number}/{self._next(name)}")
        known = self.parts.setdefault(name, {})
        self.changed.setdefault(name, set()).update(written)
        for part, folder in written.items():
            known[part] = [*known.get(part, []), folder]
        added = self._rows(spark, name, [*written.values()])
        full = {part for part in written if len(known[part]) > MOST_FOLDERS}
        if full:
            merged = self._write(self.read(spark, name, full), name, f"m={self.number}")
            known.update({part: [merged[part]] if part in merged else [] for part in full})
        return added

    def replace(self, rows: DataFrame, name: str, parts: set[str]) -> None:
        """Store rows as all there is of these parts."""
        written = self._write(rows, name, f"b={self.number}")
        self.parts.setdefault(name, {}).update({part: [written[part]] if part in written else [] for part in parts})


