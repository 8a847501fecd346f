"""Stored Parquet tables: versioned ones, and ones kept current by changes.

Each write of a versioned table goes to a new version folder; a version counts once
Spark has written its ``_SUCCESS`` marker, and readers take the newest
counted version. Replacing a table therefore never deletes or overwrites
the folder a running plan may be reading, a job that dies half way leaves
the previous version in place, and a rerun simply adds a newer version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file (fails if it already exists)."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version_name(tag: str | None = None) -> str:
    """Version names sort in creation order; a tag (such as a stream batch
    id) is appended so that a replayed step can see it already finished."""
    name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{name}-{tag}" if tag else name


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version folder in ``path``; markers are checked
    from the newest back, so this stays cheap however many there are."""
    for name in reversed(list_dirs(spark, path)):
        if name.startswith("v") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


class TableStore:
    """Versioned tables under ``root``, addressed as ``layer/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _candidates(self, layer: str, name: str) -> list[str]:
        return [v for v in list_dirs(self.spark, self.table_path(layer, name)) if v.startswith("v")]

    def _complete(self, layer: str, name: str, version: str) -> bool:
        return path_exists(self.spark, f"{self.table_path(layer, name)}/{version}/_SUCCESS")

    def versions(self, layer: str, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        return [v for v in self._candidates(layer, name) if self._complete(layer, name, v)]

    def exists(self, layer: str, name: str) -> bool:
        return newest_version(self.spark, self.table_path(layer, name)) is not None

    def latest_path(self, layer: str, name: str) -> str:
        path = newest_version(self.spark, self.table_path(layer, name))
        if path is None:
            raise FileNotFoundError(f"no stored version of {layer}/{name} under {self.root}")
        return path

    def tables(self, layer: str) -> list[str]:
        """Names of the tables stored in ``layer``."""
        return [n for n in list_dirs(self.spark, f"{self.root}/{layer}") if self.exists(layer, n)]

    def write(self, df: DataFrame, layer: str, name: str, partition_by=None, tag: str | None = None) -> str:
        """Store ``df`` as the newest version of ``layer/name``; returns its path."""
        path = f"{self.table_path(layer, name)}/{new_version_name(tag)}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(path)
        writer.parquet(path)
        return path

    def layers(self) -> list[str]:
        """Names of the layers that hold tables."""
        return [n for n in list_dirs(self.spark, self.root) if self.tables(n)]

    def drop_earlier(self, layer: str, name: str) -> list[str]:
        """Delete the versions before the newest one that were written through
        this object. Folders of other runs stay; their paths are returned, for
        whoever owns them to delete."""
        newest, others = self.latest_path(layer, name), []
        for version in self._candidates(layer, name):
            path = f"{self.table_path(layer, name)}/{version}"
            if path >= newest:  # names sort by time
                continue
            if path in self._written:
                fs, p, _ = _fs(self.spark, path)
                fs.delete(p, True)
            else:
                others.append(path)
        return others

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest complete version of ``layer/name``."""
        return self.spark.read.parquet(self.latest_path(layer, name))

    def path_before(self, layer: str, name: str, mark: str) -> str:
        """The version of ``layer/name`` that was the newest at ``mark``."""
        return f"{self.table_path(layer, name)}/{max(v for v in self.versions(layer, name) if v < mark)}"

    def mark(self, layer: str, marker: str, run: str) -> None:
        """Record that ``run`` finished a step (e.g. every table of a layer
        is stored)."""
        write_text_file(self.spark, f"{self.root}/{layer}/_{marker}-{new_version_name()}", run)

    def last_mark(self, layer: str, marker: str) -> str | None:
        """When this step was finished last, as a name that sorts among the
        names of versions."""
        fs, p, _ = _fs(self.spark, f"{self.root}/{layer}")
        if not fs.exists(p):
            return None
        prefix = f"_{marker}-"
        marks = [n.removeprefix(prefix) for s in fs.listStatus(p) if (n := s.getPath().getName()).startswith(prefix)]
        return max(marks, default=None)

    def marked_run(self, layer: str, marker: str) -> str | None:
        """The run that finished this step last."""
        mark = self.last_mark(layer, marker)
        return read_text_file(self.spark, f"{self.root}/{layer}/_{marker}-{mark}") if mark else None


class ChangeTable:
    """A Parquet table kept current by appending the rows that change.

    A batch appends, for every key that it settles, all rows the key has now,
    with the batch number and the time of the write. A key's current rows are
    those of its newest batch and, in it, the newest write; a key settled
    without rows is gone. So a batch that stopped half way and runs again
    counts once, and no stored file is ever replaced.

    ``part``, an expression over a key's columns, names the folder its rows
    lie in, so that reading some keys scans only their folders.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str], part: Column):
        self.spark = spark
        self.path = path
        self.columns = schema.fieldNames()
        self.schema = StructType([*schema.fields]).add("_gone", "boolean").add("_batch", "long").add("_write", "long")
        self.schema = self.schema.add("_part", "integer")
        self.keys = keys
        self.part = part

    def append(self, rows: DataFrame, batch: int, settled: DataFrame | None = None) -> None:
        """Store ``rows`` as what their keys have since ``batch``; of the keys
        in ``settled`` those without a row are gone."""
        rows = rows.select(*self.columns, F.lit(False).alias("_gone"))
        if settled is not None:
            rows = settled.select(*self.keys).distinct().join(rows, self.keys, "left")
        rows = rows.select(
            *self.columns,
            F.coalesce("_gone", F.lit(True)).alias("_gone"),
            F.lit(batch).cast("long").alias("_batch"),
            F.lit(time.time_ns()).alias("_write"),
            self.part.cast("int").alias("_part"),
        )
        # few files per folder, while a large one is split over tasks
        rows.hint("rebalance", F.col("_part")).write.mode("append").partitionBy("_part").parquet(self.path)

    def rows(self, of: DataFrame | None = None) -> DataFrame:
        """All rows ever stored, also those no longer current; with ``of``
        only those that agree with one of its rows in its columns."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        if of is None:
            return stored
        # one value per folder at most
        parts = [r[0] for r in of.select(self.part.cast("int")).distinct().collect()]
        return stored.where(F.col("_part").isin(parts)).join(of, of.columns, "left_semi")

    def current(self, of: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The current rows, or those before batch ``before``."""
        stored = self.rows(of)
        if before is not None:
            stored = stored.where(F.col("_batch") < before)
        write = F.struct("_batch", "_write")
        newest = stored.groupBy(*[F.col(k).alias(f"_of_{k}") for k in self.keys]).agg(F.max(write).alias("_newest"))
        same = write == F.col("_newest")
        for k in self.keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
        return stored.join(newest, same, "left_semi").where(~F.col("_gone")).select(*self.columns)
