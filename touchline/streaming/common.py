"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.store import path_exists

# Folders per stored table.
BUCKETS = 32
# Batch number of the rows a stored table starts with.
START = -1


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a
    glob matching just that file."""
    fs_path = path.rstrip("/")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(fs_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, fs_path) and fs.getFileStatus(p).isDirectory():
        return fs_path
    return f"{fs_path[:-1]}[{fs_path[-1]}]"


def read_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``path`` with the schema of the files already there."""
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(spark, path))


def bucket(column: str) -> Column:
    """Number of the folder that a stored key lies in; a batch reads only the
    folders of the keys it touches."""
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS))


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so the next run starts where this one ended."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
