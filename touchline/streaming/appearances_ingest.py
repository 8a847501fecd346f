"""Continuous Bronze landing of appearance files.

A file stream appends each new file's rows, with lineage, to a Parquet
table. The file sink commits each micro-batch in its metadata log and the
checkpoint records which files were read, so after a stop and restart every
input row is stored exactly once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import LINEAGE_COLUMNS
from touchline.plans.common import job_store
from touchline.sources.tables import source_path
from touchline.streaming.common import read_stream, run_available


def ingest_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    run_ts: datetime,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every file of ``source`` not landed yet into ``table_path``."""
    stream = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    landed = stream.select(
        "*",
        F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("_ingested_at"),
        F.col("_metadata.file_path").alias("_source_file"),
    )
    run_available(landed.writeStream.format("parquet").option("path", table_path), checkpoint)
    return spark.read.parquet(table_path)


def appearances_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Appearances landed by the stream, restarted once, without lineage."""
    store = job_store(spark, "appearances-stream")
    table = f"{store.root}/bronze/appearances"
    checkpoint = f"{store.root}/_checkpoints/appearances"
    source = source_path(sf_dir, "appearances")
    ingest_stream(spark, source, table, checkpoint, datetime.now())
    landed = ingest_stream(spark, source, table, checkpoint, datetime.now())
    return landed.drop(*LINEAGE_COLUMNS)
