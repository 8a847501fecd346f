"""Shared helpers for the jobs: source reads and the per-job table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.session import new_work_dir
from touchline.sources.store import TableStore
from touchline.sources.tables import read_source


def src(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A raw source table of the snapshot folder ``sf_dir``."""
    return read_source(spark, sf_dir, name)


def job_store(spark: SparkSession, purpose: str) -> TableStore:
    """A table store in a new folder under the checkpoint root."""
    return TableStore(spark, new_work_dir(spark, purpose))
