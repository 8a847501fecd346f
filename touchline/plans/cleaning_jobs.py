"""Cleaning, normalisation and profiling of the raw source tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import SOURCE_TABLES
from touchline.functions.dates import lenient_date
from touchline.operators.cleaning import clean_counts, drop_exact_duplicates, strip_strings
from touchline.operators.profiling import column_profile, profile_tables
from touchline.operators.star import country_code, standard_position
from touchline.plans.common import job_store, src
from touchline.sources.store import new_version_name, write_text_file
from touchline.sources.tables import read_csv_table, write_csv_table

# Raw text date columns of the source tables.
DATE_COLUMNS = [
    ("games", "date"),
    ("appearances", "date"),
    ("player_valuations", "date"),
    ("players", "date_of_birth"),
]


def whole_row_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw appearances with exact repeated rows removed (text compared exactly)."""
    return drop_exact_duplicates(src(spark, sf_dir, "appearances"))


def string_strip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw players with every text column stripped of outer Unicode white space."""
    return strip_strings(src(spark, sf_dir, "players"))


def clean_table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows before and after the standard cleaning step, per source table."""
    parts = [clean_counts(src(spark, sf_dir, t), t) for t in SOURCE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def position_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw position labels next to their standard labels."""
    players = src(spark, sf_dir, "players")
    return players.select("player_id", F.col("position").alias("position_raw"), standard_position("position").alias("position"))


def country_code_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Countries of birth and citizenship as codes where known."""
    players = src(spark, sf_dir, "players")
    return players.select(
        "player_id",
        country_code("country_of_birth").alias("country_of_birth"),
        country_code("country_of_citizenship").alias("country_of_citizenship"),
    )


def lenient_date_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct raw date text of the source tables and its parsed date."""
    texts = [src(spark, sf_dir, t).select(F.col(c).alias("raw")) for t, c in DATE_COLUMNS]
    raw = reduce(lambda a, b: a.union(b), texts).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", lenient_date("raw").alias("parsed"))


def column_null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null count and exact distinct count of every raw appearances column."""
    return column_profile(src(spark, sf_dir, "appearances"), exact=True)


def column_distinct_profile_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct counts and exact null counts of every column of
    every source table, one scan per table."""
    tables = {t: src(spark, sf_dir, t) for t in SOURCE_TABLES}
    return profile_tables(tables, exact=False, rsd=0.01)


def export_csv_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> str:
    """Write a CSV snapshot into a new folder in ``folder``: one folder of CSV
    files per table, named after it. Returns the snapshot's path. The snapshot
    takes the place of earlier ones once all of its tables are written."""
    snapshot = f"{folder}/{new_version_name()}"
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda name: write_csv_table(tables[name], f"{snapshot}/{name}"), tables))
    write_text_file(spark, f"{snapshot}/_SUCCESS", "")
    return snapshot


def csv_snapshot_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the six source tables as a CSV snapshot and count the rows that
    reading it back gives."""
    store = job_store(spark, "csv-snapshot")
    tables = {t: src(spark, sf_dir, t) for t in SOURCE_TABLES}
    snapshot = export_csv_snapshot(spark, tables, f"{store.root}/csv_snapshot")
    parts = [
        read_csv_table(spark, f"{snapshot}/{t}", schema=tables[t].schema).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in SOURCE_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
