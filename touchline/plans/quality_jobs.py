"""Data-quality jobs on the raw source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import defaults
from touchline.operators import quality
from touchline.operators.relational import missing_keys
from touchline.plans.common import job_store, src
from touchline.settings import RefreshSettings
from touchline.sources.store import TableStore, new_version_name


def _tables(spark, sf_dir, names):
    return {n: src(spark, sf_dir, n) for n in names}


def null_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null counts of the configured critical columns."""
    t = _tables(spark, sf_dir, ["appearances", "games"])
    return quality.run_quality_suite(t, defaults.NULL_RULES, [], [], [])


def range_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values outside the configured ranges in raw appearances."""
    t = _tables(spark, sf_dir, ["appearances"])
    return quality.run_quality_suite(t, [], defaults.RANGE_RULES, [], [])


def referential_integrity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct appearance player ids with no player row."""
    t = _tables(spark, sf_dir, ["appearances", "players"])
    return quality.run_quality_suite(t, [], [], defaults.REFERENTIAL_RULES, [])


def duplicate_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surplus rows per key in raw appearances and games."""
    t = _tables(spark, sf_dir, ["appearances", "games"])
    return quality.run_quality_suite(t, [], [], [], defaults.DUPLICATE_RULES)


def orphan_player_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Appearance player ids missing from players, with their row counts."""
    t = _tables(spark, sf_dir, ["appearances", "players"])
    return missing_keys(t["appearances"], t["players"], "player_id", "player_id")


def orphan_game_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Appearance game ids missing from games, with their row counts."""
    t = _tables(spark, sf_dir, ["appearances", "games"])
    return missing_keys(t["appearances"], t["games"], "game_id", "game_id")


def duplicate_appearance_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Appearance ids on several raw rows: their rows and distinct versions.
    Whole rows are counted first, so each id is summed from a few groups."""
    a = src(spark, sf_dir, "appearances")
    per_row = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("appearance_id").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") >= 2)


def quarantine_violations(store: TableStore, appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Store the appearance rows that break a default rule and return them."""
    store.write(quality.rule_violations(appearances, players), "quarantine", "appearances")
    return store.read("quarantine", "appearances")


def appearance_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw appearance rows breaking a default rule, set aside in a quarantine table."""
    t = _tables(spark, sf_dir, ["appearances", "players"])
    return quarantine_violations(job_store(spark, "quarantine"), t["appearances"], t["players"])


def suite(tables: dict[str, DataFrame], settings: RefreshSettings = RefreshSettings()) -> DataFrame:
    """The checks of ``settings``, skipping absent tables and columns."""
    return quality.run_quality_suite(
        tables,
        settings.null_rules,
        settings.range_rules,
        settings.referential_rules,
        settings.duplicate_rules,
    )


def write_report(store: TableStore, results: DataFrame, run_ts: datetime) -> str:
    """Store one JSON report document (run date, results, summary) for a run
    under ``reports/dq_report_YYYYmmdd_HHMMSS``; returns its folder."""
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    path = f"{store.root}/reports/dq_report_{stamp}-{new_version_name()}"
    doc = quality.report_document(results, run_ts.isoformat())
    doc.coalesce(1).write.mode("errorifexists").json(path)
    return path


def run_checks(
    store: TableStore,
    tables: dict[str, DataFrame],
    run_ts: datetime,
    settings: RefreshSettings = RefreshSettings(),
) -> DataFrame:
    """Run the checks of ``settings``, store the results and the JSON report,
    and return the stored results. A failed check never stops the run."""
    store.write(suite(tables, settings), "quality", "results")
    results = store.read("quality", "results")
    write_report(store, results, run_ts)
    return results


def quality_suite_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The default checks on the raw tables, reported as one row per check."""
    t = _tables(spark, sf_dir, ["appearances", "games", "players"])
    return run_checks(job_store(spark, "quality"), t, datetime.now())


def quality_report_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checks run, passed and failed, read back from the run's JSON report."""
    t = _tables(spark, sf_dir, ["appearances", "games", "players"])
    store = job_store(spark, "quality")
    store.write(suite(t), "quality", "results")
    results = store.read("quality", "results")
    path = write_report(store, results, datetime.now())
    report = spark.read.json(path)
    return report.select(
        F.col("summary.total_checks").cast("long").alias("total_checks"),
        F.col("summary.passed").cast("long").alias("passed"),
        F.col("summary.failed").cast("long").alias("failed"),
    )


def schema_contract(tables: dict[str, DataFrame], required=defaults.REQUIRED_COLUMNS) -> list[tuple[str, str, bool]]:
    """(table, column, present) for every required column; reads only schemas."""
    rows = []
    for table, cols in required.items():
        have = set(tables[table].columns) if table in tables else set()
        rows += [(table, c, c in have) for c in cols]
    return rows
