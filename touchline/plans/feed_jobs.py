"""Incoming game files: parsing, quarantine and the upsert into the game fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.defaults import REQUIRED_COLUMNS
from touchline.operators.cleaning import strip_strings
from touchline.operators.relational import latest_per_key
from touchline.operators.star import build_fact_games, conform_games
from touchline.plans.common import job_store, src
from touchline.sources.feed import (
    GAME_FEED_COLUMNS,
    PLAYER_FILE_COLUMNS,
    assemble_records,
    parse_game_lines,
    parse_records,
    split_parsed,
)
from touchline.sources.store import TableStore
from touchline.sources.tables import land

FACT_GAME_COLUMNS = [
    "game_id",
    "competition_id",
    "season",
    "date",
    "home_club_id",
    "away_club_id",
    "home_club_goals",
    "away_club_goals",
    "match_outcome",
    "season_year",
]


def parse_and_quarantine(store: TableStore, lines: DataFrame) -> DataFrame:
    """Parse feed lines; store well-formed records and the malformed ones
    (with file name and first line) and return the stored records. The parsed
    lines are stored first, so that they are parsed once."""
    store.write(parse_game_lines(lines), "parsed", "game_records")
    good, bad = split_parsed(store.read("parsed", "game_records"))
    store.write(good, "feed", "game_records")
    store.write(bad, "quarantine", "game_records")
    return store.read("feed", "game_records")


def game_feed_csv_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed game records of the incoming files; malformed ones set aside."""
    return parse_and_quarantine(job_store(spark, "game-feed"), src(spark, sf_dir, "game_feed_lines"))


def feed_to_fact(records: DataFrame) -> DataFrame:
    """Well-formed feed records shaped as the game fact, one per game id:
    the record of the greatest file name, then greatest first line."""
    rec = records.where(F.col("game_id").isNotNull())
    cols = list(GAME_FEED_COLUMNS)
    winners = latest_per_key(rec, ["game_id"], ["file_name", "first_line"], [c for c in cols if c != "game_id"])
    return conform_games(strip_strings(winners)).select(*FACT_GAME_COLUMNS)


def upsert_games(target: DataFrame, records: DataFrame) -> DataFrame:
    """Replace every target row whose game id has a feed record and add the
    rest; other target rows stay as they are. Idempotent."""
    incoming = feed_to_fact(records)
    ids = incoming.select(F.col("game_id").alias("_id"))
    kept = target.select(*FACT_GAME_COLUMNS).join(ids, F.col("game_id") == F.col("_id"), "left_anti")
    return kept.unionByName(incoming)


def game_feed_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The game fact with the incoming game files merged in, stored."""
    store = job_store(spark, "game-feed")
    records = parse_and_quarantine(store, src(spark, sf_dir, "game_feed_lines"))
    target = build_fact_games(src(spark, sf_dir, "games"))
    store.write(upsert_games(target, records), "silver", "fact_games")
    return store.read("silver", "fact_games")


def land_player_files(store: TableStore, lines: DataFrame, run_ts: datetime) -> DataFrame:
    """Land player files of differing columns in one Bronze table.

    Columns are matched by each file's own header; one that no rule knows is
    kept as text in ``other_columns``. ``has_required`` and
    ``missing_columns`` report required columns that a file lacks. Malformed
    records are stored in the quarantine. Returns the Bronze table.
    """
    store.write(parse_records(assemble_records(lines), PLAYER_FILE_COLUMNS), "parsed", "player_files")
    parsed = store.read("parsed", "player_files")
    _, malformed = split_parsed(parsed, PLAYER_FILE_COLUMNS)
    store.write(malformed, "quarantine", "player_files")
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["players"]])
    rows = parsed.where(F.col("reason").isNull()).withColumn("missing_columns", F.array_except(required, "header"))
    rows = rows.withColumn("has_required", F.size("missing_columns") == 0).drop("text", "field_count", "reason", "header")
    landed = land(rows, run_ts.isoformat(sep=" ")).withColumn("_source_file", F.col("file_name"))
    store.write(landed, "bronze", "player_files")
    return store.read("bronze", "player_files")


def player_csv_files_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The records of all incoming player files in one table."""
    landed = land_player_files(job_store(spark, "player-files"), src(spark, sf_dir, "player_file_lines"), datetime.now())
    return landed.select("file_name", "first_line", "has_required", *PLAYER_FILE_COLUMNS)
