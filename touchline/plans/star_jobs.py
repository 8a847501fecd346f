"""Star-schema tables built straight from the raw source tables, and
reports that join facts to dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import star
from touchline.plans.common import src


def dim_players_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The player dimension."""
    return star.build_dim_players(src(spark, sf_dir, "players"))


def dim_clubs_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The club dimension."""
    return star.build_dim_clubs(src(spark, sf_dir, "clubs"))


def dim_competitions_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The competition dimension."""
    return star.build_dim_competitions(src(spark, sf_dir, "competitions"))


def dim_date_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The date dimension of the days on which games are listed."""
    return star.build_dim_date(src(spark, sf_dir, "games"))


def fact_appearances_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The appearance fact."""
    return star.build_fact_appearances(src(spark, sf_dir, "appearances"))


def fact_games_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The game fact."""
    return star.build_fact_games(src(spark, sf_dir, "games"))


def player_valuations_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned player valuations."""
    return star.build_player_valuations(src(spark, sf_dir, "player_valuations"))


def star_view(
    facts: DataFrame, players: DataFrame, clubs: DataFrame, competitions: DataFrame, games: DataFrame
) -> DataFrame:
    """Each appearance with its player, club, competition and game outcome.

    Left joins on text ids; dimension rows identical in every column count
    once and null ids match nothing. The planner broadcasts dimensions that
    fit under the broadcast threshold and shuffles the rest.
    """
    p = players.dropDuplicates().select(
        F.col("player_id").alias("_p_id"), F.col("name").alias("player_name"), "position"
    )
    c = clubs.dropDuplicates().select(F.col("club_id").alias("_c_id"), F.col("name").alias("club_name"))
    k = competitions.dropDuplicates().select(
        F.col("competition_id").alias("_k_id"), F.col("name").alias("competition_name")
    )
    g = games.dropDuplicates().select(F.col("game_id").alias("_g_id"), "match_outcome")
    f = facts.select("appearance_id", "date", "goals", "minutes_played", "player_id", "player_club_id", "competition_id", "game_id")
    j = f.join(p, f["player_id"] == p["_p_id"], "left")
    j = j.join(c, j["player_club_id"] == c["_c_id"], "left")
    j = j.join(k, j["competition_id"] == k["_k_id"], "left")
    j = j.join(g, j["game_id"] == g["_g_id"], "left")
    return j.select(
        "appearance_id", "date", "goals", "minutes_played", "player_name", "position", "club_name", "competition_name", "match_outcome"
    )


def appearance_star_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Appearance facts joined to players, clubs, competitions and games."""
    return star_view(
        fact_appearances_build(spark, sf_dir),
        dim_players_build(spark, sf_dir),
        dim_clubs_build(spark, sf_dir),
        dim_competitions_build(spark, sf_dir),
        fact_games_build(spark, sf_dir),
    )


def date_mismatches(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Appearance rows whose date differs from their game's date (a null on
    exactly one side differs)."""
    g = games.dropDuplicates().select(F.col("game_id").alias("_g_id"), F.col("date").alias("game_date"))
    f = facts.where(F.col("game_id").isNotNull()).select(
        "appearance_id", "game_id", F.col("date").alias("appearance_date")
    )
    j = f.join(g, f["game_id"] == g["_g_id"], "inner")
    return j.where(~F.col("appearance_date").eqNullSafe(F.col("game_date"))).select(
        "appearance_id", "game_id", "appearance_date", "game_date"
    )


def appearance_game_date_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Appearances dated differently from the game they belong to."""
    return date_mismatches(fact_appearances_build(spark, sf_dir), fact_games_build(spark, sf_dir))
