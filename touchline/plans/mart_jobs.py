"""Marts and analytic reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import marts
from touchline.plans.star_jobs import (
    dim_players_build,
    fact_appearances_build,
    fact_games_build,
    player_valuations_clean,
)


def player_season_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Goals, assists, minutes and appearances per player and calendar year."""
    return marts.player_season_performance(fact_appearances_build(spark, sf_dir))


def club_season_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matches, goals and results per club and calendar year."""
    return marts.club_season_performance(fact_games_build(spark, sf_dir))


def player_valuation_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every valuation with its trailing three-valuation mean."""
    return marts.player_valuation_trend(player_valuations_clean(spark, sf_dir))


def competition_season_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Games, goals and home-win share per competition and year."""
    return marts.competition_season_summary(fact_games_build(spark, sf_dir))


def top_scorers_by_competition_season(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten leading scorers per competition and calendar year."""
    return marts.top_scorers(fact_appearances_build(spark, sf_dir), 10)


def club_head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record of every pair of clubs that met."""
    return marts.club_head_to_head(fact_games_build(spark, sf_dir))


def player_career_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Career totals and goals per 90 minutes per player."""
    return marts.player_career_totals(fact_appearances_build(spark, sf_dir))


def player_minutes_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each player's share of their club's minutes per calendar year."""
    return marts.player_minutes_share(fact_appearances_build(spark, sf_dir))


def valuation_latest_and_peak(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest and highest market value per player."""
    return marts.valuation_latest_and_peak(player_valuations_clean(spark, sf_dir))


def club_rolling_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Points per club game and over the last five games."""
    return marts.club_rolling_form(fact_games_build(spark, sf_dir))


def unidentified_player_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of appearance rows of the placeholder player per competition and year."""
    return marts.unidentified_player_share(fact_appearances_build(spark, sf_dir))


def valuation_same_day_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players valued twice on one day with different values."""
    return marts.valuation_same_day_conflicts(player_valuations_clean(spark, sf_dir))


def distinct_players_per_competition_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct players per competition and calendar year."""
    return marts.distinct_players_per_competition(fact_appearances_build(spark, sf_dir))


def market_value_quantiles_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of market value per position."""
    return marts.market_value_quantiles(dim_players_build(spark, sf_dir))


def club_season_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """League table per competition and July-June season."""
    return marts.season_table(fact_games_build(spark, sf_dir))


def lineup_value_by_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each game's result beside the market value of both line-ups that day."""
    return marts.lineup_values(
        fact_games_build(spark, sf_dir), fact_appearances_build(spark, sf_dir), player_valuations_clean(spark, sf_dir)
    )
