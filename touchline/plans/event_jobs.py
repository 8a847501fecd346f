"""Jobs on game events, and on totals restated by late appearances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import lenient_date
from touchline.functions.numbers import id_text
from touchline.operators import events, marts, ratings, star
from touchline.plans.common import job_store, src
from touchline.plans.star_jobs import fact_games_build
from touchline.sources.store import ChangeTable
from touchline.streaming.performance_stream import MART_KEYS, player_mart


def club_goal_timing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Goals scored and conceded per club and minute band."""
    return events.club_goal_timing(src(spark, sf_dir, "game_events"), src(spark, sf_dir, "games"))


def game_score_event_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Games whose recorded score disagrees with their goal events."""
    return events.score_mismatches(fact_games_build(spark, sf_dir), src(spark, sf_dir, "game_events"))


def restate_totals(mart: ChangeTable, known: DataFrame, new: DataFrame, batch: int) -> DataFrame:
    """Bring a stored player-by-year mart over the raw appearances ``known``
    up to date with ``new`` rows, and return the totals that are new or moved.

    Only players and years that ``new`` names are computed again, from all of
    their rows, so that a row sent before counts once. Batches are numbered
    upwards; one that runs again gives the same totals."""

    def player_year(rows: DataFrame) -> list[Column]:
        return [id_text("player_id", rows.schema["player_id"].dataType), F.year(lenient_date("date"))]

    touched = new.select(*[c.alias(k) for c, k in zip(player_year(new), ("_player", "_year"))]).distinct()
    player, year = player_year(known)
    theirs = known.join(touched, (player == F.col("_player")) & (year == F.col("_year")), "left_semi")
    facts = star.build_fact_appearances(theirs.unionByName(new))
    mart.append(marts.player_season_performance(facts), batch)
    after = mart.rows().where(F.col("_batch") == batch).select(*MART_KEYS).distinct()
    after, before = mart.current(of=after), mart.current(of=after, before=batch)
    totals = {"goals": "total_goals", "assists": "total_assists", "minutes": "total_minutes", "matches": "matches_played"}
    old = before.select(*MART_KEYS, *[F.col(c).alias(f"{n}_before") for n, c in totals.items()])
    joined = after.join(old, MART_KEYS, "left")
    moved = [~F.col(c).eqNullSafe(F.col(f"{n}_before")) for n, c in totals.items()]
    return joined.where(moved[0] | moved[1] | moved[2] | moved[3])


def player_totals_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the stored player-by-year mart with the next day's appearances
    and list every total that is new or moved."""
    mart, known = player_mart(job_store(spark, "restatement")), src(spark, sf_dir, "appearances")
    mart.append(marts.player_season_performance(star.build_fact_appearances(known)), 0)
    return restate_totals(mart, known, src(spark, sf_dir, "next_appearances"), 1)


def club_strength_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All clubs on one scale across competitions, by whom they beat."""
    return ratings.club_strength(fact_games_build(spark, sf_dir), job_store(spark, "rating"))
