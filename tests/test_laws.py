"""Laws of the marts, and results that do not depend on partitioning."""

from pyspark.sql import functions as F

from tests.compare import data_dir
from touchline.operators.marts import club_season_performance
from touchline.plans import history_jobs, mart_jobs, quality_jobs, star_jobs


def test_results_add_up(spark):
    sf = data_dir("sf0.01")
    club = mart_jobs.club_season_performance(spark, sf)
    assert club.where("wins + losses + draws <> matches_played").count() == 0
    h2h = mart_jobs.club_head_to_head(spark, sf)
    assert h2h.where("club_a_wins + club_b_wins + draws <> games").count() == 0
    # with no null club ids every win is some club's loss
    games = star_jobs.fact_games_build(spark, sf).where("home_club_id is not null and away_club_id is not null")
    t = club_season_performance(games).agg(F.sum("wins").alias("w"), F.sum("losses").alias("l")).first()
    assert t.w == t.l
    table = mart_jobs.club_season_table(spark, sf)
    assert table.where("won + drawn + lost <> played or points <> won * 3 + drawn").count() == 0


def test_same_result_with_other_partitioning(spark):
    sf = data_dir("sf0.01")
    jobs = [
        mart_jobs.player_valuation_trend,
        mart_jobs.top_scorers_by_competition_season,
        mart_jobs.club_rolling_form,
        quality_jobs.duplicate_appearance_groups,
        history_jobs.player_history_build,
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ["3", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [sorted(map(tuple, job(spark, sf).collect()), key=str) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["13"]
