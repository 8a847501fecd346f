"""Physical-plan properties: no Python evaluation, filters and column
pruning reach the scan, one scan and one shuffle for the club mart."""

import os
import re

from pyspark.sql.functions import broadcast

from tests.compare import data_dir
from touchline.operators.changes import changed_digests, snapshot_changes
from touchline.operators.cleaning import clean_table
from touchline.operators.marts import club_season_performance
from touchline.operators.star import build_dim_players, build_fact_games
from touchline.plans import mart_jobs, quality_jobs, star_jobs
from touchline.plans.layer_jobs import SCOUTING_SETTINGS, SILVER_BUILDERS, table_changes
from touchline.sources.tables import land, read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    sf = data_dir("sf0.001")
    for df in [
        star_jobs.appearance_star_view(spark, sf),
        mart_jobs.player_valuation_trend(spark, sf),
        mart_jobs.top_scorers_by_competition_season(spark, sf),
        quality_jobs.null_check(spark, sf),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    sf = data_dir("sf0.001")
    plan = _plan(quality_jobs.orphan_player_keys(spark, sf))
    assert "PushedFilters: [IsNotNull(player_id)]" in plan
    assert "ReadSchema: struct<player_id:bigint>" in plan


def test_club_mart_scans_games_once(spark):
    games = spark.read.parquet(os.path.join(data_dir("sf0.001"), "games.parquet"))
    plan = _plan(club_season_performance(build_fact_games(games)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 2


def test_top_k_limited_before_shuffle(spark):
    plan = mart_jobs.top_scorers_by_competition_season(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cleaning_holds_no_file_block_in_memory(spark):
    games = spark.read.parquet(os.path.join(data_dir("sf0.001"), "games.parquet"))
    before_shuffle = _plan(clean_table(games)).rpartition("Exchange hashpartitioning")[2]
    assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle


def test_silver_tables_hold_no_file_block_in_memory(spark):
    # dates are few, so dim_date may drop repeated ones while reading
    for name in SILVER_BUILDERS.keys() - {"dim_date"}:
        source, build = SILVER_BUILDERS[name]
        landed = land(read_source(spark, data_dir("sf0.001"), source), "2026-05-19 00:00:00")
        before_shuffle = _plan(build(landed)).rpartition("Exchange hashpartitioning")[2]
        assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle, name


def test_own_mappings_hold_no_file_block_in_memory(spark):
    landed = land(read_source(spark, data_dir("sf0.001"), "players"), "2026-05-19 00:00:00")
    before_shuffle = _plan(build_dim_players(landed, SCOUTING_SETTINGS)).rpartition("Exchange hashpartitioning")[2]
    assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle


def test_tables_are_compared_by_digests_of_their_rows(spark):
    games = spark.read.parquet(os.path.join(data_dir("sf0.001"), "games.parquet"))
    assert "Exchange hashpartitioning(_h1" in _plan(table_changes(games, games.limit(5)))


def test_line_ups_are_not_merged_into_a_few_large_parts(spark):
    plan = _plan(mart_jobs.lineup_value_by_game(spark, data_dir("sf0.001")))
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert re.search(rf"hashpartitioning\(game_id#\d+, club_id#\d+, {parts}\), REPARTITION_BY_NUM", plan)


def test_changed_rows_are_fetched_without_shuffling_the_snapshots(spark):
    games = spark.read.parquet(os.path.join(data_dir("sf0.001"), "games.parquet"))
    digests = changed_digests(games.limit(5), games).localCheckpoint()
    plan = _plan(snapshot_changes(games, games, broadcast(digests)))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    # the rows that are left to shuffle are those that the join found
    assert all("Join" in part for part in plan.split("Exchange hashpartitioning")[1:])
