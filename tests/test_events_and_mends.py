"""Event reports, restated totals, and edge cases of parsing and checks."""

import pytest
from pyspark.sql import functions as F

from touchline.functions.numbers import lenient_double, lenient_long
from touchline.operators import events, marts, quality, star
from touchline.plans import event_jobs
from touchline.sources import feed, tables
from touchline.sources.store import TableStore
from touchline.streaming.performance_stream import player_mart

EVENTS = "event_id long, game_id long, minute long, type string, player_id long, club_id long"
GAMES = "game_id long, home_club_id long, away_club_id long"


def test_goal_timing_counts_both_clubs_once(spark):
    rows = [
        (1, 10, 5, " Goal", 1, 1), (1, 10, 5, " Goal", 1, 1), (2, 10, 95, "GOAL", 1, 2), (3, 10, None, "goal", 1, 9),
        (4, 11, 15, "goal", 1, 1), (5, 10, 16, "red_card", 1, 1), (6, 10, 16, "goal", 1, None),
    ]
    games = spark.createDataFrame([(10, 1, 2), (10, 1, 2), (11, 1, 2), (11, 2, 1)], GAMES)
    found = {tuple(r) for r in events.club_goal_timing(spark.createDataFrame(rows, EVENTS), games).collect()}
    assert found == {("1", "1-15", 2, 0), ("2", "1-15", 0, 1), ("2", "91+", 1, 0), ("1", "91+", 0, 1), ("9", "unknown", 1, 0)}


def test_score_check_reports_only_covered_games(spark):
    rows = [(1, 10, 5, "goal", 1, 1), (2, 10, 6, "goal", 1, None), (3, 11, 5, "substitution", 1, 1), (4, 12, 9, "goal", 1, 2)]
    games = [("10", "1", "2", 1, 0), ("11", "1", "2", 1, 0), ("12", "1", "2", 0, 1), ("13", "1", "2", 5, 5)]
    kind = "game_id string, home_club_id string, away_club_id string, home_club_goals long, away_club_goals long"
    found = events.score_mismatches(spark.createDataFrame(games, kind), spark.createDataFrame(rows, EVENTS))
    assert {tuple(r) for r in found.collect()} == {("10", "1", "2", 1, 0, 1, 0, 1), ("11", "1", "2", 1, 0, 0, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restated_totals_equal_a_mart_built_anew(spark, data_root, scale, tmp_path):
    known, new = (tables.read_source(spark, f"{data_root}/{scale}", t) for t in ("appearances", "next_appearances"))

    def built(rows):
        found = marts.player_season_performance(star.build_fact_appearances(rows)).collect()
        return {tuple(r)[:2]: tuple(r)[2:] for r in found}

    before, after = built(known), built(known.unionByName(new))
    none = (None,) * 4
    moved = {(*k, *v, *before.get(k, none)) for k, v in after.items() if before.get(k) != v}
    mart = player_mart(TableStore(spark, str(tmp_path)))
    mart.append(marts.player_season_performance(star.build_fact_appearances(known)), 0)
    for batch in (1, 1):
        rows = event_jobs.restate_totals(mart, known, new, batch).collect()
        assert moved and len(rows) == len(moved) and set(map(tuple, rows)) == moved
    # the stored mart is complete, and the same rows again move nothing
    assert {tuple(r)[:2]: tuple(r)[2:] for r in mart.current().collect()} == after
    assert event_jobs.restate_totals(mart, known.unionByName(new), new, 2).isEmpty()


def test_numbers_with_a_type_suffix_are_text(spark):
    df = spark.createDataFrame([("5d",), ("7f",), ("2.0",), ("-2.7",), ("1e3",)], "t string")
    found = df.select(lenient_long("t").alias("n"), lenient_double("t").alias("x")).collect()
    assert [tuple(r) for r in found] == [(None, None), (None, None), (2, 2.0), (-2, -2.7), (1000, 1000.0)]


def test_a_very_long_quoted_field_is_matched(spark):
    text = '1,"' + 'a""b,' * 30_000 + '",x'
    row = spark.createDataFrame([(text,)], "t string").select(
        F.col("t").rlike(feed.WELL_FORMED).alias("ok"),
        F.size(F.regexp_extract_all(F.concat(F.lit(","), "t"), F.lit(feed.FIELD_SPLIT), 1)).alias("n"),
    ).first()
    assert (row.ok, row.n) == (True, 3)


def test_no_rule_gives_an_empty_result(spark):
    assert quality.run_quality_suite({}, [("players", "name")], [], [], []).columns == quality.RESULT_COLUMNS


def test_csv_columns_are_neither_dropped_nor_invented(spark, tmp_path):
    (tmp_path / "players.csv").write_text("is_deleted,player_id\ntrue,7\n")
    found = tables.read_source(spark, str(tmp_path), "players", "csv")
    assert found.dtypes == [("player_id", "bigint"), ("is_deleted", "string")]
