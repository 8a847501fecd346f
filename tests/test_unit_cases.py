"""Small unit cases for cleaning, match outcome, season year, the four check
kinds and the type 2 merge, independent of row order."""

from datetime import date


from touchline.operators.cleaning import clean_table
from touchline.operators.history import scd2_merge
from touchline.operators.quality import check_duplicates, check_nulls, check_ranges, check_referential
from touchline.operators.star import build_fact_games

GAME = (
    "game_id bigint, competition_id string, season bigint, date string, home_club_id bigint, "
    "away_club_id bigint, home_club_goals bigint, away_club_goals bigint, _ingested_at timestamp_ntz, "
    "_source_file string"
)


def test_dedup_removes_exact_copies(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B")], "player_id bigint, name string")
    assert clean_table(df).count() == 2


def test_strip_removes_padding(spark):
    df = spark.createDataFrame([(1, "  A  ", "  Attack  "), (2, "  B  ", "  Defender  ")], "player_id bigint, name string, position string")
    out = sorted(clean_table(df).collect())
    assert [(r.name, r.position) for r in out] == [("A", "Attack"), ("B", "Defender")]


def test_all_null_rows_dropped(spark):
    df = spark.createDataFrame([(1, "A"), (None, None), (2, "B")], "player_id bigint, name string")
    assert clean_table(df).count() == 2


def _games(spark, rows):
    return spark.createDataFrame(
        [(i, "GB1", 2025, d, 1, 2, h, a, None, "f") for i, (d, h, a) in enumerate(rows)], GAME
    )


def test_match_outcome(spark):
    out = build_fact_games(_games(spark, [("2026-01-01", 2, 1), ("2026-01-02", 0, 2), ("2026-01-03", 1, 1)]))
    got = {r.game_id: r.match_outcome for r in out.collect()}
    assert got == {"0": "home_win", "1": "away_win", "2": "draw"}


def test_season_year_is_calendar_year(spark):
    out = build_fact_games(_games(spark, [("2026-05-18", 1, 0)])).collect()
    assert out[0].season_year == 2026


def test_null_check(spark):
    ok = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "player_id bigint, game_id bigint")
    assert all(r.passed for r in check_nulls(ok, "appearances", ["player_id", "game_id"]).collect())
    bad = spark.createDataFrame([(1, 10), (None, 20), (3, 30)], "player_id bigint, game_id bigint")
    got = {r.column_name: (r.passed, r.failed_count) for r in check_nulls(bad, "appearances", ["player_id", "game_id"]).collect()}
    assert got == {"player_id": (False, 1), "game_id": (True, 0)}


def test_range_check(spark):
    ok = spark.createDataFrame([(0, 45), (1, 90), (2, 60), (3, 90)], "goals bigint, minutes_played bigint")
    rules = [("goals", 0, None), ("minutes_played", 0, None)]
    assert all(r.passed for r in check_ranges(ok, "appearances", rules).collect())
    bad = spark.createDataFrame([(1, 90), (-1, -5), (2, 45)], "goals bigint, minutes_played bigint")
    got = {r.column_name: r.failed_count for r in check_ranges(bad, "appearances", rules).collect()}
    assert got == {"goals": 1, "minutes_played": 1}


def test_referential_check(spark):
    parent = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5]], "player_id bigint")
    child = spark.createDataFrame([(i,) for i in [1, 2, 3]], "player_id bigint")
    assert check_referential(child, parent, "player_id", "player_id", "appearances").first().passed
    parent = spark.createDataFrame([(i,) for i in [1, 2, 3]], "player_id bigint")
    child = spark.createDataFrame([(i,) for i in [1, 2, 999]], "player_id bigint")
    r = check_referential(child, parent, "player_id", "player_id", "appearances").first()
    assert (r.passed, r.failed_count) == (False, 1)


def test_duplicate_check(spark):
    ok = spark.createDataFrame([("app_1", 1), ("app_2", 2), ("app_3", 3)], "appearance_id string, player_id bigint")
    assert check_duplicates(ok, "appearances", ["appearance_id"]).first().passed
    bad = spark.createDataFrame([("app_1", 1), ("app_1", 2), ("app_3", 3)], "appearance_id string, player_id bigint")
    r = check_duplicates(bad, "appearances", ["appearance_id"]).first()
    assert (r.passed, r.failed_count) == (False, 1)


INCOMING = "player_id bigint, name string, current_club_id bigint, position string"
TRACKED = ["current_club_id", "position"]


def _history(spark, pairs):
    rows = [(p, f"P{p}", c, "Forward", date(2024, 1, 1), None, True) for p, c in pairs]
    return spark.createDataFrame(rows, INCOMING + ", effective_date date, end_date date, is_current boolean")


def _incoming(spark, pairs):
    return spark.createDataFrame([(p, f"P{p}", c, "Forward") for p, c in pairs], INCOMING)


def test_scd2_first_load(spark):
    out = scd2_merge(None, _incoming(spark, [(1, 131), (2, 418), (3, 631)]), ["player_id"], TRACKED, "2026-05-19").collect()
    assert len(out) == 3 and all(r.is_current and r.end_date is None for r in out)


def test_scd2_change_closes_old_version(spark):
    out = scd2_merge(_history(spark, [(1, 131), (2, 418)]), _incoming(spark, [(1, 583), (2, 418)]), ["player_id"], TRACKED, "2026-05-19")
    got = sorted((r.player_id, r.current_club_id, r.is_current) for r in out.collect())
    assert got == [(1, 131, False), (1, 583, True), (2, 418, True)]


def test_scd2_new_key_inserted(spark):
    out = scd2_merge(_history(spark, [(1, 131), (2, 418)]), _incoming(spark, [(1, 131), (2, 418), (3, 631)]), ["player_id"], TRACKED, "2026-05-19")
    got = {r.player_id: r.is_current for r in out.collect()}
    assert got == {1: True, 2: True, 3: True}


def test_scd2_no_change(spark):
    out = scd2_merge(_history(spark, [(1, 131)]), _incoming(spark, [(1, 131)]), ["player_id"], TRACKED, "2026-05-19").collect()
    assert len(out) == 1 and out[0].is_current and out[0].effective_date == date(2024, 1, 1)
