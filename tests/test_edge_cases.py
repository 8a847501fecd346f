"""Edge cases for the value-changing decisions of the library."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from touchline.functions import id_text, lenient_date, season_label, zero_filled_long
from touchline.functions.text import strip_text
from touchline.operators.cleaning import clean_table
from touchline.operators.history import scd2_merge
from touchline.operators.marts import player_season_performance, player_valuation_trend
from touchline.operators.quality import check_columns, check_duplicates, check_referential
from touchline.operators.star import (
    build_dim_date,
    build_fact_appearances,
    country_code,
    standard_position,
)


def test_padding_only_copies_both_survive(spark):
    df = spark.createDataFrame([(1, "A"), (1, " A ")], "player_id bigint, name string")
    assert sorted(tuple(r) for r in clean_table(df).collect()) == [(1, "A"), (1, "A")]


def test_unicode_whitespace_stripped(spark):
    df = spark.createDataFrame([("\t\nA B ",), ("   ",), (None,), (" x　",)], "s string")
    got = [r[0] for r in df.select(strip_text("s")).collect()]
    assert got == ["A B", "", None, "x"]


def test_id_text_canonical(spark):
    df = spark.createDataFrame([(631.0,), (None,)], "d double")
    assert [r[0] for r in df.select(id_text("d", df.schema["d"].dataType)).collect()] == ["631", None]
    s = spark.createDataFrame([("631.0",), ("GB1",), ("631",), (None,)], "s string")
    assert [r[0] for r in s.select(id_text("s")).collect()] == ["631", "GB1", "631", None]


def test_position_and_country_lookup(spark):
    df = spark.createDataFrame([("Attack", "England"), ("Forward", "Peru"), (None, None), (" Midfield", "england")], "p string, c string")
    got = [tuple(r) for r in df.select(standard_position("p"), country_code("c")).collect()]
    assert got == [("Forward", "GB-ENG"), ("Unknown", "Peru"), ("Unknown", None), ("Midfielder", "england")]


def test_lenient_date(spark):
    df = spark.createDataFrame(
        [("2026-02-30",), ("1978-06-09 00:00:00",), ("2026",), ("31/12/2018",), ("",), (" 2020-01-02T10:30",), ("2021-13-01",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(lenient_date("s")).collect()]
    assert got == [None, date(1978, 6, 9), None, None, None, date(2020, 1, 2), None, None]


def test_zero_filled_long_truncates(spark):
    df = spark.createDataFrame([("2.7",), ("-2.7",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(zero_filled_long("s")).collect()] == [2, -2, 0, 0]


def test_calendar_parts_and_season(spark):
    games = spark.createDataFrame([("2024-03-02",), ("1999-08-02",), ("junk",)], "date string")
    got = {r.date: r for r in build_dim_date(games).collect()}
    a, b = got[date(2024, 3, 2)], got[date(1999, 8, 2)]
    assert (a.day_of_week, a.month_name, a.is_weekend, a.season, a.quarter) == ("Saturday", "March", True, "2024/25", 1)
    assert (b.day_of_week, b.month_name, b.is_weekend, b.season) == ("Monday", "August", False, "1999/00")
    assert len(got) == 2
    assert spark.range(1).select(season_label(F.lit(2009))).first()[0] == "2009/10"


APPEARANCE = (
    "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, player_current_club_id bigint, "
    "date string, player_name string, competition_id string, yellow_cards bigint, red_cards bigint, goals bigint, "
    "assists bigint, minutes_played bigint"
)


def test_bad_date_kept_in_fact_but_not_in_mart(spark):
    df = spark.createDataFrame(
        [("1_5", 1, 5, 9, 9, "2025-02-30", "X", "GB1", None, None, 1, None, 90),
         ("2_5", 2, 5, 9, 9, "2025-03-01", "X", "GB1", 0, 0, 2, 1, 0)],
        APPEARANCE,
    )
    fact = build_fact_appearances(df)
    assert fact.count() == 2
    perf = player_season_performance(fact).collect()
    assert [(r.player_id, r.season_year, r.total_goals, r.matches_played) for r in perf] == [("5", 2025, 2, 1)]


def test_trailing_mean_nulls(spark):
    rows = [("1", date(2020, 1, d), v) for d, v in [(1, None), (2, 10.0), (3, None), (4, 40.0), (5, 70.0)]]
    df = spark.createDataFrame(rows, "player_id string, date date, market_value_in_eur double")
    got = [r.rolling_average for r in player_valuation_trend(df).orderBy("date").collect()]
    assert got == [None, 10.0, 10.0, 25.0, 55.0]


def test_scd2_null_rules(spark):
    hist = spark.createDataFrame(
        [(1, "A", None, date(2024, 1, 1), None, True), (2, "B", None, date(2024, 1, 1), None, True), (3, "C", 7, date(2024, 1, 1), None, True)],
        "player_id bigint, name string, club bigint, effective_date date, end_date date, is_current boolean",
    )
    inc = spark.createDataFrame([(1, "A", None), (2, "B", 5), (3, "C2", 7)], "player_id bigint, name string, club bigint")
    out = scd2_merge(hist, inc, ["player_id"], ["club"], "2026-05-20")
    got = sorted(((r.player_id, r.name, r.club, r.is_current) for r in out.collect()), key=str)
    assert got == sorted([(1, "A", None, True), (2, "B", None, False), (2, "B", 5, True), (3, "C", 7, True)], key=str)
    again = scd2_merge(out, inc, ["player_id"], ["club"], "2026-05-21")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_scd2_repeated_incoming_key_fails(spark):
    inc = spark.createDataFrame([(1, 5), (1, 6)], "player_id bigint, club bigint")
    hist = spark.createDataFrame([(1, 5, date(2024, 1, 1), None, True)], "player_id bigint, club bigint, effective_date date, end_date date, is_current boolean")
    with pytest.raises(Exception, match="repeat a key"):
        scd2_merge(hist, inc, ["player_id"], ["club"], "2026-05-20").collect()


def test_nan_counts_as_null_and_passes_range(spark):
    df = spark.createDataFrame([(float("nan"),), (50.0,), (150.0,)], "v double")
    got = {(r.check_type): r.failed_count for r in check_columns(df, "t", ["v"], [("v", None, 100)]).collect()}
    assert got == {"null": 1, "range": 1}


def test_referential_counts_keys_not_rows(spark):
    child = spark.createDataFrame([(9,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    r = check_referential(child, parent, "k", "k", "t").first()
    assert (r.failed_count, r.total_rows) == (1, 3)


def test_duplicates_null_keys_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    assert check_duplicates(df, "t", ["k"]).first().failed_count == 3


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "k bigint")
    rows = check_columns(df, "t", ["k"], [("k", 0, None)]).collect() + check_duplicates(df, "t", ["k"]).collect()
    assert all(r.passed and r.failed_count == 0 and r.total_rows == 0 for r in rows)
    parent = spark.createDataFrame([(1,)], "k bigint")
    r = check_referential(df, parent, "k", "k", "t").first()
    assert r.passed and r.total_rows == 0


def test_missing_source_fails(spark, tmp_path):
    from touchline.sources.tables import read_source

    with pytest.raises(AnalysisException):
        read_source(spark, str(tmp_path), "players")
