"""CSV feed parsing from lines, checked against Python's csv module on
made-up files (the game rows below are invented for the test)."""

import csv
import io

from touchline.plans.feed_jobs import upsert_games
from touchline.operators.star import build_fact_games
from touchline.sources.feed import GAME_FEED_COLUMNS, parse_csv_lines

HEADER = ",".join(GAME_FEED_COLUMNS)
# Invented incoming files: quoted commas and doubled quotes, a quoted line
# break, null tokens, a decimal score, an impossible date, too few and too
# many fields, a blank line and a header in another column order.
FILE_A = [
    HEADER,
    '1,GB1,2025,1. Matchday,2026-05-19,10,20,2,1,"Club ""A"", North",B,100,domestic_league',
    '2,GB1,2025,1. Matchday,2026-05-20,11,21,2.0,NA,"Line',
    'break FC",  padded  ,N/A,domestic_league',
    "",
    "3,GB1,2025,1. Matchday,2026-02-30,12,22,1,1,C,D,NULL,domestic_cup",
    "4,GB1,2025,too,few",
    "5,GB1,2025,1. Matchday,2026-05-21,13,23,0,0,E,F,5,other,extra",
    '6,GB1,2025,1. Matchday,2026-05-21,14,24,x,3,"  G  ",None,nan,',
]
ORDER_B = ["away_club_id", "game_id", "competition_id", "season", "round", "date", "home_club_id",
           "home_club_goals", "away_club_goals", "home_club_name", "away_club_name", "attendance", "competition_type"]
FILE_B = [
    ",".join(ORDER_B),
    "99,1,GB1,2025,2. Matchday,2026-05-22,10,0,0,A,B,200,domestic_league",
]
NULLS = {"", "NA", "N/A", "NULL", "None", "nan"}


def _lines(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    # lines arrive in any order and a copy of one line is repeated
    rows = rows[::-1] + [rows[0]]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _expected(lines):
    """Records by Python's csv module, for fields that are not null tokens."""
    text = "\n".join(lines)
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    out = []
    for rec in reader:
        if not rec:
            continue
        if len(rec) == 13:
            out.append(dict(zip(header, rec)))
    return out


def test_parse_matches_csv_module(spark):
    good, bad = parse_csv_lines(_lines(spark))
    got = {(r.file_name, r.game_id): r for r in good.collect()}
    exp_a = _expected(FILE_A)
    assert sorted(k for k in got if k[0] == "a.csv") == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 6)]
    assert len(exp_a) == 4
    r1 = got[("a.csv", 1)]
    assert r1.home_club_name == 'Club "A", North' and r1.first_line == 2
    r2 = got[("a.csv", 2)]
    assert r2.home_club_name == "Line\nbreak FC" and r2.away_club_name == "  padded  "
    assert (r2.home_club_goals, r2.away_club_goals, r2.attendance) == (2, None, None)
    assert got[("a.csv", 3)].date is None and got[("a.csv", 3)].attendance is None
    r6 = got[("a.csv", 6)]
    assert (r6.home_club_goals, r6.home_club_name, r6.away_club_name, r6.attendance, r6.competition_type) == (None, "  G  ", None, None, None)
    assert got[("b.csv", 1)].away_club_id == 99 and got[("b.csv", 1)].attendance == 200
    assert sorted((r.file_name, r.first_line, r.reason) for r in bad.collect()) == [
        ("a.csv", 7, "wrong field count"),
        ("a.csv", 8, "wrong field count"),
    ]
    for rec in exp_a:
        g = got[("a.csv", int(rec["game_id"]))]
        for name in ("home_club_name", "away_club_name", "round"):
            want = None if rec[name] in NULLS and '"' + rec[name] not in "\n".join(FILE_A) else rec[name]
            if want is not None:
                assert getattr(g, name) == want


def test_upsert_replaces_and_inserts(spark):
    games = spark.createDataFrame(
        [(1, "GB1", 2025, "2026-05-19", 10, 20, 0, 0), (1, "GB1", 2025, "2026-05-19", 10, 20, 0, 1), (7, "GB1", 2025, "2026-05-01", 1, 2, 3, 0)],
        "game_id bigint, competition_id string, season bigint, date string, home_club_id bigint, away_club_id bigint, home_club_goals bigint, away_club_goals bigint",
    )
    good, _ = parse_csv_lines(_lines(spark))
    target = build_fact_games(games)
    once = upsert_games(target, good)
    got = {r.game_id: r for r in once.collect()}
    assert sorted(got) == ["1", "2", "3", "6", "7"]
    assert got["1"].date.isoformat() == "2026-05-22"
    assert got["7"].home_club_goals == 3
    twice = upsert_games(once, good)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_empty_first_field_is_kept(spark):
    # invented lines: a record whose game id is missing
    rows = [("c.csv", 1, HEADER), ("c.csv", 2, ",GB1,2025,1. Matchday,2026-05-19,1,2,0,0,A,B,1,other"), ("c.csv", 3, ",,,,,,,,,,,,")]
    good, bad = parse_csv_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    got = sorted((r.first_line, r.game_id, r.competition_id) for r in good.collect())
    assert got == [(2, None, "GB1"), (3, None, None)] and bad.count() == 0
