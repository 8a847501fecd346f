"""Refreshes of several days, with own settings and with untrusted rows set aside."""

import tempfile
from datetime import datetime

from tests.compare import data_dir
from touchline.defaults import SOURCE_TABLES
from touchline.operators.quality import run_quality_suite, screen_appearances, screen_games
from touchline.plans.layer_jobs import (
    GOLD_BUILDERS,
    SILVER_BUILDERS,
    build_silver,
    quarantined_rows,
    refresh,
    screen_bronze,
    table_changes,
)
from touchline.settings import RefreshSettings
from touchline.sources.store import TableStore
from touchline.sources.tables import read_source

DAY1, DAY2 = datetime(2026, 5, 19), datetime(2026, 5, 20)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="touchline-refresh-"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resume_continues_its_own_run_only(spark, tmp_path):
    first = data_dir("sf0.001")
    second = str(tmp_path / "day2")
    for t in SOURCE_TABLES:
        read_source(spark, first, t).limit(50).write.parquet(f"{second}/{t}.parquet")
    store, whole = _store(spark), _store(spark)
    refresh(store, first, DAY1)
    refresh(store, second, DAY2, layers=("bronze",))
    assert refresh(store, second, DAY2, resume=True) == ["quality", "silver", "gold"]
    assert refresh(store, second, DAY2, resume=True) == []
    refresh(whole, second, DAY2)
    for layer, names in [("silver", SILVER_BUILDERS), ("gold", GOLD_BUILDERS)]:
        for name in names:
            _same(store.read(layer, name), whole.read(layer, name))


def test_own_rules_and_labels_reach_the_stored_tables(spark):
    store = _store(spark)
    settings = RefreshSettings(
        null_rules=[("referees", "name")],
        range_rules=[("players", "height_in_cm", 0, 1)],
        referential_rules=[],
        duplicate_rules=[],
        positions={"Attack": "FW"},
        other_position="-",
        countries={},
    )
    refresh(store, data_dir("sf0.001"), DAY1, settings=settings)
    checks = store.read("quality", "results").collect()
    assert [(r.table_name, r.check_type, r.passed) for r in checks] == [("players", "range", False)]
    players = store.read("silver", "dim_players")
    assert {r[0] for r in players.select("position").distinct().collect()} == {"FW", "-"}
    assert players.where("country_of_birth in ('FR', 'BR', 'ES')").isEmpty()


def test_suite_without_applicable_rules_is_empty(spark):
    assert run_quality_suite({}, [("players", "name")], [], [], []).count() == 0


def test_screening_names_every_broken_rule(spark):
    schema = "appearance_id string, game_id long, player_id long, minutes_played long, goals long"
    rows = [
        ("a", 1, 1, 90, 0),
        ("a", 1, 1, 90, 0),  # an exact copy breaks nothing
        ("b", 1, 1, 90, 0),
        ("b", 1, 1, 45, 0),
        ("c", None, 7, -1, -1),
        ("d", 1, None, None, None),
    ]
    players = spark.createDataFrame([(1,), (1,), (None,)], "player_id long")
    out = screen_appearances(spark.createDataFrame(rows, schema), players).collect()
    assert sorted((r.appearance_id, r.quarantined, tuple(r.broken_rules)) for r in out) == [
        ("a", False, ()),
        ("b", True, ("shared_appearance_id",)),
        ("b", True, ("shared_appearance_id",)),
        ("c", True, ("null_game_id", "negative_minutes", "negative_goals", "orphan_player")),
        ("d", True, ("null_player_id",)),
    ]
    games = spark.createDataFrame([(1, 0), (1, 0), (2, 0), (2, 1), (None, 0)], "game_id long, home_club_goals long")
    out = screen_games(games).collect()
    assert sorted((r.game_id or 0, r.quarantined) for r in out) == [(0, True), (1, False), (2, True), (2, True)]


def test_quarantined_rows_take_no_part_in_silver(spark):
    plain, trusted = _store(spark), _store(spark)
    refresh(plain, data_dir("sf0.001"), DAY1, layers=("bronze", "silver"))
    screen_bronze(plain)
    build_silver(trusted, only=["fact_games"], bronze=plain, screened=("games",))
    bad = quarantined_rows(plain, "games")
    assert bad.where("size(broken_rules) = 0").isEmpty()
    ids = bad.select(bad.game_id.cast("string").alias("game_id"))
    assert trusted.read("silver", "fact_games").join(ids, "game_id").isEmpty()


def test_table_changes_counts_distinct_rows_and_ignores_lineage(spark):
    new = spark.createDataFrame([(1, "x"), (1, "y"), (None, "x"), (3, "x")], "id int, _source_file string")
    old = spark.createDataFrame([(None, "z"), (1, "z"), (4, "z"), (4, "z")], "id int, _source_file string")
    assert tuple(table_changes(new, old).first()) == (4, 1, 1)
    assert tuple(table_changes(new.limit(0), old.limit(0)).first()) == (0, 0, 0)
