"""The suite's single grouping gives what each check gives by itself."""

from tests.compare import data_dir
from touchline.operators import quality
from touchline.plans.common import src

NULLS = [("players", "name"), ("appearances", "player_id"), ("appearances", "absent"), ("absent", "x"), ("players", "height_in_cm")]
RANGES = [("appearances", "goals", 0, 2), ("players", "height_in_cm", 150, None)]
REFERENCES = [
    ("appearances", "player_id", "players", "player_id"),
    ("players", "current_club_name", "players", "name"),
    ("players", "player_id", "players", "height_in_cm"),  # types differ
    ("games", "game_id", "absent", "game_id"),
]
DUPLICATES = [("players", ["player_id"]), ("appearances", ["player_id", "date"]), ("players", ["height_in_cm", "foot"]), ("games", ["no"])]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def check(tables):
    alone = [
        quality.check_columns(tables["players"], "players", ["name", "height_in_cm"], [("height_in_cm", 150, None)]),
        quality.check_columns(tables["appearances"], "appearances", ["player_id"], [("goals", 0, 2)]),
        *[quality.check_referential(tables[c], tables[p], ck, pk, c) for c, ck, p, pk in REFERENCES[:3]],
        *[quality.check_duplicates(tables[t], t, keys) for t, keys in DUPLICATES[:3]],
    ]
    suite = quality.run_quality_suite(tables, NULLS, RANGES, REFERENCES, DUPLICATES)
    assert _rows(suite) == _rows(quality.union_results(alone))
    return suite


def test_suite_equals_single_checks(spark):
    tables = {t: src(spark, data_dir("odd"), t) for t in ("players", "appearances", "games")}
    assert check(tables).where("failed_count > 0").count() > 5


def test_empty_tables_pass(spark):
    tables = {t: src(spark, data_dir("odd"), t).limit(0) for t in ("players", "appearances", "games")}
    assert check(tables).where("not passed or total_rows > 0").isEmpty()


def test_each_table_is_scanned_once(spark):
    tables = {t: src(spark, data_dir("odd"), t) for t in ("players", "appearances")}
    suite = quality.run_quality_suite(tables, NULLS, RANGES, REFERENCES[:2], DUPLICATES)
    plan = suite._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
