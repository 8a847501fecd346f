"""Feeds that arrive late give the history that feeds on time would have given."""

import random
from datetime import date, timedelta

from tests.compare import data_dir
from touchline.operators.history import scd2_replay, scd2_restate, stamp_first_load
from touchline.plans.common import job_store, src
from touchline.plans.history_jobs import (
    LATE_WEEK,
    apply_late_feeds,
    build_player_history,
    player_history_late_feeds,
    store_history,
)

KEYS, TRACKED = ["player_id"], ["club", "pos"]
DAY0 = date(2026, 5, 19)
SCHEMA = "player_id bigint, club bigint, pos string, name string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_any_order_of_arrival_gives_one_history(spark):
    pick = random.Random(7)

    def values():
        return (pick.choice([None, 1, 2]), pick.choice(["Forward", None]), pick.choice("ab"))

    start = stamp_first_load(spark.createDataFrame([(k, *values()) for k in range(12)], SCHEMA), DAY0)
    feed = [(DAY0 + timedelta(days=d), k, *values()) for d in range(1, 8) for k in [*range(20), None] if pick.random() < 0.7]
    schema = "day date, " + SCHEMA
    want = _rows(scd2_replay(start, spark.createDataFrame(feed, schema), KEYS, TRACKED, "day"))
    for missing in ([3], [1, 2, 6], [7]):
        days = [DAY0 + timedelta(days=d) for d in missing]
        pick.shuffle(days)
        seen = [r for r in feed if r[0] not in days]
        history = scd2_replay(start, spark.createDataFrame(seen, schema), KEYS, TRACKED, "day")
        for day in [*days, days[0]]:  # the first late day comes twice
            late = [r for r in feed if r[0] == day]
            seen += [r for r in late if r not in seen]
            arrived = spark.createDataFrame(seen, schema), spark.createDataFrame(late, schema)
            rows = scd2_restate(history, *arrived, KEYS, TRACKED, "day").collect()
            history = spark.createDataFrame(rows, history.schema)
        assert _rows(history) == want


def test_nothing_late_changes_nothing(spark):
    start = stamp_first_load(spark.createDataFrame([(1, 1, None, "a")], SCHEMA), DAY0)
    none = spark.createDataFrame([], "day date, " + SCHEMA)
    assert _rows(scd2_restate(start, none, none, KEYS, TRACKED, "day")) == _rows(start)


def test_a_late_week_of_player_feeds(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        players, feeds = src(spark, folder, "players"), src(spark, folder, "player_snapshots")
        on_time = feeds.where(~feeds.snapshot_date.cast("string").between(*LATE_WEEK))
        before = set(_rows(build_player_history(players, on_time)))
        after = set(_rows(build_player_history(players, feeds)))
        want = [("added", *r) for r in after - before] + [("removed", *r) for r in before - after]
        assert want and _rows(player_history_late_feeds(spark, folder)) == sorted(want, key=str)


def test_the_stored_history_is_complete_and_a_repeat_changes_nothing(spark):
    folder = data_dir("sf0.001")
    players, feeds = src(spark, folder, "players"), src(spark, folder, "player_snapshots")
    is_late = feeds.snapshot_date.cast("string").between(*LATE_WEEK)
    store = job_store(spark, "late-test")
    store_history(store, build_player_history(players, feeds.where(~is_late)))
    assert apply_late_feeds(store, feeds.where(~is_late), feeds.where(is_late)).count() > 0
    assert _rows(store.read("history", "player_history")) == _rows(build_player_history(players, feeds))
    assert apply_late_feeds(store, feeds, feeds.where(is_late)).count() == 0
