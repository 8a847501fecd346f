"""A day carried through the layers by its changes equals a full rebuild."""

from collections import Counter
from datetime import datetime

import pytest

from tests.compare import data_dir
from touchline.operators import changes
from touchline.operators.cleaning import data_columns
from touchline.operators.history import scd2_merge
from touchline.plans import next_day_jobs
from touchline.plans.common import job_store
from touchline.plans.history_jobs import FIRST_FEED_DAY, HISTORY_START, PLAYER_KEYS, PLAYER_TRACKED, history_players
from touchline.plans.layer_jobs import ALL_LAYER_TABLES, build_gold, build_silver, refresh, store_tables
from touchline.plans.next_day_jobs import incoming_snapshot, refresh_changes, store_next_day

SCHEMA = "id int, note string, _ingested_at string"


def _rows(df):
    return Counter(tuple(r) for r in df.select(*data_columns(df)).collect())


def test_changes_between_snapshots(spark):
    old = spark.createDataFrame([(1, None, "x"), (None, "1", "x"), (2, "b", "x"), (2, "b", "y"), (3, "c", "x")], SCHEMA)
    new = spark.createDataFrame([(1, None, "z"), (None, None, "z"), (3, "c", "z"), (3, "c", "z"), (4, "", "z"), (4, "", "z")], SCHEMA)
    found = changes.snapshot_changes(old, new).drop("_ingested_at")
    assert _rows(found) == Counter(
        [(None, "1", "removed"), (2, "b", "removed"), (None, None, "added"), (4, "", "added")]
    )
    assert changes.snapshot_changes(new, new).isEmpty()


def test_rows_are_taken_out_as_often_as_they_are_removed(spark):
    table = spark.createDataFrame([(1, None, "x")] * 3 + [(2, "b", "x"), (3, "c", "x"), (3, "c", "x")], SCHEMA)
    removed = spark.createDataFrame([(1, None, "x"), (2, "b", "q"), (9, "never there", "x")], SCHEMA)
    added = spark.createDataFrame([(3, "c", "new"), (5, None, "new")], SCHEMA)
    out = changes.with_row_changes(table, removed, added)
    assert _rows(out) == Counter({(1, None): 2, (3, "c"): 3, (5, None): 1})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_layers_equal_a_full_rebuild(spark, scale):
    store, whole = job_store(spark, "by-changes"), job_store(spark, "rebuilt")
    store_next_day(store, data_dir(scale))
    build_silver(whole, bronze=store)
    build_gold(whole)
    for layer in ("silver", "gold"):
        for name in ALL_LAYER_TABLES[layer]:
            assert _rows(store.read(layer, name)) == _rows(whole.read(layer, name)), name
    # clubs didn't change, so their table was left alone
    assert len(store.versions("silver", "dim_clubs")) == 1 and len(store.versions("silver", "fact_games")) == 2
    # the history has both days, as a merge of the two player dimensions gives them
    first, second = [spark.read.parquet(f"{store.table_path('silver', 'dim_players')}/{v}") for v in store.versions("silver", "dim_players")]
    start = scd2_merge(None, history_players(first), PLAYER_KEYS, PLAYER_TRACKED, HISTORY_START)
    merged = scd2_merge(start, history_players(second), PLAYER_KEYS, PLAYER_TRACKED, FIRST_FEED_DAY)
    history = store.read("history", "player_history")
    assert _rows(history) == _rows(merged.select(*history.columns)) and not history.where("not is_current").isEmpty()


def test_a_day_without_changes_writes_no_silver_or_gold(spark):
    store, folder = job_store(spark, "same-day"), data_dir("sf0.001")
    store_next_day(store, folder)
    again = datetime(2026, 5, 21)
    assert refresh_changes(store, incoming_snapshot(spark, folder, again), again) == {"silver": [], "gold": []}


def test_a_run_that_stopped_half_way_runs_again(spark, monkeypatch):
    store, whole, folder = job_store(spark, "stopped"), job_store(spark, "rebuilt"), data_dir("sf0.001")
    day = datetime(2026, 5, 20)
    with pytest.raises(ValueError):
        refresh_changes(store, incoming_snapshot(spark, folder, day), day)
    refresh(store, folder, datetime(2026, 5, 19))

    def stops_before_gold(store, layer, builders, **options):
        if layer == "gold":
            raise InterruptedError
        return store_tables(store, layer, builders, **options)

    monkeypatch.setattr(next_day_jobs, "store_tables", stops_before_gold)
    with pytest.raises(InterruptedError):
        refresh_changes(store, incoming_snapshot(spark, folder, day), day)
    monkeypatch.undo()
    refresh_changes(store, incoming_snapshot(spark, folder, day), day)
    build_silver(whole, bronze=store)
    build_gold(whole)
    for layer in ("silver", "gold"):
        for name in ALL_LAYER_TABLES[layer]:
            assert _rows(store.read(layer, name)) == _rows(whole.read(layer, name)), name
