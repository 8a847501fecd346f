"""Players marked as deleted leave every stored table, and only they do."""

import tempfile
from datetime import datetime

from tests.compare import data_dir
from touchline.plans import erasure_jobs
from touchline.plans.common import src
from touchline.plans.layer_jobs import ALL_LAYER_TABLES, COMPLETE, build_gold, build_silver, refresh, screen_bronze
from touchline.sources.store import TableStore, list_dirs


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="touchline-erasure-"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_line_decides(spark):
    rows = [
        (1, "2026-05-20", 1, True), (1, "2026-05-21", 1, False),
        (2, "2026-05-20", 9, False), (2, "2026-05-21", 1, True),
        (3, "2026-05-20", 1, False), (3, "2026-05-20", 1, True), (3, "2026-05-20", 1, None),
        (4, "2026-05-20", 1, True), (4, "2026-05-20", 2, None),
        (0, "2026-05-20", 1, True), (None, "2026-05-20", 1, True),
    ]
    feed = spark.createDataFrame(rows, "player_id long, snapshot_date string, line_no long, is_deleted boolean")
    assert sorted(r[0] for r in erasure_jobs.deleted_players(feed).collect()) == ["2", "3"]


def test_nothing_stored_names_them_and_layers_agree(spark):
    folder, store, again = data_dir("odd"), _store(spark), _store(spark)
    refresh(store, folder, datetime(2026, 5, 19))
    screen_bronze(store)
    gone = erasure_jobs.deleted_players(src(spark, folder, "player_snapshots"))
    ids = {r[0] for r in gone.collect()}
    had = store.read("bronze", "players").count()
    assert ids and erasure_jobs.erase_players(store, gone) == []
    assert store.read("bronze", "players").count() < had
    # the next day's changes start from what is left
    complete = store.last_mark("gold", COMPLETE)
    assert store.path_before("silver", "dim_players", complete) == store.latest_path("silver", "dim_players")
    for layer in store.layers():
        for name in store.tables(layer):
            versions = [v for v in list_dirs(spark, store.table_path(layer, name)) if v.startswith("v")]
            for version in versions if layer != "erasure" else []:
                df = spark.read.parquet(f"{store.table_path(layer, name)}/{version}")
                assert "player_id" not in df.columns or df.where(df.player_id.cast("string").isin(*ids)).isEmpty()
    build_silver(again, bronze=store)
    for name in ALL_LAYER_TABLES["silver"]:
        _same(store.read("silver", name), again.read("silver", name))
    build_gold(again)
    for name in ALL_LAYER_TABLES["gold"]:
        _same(store.read("gold", name), again.read("gold", name))


def test_rows_without_a_player_stay_and_other_runs_folders_too(spark):
    store = _store(spark)
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "player_id long, note string")
    first = store.write(rows, "notes", "scouting")
    gone = spark.createDataFrame([("1",), ("7",)], "player_id string")
    later = TableStore(spark, store.root)
    assert later.drop_earlier("notes", "scouting") == []
    assert erasure_jobs.erase_players(later, gone) == [first]
    assert sorted(r.note for r in later.read("notes", "scouting").collect()) == ["b", "c"]
    erasure_jobs.erase_players(later, gone)
    assert later.read("notes", "scouting").count() == 2


def test_counts_per_table(spark):
    rows = erasure_jobs.deleted_players_purge(spark, data_dir("odd")).collect()
    assert len(rows) == 17 and all(r.erased == 0 for r in rows if r.table_name in ("games", "clubs", "dim_date", "club_performance"))
    erased = {(r.layer, r.table_name): r.erased for r in rows}
    assert erased["history", "player_history"] > 0 and erased["bronze", "players"] > 0
