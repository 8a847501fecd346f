"""Stored tables of streams: emptied partitions, split records, stops between writes."""

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.feed import GAME_FEED_COLUMNS
from touchline.sources.store import ChangeTable, TableStore
from touchline.streaming.game_feed_stream import FeedStreamState, apply_lines_batch


def _table(spark):
    schema = StructType.fromDDL("id int, text string")
    return ChangeTable(spark, tempfile.mkdtemp(prefix="touchline-parts-"), schema, ["id"], F.col("id") % 2)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_the_newest_write_of_a_key_counts(spark):
    table = _table(spark)
    assert _rows(table.current()) == []
    frame = lambda *rows: spark.createDataFrame(rows, "id int, text string")
    table.append(frame((1, "a"), (1, "b"), (2, "c"), (None, "n")), 0)
    table.append(frame((1, "d")), 1)
    assert _rows(table.current()) == [(1, "d"), (2, "c"), (None, "n")]
    # a batch that runs again takes the place of what it wrote before
    table.append(frame((1, "e"), (1, "e")), 1)
    assert _rows(table.current()) == [(1, "e"), (1, "e"), (2, "c"), (None, "n")]
    assert _rows(table.current(before=1)) == [(1, "a"), (1, "b"), (2, "c"), (None, "n")]
    keys = spark.createDataFrame([(1,), (2,)], "id int")
    table.append(frame((1, "f")), 2, settled=keys)
    assert _rows(table.current()) == [(1, "f"), (None, "n")]
    assert _rows(table.current(of=keys.where("id = 2"))) == []


def test_reading_some_keys_scans_only_their_folders(spark):
    table = _table(spark)
    table.append(spark.range(10).selectExpr("int(id) AS id", "'x' AS text"), 0)
    some = table.current(of=spark.createDataFrame([(4,)], "id int"))
    assert _rows(some) == [(4, "x")]
    assert "PartitionFilters: [isnotnull(_part" in some._jdf.queryExecution().toString()


def test_a_large_folder_is_written_by_several_tasks(spark):
    table = _table(spark)
    rows = spark.range(0, 200_000, 1, 8).selectExpr("int(id * 2) AS id", "uuid() AS text")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        table.append(rows, 0)
    finally:
        spark.conf.set(size, before)
    assert len(table.rows().inputFiles()) > 1


def test_a_split_record_leaves_the_quarantine_and_a_stop_loses_nothing(spark, monkeypatch):
    games = spark.createDataFrame(
        [(9, "L1", 2025, "r", "2026-01-01", 1, 2, 0, 0)],
        "game_id long, competition_id string, season long, round string, date string, home_club_id long, "
        "away_club_id long, home_club_goals long, away_club_goals long",
    )
    state = FeedStreamState(TableStore(spark, tempfile.mkdtemp(prefix="touchline-feed-")))
    state.start(games)
    # one made-up record whose quoted name spans two lines that arrive apart
    lines = [",".join(GAME_FEED_COLUMNS), '5,L1,2025,r,2026-05-20,1,2,3,1,"Club', 'One",Two,10,league']
    batches = [
        spark.createDataFrame([("f", n, lines[n - 1]) for n in part], "file_name string, line_no long, line string")
        for part in ([1, 2], [3])
    ]

    def quarantined():
        return state.quarantine.current().count()

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(state.quarantine, "append", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            apply_lines_batch(state, batches[0], 0)
    apply_lines_batch(state, batches[0], 0)
    assert quarantined() == 1 and state.games().current().count() == 1
    apply_lines_batch(state, batches[1], 1)
    assert quarantined() == 0
    assert {(r.game_id, r.home_club_goals) for r in state.games().current().collect()} == {("5", 3), ("9", 0)}
