"""Type 2 player history kept current from a stream of daily feed lines.

A day's lines may arrive over several micro-batches and days may arrive out
of order, so a batch never applies lines on top of the stored history.
Instead every batch is logged, and the players it touches are rebuilt from
the start rows and all their logged lines with :func:`scd2_replay`; other
players' versions are kept. The result depends only on which lines have
arrived, so a replayed batch changes nothing.

Both tables lie in folders by a hash of the player id, so a batch reads only
the folders of the players it touches, and appends only those players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import id_text
from touchline.operators.history import scd2_replay
from touchline.operators.star import build_dim_players
from touchline.plans.common import job_store, src
from touchline.plans.history_jobs import (
    HISTORY_START,
    PLAYER_KEYS,
    PLAYER_TRACKED,
    history_start,
    latest_feed_rows,
)
from touchline.sources.store import ChangeTable, TableStore
from touchline.sources.tables import source_path
from touchline.streaming.common import START, bucket, read_stream, run_available



class HistoryStreamState:
    """Stored start rows, feed log and history of one history stream."""

    def __init__(self, store: TableStore):
        self.store = store

    def start(self, players: DataFrame, as_of: str = HISTORY_START) -> None:
        """Store the start rows as the first history, once."""
        if self.store.marked_run("history", "started") is None:
            self.store.write(history_start(build_dim_players(players), as_of), "history", "start")
            self.history().append(self.store.read("history", "start"), START)
            self.store.mark("history", "started", as_of)

    def history(self) -> ChangeTable:
        schema = self.store.read("history", "start").schema
        path = self.store.table_path("history", "player_history")
        return ChangeTable(self.store.spark, path, schema, PLAYER_KEYS, bucket("player_id"))

    def log(self, lines: DataFrame) -> ChangeTable:
        """The log of all feed lines; a batch's lines count once."""
        path = self.store.table_path("feed_log", "player_snapshots")
        return ChangeTable(self.store.spark, path, lines.schema, ["_batch"], bucket("_player"))


def apply_feed_batch(state: HistoryStreamState, batch: DataFrame, batch_id: int) -> None:
    lines = batch.withColumn("_player", id_text(F.col("player_id"), batch.schema["player_id"].dataType))
    log = state.log(lines)
    log.append(lines, batch_id)
    players = log.rows().where(F.col("_batch") == batch_id).select("_player").distinct()
    feed = latest_feed_rows(log.current(of=players))
    start = state.store.read("history", "start")
    start = start.join(players, start["player_id"] == players["_player"], "left_semi")
    state.history().append(scd2_replay(start, feed, PLAYER_KEYS, PLAYER_TRACKED, "snapshot_date"), batch_id)


def history_stream(
    spark: SparkSession,
    players: DataFrame,
    source: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every feed file not seen yet to the stored player history."""
    state = HistoryStreamState(store)
    state.start(players)
    stream = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda b, i: apply_feed_batch(state, b, i)), checkpoint)
    return state.history().current()


def snapshot_stream_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The player history built by the feed stream, restarted once."""
    store = job_store(spark, "history-stream")
    checkpoint = f"{store.root}/_checkpoints/snapshots"
    players = src(spark, sf_dir, "players")
    source = source_path(sf_dir, "player_snapshots")
    history_stream(spark, players, source, store, checkpoint)
    return history_stream(spark, players, source, store, checkpoint)
