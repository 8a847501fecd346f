"""Erasing players from everything that is stored about them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.numbers import id_text
from touchline.operators.star import build_dim_players
from touchline.plans.common import job_store, src
from touchline.plans.history_jobs import build_player_history, set_aside_players, store_history
from touchline.plans.layer_jobs import ALL_LAYER_TABLES, COMPLETE, LAYER_ORDER, refresh, store_tables, stored_counts
from touchline.sources.store import TableStore

# Stands for unidentified players in appearances; it is nobody's own id.
PLACEHOLDER_PLAYER = "0"


def _player(df: DataFrame):
    return id_text(F.col("player_id"), df.schema["player_id"].dataType)


def deleted_players(snapshots: DataFrame) -> DataFrame:
    """Ids (as text) of the players whose latest feed line marks them deleted;
    where several lines are the latest, one such line is enough."""
    line = F.struct("snapshot_date", "line_no", F.coalesce("is_deleted", F.lit(False)).alias("is_deleted"))
    latest = snapshots.groupBy(_player(snapshots).alias("player_id")).agg(F.max(line).alias("_line"))
    return latest.where(F.col("_line.is_deleted") & (F.col("player_id") != PLACEHOLDER_PLAYER)).select("player_id")


def erase_players(store: TableStore, gone: DataFrame) -> list[str]:
    """Store every table of ``store`` that names players, quarantines too,
    without the players in ``gone``, and delete the versions before.

    Each row goes or stays whole; rows without a player id stay. Erasing again
    removes nothing. Versions that earlier runs wrote are not deleted: their
    folders are returned and hold the players until their owner removes them.
    The tables that remain are the ones later refreshes start from, so erase
    only while no refresh is half way.
    """
    store.write(gone.select(F.col("player_id").alias("_gone")).distinct(), "erasure", "ids")
    ids, left_over = store.read("erasure", "ids"), []
    for layer in store.layers():
        tables = {name: store.read(layer, name) for name in store.tables(layer)}
        named = {name: df for name, df in tables.items() if "player_id" in df.columns}
        kept = {name: (lambda df=df: df.join(ids, _player(df) == ids["_gone"], "left_anti")) for name, df in named.items()}
        store_tables(store, layer, kept, partition_by=["quarantined"] if layer == "screened" else None)
        for name in named:
            left_over += store.drop_earlier(layer, name)
    for layer in LAYER_ORDER:
        if run := store.marked_run(layer, COMPLETE):
            store.mark(layer, COMPLETE, run)
    return left_over


def deleted_players_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All layers and the player history without the players whom the feeds
    mark as deleted: rows left and rows erased per table."""
    store = job_store(spark, "erasure")
    players, feeds = src(spark, sf_dir, "players"), src(spark, sf_dir, "player_snapshots")
    refresh(store, sf_dir, datetime.now())
    store.write(set_aside_players(build_dim_players(players)), "quarantine", "player_history_start")
    store_history(store, build_player_history(players, feeds))

    tables = ALL_LAYER_TABLES | {"history": ["player_history"]}
    # one row per table
    before = spark.createDataFrame(stored_counts(store, tables).collect(), "layer string, table_name string, _before long")
    erase_players(store, deleted_players(feeds))
    after = stored_counts(store, tables).join(before, ["layer", "table_name"])
    return after.select("layer", "table_name", "row_count", (F.col("_before") - F.col("row_count")).alias("erased"))
