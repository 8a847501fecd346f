"""Streaming jobs fed file by file, stopped and restarted, against the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import data_dir
from touchline.operators.marts import player_season_performance
from touchline.operators.star import build_fact_appearances, build_fact_games
from touchline.plans.feed_jobs import upsert_games
from touchline.plans.history_jobs import build_player_history
from touchline.sources.feed import parse_csv_lines
from touchline.sources.store import TableStore
from touchline.streaming.appearances_ingest import ingest_stream
from touchline.streaming.game_feed_stream import game_feed_stream
from touchline.streaming.performance_stream import performance_stream
from touchline.streaming.snapshot_history_stream import history_stream


def _split(df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` files into ``folder``, one write per file so
    that each file can arrive on its own."""
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p:03d}")
        keyed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, landing, upto):
    """Move the first ``upto`` written files into the watched folder."""
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, os.path.basename(p) + f)):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + f))


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def _work():
    return tempfile.mkdtemp(prefix="touchline-stream-")


def test_ingest_exactly_once_across_restart(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "appearances.parquet"))
    work = _work()
    paths = _split(src, os.path.join(work, "staged"), 4)
    landing, table, ckpt = os.path.join(work, "in"), os.path.join(work, "bronze"), os.path.join(work, "ckpt")
    from datetime import datetime

    _arrive(paths, landing, 2)
    ingest_stream(spark, landing, table, ckpt, datetime.now(), max_files_per_trigger=1)
    ingest_stream(spark, landing, table, ckpt, datetime.now())
    _arrive(paths, landing, 4)
    out = ingest_stream(spark, landing, table, ckpt, datetime.now(), max_files_per_trigger=1)
    assert out.count() == src.count()
    _same(out.drop("_ingested_at", "_source_file"), src)


def test_performance_stream_counts_late_copies_once(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "appearances.parquet"))
    # every row arrives twice, the copies in a later file
    twice = src.unionByName(src)
    work = _work()
    paths = _split(src, os.path.join(work, "a"), 3) + _split(src, os.path.join(work, "b"), 2)
    landing, ckpt = os.path.join(work, "in"), os.path.join(work, "ckpt")
    store = TableStore(spark, os.path.join(work, "store"))
    _arrive(paths, landing, 3)
    performance_stream(spark, landing, store, ckpt, max_files_per_trigger=1)
    _arrive(paths, landing, 5)
    out = performance_stream(spark, landing, store, ckpt, max_files_per_trigger=2)
    out = performance_stream(spark, landing, store, ckpt)
    _same(out, player_season_performance(build_fact_appearances(twice)))


def test_history_stream_out_of_order_days(spark):
    sf = data_dir("sf0.001")
    players = spark.read.parquet(os.path.join(sf, "players.parquet"))
    snaps = spark.read.parquet(os.path.join(sf, "player_snapshots.parquet"))
    work = _work()
    # later days first, and a day's lines split over files
    paths = _split(snaps, os.path.join(work, "staged"), 5)[::-1]
    landing, ckpt = os.path.join(work, "in"), os.path.join(work, "ckpt")
    store = TableStore(spark, os.path.join(work, "store"))
    _arrive(paths, landing, 2)
    history_stream(spark, players, landing, store, ckpt, max_files_per_trigger=1)
    _arrive(paths, landing, 5)
    out = history_stream(spark, players, landing, store, ckpt, max_files_per_trigger=1)
    _same(out, build_player_history(players, snaps))


def test_game_feed_stream_partial_files(spark):
    sf = data_dir("sf0.01")
    games = spark.read.parquet(os.path.join(sf, "games.parquet"))
    lines = spark.read.parquet(os.path.join(sf, "game_feed_lines.parquet"))
    work = _work()
    # each file's lines are spread over several arriving files
    paths = _split(lines, os.path.join(work, "staged"), 4)
    landing, ckpt = os.path.join(work, "in"), os.path.join(work, "ckpt")
    store = TableStore(spark, os.path.join(work, "store"))
    _arrive(paths, landing, 2)
    game_feed_stream(spark, games, landing, store, ckpt, max_files_per_trigger=1)
    _arrive(paths, landing, 4)
    out = game_feed_stream(spark, games, landing, store, ckpt, max_files_per_trigger=1)
    good, _ = parse_csv_lines(lines)
    _same(out, upsert_games(build_fact_games(games), good))
