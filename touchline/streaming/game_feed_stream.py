"""Incoming game files parsed and upserted into the stored game fact as
their lines stream in.

A file's lines may arrive over several micro-batches, so each batch is
logged and the files it touches are parsed again from all their logged
lines. Their records replace those files' earlier records (and quarantined
records). The game ids those records carried before or carry now are then
settled: the record of the greatest file name and first line wins, and an
id left without any record falls back to its row in the base game fact.

Log and records lie in folders by a hash of the file name and the game table
by a hash of the game id. A batch appends what it settles, and settles it from
the log alone, so that a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.star import build_fact_games
from touchline.plans.common import job_store, src
from touchline.plans.feed_jobs import FACT_GAME_COLUMNS, feed_to_fact
from touchline.sources.feed import parse_game_lines, split_parsed
from touchline.sources.store import ChangeTable, TableStore
from touchline.sources.tables import source_path
from touchline.streaming.common import START, bucket, read_stream, run_available

LINES = StructType().add("file_name", "string").add("line_no", "long").add("line", "string")


class FeedStreamState:
    """Stored log, records, quarantine and game table of one feed stream."""

    def __init__(self, store: TableStore):
        spark = store.spark
        self.store = store
        good, bad = split_parsed(parse_game_lines(spark.createDataFrame([], LINES)))

        def by_file(layer: str, name: str, schema: StructType, keys: list[str]) -> ChangeTable:
            return ChangeTable(spark, store.table_path(layer, name), schema, keys, bucket("file_name"))

        self.log = by_file("feed_log", "game_feed_lines", LINES, ["_batch"])
        self.records = by_file("feed", "game_records", good.schema, ["file_name"])
        self.quarantine = by_file("quarantine", "game_records", bad.schema, ["file_name"])

    def start(self, games: DataFrame) -> None:
        """Store the game fact as the first game table, once."""
        if self.store.marked_run("silver", "started") is None:
            self.store.write(build_fact_games(games).select(*FACT_GAME_COLUMNS), "silver", "base_games")
            self.games().append(self.base(), START)
            self.store.mark("silver", "started", "base_games")

    def base(self) -> DataFrame:
        return self.store.read("silver", "base_games")

    def games(self) -> ChangeTable:
        path = self.store.table_path("silver", "fact_games")
        return ChangeTable(self.store.spark, path, self.base().schema, ["game_id"], bucket("game_id"))


def apply_lines_batch(state: FeedStreamState, batch: DataFrame, batch_id: int) -> None:
    state.log.append(batch.select(*[F.col(f.name).cast(f.dataType) for f in LINES]), batch_id)
    files = state.log.rows().where(F.col("_batch") == batch_id).select("file_name").distinct()
    parsed = f"game_records_{batch_id}"
    state.store.write(parse_game_lines(state.log.current(of=files)), "parsed", parsed)
    good, bad = split_parsed(state.store.read("parsed", parsed))
    state.records.append(good, batch_id, settled=files)
    state.quarantine.append(bad, batch_id, settled=files)
    # games whose winner may change: all that these files' records name or ever named
    named = state.records.rows(of=files).where(F.col("game_id").isNotNull())
    ids = named.select(F.col("game_id").cast("string").alias("_id")).distinct()
    records = state.records.current()
    records = records.join(ids, records["game_id"].cast("string") == ids["_id"], "left_semi")
    winners = feed_to_fact(records)
    base = state.base()
    fallback = base.join(ids, base["game_id"] == ids["_id"], "left_semi")
    fallback = fallback.join(winners.select(F.col("game_id").alias("_won")), F.col("game_id") == F.col("_won"), "left_anti")
    state.games().append(winners.unionByName(fallback), batch_id, settled=ids.withColumnRenamed("_id", "game_id"))


def game_feed_stream(
    spark: SparkSession,
    games: DataFrame,
    source: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert every feed file not seen yet into the stored game fact."""
    state = FeedStreamState(store)
    state.start(games)
    stream = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda b, i: apply_lines_batch(state, b, i)), checkpoint)
    return state.games().current()


def game_feed_stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The game fact with the streamed feed files upserted, restarted once."""
    store = job_store(spark, "game-feed-stream")
    checkpoint = f"{store.root}/_checkpoints/game_feed"
    games = src(spark, sf_dir, "games")
    source = source_path(sf_dir, "game_feed_lines")
    game_feed_stream(spark, games, source, store, checkpoint)
    return game_feed_stream(spark, games, source, store, checkpoint)
