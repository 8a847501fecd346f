"""The player-by-year performance mart kept current from an appearance stream.

Exact repeated rows are dropped by the stream's deduplication state, which
spans all batches, so a copy arriving much later still counts once. Each
micro-batch is cleaned and aggregated like the batch mart; the players and
years it touches get new totals, made from those before the batch, so that a
batch that runs again gives the same totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from touchline.operators.cleaning import drop_all_null_rows, strip_strings
from touchline.operators.marts import player_season_performance
from touchline.operators.star import conform_appearances
from touchline.plans.common import job_store
from touchline.sources.store import ChangeTable, TableStore
from touchline.sources.tables import source_path
from touchline.streaming.common import read_stream, run_available

MART_KEYS = ["player_id", "season_year"]
MART_SUMS = ["total_goals", "total_assists", "total_minutes", "matches_played"]
MART_SCHEMA = StructType(
    [StructField("player_id", StringType()), StructField("season_year", IntegerType())]
    + [StructField(c, LongType()) for c in MART_SUMS]
)


def player_mart(store: TableStore) -> ChangeTable:
    """The stored mart, in one folder per year."""
    path = store.table_path("gold", "player_performance")
    return ChangeTable(store.spark, path, MART_SCHEMA, MART_KEYS, F.col("season_year"))


def merge_into_mart(mart: ChangeTable, delta: DataFrame, batch_id: int) -> None:
    """Add per-key sums of ``delta`` to the totals of the keys it has."""
    earlier = mart.current(of=delta.select(*MART_KEYS), before=batch_id)
    totals = earlier.unionByName(delta).groupBy(*MART_KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in MART_SUMS])
    mart.append(totals, batch_id)


def performance_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Update the stored mart with every appearance file not seen yet."""
    stream = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    distinct_rows = stream.dropDuplicates()
    mart = player_mart(store)

    def apply(batch: DataFrame, batch_id: int) -> None:
        facts = conform_appearances(drop_all_null_rows(strip_strings(batch)))
        delta = player_season_performance(facts).select(*MART_SCHEMA.fieldNames())
        # the batch runs once, into a staged table the later steps read
        store.write(delta, "staging", f"performance-{batch_id}")
        merge_into_mart(mart, store.read("staging", f"performance-{batch_id}"), batch_id)

    run_available(distinct_rows.writeStream.foreachBatch(apply), checkpoint)
    return mart.current()


def player_performance_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The performance mart built by the stream, restarted once."""
    store = job_store(spark, "performance-stream")
    checkpoint = f"{store.root}/_checkpoints/performance"
    source = source_path(sf_dir, "appearances")
    performance_stream(spark, source, store, checkpoint)
    return performance_stream(spark, source, store, checkpoint)
