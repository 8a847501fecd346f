"""The next day's snapshot, carried through the layers by what changed in it.

A snapshot arrives whole, but most of its rows are those of the day before.
Each landed table is compared with its version of the day before; the rows that
only one of them has are stored as the day's change set. Silver tables take
these rows out or in, and Gold tables are worked out again only for the players,
clubs and years that changed rows name. A table without changes isn't written.
The stored tables equal those of a full refresh, but for lineage: rows that
didn't change keep the time at which they first came.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import defaults
from touchline.operators import changes, marts
from touchline.plans.common import job_store
from touchline.plans.history_jobs import FIRST_FEED_DAY, HISTORY_START
from touchline.plans.layer_jobs import (
    ALL_LAYER_TABLES,
    COMPLETE,
    GOLD_BUILDERS,
    LAYER_ORDER,
    SILVER_BUILDERS,
    build_silver,
    check_bronze,
    merge_histories,
    refresh,
    store_tables,
    stored_counts,
)
from touchline.sources.store import TableStore
from touchline.sources.tables import land, read_source


# Up to so many changed rows of a table, their digests and keys are sent to all
# tasks (some 200 MB at most), so that the unchanged rows needn't be shuffled.
FEW_CHANGES = 2_000_000


def _player_years(rows: DataFrame) -> DataFrame:
    return rows.select("player_id", F.year("date").alias("season_year"))


def _club_years(rows: DataFrame) -> DataFrame:
    return marts.club_sides(rows).select("club_id", "season_year")


def _appearances_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    dated = rows.withColumn("season_year", F.year("date"))
    return changes.matching(dated, keys).drop("season_year")


def _games_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Games in which either club has a changed year."""
    home = keys.withColumnRenamed("club_id", "home_club_id")
    away = keys.withColumnRenamed("club_id", "away_club_id")
    return changes.matching(rows, home).unionByName(changes.matching(changes.matching(rows, home, "left_anti"), away))


# What a Gold table is keyed by in changed Silver rows, and the Silver rows
# that its keys are worked out from.
GOLD_KEYS = {
    "player_performance": (_player_years, _appearances_of),
    "club_performance": (_club_years, _games_of),
    "player_valuation_trend": (lambda rows: rows.select("player_id"), changes.matching),
}


def incoming_snapshot(spark: SparkSession, source_dir: str, run_ts: datetime) -> dict[str, DataFrame]:
    """The next day's tables with lineage. Players, games and valuations come
    whole, appearances as additions to those known; clubs and competitions
    are delivered as before."""
    stamp = run_ts.isoformat(sep=" ")
    names = {t: [f"next_{t}"] for t in ("players", "games", "player_valuations")}
    names["appearances"] = ["appearances", "next_appearances"]
    tables = {}
    for table in defaults.SOURCE_TABLES:
        first, *more = [land(read_source(spark, source_dir, n), stamp) for n in names.get(table, [table])]
        for part in more:
            first = first.unionByName(part)
        tables[table] = first
    return tables


def refresh_changes(store: TableStore, incoming: dict[str, DataFrame], run_ts: datetime) -> dict[str, list[str]]:
    """Land the snapshot ``incoming`` over the one in ``store`` and bring
    Silver and Gold up to date with what changed. Returns the tables written
    per layer. A source whose columns changed has its Silver table built anew.

    Changes are taken from, and applied to, the tables as the last complete
    refresh left them, so a run that stopped half way can simply run again."""
    complete = store.last_mark("gold", COMPLETE)
    if complete is None:
        raise ValueError("changes need the tables of a complete refresh to start from")

    def base(layer: str, name: str) -> DataFrame:
        return store.spark.read.parquet(store.path_before(layer, name, complete))

    before = {t: base("bronze", t) for t in incoming}
    after = store_tables(store, "bronze", {t: (lambda df=df: df) for t, df in incoming.items()})
    check_bronze(store, run_ts)

    alike = [t for t in incoming if changes.same_columns(before[t], after[t])]
    digests = store_tables(store, "digests", {t: (lambda t=t: changes.changed_digests(before[t], after[t])) for t in alike})
    few = {t for t, df in digests.items() if df.count() <= FEW_CHANGES}

    def sent(df: DataFrame, source: str) -> DataFrame:
        return F.broadcast(df) if source in few else df

    found = store_tables(
        store, "changes", {t: (lambda t=t: changes.snapshot_changes(before[t], after[t], sent(digests[t], t))) for t in alike}
    )
    still = {t for t, df in found.items() if df.isEmpty()}

    old, removed, added, whole = {}, {}, {}, []
    for name, (source, builder) in SILVER_BUILDERS.items():
        untouched = store.latest_path("silver", name) == store.path_before("silver", name, complete)
        if source in still and untouched:
            continue
        if source not in alike or name == "dim_date":  # a date may rest on many games
            whole.append(name)
            continue
        old[name] = base("silver", name)
        removed[name], added[name] = [builder(found[source].where(F.col("change") == c).drop("change")) for c in ("removed", "added")]
    build_silver(store, only=whole)
    silver = store_tables(
        store,
        "silver",
        {n: (lambda n=n: changes.with_row_changes(old[n], sent(removed[n], SILVER_BUILDERS[n][0]), added[n])) for n in old},
    )

    gold = {}
    for name, (source, builder) in GOLD_BUILDERS.items():
        if source in whole:
            gold[name] = lambda s=source, b=builder: b(store.read("silver", s))
        elif source in silver:
            keys_of, rows_of = GOLD_KEYS[name]
            keys = sent(keys_of(removed[source].unionByName(added[source])).distinct(), SILVER_BUILDERS[source][0])
            fresh = changes.matching(builder(rows_of(silver[source], keys)), keys)
            kept = changes.matching(base("gold", name), keys, "left_anti")
            gold[name] = lambda kept=kept, fresh=fresh: kept.unionByName(fresh)
    store_tables(store, "gold", gold)
    for layer in LAYER_ORDER:
        store.mark(layer, COMPLETE, run_ts.isoformat())
    return {"silver": sorted([*whole, *silver]), "gold": sorted(gold)}


def store_next_day(store: TableStore, source_dir: str) -> None:
    """A full refresh of the first day's snapshot, then the next day's by its
    changes; the histories in ``store`` keep the versions of both."""
    refresh(store, source_dir, datetime.fromisoformat(HISTORY_START))
    merge_histories(store, HISTORY_START)
    run_ts = datetime.fromisoformat(FIRST_FEED_DAY)
    refresh_changes(store, incoming_snapshot(store.spark, source_dir, run_ts), run_ts)
    merge_histories(store, FIRST_FEED_DAY)


def next_day_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two days in one store, the second carried through the layers by what
    changed. Row counts of every stored table, histories included."""
    store = job_store(spark, "next-day")
    store_next_day(store, sf_dir)
    return stored_counts(store, ALL_LAYER_TABLES | {"history": ["player_history", "valuation_history"]})
