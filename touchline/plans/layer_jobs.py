"""Layer jobs: land Bronze, check quality, build Silver and Gold.

Each layer reads the stored previous layer, so any layer can be rerun on
its own, and a refresh that stopped resumes after the last layer whose
tables were all stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import defaults
from touchline.operators import marts, quality, star
from touchline.operators.changes import row_digest
from touchline.operators.cleaning import data_columns
from touchline.operators.history import apply_history_policy
from touchline.operators.relational import sort_nulls_last
from touchline.plans.common import job_store, src
from touchline.plans.history_jobs import history_players, set_aside_players, store_history
from touchline.plans.quality_jobs import run_checks, schema_contract
from touchline.settings import RefreshSettings
from touchline.sources.store import TableStore
from touchline.sources.tables import land, read_source


def _sorted_dim_date(games: DataFrame) -> DataFrame:
    """The date dimension stored in date order, so its files carry tight
    date ranges for later filters."""
    return sort_nulls_last(star.build_dim_date(games), ["date"])


SILVER_BUILDERS = {
    "dim_players": ("players", star.build_dim_players),
    "dim_clubs": ("clubs", star.build_dim_clubs),
    "dim_competitions": ("competitions", star.build_dim_competitions),
    "dim_date": ("games", _sorted_dim_date),
    "fact_appearances": ("appearances", star.build_fact_appearances),
    "fact_games": ("games", star.build_fact_games),
    "player_valuations": ("player_valuations", star.build_player_valuations),
}
GOLD_BUILDERS = {
    "player_performance": ("fact_appearances", marts.player_season_performance),
    "club_performance": ("fact_games", marts.club_season_performance),
    "player_valuation_trend": ("player_valuations", marts.player_valuation_trend),
}
LAYER_ORDER = ("bronze", "quality", "silver", "gold")
COMPLETE = "COMPLETE"

# Tables of one layer are independent: their jobs are submitted together so
# that small tables do not leave the cluster idle while a large one runs.
PARALLEL_WRITES = 8


def store_tables(store: TableStore, layer: str, builders: dict, partition_by=None) -> dict[str, DataFrame]:
    """Build and store each table of ``builders`` (name -> zero-argument
    function giving the DataFrame) as a new version, concurrently."""

    def one(name):
        store.write(builders[name](), layer, name, partition_by=partition_by)
        return name

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(one, builders))
    return {name: store.read(layer, name) for name in builders}


def land_bronze(
    store: TableStore,
    source_dir: str,
    run_ts: datetime,
    tables=defaults.SOURCE_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Land each source table whole, with ``_ingested_at`` and
    ``_source_file``, as a new Bronze version. A missing source fails."""
    stamp = run_ts.isoformat(sep=" ")
    builders = {n: (lambda n=n: land(read_source(store.spark, source_dir, n, fmt), stamp)) for n in tables}
    return store_tables(store, "bronze", builders)


def landed_tables(store: TableStore, tables=defaults.SOURCE_TABLES) -> dict[str, DataFrame]:
    return {t: store.read("bronze", t) for t in tables if store.exists("bronze", t)}


def check_bronze(store: TableStore, run_ts: datetime, settings: RefreshSettings = RefreshSettings()) -> DataFrame:
    """Quality checks on the landed tables (lineage left out); the JSON
    report is stored and failures never stop the refresh."""
    tables = {n: df.drop(*defaults.LINEAGE_COLUMNS) for n, df in landed_tables(store).items()}
    schema = store.spark.createDataFrame(
        schema_contract(tables), "table_name string, column_name string, present boolean"
    )
    store.write(schema, "quality", "schema_contract")
    return run_checks(store, tables, run_ts, settings)


def screen_bronze(store: TableStore) -> None:
    """Set aside the landed appearances and games that break a trust rule.

    Each table is stored once in layer ``screened``, split by the column
    ``quarantined``; ``broken_rules`` lists every rule a row breaks. Silver
    reads only the trusted part (see :func:`trusted_rows`).
    """
    appearances, games = store.read("bronze", "appearances"), store.read("bronze", "games")
    screened = {
        "appearances": lambda: quality.screen_appearances(appearances, store.read("bronze", "players")),
        "games": lambda: quality.screen_games(games),
    }
    store_tables(store, "screened", screened, partition_by=["quarantined"])


def trusted_rows(store: TableStore, name: str) -> DataFrame:
    """The rows of a screened table that break no rule, as they were landed."""
    return store.read("screened", name).where("quarantined = 'false'").drop("quarantined", "broken_rules")


def quarantined_rows(store: TableStore, name: str) -> DataFrame:
    """The rows of a screened table that were set aside, with their rules."""
    return store.read("screened", name).where("quarantined = 'true'").drop("quarantined")


def build_silver(
    store: TableStore,
    only=None,
    settings: RefreshSettings = RefreshSettings(),
    bronze: TableStore | None = None,
    screened: tuple[str, ...] = (),
) -> dict[str, DataFrame]:
    """Build the seven Silver tables (or those in ``only``) from the stored
    Bronze tables and store each as a new version. Bronze is read from
    ``store`` or from ``bronze``; of the tables named in ``screened`` only
    the trusted rows are used."""
    source_store = bronze or store

    def build(name):
        source, builder = SILVER_BUILDERS[name]
        table = trusted_rows(source_store, source) if source in screened else source_store.read("bronze", source)
        return builder(table, settings) if name == "dim_players" else builder(table)

    names = [n for n in SILVER_BUILDERS if only is None or n in only]
    return store_tables(store, "silver", {n: (lambda n=n: build(n)) for n in names})


def build_gold(store: TableStore) -> dict[str, DataFrame]:
    """Build the three Gold marts from the stored Silver tables."""
    builders = {name: (lambda s=source, b=builder: b(store.read("silver", s))) for name, (source, builder) in GOLD_BUILDERS.items()}
    return store_tables(store, "gold", builders)


def refresh(
    store: TableStore,
    source_dir: str,
    run_ts: datetime,
    resume: bool = False,
    layers=LAYER_ORDER,
    fmt: str = "parquet",
    settings: RefreshSettings = RefreshSettings(),
) -> list[str]:
    """Run the layers in order. A run is known by its ``run_ts``: with
    ``resume``, the layers that this very run completed last are kept, and
    from the first other layer on all are built again from the stored
    previous layer. Returns the layers that ran."""
    run = run_ts.isoformat()
    steps = {
        "bronze": lambda: land_bronze(store, source_dir, run_ts, fmt=fmt),
        "quality": lambda: check_bronze(store, run_ts, settings),
        "silver": lambda: build_silver(store, settings=settings),
        "gold": lambda: build_gold(store),
    }
    ran = []
    for layer in LAYER_ORDER:
        if layer not in layers:
            continue
        if resume and not ran and store.marked_run(layer, COMPLETE) == run:
            continue
        steps[layer]()
        store.mark(layer, COMPLETE, run)
        ran.append(layer)
    return ran


def stored_counts(store: TableStore, layer_tables: dict[str, list[str]]) -> DataFrame:
    """Row counts of stored tables: layer, table_name, row_count."""
    parts = [
        store.read(layer, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"
        )
        for layer, names in layer_tables.items()
        for t in names
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


ALL_LAYER_TABLES = {
    "bronze": list(defaults.SOURCE_TABLES),
    "silver": list(SILVER_BUILDERS),
    "gold": list(GOLD_BUILDERS),
}


def bronze_ingest_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the six source tables; rows and columns landed per table."""
    store = job_store(spark, "bronze")
    landed = land_bronze(store, sf_dir, datetime.now())
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in landed.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def bronze_schema_contract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Required columns present in each table as it would be landed (landing
    keeps a table's columns); reads schemas only."""
    rows = schema_contract({t: src(spark, sf_dir, t) for t in defaults.REQUIRED_COLUMNS})
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def silver_layer_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land Bronze, build and store the seven Silver tables; their row counts."""
    store = job_store(spark, "silver")
    land_bronze(store, sf_dir, datetime.now())
    build_silver(store)
    return stored_counts(store, {"silver": ALL_LAYER_TABLES["silver"]}).drop("layer")


def gold_layer_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the Gold marts from stored Silver tables; their row counts."""
    store = job_store(spark, "gold")
    silver = [source for source, _ in GOLD_BUILDERS.values()]
    land_bronze(store, sf_dir, datetime.now(), tables=[SILVER_BUILDERS[s][0] for s in silver])
    build_silver(store, only=silver)
    build_gold(store)
    return stored_counts(store, {"gold": ALL_LAYER_TABLES["gold"]}).drop("layer")


def full_refresh_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole refresh for one snapshot; row counts of all 16 stored tables."""
    store = job_store(spark, "refresh")
    refresh(store, sf_dir, datetime.now())
    return stored_counts(store, ALL_LAYER_TABLES)


def refresh_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A refresh that stopped after landing Bronze and storing part of Silver
    is resumed: Bronze is kept, Silver and Gold are rebuilt from it. Returns
    the final row counts with the layers the resumed run executed."""
    store = job_store(spark, "refresh")
    run_ts = datetime.now()
    refresh(store, sf_dir, run_ts, layers=("bronze", "quality"))
    build_silver(store, only=["dim_players", "dim_clubs"])
    ran = refresh(store, sf_dir, run_ts, resume=True)
    counts = stored_counts(store, ALL_LAYER_TABLES)
    return counts.withColumn("rerun", F.col("layer").isin(*ran))


def table_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row: rows of ``new``, its distinct rows that ``old`` lacks and
    those that only ``old`` has. Lineage is left out, null equals null, and
    both tables are counted in one grouping, which shuffles a digest of each
    row in place of the row."""
    cols = data_columns(new)
    both = new.select(*row_digest(cols), F.lit(1).alias("_new"), F.lit(0).alias("_old")).unionByName(
        old.select(*row_digest(cols), F.lit(0).alias("_new"), F.lit(1).alias("_old"))
    )
    rows = both.groupBy("_h1", "_h2").agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    return rows.agg(
        F.coalesce(F.sum("_new"), F.lit(0)).cast("long").alias("row_count"),
        F.count_if((F.col("_new") > 0) & (F.col("_old") == 0)).alias("added"),
        F.count_if((F.col("_new") == 0) & (F.col("_old") > 0)).alias("removed"),
    )


def quarantined_refresh_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A refresh whose Silver and Gold rest on trusted rows only, compared
    table by table with a plain refresh of the same Bronze tables."""
    plain = job_store(spark, "refresh")
    refresh(plain, sf_dir, datetime.now())
    screen_bronze(plain)
    trusted = job_store(spark, "trusted-refresh")
    build_silver(trusted, bronze=plain, screened=("appearances", "games"))
    build_gold(trusted)
    parts = [
        table_changes(trusted.read(layer, t), plain.read(layer, t)).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count", "added", "removed"
        )
        for layer in ("silver", "gold")
        for t in ALL_LAYER_TABLES[layer]
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# An example of a caller's own rules and mappings.
SCOUTING_SETTINGS = RefreshSettings(
    null_rules=[
        ("players", "date_of_birth"),
        ("clubs", "squad_size"),
        ("players", "agent_name"),
        ("referees", "name"),
    ],
    range_rules=[
        ("players", "height_in_cm", 150, 210),
        ("games", "attendance", 1000, None),
        ("clubs", "squad_size", 18, 40),
    ],
    referential_rules=[
        ("games", "home_club_id", "clubs", "club_id"),
        ("player_valuations", "player_id", "players", "player_id"),
        ("games", "competition_id", "competitions", "competition_id"),
    ],
    duplicate_rules=[("players", ["player_id"]), ("player_valuations", ["player_id", "date"])],
    positions={"Attack": "FW", "Midfield": "MF", "Defender": "DF", "Goalkeeper": "GK"},
    countries={"Türkiye": "TR"},
)


def refresh_report(store: TableStore) -> DataFrame:
    """The last run's checks, and how many players carry each position and
    country label."""
    players = store.read("silver", "dim_players")
    labels = players.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in ("position", "country_of_birth")])
        )
    )
    counts = labels.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("total_rows"))
    columns = ["table_name", "check_type", "column_name", "label", "passed", "failed_count", "total_rows"]
    checks = store.read("quality", "results").withColumn("label", F.lit(None).cast("string"))
    counts = counts.withColumns(
        {
            "table_name": F.lit("dim_players"),
            "check_type": F.lit("label"),
            "passed": F.lit(None).cast("boolean"),
            "failed_count": F.lit(None).cast("long"),
        }
    )
    return checks.select(*columns).unionByName(counts.select(*columns))


def own_settings_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A refresh by the caller's own rules and mappings, and its report."""
    store = job_store(spark, "own-settings")
    refresh(store, sf_dir, datetime.now(), settings=SCOUTING_SETTINGS)
    return refresh_report(store)


def merge_histories(store: TableStore, as_of: str) -> None:
    """Bring the player and valuation histories in ``store`` up to its Silver
    tables. The first call starts them. Valuations without a player or a date
    have no key and stay out; of several for one key the greatest counts. Of a
    player's different rows one counts, the others are kept in quarantine."""
    dimension = store.read("silver", "dim_players")
    players = history_players(dimension)
    store.write(set_aside_players(dimension), "quarantine", "player_history_rows")
    valuations = store.read("silver", "player_valuations").select("player_id", "date", "market_value_in_eur", "current_club_id")
    valuations = valuations.where(F.col("player_id").isNotNull() & F.col("date").isNotNull())
    incoming = {
        "players": ("player_history", players, None),
        "player_valuations": ("valuation_history", valuations, ["market_value_in_eur", "current_club_id"]),
    }
    for table, (name, rows, order) in incoming.items():
        history = store.read("history", name) if store.exists("history", name) else None
        merged = apply_history_policy(table, history, rows, as_of, defaults.HISTORY_POLICIES, order_by=order)
        store_history(store, merged, name)
