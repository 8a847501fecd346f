"""Player history (type 2) from the daily player feeds, and the daily-feed
operations on the players table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import defaults
from touchline.functions.numbers import id_text, lenient_double
from touchline.functions.text import strip_text
from touchline.operators import history as h
from touchline.operators.relational import align_to, difference, first_per_key, latest_per_key, union_all_by_name
from touchline.operators.star import build_dim_players, country_code, standard_position
from touchline.plans.common import job_store, src
from touchline.sources.store import TableStore

# Day the history starts from the player dimension, and the first feed day.
HISTORY_START = "2026-05-19"
FIRST_FEED_DAY = "2026-05-20"

# First and last day of the week of feeds that arrived late.
LATE_WEEK = ("2026-05-27", "2026-06-02")

PLAYER_KEYS, PLAYER_TRACKED = defaults.HISTORY_POLICIES["players"]


def history_players(dim_players: DataFrame) -> DataFrame:
    """Dimension rows cut to the history columns, one per player: of a
    player's different rows the first in the order of those columns counts."""
    rows = dim_players.select(*defaults.PLAYER_HISTORY_COLUMNS)
    return first_per_key(rows, PLAYER_KEYS, defaults.PLAYER_HISTORY_COLUMNS)


def set_aside_players(dim_players: DataFrame) -> DataFrame:
    """The different rows of players that :func:`history_players` leaves out,
    each once."""
    return difference(dim_players.select(*defaults.PLAYER_HISTORY_COLUMNS), history_players(dim_players))


def history_start(dim_players: DataFrame, as_of: str = HISTORY_START) -> DataFrame:
    """The unversioned start of the player history: one row per player,
    stamped current since ``as_of``."""
    rows = history_players(dim_players).withColumn("is_deleted", F.lit(None).cast("boolean"))
    return h.stamp_first_load(rows, as_of)


def latest_feed_rows(snapshots: DataFrame) -> DataFrame:
    """Per feed day and player, the line with the greatest line number,
    shaped as the player dimension shapes its columns. Of lines with one
    number the first in the order of the history columns counts."""
    shaped = snapshots.select(
        "snapshot_date",
        (-F.col("line_no")).alias("_from_last"),
        id_text(F.col("player_id"), snapshots.schema["player_id"].dataType).alias("player_id"),
        strip_text("name").alias("name"),
        standard_position("position").alias("position"),
        id_text(F.col("current_club_id"), snapshots.schema["current_club_id"].dataType).alias("current_club_id"),
        lenient_double("market_value_in_eur").alias("market_value_in_eur"),
        country_code("country_of_birth").alias("country_of_birth"),
        F.col("is_deleted").cast("boolean").alias("is_deleted"),
    )
    order = ["_from_last", *defaults.PLAYER_HISTORY_COLUMNS, "is_deleted"]
    return first_per_key(shaped, ["snapshot_date", *PLAYER_KEYS], order).drop("_from_last")


def build_player_history(players: DataFrame, snapshots: DataFrame, as_of: str = HISTORY_START) -> DataFrame:
    """Type 2 player history: the dimension at ``as_of`` with every daily
    feed applied in date order (one shuffle on player_id for all days)."""
    start = history_start(build_dim_players(players), as_of)
    feed = latest_feed_rows(snapshots)
    return h.scd2_replay(start, feed, PLAYER_KEYS, PLAYER_TRACKED, "snapshot_date")


def store_history(store: TableStore, history: DataFrame, name: str = "player_history") -> DataFrame:
    """Store a history as a new version (never over the version being read)."""
    store.write(history, "history", name)
    return store.read("history", name)


def player_history_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of every player after the daily feeds, stored. Start rows
    that lose to another row of their player go to a quarantine table beside it."""
    players = src(spark, sf_dir, "players")
    store = job_store(spark, "history")
    store.write(set_aside_players(build_dim_players(players)), "quarantine", "player_history_start")
    return store_history(store, build_player_history(players, src(spark, sf_dir, "player_snapshots")))


def apply_late_feeds(store: TableStore, received: DataFrame, late: DataFrame) -> DataFrame:
    """Correct the stored player history for feed lines that arrive after
    later days were applied, and return every version this adds or removes.

    ``received`` holds all lines received before. Only the players that
    ``late`` names are worked out again, from their first late day on."""
    before = store.read("history", "player_history")
    seen = latest_feed_rows(received.unionByName(late))
    after = h.scd2_restate(before, seen, latest_feed_rows(late), PLAYER_KEYS, PLAYER_TRACKED, "snapshot_date")
    return h.version_changes(before, store_history(store, after.select(*before.columns)))


def player_history_late_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The player history built without one week of feeds, then corrected
    when that week arrives; every version that the correction moves."""
    players, feeds = src(spark, sf_dir, "players"), src(spark, sf_dir, "player_snapshots")
    late = F.col("snapshot_date").cast("date").between(*[F.lit(day).cast("date") for day in LATE_WEEK])
    store = job_store(spark, "late-feeds")
    store_history(store, build_player_history(players, feeds.where(~late)))
    return apply_late_feeds(store, feeds.where(~late), feeds.where(late))


def scd2_first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A versioned player table started from the dimension."""
    return h.stamp_first_load(build_dim_players(src(spark, sf_dir, "players")), HISTORY_START)


def player_change_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players of the first daily feed classified as new, changed or unchanged."""
    current = history_players(build_dim_players(src(spark, sf_dir, "players")))
    feed = latest_feed_rows(src(spark, sf_dir, "player_snapshots"))
    day = feed.where(F.col("snapshot_date") == F.lit(FIRST_FEED_DAY).cast("date"))
    return h.detect_changes(current, day, PLAYER_KEYS, PLAYER_TRACKED)


def scd2_single_day_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The unversioned dimension adopted as history and one feed day merged."""
    start = history_start(build_dim_players(src(spark, sf_dir, "players")))
    feed = latest_feed_rows(src(spark, sf_dir, "player_snapshots"))
    day = feed.where(F.col("snapshot_date") == F.lit(FIRST_FEED_DAY).cast("date")).drop("snapshot_date")
    return h.scd2_merge(start, day, PLAYER_KEYS, PLAYER_TRACKED, FIRST_FEED_DAY)


def current_player_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current version of every player."""
    hist = player_history_build(spark, sf_dir)
    return h.current_versions(hist).drop("end_date", "is_current")


def transfer_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every club change in the player history."""
    hist = player_history_build(spark, sf_dir)
    ev = h.change_events(hist, ["player_id"], "current_club_id")
    return ev.select(
        "player_id",
        F.col("effective_date").alias("change_date"),
        F.col("from").alias("from_club_id"),
        F.col("to").alias("to_club_id"),
    )


def transfer_value_changes(history: DataFrame) -> DataFrame:
    """Each club change in a player history with the market value of the
    version before and of the version it opens."""
    w = Window.partitionBy("player_id").orderBy("effective_date")
    prev_club = F.lag("current_club_id").over(w)
    df = history.select(
        "player_id",
        "effective_date",
        "current_club_id",
        "market_value_in_eur",
        prev_club.alias("_prev_club"),
        F.lag("market_value_in_eur").over(w).alias("_prev_value"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("_has_prev"),
    )
    moves = df.where(F.col("_has_prev") & ~F.col("current_club_id").eqNullSafe(F.col("_prev_club")))
    return moves.select(
        "player_id",
        F.col("effective_date").alias("change_date"),
        F.col("_prev_club").alias("from_club_id"),
        F.col("current_club_id").alias("to_club_id"),
        F.col("_prev_value").alias("value_before"),
        F.col("market_value_in_eur").alias("value_after"),
        (F.col("market_value_in_eur") - F.col("_prev_value")).alias("value_change"),
    )


def player_transfer_value_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Market value just before and just after every transfer in the player history."""
    return transfer_value_changes(player_history_build(spark, sf_dir))


def player_club_as_of_game(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each appearance since the history began with the player's club on the game date."""
    from touchline.operators.star import build_fact_appearances

    facts = build_fact_appearances(src(spark, sf_dir, "appearances"))
    facts = facts.where(F.col("player_id").isNotNull() & (F.col("date") >= F.lit(HISTORY_START).cast("date")))
    facts = facts.select("appearance_id", "player_id", "date", "player_club_id")
    hist = player_history_build(spark, sf_dir)
    return h.as_of_lookup(facts, hist, "player_id", "date", "current_club_id", "club_as_of")


def append_feed_rows(players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Players rows and feed rows together, in the players columns plus
    is_deleted and with players' types; feed rows leave the other columns null."""
    target = players.withColumn("is_deleted", F.lit(None).cast("boolean"))
    shared = [c for c in snapshots.columns if c in target.columns]
    feed = align_to(snapshots.select(*shared), target.schema, extra_last=False)
    return union_all_by_name(target, feed)


def snapshot_batch_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily feed rows appended to the players table."""
    return append_feed_rows(src(spark, sf_dir, "players"), src(spark, sf_dir, "player_snapshots"))


def latest_feed_values(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    """Per player, ``columns`` of the latest feed line (date, then line number);
    a null on that line wins over older values."""
    return latest_per_key(snapshots, ["player_id"], ["snapshot_date", "line_no"], columns)


def keyed_update(table: DataFrame, updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set ``columns`` on rows whose key has an update row; others unchanged."""
    u = updates.select(F.col(key).alias("_uk"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_u_{c}") for c in columns])
    j = table.join(u, table[key] == u["_uk"], "left")
    return j.select(
        *[
            F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in table.columns
        ]
    )


def keyed_club_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players with the club of their latest feed line."""
    players = src(spark, sf_dir, "players")
    latest = latest_feed_values(src(spark, sf_dir, "player_snapshots"), ["current_club_id"])
    return keyed_update(players, latest, "player_id", ["current_club_id"])


def soft_delete(table: DataFrame, flags: DataFrame, key: str, flag: str = "is_deleted") -> DataFrame:
    """Add ``flag``: true where the key's flag row says so, else false; no
    row is removed."""
    f = flags.where(F.col(flag)).select(F.col(key).alias("_fk")).distinct().withColumn("_del", F.lit(True))
    j = table.join(f, table[key] == f["_fk"], "left")
    return j.select(*table.columns, F.coalesce(F.col("_del"), F.lit(False)).alias(flag))


def soft_delete_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players flagged deleted by their latest feed line."""
    players = src(spark, sf_dir, "players")
    latest = latest_feed_values(src(spark, sf_dir, "player_snapshots"), ["is_deleted"])
    return soft_delete(players, latest, "player_id")


def new_player_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed player ids not in players, first day seen and days listed."""
    snaps = src(spark, sf_dir, "player_snapshots")
    players = src(spark, sf_dir, "players")
    per_day = snaps.groupBy("player_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_day.groupBy("player_id").agg(
        F.min("snapshot_date").alias("first_seen"), F.count(F.lit(1)).alias("days")
    )
    feed_ids = snaps.select("player_id").where(F.col("player_id").isNotNull())
    known = players.select("player_id").where(F.col("player_id").isNotNull())
    new_ids = difference(feed_ids, known).withColumnRenamed("player_id", "_new")
    return agg.join(new_ids, agg["player_id"] == new_ids["_new"], "left_semi")


VALUATION_KEYS, VALUATION_TRACKED = defaults.HISTORY_POLICIES["player_valuations"]


def valuation_history(valuations_clean: DataFrame, arrivals: DataFrame, as_of: str) -> DataFrame:
    """Merge a batch of valuations into a type 2 valuation history keyed by
    player and date (``valuations_clean`` may be unversioned). Several
    values for one key in one batch keep the greatest."""
    return h.scd2_merge(
        valuations_clean, arrivals, VALUATION_KEYS, VALUATION_TRACKED, as_of,
        order_by=["market_value_in_eur", "current_club_id"],
    )


def valuation_history_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 valuation history from two valuation snapshots.

    The first snapshot, as of a year before the last valuation date, holds
    the valuations up to that day, with the lowest value where a player has
    several on one day (the first report). The second, as of the last
    valuation date, re-sends every valuation with the highest value per day
    (the correction). Merging it closes corrected valuations and adds the
    year's new ones; the stored history holds every version.
    """
    from touchline.operators.star import build_player_valuations

    vals = build_player_valuations(src(spark, sf_dir, "player_valuations")).where(
        F.col("player_id").isNotNull() & F.col("date").isNotNull()
    )
    vals = vals.select("player_id", "date", "market_value_in_eur", "current_club_id")
    last_day = vals.agg(F.max("date")).first()[0]
    if last_day is None:
        return h.stamp_first_load(vals, "1970-01-01")
    from datetime import timedelta

    cutoff = last_day - timedelta(days=365)
    asc = Window.partitionBy(*VALUATION_KEYS).orderBy(
        F.asc_nulls_last("market_value_in_eur"), F.asc_nulls_last("current_club_id")
    )
    first_report = vals.where(F.col("date") <= F.lit(cutoff)).withColumn("_rn", F.row_number().over(asc))
    first_report = first_report.where("_rn = 1").drop("_rn")
    store = job_store(spark, "valuation-history")
    hist = store_history(store, h.stamp_first_load(first_report, cutoff.isoformat()), "valuation_history")
    merged = valuation_history(hist, vals, last_day.isoformat())
    return store_history(store, merged, "valuation_history")
