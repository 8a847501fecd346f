"""Ratings that follow from who beat whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.store import TableStore

STEPS_PER_WRITE = 5


def club_results(games: DataFrame) -> DataFrame:
    """Games of two different known clubs from each side: ``club_id``,
    ``other_id``, ``won`` and ``lost`` (draws are neither)."""
    known = games.where(F.col("home_club_id") != F.col("away_club_id"))
    home, away = F.col("match_outcome") == "home_win", F.col("match_outcome") == "away_win"

    def side(club: str, other: str, won, lost):
        return F.struct(
            F.col(club).alias("club_id"),
            F.col(other).alias("other_id"),
            won.cast("bigint").alias("won"),
            lost.cast("bigint").alias("lost"),
        )

    both = F.array(side("home_club_id", "away_club_id", home, away), side("away_club_id", "home_club_id", away, home))
    return known.select(F.inline(both)).groupBy("club_id", "other_id").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))


def club_strength(games: DataFrame, store: TableStore, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Strength of every club: ``club_id, strength, wins, losses``.

    A club passes ``damping`` of its strength on to the clubs that beat it, in
    proportion to how often each did; what is left, and the strength of clubs
    that never lost, goes to all clubs alike. That even part is the same for
    all, so it is set to 1 while the rest is found by repeated steps, and the
    sum is brought to 1 at the end. Values only grow, and a step adds at most
    ``damping`` times what the step before did. That bounds what is still
    missing, and steps end once it is below ``tolerance`` of any club's value.

    ``games`` are rows of the game fact. Every few steps are written to
    ``store``, so plans stay short and a lost executor costs little.
    """
    store.write(club_results(games), "rating", "results")
    results = store.read("rating", "results")
    clubs = results.groupBy("club_id").agg(F.sum("won").alias("wins"), F.sum("lost").alias("losses"))
    store.write(clubs, "rating", "clubs")
    clubs = store.read("rating", "clubs")
    losses = clubs.select(F.col("club_id").alias("other_id"), "losses")
    shares = results.where("won > 0").join(losses, "other_id")
    store.write(shares.select("club_id", "other_id", (damping * F.col("won") / F.col("losses")).alias("share")), "rating", "shares")
    shares = store.read("rating", "shares")

    even = clubs.select("club_id", F.lit(1.0).alias("value"))
    now, total = even, clubs.count()
    shrinks = damping**STEPS_PER_WRITE
    while total:
        for _ in range(STEPS_PER_WRITE):
            held = now.select(F.col("club_id").alias("other_id"), F.col("value").alias("held"))
            passed = shares.join(held, "other_id").select("club_id", (F.col("share") * F.col("held")).alias("value"))
            now = even.unionByName(passed).groupBy("club_id").agg(F.sum("value").alias("value"))
        store.write(now, "rating", "strengths")
        now, before = store.read("rating", "strengths"), total
        total = now.agg(F.sum("value")).first()[0]
        if (total - before) * shrinks / (1 - shrinks) < tolerance:
            break
    return clubs.join(now, "club_id").select("club_id", (F.col("value") / F.lit(float(total or 1))).alias("strength"), "wins", "losses")
