"""Reports on events within games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import id_text
from touchline.functions.text import strip_text

#: First minute of each band; what comes later than the last start belongs to it.
MINUTE_BANDS = {"1-15": 1, "16-30": 16, "31-45": 31, "46-60": 46, "61-75": 61, "76-90": 76, "91+": 91}


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with ``is_goal``; copies (rows with one event id) count once."""
    goal = F.coalesce(F.lower(strip_text(F.col("type"))) == "goal", F.lit(False))
    return events.dropDuplicates(["event_id"]).withColumn("is_goal", goal)


def minute_band(minute: str):
    """Label of the band a minute falls in; ``unknown`` if null or below 1."""
    band = F.lit("unknown")
    for label, first in MINUTE_BANDS.items():
        band = F.when(F.col(minute) >= first, label).otherwise(band)
    return band


def club_goal_timing(events: DataFrame, games: DataFrame) -> DataFrame:
    """Goals scored and conceded per club and minute band. The other club of
    the game conceded a goal if the game's rows agree on one pair of clubs and
    the scorer is one of them. Goals are counted per game, club and band before
    they meet the games."""
    goals = distinct_events(events).where("is_goal and club_id is not null")
    scored = goals.groupBy("game_id", "club_id", minute_band("minute").alias("band")).agg(F.count("*").alias("goals"))
    pair = F.struct(F.col("home_club_id").alias("home"), F.col("away_club_id").alias("away"))
    pairs = (
        games.where("home_club_id <> away_club_id")
        .groupBy("game_id")
        .agg(F.min(pair).alias("low"), F.max(pair).alias("high"))
        .where("low = high")
        .select("game_id", "low.home", "low.away")
    )
    sides = scored.join(pairs, "game_id", "left").withColumn(
        "other", F.when(F.col("club_id") == F.col("home"), F.col("away")).when(F.col("club_id") == F.col("away"), F.col("home"))
    )
    nothing = F.lit(0).cast("long")
    both = F.array(
        F.struct(F.col("club_id").alias("club"), F.col("goals").alias("scored"), nothing.alias("conceded")),
        F.struct(F.col("other").alias("club"), nothing.alias("scored"), F.col("goals").alias("conceded")),
    )
    rows = sides.select("band", F.inline(both)).where("club is not null")
    return rows.groupBy(id_text("club", games.schema["home_club_id"].dataType).alias("club_id"), "band").agg(
        F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded")
    )


def score_mismatches(fact_games: DataFrame, events: DataFrame) -> DataFrame:
    """Game rows whose score differs from their goal events, or that have
    goals of neither club. Games without any event aren't covered."""
    kinds = {c: events.schema[c].dataType for c in ("game_id", "club_id")}
    goals = (
        distinct_events(events)
        .groupBy(id_text("game_id", kinds["game_id"]).alias("game_id"), id_text("club_id", kinds["club_id"]).alias("club"))
        .agg(F.count_if("is_goal").alias("n"))
        .groupBy("game_id")
        .agg(F.collect_list(F.struct("club", "n")).alias("clubs"), F.sum("n").alias("goals"))
    )

    def of(club):
        own = F.filter("clubs", lambda x: x["club"] == F.col(club))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x["n"])

    counted = fact_games.join(goals, "game_id").withColumns({"home_events": of("home_club_id"), "away_events": of("away_club_id")})
    named_once = F.when(F.col("home_club_id") == F.col("away_club_id"), F.col("home_events")).otherwise(
        F.col("home_events") + F.col("away_events")
    )
    counted = counted.withColumn("other_events", F.col("goals") - named_once)
    return counted.where(
        "home_events <> home_club_goals or away_events <> away_club_goals or other_events <> 0"
    ).select(
        "game_id", "home_club_id", "away_club_id", "home_club_goals", "away_club_goals",
        "home_events", "away_events", "other_events",
    )
