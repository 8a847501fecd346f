"""Marts and reports over the star schema.

Aggregations are plain ``groupBy`` with map-side partial aggregation, so a
hot key (such as the placeholder player 0) is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.relational import unpivot_sides
from touchline.operators.windows import trailing_aggregate


def _year(col: str = "date"):
    return F.year(F.col(col))


def player_season_performance(fact_appearances: DataFrame) -> DataFrame:
    """Goals, assists, minutes and appearances per player and calendar year.
    Rows with a null player or date are left out; player 0 is a normal key."""
    df = fact_appearances.where(F.col("player_id").isNotNull() & F.col("date").isNotNull())
    return df.groupBy("player_id", _year().alias("season_year")).agg(
        F.sum("goals").cast("long").alias("total_goals"),
        F.sum("assists").cast("long").alias("total_assists"),
        F.sum("minutes_played").cast("long").alias("total_minutes"),
        F.count("appearance_id").alias("matches_played"),
    )


def club_sides(fact_games: DataFrame) -> DataFrame:
    """One row per game and side: club_id, game_id, date, season_year, own
    and conceded goals, and the result from that club's side."""
    outcome = F.col("match_outcome")
    home = {
        "club_id": F.col("home_club_id"),
        "game_id": F.col("game_id"),
        "date": F.col("date"),
        "season_year": F.col("season_year"),
        "goals_for": F.col("home_club_goals"),
        "goals_against": F.col("away_club_goals"),
        "result": F.when(outcome == "home_win", "win").when(outcome == "away_win", "loss").otherwise("draw"),
    }
    away = {
        "club_id": F.col("away_club_id"),
        "game_id": F.col("game_id"),
        "date": F.col("date"),
        "season_year": F.col("season_year"),
        "goals_for": F.col("away_club_goals"),
        "goals_against": F.col("home_club_goals"),
        "result": F.when(outcome == "away_win", "win").when(outcome == "home_win", "loss").otherwise("draw"),
    }
    return unpivot_sides(fact_games, [home, away])


def club_season_performance(fact_games: DataFrame) -> DataFrame:
    """Matches, goals, wins, losses and draws per club and calendar year,
    counting each game once for each side. One scan and one shuffle."""
    sides = club_sides(fact_games).where(F.col("club_id").isNotNull() & F.col("season_year").isNotNull())
    return sides.groupBy("club_id", "season_year").agg(
        F.count("game_id").alias("matches_played"),
        F.sum("goals_for").cast("long").alias("goals_scored"),
        F.count_if(F.col("result") == "win").cast("long").alias("wins"),
        F.count_if(F.col("result") == "loss").cast("long").alias("losses"),
        F.count_if(F.col("result") == "draw").cast("long").alias("draws"),
    )


def player_valuation_trend(valuations: DataFrame, window_size: int = 3) -> DataFrame:
    """Every valuation with the mean of the player's last three valuations up
    to and including it (date, then value, nulls last)."""
    rows = valuations.select("player_id", "date", "market_value_in_eur")
    value = "market_value_in_eur"
    return trailing_aggregate(rows, "player_id", "date", [value], value, window_size, "avg", "rolling_average")


def competition_season_summary(fact_games: DataFrame) -> DataFrame:
    """Games, goals, goals per game and home-win share per competition and year."""
    df = fact_games.where(F.col("competition_id").isNotNull() & F.col("season_year").isNotNull())
    agg = df.groupBy("competition_id", "season_year").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("home_club_goals") + F.col("away_club_goals")).cast("long").alias("total_goals"),
        F.count_if(F.col("match_outcome") == "home_win").alias("_home_wins"),
    )
    return agg.select(
        "competition_id",
        "season_year",
        "games",
        "total_goals",
        (F.col("total_goals") / F.col("games")).alias("goals_per_game"),
        (F.col("_home_wins") / F.col("games")).alias("home_win_share"),
    )


def top_scorers(fact_appearances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading scorers per competition and calendar year (goals
    descending, then player id text). Spark pushes the rank limit below the
    shuffle, so each task ships at most ``k`` rows per group."""
    df = fact_appearances.where(
        F.col("player_id").isNotNull() & F.col("competition_id").isNotNull() & F.col("date").isNotNull()
    )
    totals = (
        df.groupBy("competition_id", _year().alias("season_year"), "player_id")
        .agg(F.sum("goals").cast("long").alias("goals"))
        .where(F.col("goals") > 0)
    )
    w = Window.partitionBy("competition_id", "season_year").orderBy(F.desc("goals"), F.asc("player_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("competition_id", "season_year", "rank", "player_id", "goals")


def club_head_to_head(fact_games: DataFrame) -> DataFrame:
    """Games, wins per side, draws and goals for every pair of clubs that met."""
    df = fact_games.where(F.col("home_club_id").isNotNull() & F.col("away_club_id").isNotNull())
    h, a = F.col("home_club_id"), F.col("away_club_id")
    a_home = h <= a
    oc = F.col("match_outcome")
    df = df.select(
        F.least(h, a).alias("club_a"),
        F.greatest(h, a).alias("club_b"),
        a_home.alias("_a_home"),
        oc.alias("_oc"),
        F.col("home_club_goals").alias("_hg"),
        F.col("away_club_goals").alias("_ag"),
    )
    a_home = F.col("_a_home")
    return df.groupBy("club_a", "club_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if((a_home & (F.col("_oc") == "home_win")) | (~a_home & (F.col("_oc") == "away_win"))).alias("club_a_wins"),
        F.count_if((a_home & (F.col("_oc") == "away_win")) | (~a_home & (F.col("_oc") == "home_win"))).alias("club_b_wins"),
        F.count_if(F.col("_oc") == "draw").alias("draws"),
        F.sum(F.when(a_home, F.col("_hg")).otherwise(F.col("_ag"))).cast("long").alias("goals_a"),
        F.sum(F.when(a_home, F.col("_ag")).otherwise(F.col("_hg"))).cast("long").alias("goals_b"),
    )


def player_career_totals(fact_appearances: DataFrame) -> DataFrame:
    """Career totals per player, with years active and goals per 90 minutes."""
    df = fact_appearances.where(F.col("player_id").isNotNull())
    agg = df.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("minutes_played").cast("long").alias("minutes"),
        F.min(_year()).alias("first_year"),
        F.max(_year()).alias("last_year"),
    )
    return agg.withColumn(
        "goals_per_90",
        F.when(F.col("minutes") > 0, F.col("goals") * 90.0 / F.col("minutes")),
    )


def player_minutes_share(fact_appearances: DataFrame) -> DataFrame:
    """Each player's share of the minutes of their club per calendar year."""
    df = fact_appearances.where(
        F.col("player_id").isNotNull() & F.col("player_club_id").isNotNull() & F.col("date").isNotNull()
    )
    per_player = df.groupBy(
        F.col("player_club_id").alias("club_id"), _year().alias("season_year"), "player_id"
    ).agg(F.sum("minutes_played").cast("long").alias("minutes"))
    # Club totals come from a second aggregation joined back on the club and
    # year, rather than a window, so a club-year with very many players is
    # spread by the join instead of sorted in one task.
    totals = per_player.groupBy(F.col("club_id").alias("_club"), F.col("season_year").alias("_year")).agg(
        F.sum("minutes").alias("_total")
    )
    j = per_player.join(
        totals, (per_player["club_id"] == totals["_club"]) & (per_player["season_year"] == totals["_year"]), "inner"
    )
    return j.select(
        "club_id",
        "season_year",
        "player_id",
        "minutes",
        F.when(F.col("_total") != 0, F.col("minutes") / F.col("_total")).alias("share"),
    )


def club_rolling_form(fact_games: DataFrame, last_n: int = 5) -> DataFrame:
    """Points of each club's game and over its last five games up to it."""
    sides = club_sides(fact_games.where(F.col("date").isNotNull())).where(F.col("club_id").isNotNull())
    sides = sides.withColumn(
        "points",
        F.when(F.col("result") == "win", F.lit(3)).when(F.col("result") == "draw", F.lit(1)).otherwise(F.lit(0)),
    )
    rows = sides.select("club_id", "game_id", "date", "points")
    out = trailing_aggregate(rows, "club_id", "date", ["game_id", "points"], "points", last_n, "sum", "form_points")
    return out.withColumn("form_points", F.col("form_points").cast("int"))


def unidentified_player_share(fact_appearances: DataFrame, placeholder_id: str = "0") -> DataFrame:
    """Share of appearance rows carrying the placeholder player id, per
    competition and calendar year."""
    df = fact_appearances.where(F.col("competition_id").isNotNull() & F.col("date").isNotNull())
    agg = df.groupBy("competition_id", _year().alias("season_year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("player_id") == placeholder_id).alias("unidentified"),
    )
    return agg.withColumn("share", F.col("unidentified") / F.col("rows"))


def valuation_latest_and_peak(valuations: DataFrame) -> DataFrame:
    """Latest and highest market value per player, with their dates."""
    df = valuations.where(
        F.col("player_id").isNotNull() & F.col("date").isNotNull() & F.col("market_value_in_eur").isNotNull()
    )
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    agg = df.groupBy("player_id").agg(
        F.max(F.struct(F.col("date"), F.col("market_value_in_eur"))).alias("_latest"),
        F.max(F.struct(F.col("market_value_in_eur"), (-day).alias("d"))).alias("_peak"),
        F.count(F.lit(1)).alias("valuations"),
    )
    return agg.select(
        "player_id",
        F.col("_latest.date").alias("latest_date"),
        F.col("_latest.market_value_in_eur").alias("latest_value"),
        F.col("_peak.market_value_in_eur").alias("peak_value"),
        F.date_add(F.lit("1970-01-01").cast("date"), -F.col("_peak.d")).alias("peak_date"),
        "valuations",
    )


def valuation_same_day_conflicts(valuations: DataFrame) -> DataFrame:
    """Players valued more than once on one day with different values."""
    df = valuations.where(F.col("player_id").isNotNull() & F.col("date").isNotNull())
    v = F.col("market_value_in_eur")
    agg = df.groupBy("player_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).cast("long").alias("values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )
    return agg.where(F.col("values") >= 2)


def distinct_players_per_competition(fact_appearances: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per competition and calendar year
    (HyperLogLog++; relative standard deviation ``rsd``)."""
    df = fact_appearances.where(F.col("competition_id").isNotNull() & F.col("date").isNotNull())
    return df.groupBy("competition_id", _year().alias("season_year")).agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("players")
    )


def market_value_quantiles(dim_players: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Estimated median and 90th percentile of market value per position."""
    v = F.col("market_value_in_eur")
    df = dim_players.where(v.isNotNull() & ~F.isnan(v))
    agg = df.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.percentile_approx(v, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("position", "players", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def season_table(fact_games: DataFrame) -> DataFrame:
    """League table per competition and season (the source season, the year
    the July-June season starts): played, won, drawn, lost, goals for and
    against, goal difference, points (3 a win, 1 a draw) and position
    (points, then goal difference, then goals scored, then club id text).
    Rows with a null competition, season or club are left out."""
    df = fact_games.where(F.col("competition_id").isNotNull() & F.col("season").isNotNull())
    outcome = F.col("match_outcome")

    def side(club, gf, ga, win, loss):
        return {
            "competition_id": F.col("competition_id"),
            "season": F.col("season"),
            "club_id": F.col(club),
            "goals_for": F.col(gf),
            "goals_against": F.col(ga),
            "result": F.when(outcome == win, "win").when(outcome == loss, "loss").otherwise("draw"),
        }

    sides = unpivot_sides(
        df,
        [
            side("home_club_id", "home_club_goals", "away_club_goals", "home_win", "away_win"),
            side("away_club_id", "away_club_goals", "home_club_goals", "away_win", "home_win"),
        ],
    ).where(F.col("club_id").isNotNull())
    table = sides.groupBy("competition_id", "season", "club_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "win").alias("won"),
        F.count_if(F.col("result") == "draw").alias("drawn"),
        F.count_if(F.col("result") == "loss").alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    )
    table = table.withColumns(
        {
            "goal_difference": F.col("goals_for") - F.col("goals_against"),
            "points": (F.col("won") * 3 + F.col("drawn")).cast("long"),
        }
    )
    w = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("club_id")
    )
    return table.withColumn("position", F.row_number().over(w))


def lineup_values(fact_games: DataFrame, fact_appearances: DataFrame, valuations: DataFrame) -> DataFrame:
    """Each dated game row with the size and market value of both line-ups.

    A line-up is the set of known players who appear in the game for the club.
    A player counts with the latest valuation up to the day of the game, the
    greatest of that day; players without one add nothing, and a line-up in
    which nobody has one has no value. Later valuations never count.

    Valuations and the days on which a value is asked for are brought to one
    row per player and day before they are put in order, so no player has more
    rows to sort than there are days.

    Line-ups are dealt out by club and game once, over as many parts as the
    session shuffles into. These short rows compress well: if parts were merged
    by their bytes, one task would hold millions of rows.
    """
    games = fact_games.where(F.col("date").isNotNull())
    clubs = F.explode(F.array("home_club_id", "away_club_id")).alias("club_id")
    sides = games.select("game_id", "date", clubs).where(F.col("club_id").isNotNull()).distinct()
    known = F.col("game_id").isNotNull() & F.col("player_club_id").isNotNull() & F.col("player_id").isNotNull()
    players = fact_appearances.where(known & (F.col("player_id") != "0"))
    players = players.select("game_id", F.col("player_club_id").alias("club_id"), "player_id")
    parts = int(players.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lineups = sides.join(players.repartition(parts, "game_id", "club_id").distinct(), ["game_id", "club_id"])

    priced = valuations.where("player_id is not null and date is not null and market_value_in_eur is not null")
    asked = lineups.select("player_id", "date", F.lit(None).cast("double").alias("market_value_in_eur"))
    days = priced.select(*asked.columns).unionByName(asked).groupBy("player_id", "date")
    so_far = Window.partitionBy("player_id").orderBy("date")
    value = F.last("market_value_in_eur", ignorenulls=True).over(so_far).alias("value")
    values = days.agg(F.max("market_value_in_eur").alias("market_value_in_eur")).select("player_id", "date", value)

    totals = lineups.join(values, ["player_id", "date"], "left").groupBy("game_id", "date", "club_id")
    totals = totals.agg(F.count("player_id").alias("players"), F.count("value").alias("valued"), F.sum("value").alias("value"))
    out = games.select("game_id", "date", "home_club_id", "away_club_id", "match_outcome")
    for side in ("home", "away"):
        of_side = totals.select("game_id", "date", *[F.col(c).alias(f"{side}_{c}") for c in ("club_id", "players", "valued", "value")])
        out = out.join(of_side, ["game_id", "date", f"{side}_club_id"], "left")
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("home_players", "away_players", "home_valued", "away_valued")}
    return out.withColumns(counts).select(
        "game_id", "date", "home_club_id", "away_club_id", "match_outcome", *counts, "home_value", "away_value"
    )
