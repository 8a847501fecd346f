"""Star-schema builders: four dimensions, two facts and cleaned valuations.

Each builder cleans its raw table with :func:`clean_table` and projects it
with built-in expressions only. Lineage columns of a landed table are kept
as ``_ingested_at`` when present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.defaults import COUNTRY_CODES, POSITION_DEFAULT, POSITION_MAP
from touchline.functions.dates import (
    day_name,
    is_weekend,
    lenient_date,
    month_name,
    season_label,
)
from touchline.functions.mapping import map_with_default, map_with_passthrough
from touchline.functions.numbers import id_text, lenient_double, zero_filled_long
from touchline.functions.text import strip_text
from touchline.operators.cleaning import clean_table
from touchline.settings import RefreshSettings


def _id(df: DataFrame, name: str) -> Column:
    return id_text(F.col(name), df.schema[name].dataType).alias(name)


def _count(df: DataFrame, name: str) -> Column:
    return zero_filled_long(F.col(name), df.schema[name].dataType).alias(name)


def _number(df: DataFrame, name: str) -> Column:
    return lenient_double(F.col(name), df.schema[name].dataType).alias(name)


def _cleaned_date(name: str) -> Column:
    """Date of a column already stripped by the cleaning step."""
    return lenient_date(name, strip=False)


def _lineage(df: DataFrame) -> list[Column]:
    return [F.col("_ingested_at")] if "_ingested_at" in df.columns else []


def standard_position(col: Column | str, positions=POSITION_MAP, other: str = POSITION_DEFAULT) -> Column:
    """Raw position label to the standard taxonomy (trimmed, case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return map_with_default(strip_text(c), positions, other)


def country_code(col: Column | str, countries=COUNTRY_CODES) -> Column:
    """Known country name to its code (trimmed, case-sensitive); others kept."""
    c = F.col(col) if isinstance(col, str) else col
    return map_with_passthrough(strip_text(c), countries)


def conform_players(df: DataFrame, settings: RefreshSettings = RefreshSettings()) -> DataFrame:
    """Project cleaned players into the player dimension's columns."""
    return df.select(
        _id(df, "player_id"),
        F.col("name"),
        standard_position("position", settings.positions, settings.other_position).alias("position"),
        country_code("country_of_birth", settings.countries).alias("country_of_birth"),
        _cleaned_date("date_of_birth").alias("date_of_birth"),
        _id(df, "current_club_id"),
        _number(df, "market_value_in_eur"),
        _number(df, "height_in_cm"),
        F.col("foot"),
        *_lineage(df),
    )


def build_dim_players(players: DataFrame, settings: RefreshSettings = RefreshSettings()) -> DataFrame:
    """Player dimension: cleaned players, positions and countries labelled by
    the mappings of ``settings``, text ids, parsed birth date and NaN market
    values as null."""
    return conform_players(clean_table(players), settings)


def build_dim_clubs(clubs: DataFrame) -> DataFrame:
    """Club dimension from cleaned clubs."""
    df = clean_table(clubs)
    return df.select(
        _id(df, "club_id"),
        "name",
        "domestic_competition_id",
        F.col("squad_size").try_cast("long").alias("squad_size"),
        "stadium_name",
        "coach_name",
        *_lineage(df),
    )


def build_dim_competitions(competitions: DataFrame) -> DataFrame:
    """Competition dimension from cleaned competitions."""
    df = clean_table(competitions)
    return df.select(
        "competition_id",
        "name",
        "country_name",
        "type",
        "confederation",
        *_lineage(df),
    )


def build_dim_date(games: DataFrame, date_column: str = "date") -> DataFrame:
    """Date dimension: one row per distinct valid date on which a game is
    listed (raw rows, not cleaned), with calendar parts and season label.
    The season follows the calendar year."""
    d = games.select(lenient_date(date_column).alias("date")).where(F.col("date").isNotNull()).distinct()
    y = F.year("date")
    return d.select(
        "date",
        y.alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        day_name("date").alias("day_of_week"),
        month_name("date").alias("month_name"),
        F.quarter("date").alias("quarter"),
        is_weekend("date").alias("is_weekend"),
        season_label(y).alias("season"),
    )


def conform_appearances(df: DataFrame) -> DataFrame:
    """Project cleaned appearances into the appearance fact's columns."""
    return df.select(
        "appearance_id",
        _id(df, "game_id"),
        _id(df, "player_id"),
        _id(df, "player_club_id"),
        "competition_id",
        _cleaned_date("date").alias("date"),
        _count(df, "goals"),
        _count(df, "assists"),
        _count(df, "minutes_played"),
        _count(df, "yellow_cards"),
        _count(df, "red_cards"),
        *_lineage(df),
    )


def build_fact_appearances(appearances: DataFrame) -> DataFrame:
    """Appearance fact: cleaned rows, text ids, parsed dates, zero-filled counts."""
    return conform_appearances(clean_table(appearances))


def match_outcome(home_goals: Column, away_goals: Column) -> Column:
    """home_win, away_win or draw."""
    return (
        F.when(home_goals > away_goals, F.lit("home_win"))
        .when(home_goals < away_goals, F.lit("away_win"))
        .otherwise(F.lit("draw"))
    )


def conform_games(df: DataFrame) -> DataFrame:
    """Project cleaned game rows into the game fact's columns."""
    hg = zero_filled_long("home_club_goals", df.schema["home_club_goals"].dataType)
    ag = zero_filled_long("away_club_goals", df.schema["away_club_goals"].dataType)
    date = _cleaned_date("date")
    return df.select(
        _id(df, "game_id"),
        "competition_id",
        F.col("season").try_cast("long").alias("season"),
        date.alias("date"),
        _id(df, "home_club_id"),
        _id(df, "away_club_id"),
        hg.alias("home_club_goals"),
        ag.alias("away_club_goals"),
        *_lineage(df),
        match_outcome(hg, ag).alias("match_outcome"),
        F.year(date).alias("season_year"),
    )


def build_fact_games(games: DataFrame) -> DataFrame:
    """Game fact: cleaned games, zero-filled scores, outcome and calendar year.
    An unplayed game is therefore a 0-0 draw."""
    return conform_games(clean_table(games))


def build_player_valuations(valuations: DataFrame) -> DataFrame:
    """Cleaned valuations keeping every column: text player id, parsed date
    and a double market value (null kept, never zero-filled)."""
    df = clean_table(valuations)
    return df.withColumns(
        {
            "player_id": id_text(F.col("player_id"), df.schema["player_id"].dataType),
            "date": _cleaned_date("date"),
            "market_value_in_eur": lenient_double("market_value_in_eur", df.schema["market_value_in_eur"].dataType),
        }
    )
