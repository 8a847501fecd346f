"""Football defaults as plain data: label and code lookups, quality rules,
required columns and history policies."""

from __future__ import annotations

# Raw position labels to the standard taxonomy; anything else is "Unknown".
POSITION_MAP = {
    "Attack": "Forward",
    "Midfield": "Midfielder",
    "Defender": "Defender",
    "Goalkeeper": "Goalkeeper",
    "Missing": "Unknown",
}
POSITION_DEFAULT = "Unknown"

# Country names to codes; other names are kept as they are.
COUNTRY_CODES = {
    "France": "FR",
    "Brazil": "BR",
    "Spain": "ES",
    "England": "GB-ENG",
    "Italy": "IT",
    "Germany": "DE",
    "Argentina": "AR",
    "Netherlands": "NL",
    "Portugal": "PT",
    "Turkey": "TR",
    "Ukraine": "UA",
    "Greece": "GR",
    "Russia": "RU",
    "UdSSR": "SU",
    "Belgium": "BE",
    "Japan": "JP",
    "Scotland": "GB-SCT",
    "Colombia": "CO",
    "Denmark": "DK",
    "United States": "US",
}

SOURCE_TABLES = ("players", "games", "appearances", "clubs", "competitions", "player_valuations")

# Types of the source columns, applied by name when a snapshot arrives as CSV.
SOURCE_SCHEMAS = {
    "players": (
        "player_id bigint, name string, position string, sub_position string, current_club_id bigint, "
        "current_club_name string, current_club_domestic_competition_id string, country_of_birth string, "
        "country_of_citizenship string, date_of_birth string, foot string, height_in_cm double, "
        "market_value_in_eur double, last_season bigint"
    ),
    "games": (
        "game_id bigint, competition_id string, season bigint, round string, date string, home_club_id bigint, "
        "away_club_id bigint, home_club_goals bigint, away_club_goals bigint, home_club_position bigint, "
        "away_club_position bigint, home_club_name string, away_club_name string, attendance bigint, "
        "referee string, competition_type string"
    ),
    "appearances": (
        "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, "
        "player_current_club_id bigint, date string, player_name string, competition_id string, "
        "yellow_cards bigint, red_cards bigint, goals bigint, assists bigint, minutes_played bigint"
    ),
    "clubs": (
        "club_id bigint, name string, domestic_competition_id string, squad_size bigint, average_age double, "
        "stadium_name string, stadium_seats bigint, coach_name string, last_season bigint"
    ),
    "competitions": (
        "competition_id string, name string, country_name string, type string, confederation string, sub_type string"
    ),
    "player_valuations": (
        "player_id bigint, date string, market_value_in_eur bigint, current_club_name string, "
        "current_club_id bigint, player_club_domestic_competition_id string"
    ),
}

# Columns the Silver and Gold layers need from each Bronze table.
REQUIRED_COLUMNS = {
    "players": ["player_id", "name", "position", "current_club_id"],
    "games": [
        "game_id",
        "competition_id",
        "season",
        "date",
        "home_club_id",
        "away_club_id",
        "home_club_goals",
        "away_club_goals",
    ],
    "appearances": ["appearance_id", "game_id", "player_id", "minutes_played", "goals", "assists"],
    "clubs": ["club_id", "name"],
    "competitions": ["competition_id", "name"],
    "player_valuations": ["player_id", "date", "market_value_in_eur"],
}

# Default quality rules, in report order.
NULL_RULES = [("appearances", "player_id"), ("appearances", "game_id"), ("games", "game_id")]
RANGE_RULES = [
    ("appearances", "minutes_played", 0, None),
    ("appearances", "goals", 0, None),
]
REFERENTIAL_RULES = [("appearances", "player_id", "players", "player_id")]
DUPLICATE_RULES = [("appearances", ["appearance_id"]), ("games", ["game_id"])]

# Type 2 history policies: key columns and tracked columns per table.
HISTORY_POLICIES = {
    "players": (["player_id"], ["current_club_id", "position", "market_value_in_eur"]),
    "player_valuations": (["player_id", "date"], ["market_value_in_eur", "current_club_id"]),
}

# Columns of the player history.
PLAYER_HISTORY_COLUMNS = [
    "player_id",
    "name",
    "position",
    "current_club_id",
    "market_value_in_eur",
    "country_of_birth",
]

LINEAGE_COLUMNS = ("_ingested_at", "_source_file")
