"""DuckDB statements of what the jobs return, over the raw source tables
registered as views under their own names. They restate each result in
plain SQL so the Spark jobs can be compared with an independent engine.
"""

from __future__ import annotations

from touchline.defaults import COUNTRY_CODES, POSITION_MAP, REQUIRED_COLUMNS
from touchline.functions.dates import ISO_DATE_PATTERN
from touchline.functions.text import WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _date(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{ISO_DATE_PATTERN}') THEN try_cast(substr({t}, 1, 10) AS DATE) END)"


def _position(x: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in POSITION_MAP.items())
    return f"(CASE {_trim(x)} {whens} ELSE 'Unknown' END)"


def _country(x: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COUNTRY_CODES.items())
    return f"(CASE {_trim(x)} {whens} ELSE {_trim(x)} END)"


def _nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


# Source columns; True marks text columns.
SOURCE_COLUMNS = {
    "players": [
        ("player_id", False), ("name", True), ("position", True), ("sub_position", True),
        ("current_club_id", False), ("current_club_name", True), ("current_club_domestic_competition_id", True),
        ("country_of_birth", True), ("country_of_citizenship", True), ("date_of_birth", True), ("foot", True),
        ("height_in_cm", False), ("market_value_in_eur", False), ("last_season", False),
    ],
    "games": [
        ("game_id", False), ("competition_id", True), ("season", False), ("round", True), ("date", True),
        ("home_club_id", False), ("away_club_id", False), ("home_club_goals", False), ("away_club_goals", False),
        ("home_club_position", False), ("away_club_position", False), ("home_club_name", True),
        ("away_club_name", True), ("attendance", False), ("referee", True), ("competition_type", True),
    ],
    "appearances": [
        ("appearance_id", True), ("game_id", False), ("player_id", False), ("player_club_id", False),
        ("player_current_club_id", False), ("date", True), ("player_name", True), ("competition_id", True),
        ("yellow_cards", False), ("red_cards", False), ("goals", False), ("assists", False), ("minutes_played", False),
    ],
    "clubs": [
        ("club_id", False), ("name", True), ("domestic_competition_id", True), ("squad_size", False),
        ("average_age", False), ("stadium_name", True), ("stadium_seats", False), ("coach_name", True),
        ("last_season", False),
    ],
    "competitions": [
        ("competition_id", True), ("name", True), ("country_name", True), ("type", True),
        ("confederation", True), ("sub_type", True),
    ],
    "player_valuations": [
        ("player_id", False), ("date", True), ("market_value_in_eur", False), ("current_club_name", True),
        ("current_club_id", False), ("player_club_domestic_competition_id", True),
    ],
}


def _clean(table: str) -> str:
    cols = SOURCE_COLUMNS[table]
    sel = ", ".join(_trim(c) + f" AS {c}" if s else c for c, s in cols)
    not_all_null = " OR ".join(f"{c} IS NOT NULL" for c, _ in cols)
    return f"(SELECT {sel} FROM (SELECT DISTINCT * FROM {table}) WHERE {not_all_null})"


DIM_PLAYERS_SQL = f"""
SELECT CAST(player_id AS VARCHAR) AS player_id, name, {_position('position')} AS position,
       {_country('country_of_birth')} AS country_of_birth, {_date('date_of_birth')} AS date_of_birth,
       CAST(current_club_id AS VARCHAR) AS current_club_id,
       {_nan_null('CAST(market_value_in_eur AS DOUBLE)')} AS market_value_in_eur,
       {_nan_null('CAST(height_in_cm AS DOUBLE)')} AS height_in_cm, foot
FROM {_clean('players')}
"""

DIM_CLUBS_SQL = f"""
SELECT CAST(club_id AS VARCHAR) AS club_id, name, domestic_competition_id, squad_size, stadium_name, coach_name
FROM {_clean('clubs')}
"""

DIM_COMPETITIONS_SQL = f"""
SELECT competition_id, name, country_name, type, confederation
FROM {_clean('competitions')}
"""

DIM_DATE_SQL = f"""
WITH d AS (SELECT DISTINCT {_date('date')} AS date FROM games)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, dayname(date) AS day_of_week, monthname(date) AS month_name,
       CAST(quarter(date) AS INTEGER) AS quarter, isodow(date) IN (6, 7) AS is_weekend,
       CAST(year(date) AS VARCHAR) || '/' || lpad(CAST((year(date) + 1) % 100 AS VARCHAR), 2, '0') AS season
FROM d WHERE date IS NOT NULL
"""

FACT_APPEARANCES_SQL = f"""
SELECT appearance_id, CAST(game_id AS VARCHAR) AS game_id,
       CAST(player_id AS VARCHAR) AS player_id, CAST(player_club_id AS VARCHAR) AS player_club_id,
       competition_id, {_date('date')} AS date,
       coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists,
       coalesce(minutes_played, 0) AS minutes_played, coalesce(yellow_cards, 0) AS yellow_cards,
       coalesce(red_cards, 0) AS red_cards
FROM {_clean('appearances')}
"""

FACT_GAMES_SQL = f"""
SELECT CAST(game_id AS VARCHAR) AS game_id, competition_id, season,
       {_date('date')} AS date, CAST(home_club_id AS VARCHAR) AS home_club_id,
       CAST(away_club_id AS VARCHAR) AS away_club_id,
       coalesce(home_club_goals, 0) AS home_club_goals, coalesce(away_club_goals, 0) AS away_club_goals,
       CASE WHEN coalesce(home_club_goals, 0) > coalesce(away_club_goals, 0) THEN 'home_win'
            WHEN coalesce(home_club_goals, 0) < coalesce(away_club_goals, 0) THEN 'away_win'
            ELSE 'draw' END AS match_outcome,
       CAST(year({_date('date')}) AS INTEGER) AS season_year
FROM {_clean('games')}
"""

PLAYER_VALUATIONS_CLEAN_SQL = f"""
SELECT CAST(player_id AS VARCHAR) AS player_id, {_date('date')} AS date,
       {_nan_null('CAST(market_value_in_eur AS DOUBLE)')} AS market_value_in_eur,
       current_club_name, current_club_id, player_club_domestic_competition_id
FROM {_clean('player_valuations')}
"""

_FA = f"({FACT_APPEARANCES_SQL})"
_FG = f"({FACT_GAMES_SQL})"
_PV = f"({PLAYER_VALUATIONS_CLEAN_SQL})"
_DP = f"({DIM_PLAYERS_SQL})"

PLAYER_SEASON_PERFORMANCE_SQL = f"""
SELECT player_id, CAST(year(date) AS INTEGER) AS season_year,
       CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists,
       CAST(sum(minutes_played) AS BIGINT) AS total_minutes, CAST(count(appearance_id) AS BIGINT) AS matches_played
FROM {_FA} f WHERE player_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
"""

_SIDES = f"""
(SELECT home_club_id AS club_id, game_id, date, season_year, home_club_goals AS goals_for,
        CASE match_outcome WHEN 'home_win' THEN 'win' WHEN 'away_win' THEN 'loss' ELSE 'draw' END AS result
 FROM {_FG} g1
 UNION ALL
 SELECT away_club_id, game_id, date, season_year, away_club_goals,
        CASE match_outcome WHEN 'away_win' THEN 'win' WHEN 'home_win' THEN 'loss' ELSE 'draw' END
 FROM {_FG} g2)
"""

CLUB_SEASON_PERFORMANCE_SQL = f"""
SELECT club_id, season_year, CAST(count(game_id) AS BIGINT) AS matches_played,
       CAST(sum(goals_for) AS BIGINT) AS goals_scored,
       CAST(count(*) FILTER (WHERE result = 'win') AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE result = 'loss') AS BIGINT) AS losses,
       CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS draws
FROM {_SIDES} s WHERE club_id IS NOT NULL AND season_year IS NOT NULL
GROUP BY 1, 2
"""

PLAYER_VALUATION_TREND_SQL = f"""
SELECT player_id, date, market_value_in_eur,
       avg(market_value_in_eur) OVER (PARTITION BY player_id
            ORDER BY date ASC NULLS LAST, market_value_in_eur ASC NULLS LAST
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_average
FROM {_PV} v
"""

COMPETITION_SEASON_SUMMARY_SQL = f"""
SELECT competition_id, season_year, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(home_club_goals + away_club_goals) AS BIGINT) AS total_goals,
       sum(home_club_goals + away_club_goals) / count(*) AS goals_per_game,
       count(*) FILTER (WHERE match_outcome = 'home_win') / count(*) AS home_win_share
FROM {_FG} g WHERE competition_id IS NOT NULL AND season_year IS NOT NULL
GROUP BY 1, 2
"""

TOP_SCORERS_SQL = f"""
WITH t AS (
  SELECT competition_id, CAST(year(date) AS INTEGER) AS season_year, player_id, CAST(sum(goals) AS BIGINT) AS goals
  FROM {_FA} f WHERE player_id IS NOT NULL AND competition_id IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2, 3 HAVING sum(goals) > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition_id, season_year ORDER BY goals DESC, player_id ASC) AS INTEGER) AS rank FROM t)
SELECT competition_id, season_year, rank, player_id, goals FROM r WHERE rank <= 10
"""

CLUB_HEAD_TO_HEAD_SQL = f"""
WITH g AS (
  SELECT least(home_club_id, away_club_id) AS club_a, greatest(home_club_id, away_club_id) AS club_b,
         home_club_id <= away_club_id AS a_home, match_outcome AS oc, home_club_goals AS hg, away_club_goals AS ag
  FROM {_FG} f WHERE home_club_id IS NOT NULL AND away_club_id IS NOT NULL)
SELECT club_a, club_b, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE (a_home AND oc = 'home_win') OR (NOT a_home AND oc = 'away_win')) AS BIGINT) AS club_a_wins,
       CAST(count(*) FILTER (WHERE (a_home AND oc = 'away_win') OR (NOT a_home AND oc = 'home_win')) AS BIGINT) AS club_b_wins,
       CAST(count(*) FILTER (WHERE oc = 'draw') AS BIGINT) AS draws,
       CAST(sum(CASE WHEN a_home THEN hg ELSE ag END) AS BIGINT) AS goals_a,
       CAST(sum(CASE WHEN a_home THEN ag ELSE hg END) AS BIGINT) AS goals_b
FROM g GROUP BY 1, 2
"""

PLAYER_CAREER_TOTALS_SQL = f"""
SELECT player_id, CAST(count(*) AS BIGINT) AS appearances, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(minutes_played) AS BIGINT) AS minutes,
       CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year,
       CASE WHEN sum(minutes_played) > 0 THEN sum(goals) * 90.0 / sum(minutes_played) END AS goals_per_90
FROM {_FA} f WHERE player_id IS NOT NULL GROUP BY 1
"""

PLAYER_MINUTES_SHARE_SQL = f"""
WITH m AS (
  SELECT player_club_id AS club_id, CAST(year(date) AS INTEGER) AS season_year, player_id,
         CAST(sum(minutes_played) AS BIGINT) AS minutes
  FROM {_FA} f WHERE player_id IS NOT NULL AND player_club_id IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT club_id, season_year, player_id, minutes,
       CASE WHEN sum(minutes) OVER (PARTITION BY club_id, season_year) <> 0
            THEN minutes / sum(minutes) OVER (PARTITION BY club_id, season_year) END AS share
FROM m
"""

VALUATION_LATEST_AND_PEAK_SQL = f"""
WITH v AS (SELECT * FROM {_PV} p WHERE player_id IS NOT NULL AND date IS NOT NULL AND market_value_in_eur IS NOT NULL),
latest AS (SELECT player_id, max(date) AS latest_date FROM v GROUP BY 1),
lv AS (SELECT v.player_id, max(v.market_value_in_eur) AS latest_value FROM v JOIN latest l
       ON v.player_id = l.player_id AND v.date = l.latest_date GROUP BY 1),
peak AS (SELECT player_id, max(market_value_in_eur) AS peak_value, count(*) AS valuations FROM v GROUP BY 1),
pd AS (SELECT v.player_id, min(v.date) AS peak_date FROM v JOIN peak p
       ON v.player_id = p.player_id AND v.market_value_in_eur = p.peak_value GROUP BY 1)
SELECT l.player_id, l.latest_date, lv.latest_value, p.peak_value, pd.peak_date, CAST(p.valuations AS BIGINT) AS valuations
FROM latest l JOIN lv USING (player_id) JOIN peak p USING (player_id) JOIN pd USING (player_id)
"""

CLUB_ROLLING_FORM_SQL = f"""
WITH s AS (
  SELECT club_id, game_id, date, CAST(CASE result WHEN 'win' THEN 3 WHEN 'draw' THEN 1 ELSE 0 END AS INTEGER) AS points
  FROM {_SIDES} x WHERE date IS NOT NULL AND club_id IS NOT NULL)
SELECT club_id, game_id, date, points,
       CAST(sum(points) OVER (PARTITION BY club_id ORDER BY date, game_id, points ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS INTEGER) AS form_points
FROM s
"""

UNIDENTIFIED_PLAYER_SHARE_SQL = f"""
SELECT competition_id, CAST(year(date) AS INTEGER) AS season_year, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE player_id = '0') AS BIGINT) AS unidentified,
       count(*) FILTER (WHERE player_id = '0') / count(*) AS share
FROM {_FA} f WHERE competition_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""

VALUATION_SAME_DAY_CONFLICTS_SQL = f"""
SELECT player_id, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT market_value_in_eur) + max(CASE WHEN market_value_in_eur IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS "values",
       min(market_value_in_eur) AS min_value, max(market_value_in_eur) AS max_value
FROM {_PV} v WHERE player_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT market_value_in_eur) + max(CASE WHEN market_value_in_eur IS NULL THEN 1 ELSE 0 END) >= 2
"""

APPEARANCE_STAR_VIEW_SQL = f"""
SELECT f.appearance_id, f.date, f.goals, f.minutes_played, p.name AS player_name, p.position,
       c.name AS club_name, k.name AS competition_name, g.match_outcome
FROM {_FA} f
LEFT JOIN (SELECT DISTINCT * FROM {_DP} p0) p ON f.player_id = p.player_id
LEFT JOIN (SELECT DISTINCT * FROM ({DIM_CLUBS_SQL}) c0) c ON f.player_club_id = c.club_id
LEFT JOIN (SELECT DISTINCT * FROM ({DIM_COMPETITIONS_SQL}) k0) k ON f.competition_id = k.competition_id
LEFT JOIN (SELECT DISTINCT * FROM {_FG} g0) g ON f.game_id = g.game_id
"""

APPEARANCE_GAME_DATE_MISMATCH_SQL = f"""
SELECT f.appearance_id, f.game_id, f.date AS appearance_date, g.date AS game_date
FROM {_FA} f JOIN (SELECT DISTINCT * FROM {_FG} g0) g ON f.game_id = g.game_id
WHERE f.date IS DISTINCT FROM g.date
"""

# The line-up as sets of ids per game row; a value is looked up for each of them.
LINEUP_VALUE_BY_GAME_SQL = f"""
WITH g AS (SELECT row_number() OVER () AS r, * FROM {_FG} WHERE date IS NOT NULL),
a AS (SELECT DISTINCT game_id, player_club_id, player_id FROM {_FA} WHERE player_id <> '0'),
v AS (SELECT player_id, date, max(market_value_in_eur) AS value FROM {_PV}
      WHERE player_id IS NOT NULL AND date IS NOT NULL AND market_value_in_eur IS NOT NULL GROUP BY ALL),
sides AS (SELECT r, game_id, date, 'home' AS side, home_club_id AS club FROM g
          UNION ALL SELECT r, game_id, date, 'away', away_club_id FROM g),
l AS (SELECT r, side, a.player_id, s.date FROM sides s JOIN a ON a.game_id = s.game_id AND a.player_club_id = s.club),
t AS (SELECT r, side, count(*) AS players, count(value) AS valued, sum(value) AS value
      FROM l ASOF LEFT JOIN v ON l.player_id = v.player_id AND l.date >= v.date GROUP BY ALL)
SELECT game_id, date, home_club_id, away_club_id, match_outcome,
       coalesce(h.players, 0) AS home_players, coalesce(w.players, 0) AS away_players,
       coalesce(h.valued, 0) AS home_valued, coalesce(w.valued, 0) AS away_valued,
       h.value AS home_value, w.value AS away_value
FROM g LEFT JOIN t h ON h.r = g.r AND h.side = 'home' LEFT JOIN t w ON w.r = g.r AND w.side = 'away'"""

WHOLE_ROW_DEDUP_SQL = "SELECT DISTINCT * FROM appearances"

STRING_STRIP_SQL = "SELECT " + ", ".join(
    (_trim(c) + f" AS {c}") if s else c for c, s in SOURCE_COLUMNS["players"]
) + " FROM players"

CLEAN_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_in, "
    f"CAST((SELECT count(*) FROM {_clean(t)} x) AS BIGINT) AS rows_out, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM {_clean(t)} y) AS BIGINT) AS removed"
    for t in SOURCE_COLUMNS
)

POSITION_NORMALIZE_SQL = f"SELECT player_id, position AS position_raw, {_position('position')} AS position FROM players"

COUNTRY_CODE_MAP_SQL = (
    f"SELECT player_id, {_country('country_of_birth')} AS country_of_birth, "
    f"{_country('country_of_citizenship')} AS country_of_citizenship FROM players"
)

LENIENT_DATE_PARSE_SQL = f"""
WITH r AS (SELECT date AS raw FROM games UNION SELECT date FROM appearances
           UNION SELECT date FROM player_valuations UNION SELECT date_of_birth FROM players)
SELECT raw, {_date('raw')} AS parsed FROM r WHERE raw IS NOT NULL
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count "
    f"FROM appearances"
    for c, _ in SOURCE_COLUMNS["appearances"]
)


def _check(table: str, check: str, column: str, failed: str, total: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_type, '{column}' AS column_name, "
        f"({failed}) = 0 AS passed, CAST({failed} AS BIGINT) AS failed_count, CAST({total} AS BIGINT) AS total_rows"
    )


_NULLS = [
    _check(t, "null", c, f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)", f"(SELECT count(*) FROM {t})")
    for t, c in [("appearances", "player_id"), ("appearances", "game_id"), ("games", "game_id")]
]
_RANGES = [
    _check("appearances", "range", c, f"(SELECT count(*) FROM appearances WHERE {c} < 0)", "(SELECT count(*) FROM appearances)")
    for c in ["minutes_played", "goals"]
]
_REFERENTIAL = _check(
    "appearances",
    "referential",
    "player_id",
    "(SELECT count(DISTINCT player_id) FROM appearances WHERE player_id IS NOT NULL "
    "AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL))",
    "(SELECT count(*) FROM appearances)",
)
_DUPLICATES = [
    _check(
        t,
        "duplicate",
        k,
        f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t}) d))",
        f"(SELECT count(*) FROM {t})",
    )
    for t, k in [("appearances", "appearance_id"), ("games", "game_id")]
]

NULL_CHECK_SQL = " UNION ALL ".join(_NULLS)
RANGE_CHECK_SQL = " UNION ALL ".join(_RANGES)
REFERENTIAL_INTEGRITY_CHECK_SQL = _REFERENTIAL
DUPLICATE_KEY_CHECK_SQL = " UNION ALL ".join(_DUPLICATES)
QUALITY_SUITE_SQL = " UNION ALL ".join(_NULLS + _RANGES + [_REFERENTIAL] + _DUPLICATES)
QUALITY_REPORT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_checks, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS failed
FROM ({QUALITY_SUITE_SQL}) r
"""


def _orphans(key: str, parent: str) -> str:
    return (
        f"SELECT {key}, CAST(count(*) AS BIGINT) AS rows FROM appearances WHERE {key} IS NOT NULL "
        f"AND {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY 1"
    )


ORPHAN_PLAYER_KEYS_SQL = _orphans("player_id", "players")
ORPHAN_GAME_KEYS_SQL = _orphans("game_id", "games")

_APP_COLS = ", ".join(c for c, _ in SOURCE_COLUMNS["appearances"])
APPEARANCE_RULE_VIOLATIONS_SQL = f"""
WITH a AS (SELECT *, count(*) OVER (PARTITION BY appearance_id) AS n_id,
                  player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL) AS orphan
           FROM appearances)
SELECT {_APP_COLS}, 'null_player_id' AS rule FROM a WHERE player_id IS NULL
UNION ALL SELECT {_APP_COLS}, 'null_game_id' FROM a WHERE game_id IS NULL
UNION ALL SELECT {_APP_COLS}, 'negative_minutes' FROM a WHERE minutes_played < 0
UNION ALL SELECT {_APP_COLS}, 'negative_goals' FROM a WHERE goals < 0
UNION ALL SELECT {_APP_COLS}, 'orphan_player' FROM a WHERE orphan
UNION ALL SELECT {_APP_COLS}, 'duplicate_appearance_id' FROM a WHERE n_id > 1
"""

DUPLICATE_APPEARANCE_GROUPS_SQL = f"""
SELECT appearance_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT {_APP_COLS}, count(*) AS n FROM appearances GROUP BY {_APP_COLS}) x
GROUP BY appearance_id HAVING sum(n) >= 2
"""

NEW_PLAYER_KEYS_SQL = """
SELECT player_id, min(snapshot_date) AS first_seen, CAST(count(DISTINCT snapshot_date) AS BIGINT) AS days
FROM player_snapshots WHERE player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
GROUP BY 1
"""

_PLAYER_COLS = [c for c, _ in SOURCE_COLUMNS["players"]]
SNAPSHOT_BATCH_APPEND_SQL = (
    "SELECT " + ", ".join(_PLAYER_COLS) + ", CAST(NULL AS BOOLEAN) AS is_deleted FROM players UNION ALL SELECT "
    + ", ".join(
        c if c in ("player_id", "name", "position", "current_club_id", "market_value_in_eur", "country_of_birth")
        else f"NULL AS {c}"
        for c in _PLAYER_COLS
    )
    + ", is_deleted FROM player_snapshots"
)

_LATEST_LINE = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY snapshot_date DESC, line_no DESC) AS rn
                FROM player_snapshots) WHERE rn = 1)
"""

KEYED_CLUB_UPDATE_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN l.player_id IS NOT NULL THEN l.current_club_id ELSE p.current_club_id END AS current_club_id"
        if c == "current_club_id" else f"p.{c}"
        for c in _PLAYER_COLS
    )
    + f" FROM players p LEFT JOIN {_LATEST_LINE} l ON p.player_id = l.player_id"
)

SOFT_DELETE_FLAG_SQL = (
    "SELECT " + ", ".join(f"p.{c}" for c in _PLAYER_COLS)
    + f", coalesce(l.is_deleted, FALSE) AS is_deleted FROM players p LEFT JOIN {_LATEST_LINE} l ON p.player_id = l.player_id"
)

SCD2_FIRST_LOAD_SQL = f"""
SELECT *, DATE '2026-05-19' AS effective_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current FROM {_DP} d
"""

_BY_VALUE = "player_id, name, position, current_club_id, market_value_in_eur, country_of_birth"
_FIRST = ", ".join(f"{c} ASC NULLS LAST" for c in _BY_VALUE.split(", "))
_FEED = f"""
(SELECT * EXCLUDE (line_no, rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY feed_day, player_id
                                ORDER BY line_no DESC, {_FIRST}, is_deleted ASC NULLS LAST) AS rn
   FROM (SELECT snapshot_date AS feed_day, CAST(player_id AS VARCHAR) AS player_id, {_trim('name')} AS name,
                {_position('position')} AS position, CAST(current_club_id AS VARCHAR) AS current_club_id,
                {_nan_null('market_value_in_eur')} AS market_value_in_eur,
                {_country('country_of_birth')} AS country_of_birth, is_deleted, line_no
         FROM player_snapshots)) WHERE rn = 1)
"""
_START = f"""
(SELECT {_BY_VALUE} FROM (
   SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY {_FIRST}) AS rn FROM {_DP} d) WHERE rn = 1)
"""

PLAYER_CHANGE_DETECTION_SQL = f"""
SELECT f.player_id,
       CASE WHEN s.player_id IS NULL THEN 'new'
            WHEN f.current_club_id IS DISTINCT FROM s.current_club_id OR f.position IS DISTINCT FROM s.position
                 OR f.market_value_in_eur IS DISTINCT FROM s.market_value_in_eur THEN 'changed'
            ELSE 'unchanged' END AS change
FROM (SELECT * FROM {_FEED} x WHERE feed_day = DATE '2026-05-20') f
LEFT JOIN {_START} s ON f.player_id = s.player_id
"""


def _history(feed_filter: str = "TRUE") -> str:
    return f"""
WITH r AS (
  SELECT DATE '2026-05-19' AS feed_day, 0 AS src, *, CAST(NULL AS BOOLEAN) AS is_deleted FROM {_START} s
  UNION ALL
  SELECT feed_day, 1, player_id, name, position, current_club_id, market_value_in_eur, country_of_birth, is_deleted
  FROM {_FEED} f WHERE {feed_filter}),
m AS (
  SELECT *,
    lag(src) OVER w IS NULL
    OR current_club_id IS DISTINCT FROM lag(current_club_id) OVER w
    OR position IS DISTINCT FROM lag(position) OVER w
    OR market_value_in_eur IS DISTINCT FROM lag(market_value_in_eur) OVER w AS opens
  FROM r WINDOW w AS (PARTITION BY player_id ORDER BY feed_day, src)),
v AS (SELECT * FROM m WHERE opens)
SELECT player_id, name, position, current_club_id, market_value_in_eur, country_of_birth, is_deleted,
       feed_day AS effective_date, lead(feed_day) OVER w AS end_date, lead(feed_day) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY player_id ORDER BY feed_day)
"""


PLAYER_HISTORY_SQL = _history()
SCD2_SINGLE_DAY_MERGE_SQL = _history("feed_day = DATE '2026-05-20'")
CURRENT_PLAYER_ROWS_SQL = f"""
SELECT player_id, name, position, current_club_id, market_value_in_eur, country_of_birth, is_deleted, effective_date
FROM ({PLAYER_HISTORY_SQL}) h WHERE is_current
"""
TRANSFER_EVENTS_SQL = f"""
WITH h AS (SELECT *, lag(current_club_id) OVER w AS prev, lag(1) OVER w AS has_prev
           FROM ({PLAYER_HISTORY_SQL}) x WINDOW w AS (PARTITION BY player_id ORDER BY effective_date))
SELECT player_id, effective_date AS change_date, prev AS from_club_id, current_club_id AS to_club_id
FROM h WHERE has_prev IS NOT NULL AND current_club_id IS DISTINCT FROM prev
"""
PLAYER_CLUB_AS_OF_GAME_SQL = f"""
SELECT f.appearance_id, f.player_id, f.date, f.player_club_id, h.current_club_id AS club_as_of
FROM {_FA} f LEFT JOIN ({PLAYER_HISTORY_SQL}) h
  ON f.player_id = h.player_id AND h.effective_date <= f.date AND (h.end_date IS NULL OR h.end_date > f.date)
WHERE f.player_id IS NOT NULL AND f.date >= DATE '2026-05-19'
"""

CLUB_SEASON_TABLE_SQL = f"""
WITH s AS (
  SELECT competition_id, season, home_club_id AS club_id, home_club_goals AS gf, away_club_goals AS ga,
         CASE match_outcome WHEN 'home_win' THEN 'win' WHEN 'away_win' THEN 'loss' ELSE 'draw' END AS result
  FROM {_FG} a
  UNION ALL
  SELECT competition_id, season, away_club_id, away_club_goals, home_club_goals,
         CASE match_outcome WHEN 'away_win' THEN 'win' WHEN 'home_win' THEN 'loss' ELSE 'draw' END
  FROM {_FG} b),
t AS (
  SELECT competition_id, season, club_id, CAST(count(*) AS BIGINT) AS played,
         CAST(count(*) FILTER (WHERE result = 'win') AS BIGINT) AS won,
         CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS drawn,
         CAST(count(*) FILTER (WHERE result = 'loss') AS BIGINT) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM s WHERE competition_id IS NOT NULL AND season IS NOT NULL AND club_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT *, goals_for - goals_against AS goal_difference, won * 3 + drawn AS points,
       CAST(row_number() OVER (PARTITION BY competition_id, season
            ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC, goals_for DESC, club_id ASC) AS INTEGER) AS position
FROM t
"""

PLAYER_TRANSFER_VALUE_CHANGE_SQL = f"""
WITH h AS (SELECT *, lag(current_club_id) OVER w AS prev, lag(market_value_in_eur) OVER w AS prev_value,
                  lag(1) OVER w AS has_prev
           FROM ({PLAYER_HISTORY_SQL}) x WINDOW w AS (PARTITION BY player_id ORDER BY effective_date))
SELECT player_id, effective_date AS change_date, prev AS from_club_id, current_club_id AS to_club_id,
       prev_value AS value_before, market_value_in_eur AS value_after, market_value_in_eur - prev_value AS value_change
FROM h WHERE has_prev IS NOT NULL AND current_club_id IS DISTINCT FROM prev
"""

_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_NULL_TOKENS = "('', 'NA', 'N/A', 'NULL', 'None', 'nan')"


def _unquote(x: str) -> str:
    return f"(CASE WHEN {x} LIKE '\"%' THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)"


def _feed_int(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
        f"ELSE TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END)"
    )


_FEED_COLUMNS = [
    ("game_id", "long"), ("competition_id", "string"), ("season", "long"), ("round", "string"),
    ("date", "date"), ("home_club_id", "long"), ("away_club_id", "long"), ("home_club_goals", "long"),
    ("away_club_goals", "long"), ("home_club_name", "string"), ("away_club_name", "string"),
    ("attendance", "long"), ("competition_type", "string"),
]


def _feed_value(name: str, kind: str) -> str:
    v = f"vals[list_position(hnames, '{name}')]"
    if kind == "long":
        return f"{_feed_int(v)} AS {name}"
    if kind == "date":
        return f"{_date(v)} AS {name}"
    return f"{v} AS {name}"


GAME_FEED_CSV_PARSE_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM game_feed_lines),
q AS (SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 AS odd FROM l),
p AS (SELECT *, coalesce(sum(odd) OVER (PARTITION BY file_name ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts FROM q),
p2 AS (SELECT * FROM p WHERE NOT (starts AND {_trim('line')} = '')),
r AS (SELECT *, max(CASE WHEN starts THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_line FROM p2),
h AS (SELECT file_name, arg_min(line, line_no) AS header, min(line_no) AS header_line FROM p2 GROUP BY 1),
rec AS (SELECT file_name, first_line, string_agg(line, chr(10) ORDER BY line_no) AS text FROM r GROUP BY 1, 2),
b AS (SELECT rec.*, h.header FROM rec JOIN h USING (file_name) WHERE rec.first_line <> h.header_line),
f AS (SELECT file_name, first_line,
             regexp_extract_all(',' || text, ',({_FIELD})', 1) AS raw,
             regexp_full_match(text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') AS valid,
             list_transform(regexp_extract_all(',' || header, ',({_FIELD})', 1), lambda x: {_trim(_unquote('x'))}) AS hnames
      FROM b),
v AS (SELECT *, list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN {_unquote('x')}
                                             WHEN x IN {_NULL_TOKENS} THEN NULL ELSE x END) AS vals
      FROM f WHERE valid AND len(raw) = 13)
SELECT file_name, first_line, {", ".join(_feed_value(n, k) for n, k in _FEED_COLUMNS)}
FROM v
"""

GAME_FEED_UPSERT_SQL = f"""
WITH rec AS (SELECT * FROM ({GAME_FEED_CSV_PARSE_SQL}) x WHERE game_id IS NOT NULL),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY file_name DESC, first_line DESC) AS rn
                       FROM rec) WHERE rn = 1),
feed AS (
  SELECT CAST(game_id AS VARCHAR) AS game_id, {_trim('competition_id')} AS competition_id, season, date,
         CAST(home_club_id AS VARCHAR) AS home_club_id, CAST(away_club_id AS VARCHAR) AS away_club_id,
         coalesce(home_club_goals, 0) AS home_club_goals, coalesce(away_club_goals, 0) AS away_club_goals,
         CASE WHEN coalesce(home_club_goals, 0) > coalesce(away_club_goals, 0) THEN 'home_win'
              WHEN coalesce(home_club_goals, 0) < coalesce(away_club_goals, 0) THEN 'away_win' ELSE 'draw' END AS match_outcome,
         CAST(year(date) AS INTEGER) AS season_year
  FROM win)
SELECT * FROM {_FG} g WHERE game_id NOT IN (SELECT game_id FROM feed)
UNION ALL SELECT * FROM feed
"""

BRONZE_SCHEMA_CONTRACT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, EXISTS (SELECT 1 FROM information_schema.columns "
    f"WHERE table_name = '{t}' AND column_name = '{c}') AS present"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)

_TABLE_COUNTS = {t: f"(SELECT count(*) FROM {t})" for t in SOURCE_COLUMNS}
BRONZE_INGEST_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({_TABLE_COUNTS[t]} AS BIGINT) AS row_count, "
    f"CAST({len(SOURCE_COLUMNS[t]) + 2} AS INTEGER) AS column_count"
    for t in SOURCE_COLUMNS
)
CSV_SNAPSHOT_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({_TABLE_COUNTS[t]} AS BIGINT) AS row_count" for t in SOURCE_COLUMNS
)

_SILVER = {
    "dim_players": DIM_PLAYERS_SQL,
    "dim_clubs": DIM_CLUBS_SQL,
    "dim_competitions": DIM_COMPETITIONS_SQL,
    "dim_date": DIM_DATE_SQL,
    "fact_appearances": FACT_APPEARANCES_SQL,
    "fact_games": FACT_GAMES_SQL,
    "player_valuations": PLAYER_VALUATIONS_CLEAN_SQL,
}
_GOLD = {
    "player_performance": PLAYER_SEASON_PERFORMANCE_SQL,
    "club_performance": CLUB_SEASON_PERFORMANCE_SQL,
    "player_valuation_trend": PLAYER_VALUATION_TREND_SQL,
}


def _counts(tables: dict[str, str], layer: str | None) -> list[str]:
    lead = f"'{layer}' AS layer, " if layer else ""
    return [f"SELECT {lead}'{n}' AS table_name, CAST((SELECT count(*) FROM ({q}) x) AS BIGINT) AS row_count" for n, q in tables.items()]


SILVER_LAYER_COUNTS_SQL = " UNION ALL ".join(_counts(_SILVER, None))
GOLD_LAYER_COUNTS_SQL = " UNION ALL ".join(_counts(_GOLD, None))
FULL_REFRESH_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, CAST({_TABLE_COUNTS[t]} AS BIGINT) AS row_count" for t in SOURCE_COLUMNS]
    + _counts(_SILVER, "silver")
    + _counts(_GOLD, "gold")
)

RAW_APPEARANCES_SQL = "SELECT * FROM appearances"


def statements() -> dict[str, str]:
    """Query name to DuckDB statement."""
    return {
        "dim_players_build": DIM_PLAYERS_SQL,
        "dim_clubs_build": DIM_CLUBS_SQL,
        "dim_competitions_build": DIM_COMPETITIONS_SQL,
        "dim_date_build": DIM_DATE_SQL,
        "fact_appearances_build": FACT_APPEARANCES_SQL,
        "fact_games_build": FACT_GAMES_SQL,
        "player_valuations_clean": PLAYER_VALUATIONS_CLEAN_SQL,
        "player_season_performance": PLAYER_SEASON_PERFORMANCE_SQL,
        "club_season_performance": CLUB_SEASON_PERFORMANCE_SQL,
        "player_valuation_trend": PLAYER_VALUATION_TREND_SQL,
        "competition_season_summary": COMPETITION_SEASON_SUMMARY_SQL,
        "top_scorers_by_competition_season": TOP_SCORERS_SQL,
        "club_head_to_head": CLUB_HEAD_TO_HEAD_SQL,
        "player_career_totals": PLAYER_CAREER_TOTALS_SQL,
        "player_minutes_share": PLAYER_MINUTES_SHARE_SQL,
        "valuation_latest_and_peak": VALUATION_LATEST_AND_PEAK_SQL,
        "club_rolling_form": CLUB_ROLLING_FORM_SQL,
        "unidentified_player_share": UNIDENTIFIED_PLAYER_SHARE_SQL,
        "valuation_same_day_conflicts": VALUATION_SAME_DAY_CONFLICTS_SQL,
        "appearance_star_view": APPEARANCE_STAR_VIEW_SQL,
        "appearance_game_date_mismatch": APPEARANCE_GAME_DATE_MISMATCH_SQL,
        "whole_row_dedup": WHOLE_ROW_DEDUP_SQL,
        "string_strip": STRING_STRIP_SQL,
        "clean_table_counts": CLEAN_TABLE_COUNTS_SQL,
        "position_normalize": POSITION_NORMALIZE_SQL,
        "country_code_map": COUNTRY_CODE_MAP_SQL,
        "lenient_date_parse": LENIENT_DATE_PARSE_SQL,
        "column_null_profile": COLUMN_NULL_PROFILE_SQL,
        "null_check": NULL_CHECK_SQL,
        "range_check": RANGE_CHECK_SQL,
        "referential_integrity_check": REFERENTIAL_INTEGRITY_CHECK_SQL,
        "duplicate_key_check": DUPLICATE_KEY_CHECK_SQL,
        "quality_suite_run": QUALITY_SUITE_SQL,
        "quality_report_summary": QUALITY_REPORT_SUMMARY_SQL,
        "orphan_player_keys": ORPHAN_PLAYER_KEYS_SQL,
        "orphan_game_keys": ORPHAN_GAME_KEYS_SQL,
        "appearance_rule_violations": APPEARANCE_RULE_VIOLATIONS_SQL,
        "duplicate_appearance_groups": DUPLICATE_APPEARANCE_GROUPS_SQL,
        "new_player_keys": NEW_PLAYER_KEYS_SQL,
        "snapshot_batch_append": SNAPSHOT_BATCH_APPEND_SQL,
        "keyed_club_update": KEYED_CLUB_UPDATE_SQL,
        "soft_delete_flag": SOFT_DELETE_FLAG_SQL,
        "scd2_first_load": SCD2_FIRST_LOAD_SQL,
        "player_change_detection": PLAYER_CHANGE_DETECTION_SQL,
        "player_history_build": PLAYER_HISTORY_SQL,
        "scd2_single_day_merge": SCD2_SINGLE_DAY_MERGE_SQL,
        "current_player_rows": CURRENT_PLAYER_ROWS_SQL,
        "transfer_events": TRANSFER_EVENTS_SQL,
        "player_club_as_of_game": PLAYER_CLUB_AS_OF_GAME_SQL,
        "bronze_ingest_snapshot": BRONZE_INGEST_SNAPSHOT_SQL,
        "csv_snapshot_export": CSV_SNAPSHOT_EXPORT_SQL,
        "silver_layer_build": SILVER_LAYER_COUNTS_SQL,
        "gold_layer_build": GOLD_LAYER_COUNTS_SQL,
        "full_refresh_run": FULL_REFRESH_COUNTS_SQL,
        "appearances_stream_ingest": RAW_APPEARANCES_SQL,
        "player_performance_stream": PLAYER_SEASON_PERFORMANCE_SQL,
        "snapshot_stream_history": PLAYER_HISTORY_SQL,
        "club_season_table": CLUB_SEASON_TABLE_SQL,
        "lineup_value_by_game": LINEUP_VALUE_BY_GAME_SQL,
        "bronze_schema_contract": BRONZE_SCHEMA_CONTRACT_SQL,
        "game_feed_csv_parse": GAME_FEED_CSV_PARSE_SQL,
        "game_feed_upsert": GAME_FEED_UPSERT_SQL,
        "game_feed_stream_upsert": GAME_FEED_UPSERT_SQL,
        "player_transfer_value_change": PLAYER_TRANSFER_VALUE_CHANGE_SQL,
    }
