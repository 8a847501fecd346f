"""Club strengths against a dense solve of the same equations."""

import os

import numpy as np

from touchline.operators.ratings import club_strength
from touchline.plans.common import job_store
from touchline.plans.event_jobs import club_strength_rating
from touchline.plans.star_jobs import fact_games_build

GAMES = "home_club_id string, away_club_id string, match_outcome string"


def solved(games):
    """Strength, wins and losses per club from the full matrix."""
    games = [g for g in games if g[0] is not None and g[1] is not None and g[0] != g[1]]
    clubs = sorted({c for g in games for c in g[:2]})
    at, n = {c: k for k, c in enumerate(clubs)}, len(clubs)
    won = np.zeros((n, n))
    for home, away, outcome in games:
        if outcome != "draw":
            winner, loser = (home, away) if outcome == "home_win" else (away, home)
            won[at[winner], at[loser]] += 1
    losses = won.sum(axis=0)
    passed = np.where(losses > 0, won / np.maximum(losses, 1), 1 / n)
    strength = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {c: (strength[k], won[k].sum(), losses[k]) for c, k in at.items()}


def check(found, games):
    want, rows = solved(games), found.collect()
    assert sorted(r.club_id for r in rows) == sorted(want)
    for r in rows:
        strength, wins, losses = want[r.club_id]
        assert abs(r.strength - strength) <= 1e-3 * strength and (r.wins, r.losses) == (wins, losses)
    assert not rows or abs(sum(r.strength for r in rows) - 1) < 1e-9


def test_unbeaten_winless_and_unknown_clubs(spark):
    games = [("a", "b", "home_win"), ("b", "c", "home_win"), ("c", "b", "away_win"), ("c", "d", "draw"), ("a", "c", "home_win")]
    games += [("e", "f", "away_win"), ("f", "e", "away_win"), ("g", "g", "home_win"), (None, "a", "home_win"), ("h", None, "draw")]
    check(club_strength(spark.createDataFrame(games, GAMES), job_store(spark, "rating")), games)
    assert club_strength(spark.createDataFrame([], GAMES), job_store(spark, "rating")).count() == 0


def test_stored_games(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    games = fact_games_build(spark, folder).select("home_club_id", "away_club_id", "match_outcome")
    check(club_strength_rating(spark, folder), list(map(tuple, games.collect())))
