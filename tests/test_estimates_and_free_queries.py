"""Queries without an exact statement: estimates against exact values, and
properties of the valuation history and the next-day refresh."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import data_dir
from touchline.plans import cleaning_jobs, history_jobs, layer_jobs, mart_jobs, next_day_jobs, star_jobs
from touchline.operators.profiling import profile_tables
from touchline.defaults import SOURCE_TABLES


def _within(estimate, exact, tol=0.05):
    return abs(estimate - exact) <= tol * abs(exact) + 1e-9


def test_distinct_players_within_five_percent(spark):
    sf = data_dir("sf0.01")
    est = {(r.competition_id, r.season_year): r.players for r in mart_jobs.distinct_players_per_competition_approx(spark, sf).collect()}
    facts = star_jobs.fact_appearances_build(spark, sf).where("competition_id is not null and date is not null")
    exact = facts.groupBy("competition_id", F.year("date").alias("y")).agg(F.count_distinct("player_id").alias("n"))
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        assert _within(est[(r.competition_id, r.y)], r.n)


def test_quantiles_within_five_percent(spark):
    sf = data_dir("sf0.01")
    got = {r.position: r for r in mart_jobs.market_value_quantiles_by_position(spark, sf).collect()}
    dim = star_jobs.dim_players_build(spark, sf).where("market_value_in_eur is not null")
    values = {}
    for r in dim.select("position", "market_value_in_eur").collect():
        values.setdefault(r.position, []).append(r.market_value_in_eur)
    assert set(got) == set(values)
    for pos, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pos].players == n
        for q, est in [(0.5, got[pos].p50), (0.9, got[pos].p90)]:
            # smallest value with at least q * n values at or below it
            exact = next(v for i, v in enumerate(vs) if i + 1 >= q * n)
            assert _within(est, exact)


def test_profile_estimates_within_five_percent(spark):
    sf = data_dir("sf0.01")
    est = {(r.table_name, r.column_name): r for r in cleaning_jobs.column_distinct_profile_approx(spark, sf).collect()}
    tables = {t: spark.read.parquet(os.path.join(sf, f"{t}.parquet")) for t in SOURCE_TABLES}
    exact = {(r.table_name, r.column_name): r for r in profile_tables(tables, exact=True).collect()}
    assert set(est) == set(exact)
    for k, e in exact.items():
        g = est[k]
        assert (g.total_rows, g.null_count) == (e.total_rows, e.null_count)
        assert _within(g.distinct_estimate, e.distinct_count)


def test_valuation_history_versions(spark):
    sf = data_dir("sf0.01")
    hist = history_jobs.valuation_history_merge(spark, sf)
    keys = ["player_id", "date"]
    cur = hist.where("is_current")
    assert cur.count() == cur.select(*keys).distinct().count()
    # the current value of each key is the highest value reported for it
    vals = star_jobs.player_valuations_clean(spark, sf).where("player_id is not null and date is not null")
    best = vals.groupBy(*keys).agg(F.max("market_value_in_eur").alias("best"))
    j = cur.join(best, keys)
    assert j.where(~F.col("market_value_in_eur").eqNullSafe(F.col("best"))).count() == 0
    assert j.count() == best.count()
    w = Window.partitionBy(*keys).orderBy("effective_date")
    nxt = hist.withColumn("_next", F.lead("effective_date").over(w))
    assert nxt.where("not is_current and end_date <> _next").count() == 0


def test_next_day_refresh_keeps_history(spark):
    sf = data_dir("sf0.001")
    rows = {(r.layer, r.table_name): r.row_count for r in next_day_jobs.next_day_refresh(spark, sf).collect()}
    assert len(rows) == 18
    assert rows[("history", "player_history")] >= rows[("silver", "dim_players")] - 1
    restarted = {(r.layer, r.table_name): (r.row_count, r.rerun) for r in layer_jobs.refresh_restart_after_stop(spark, sf).collect()}
    full = {(r.layer, r.table_name): r.row_count for r in layer_jobs.full_refresh_run(spark, sf).collect()}
    assert {k: v[0] for k, v in restarted.items()} == full
    assert {k[0] for k, v in restarted.items() if v[1]} == {"silver", "gold"}
