"""Properties of the type 2 history operators on generated feeds."""

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.operators.history import scd2_merge, scd2_replay, stamp_first_load

SCHEMA = "player_id bigint, club bigint, pos string, name string"
CLUBS = st.one_of(st.none(), st.integers(1, 3))
POS = st.sampled_from(["Forward", "Defender", None])
ROW = st.tuples(st.integers(1, 4), CLUBS, POS, st.sampled_from(["a", "b"]))
# a start table and up to four daily feeds, at most one row per player a day
FEEDS = st.lists(st.dictionaries(st.integers(1, 5), st.tuples(CLUBS, POS, st.sampled_from(["a", "b"])), max_size=5), max_size=4)
START = st.dictionaries(st.integers(1, 5), st.tuples(CLUBS, POS, st.sampled_from(["a", "b"])), max_size=5)
DAY0 = date(2026, 5, 19)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _frame(spark, d):
    return spark.createDataFrame([(k, *v) for k, v in d.items()], SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=START, feeds=FEEDS)
def test_replay_equals_daily_merges_and_is_idempotent(spark, start, feeds):
    tracked = ["club", "pos"]
    hist = stamp_first_load(_frame(spark, start), DAY0)
    merged = hist
    dated = []
    for i, feed in enumerate(feeds):
        day = DAY0 + timedelta(days=i + 1)
        merged = scd2_merge(merged, _frame(spark, feed), ["player_id"], tracked, day.isoformat())
        dated += [(day, k, *v) for k, v in feed.items()]
    batches = spark.createDataFrame(dated, "feed_day date, " + SCHEMA)
    replayed = scd2_replay(hist, batches, ["player_id"], tracked, "feed_day")
    assert _rows(replayed) == _rows(merged.select(*replayed.columns))
    again = scd2_replay(replayed, batches, ["player_id"], tracked, "feed_day")
    assert _rows(again) == _rows(replayed)
    current = [r.player_id for r in replayed.where("is_current").collect()]
    assert len(current) == len(set(current)) == len(set(start) | {k for f in feeds for k in f})
    for r in replayed.where("not is_current").collect():
        assert r.end_date > r.effective_date
