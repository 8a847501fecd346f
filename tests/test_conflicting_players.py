"""Players whose dimension or feed holds two different rows for one id."""

from pyspark.sql import functions as F

from touchline.plans import history_jobs as jobs

DIMENSION = "player_id string, name string, position string, current_club_id string, market_value_in_eur double, country_of_birth string, foot string"
FEED = "snapshot_date date, line_no bigint, player_id bigint, name string, position string, current_club_id bigint, market_value_in_eur double, country_of_birth string, is_deleted boolean"


def test_first_row_counts_and_others_are_set_aside(spark):
    rows = [
        ("1", "Bo", "Attack", "9", 5.0, None, "left"),
        ("1", "Bo", "Attack", "9", 5.0, None, "right"),  # the same but for a column the history lacks
        ("1", "Bo", "Attack", "10", None, None, "left"),
        ("1", None, "Attack", "1", 1.0, None, "left"),
        ("2", "Al", None, None, None, None, None),
    ]
    dimension = spark.createDataFrame(rows, DIMENSION).repartition(3)
    assert sorted(map(tuple, jobs.history_players(dimension).collect())) == [
        ("1", "Bo", "Attack", "10", None, None),
        ("2", "Al", None, None, None, None),
    ]
    aside = {(r.name, r.current_club_id) for r in jobs.set_aside_players(dimension).collect()}
    assert aside == {("Bo", "9"), (None, "1")} and jobs.set_aside_players(dimension).count() == 2


def test_feed_ties_follow_the_same_order(spark):
    day = F.lit("2026-05-20").cast("date")
    lines = [(None, 3, 1, "B", "Attack", 5, 1.0, None, True), (None, 3, 1, "A", "Attack", 7, 1.0, None, None)]
    lines += [(None, 3, 1, "A", "Attack", 7, 1.0, None, False), (None, 2, 1, "A", "Attack", 1, 1.0, None, False)]
    feed = spark.createDataFrame(lines, FEED).withColumn("snapshot_date", day)
    row = jobs.latest_feed_rows(feed).collect()
    assert [(r.name, r.current_club_id, r.is_deleted) for r in row] == [("A", "7", False)]
