"""Layer jobs: restart gives the uninterrupted result, reruns are stable,
the CSV snapshot reads back exactly."""

import os
import tempfile
from datetime import datetime

import pytest

from tests.compare import data_dir
from touchline.defaults import SOURCE_TABLES
from touchline.plans.cleaning_jobs import export_csv_snapshot
from touchline.plans.layer_jobs import GOLD_BUILDERS, SILVER_BUILDERS, build_silver, refresh
from touchline.sources.store import TableStore
from touchline.sources.tables import read_csv_table, read_source

RUN = datetime(2026, 5, 19, 6, 0, 0)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="touchline-layers-"))


def _same(a, b):
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resumed_refresh_equals_uninterrupted(spark):
    sf = data_dir("sf0.001")
    whole = _store(spark)
    assert refresh(whole, sf, RUN) == ["bronze", "quality", "silver", "gold"]
    stopped = _store(spark)
    refresh(stopped, sf, RUN, layers=("bronze", "quality"))
    build_silver(stopped, only=["dim_players", "fact_games"])
    assert refresh(stopped, sf, RUN, resume=True) == ["silver", "gold"]
    for layer, names in [("silver", SILVER_BUILDERS), ("gold", GOLD_BUILDERS)]:
        for name in names:
            _same(stopped.read(layer, name), whole.read(layer, name))
    # a second run on the same snapshot stores identical tables
    refresh(whole, sf, RUN)
    for name in SILVER_BUILDERS:
        assert len(whole.versions("silver", name)) == 2
    _same(whole.read("gold", "player_performance"), stopped.read("gold", "player_performance"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_csv_snapshot_round_trip(spark, scale):
    sf = data_dir(scale)
    if not os.path.isdir(sf):
        pytest.skip("no such tables")
    tables = {t: read_source(spark, sf, t) for t in SOURCE_TABLES}
    folder = tempfile.mkdtemp(prefix="touchline-csv-")
    snapshot = export_csv_snapshot(spark, tables, os.path.join(folder, "snapshot"))
    # nothing but one folder per table
    assert {n for n in os.listdir(snapshot) if n[0] not in "._"} == set(SOURCE_TABLES)
    for t, df in tables.items():
        back = read_csv_table(spark, f"{snapshot}/{t}", schema=df.schema)
        _same(back, df)


def test_refresh_from_a_csv_snapshot_matches_parquet(spark):
    sf = data_dir("sf0.001")
    folder = os.path.join(tempfile.mkdtemp(prefix="touchline-csv-"), "snapshot")
    export_csv_snapshot(spark, {t: read_source(spark, sf, t) for t in SOURCE_TABLES}, folder)
    from_csv, from_parquet = _store(spark), _store(spark)
    refresh(from_csv, folder, RUN, fmt="csv")
    refresh(from_parquet, sf, RUN)
    for t in SOURCE_TABLES:
        _same(from_csv.read("bronze", t).drop("_source_file"), from_parquet.read("bronze", t).drop("_source_file"))
    # every stored table is the same, apart from where it was read from
    for layer, names in [("silver", SILVER_BUILDERS), ("gold", GOLD_BUILDERS)]:
        for name in names:
            _same(from_csv.read(layer, name).drop("_source_file"), from_parquet.read(layer, name).drop("_source_file"))


def test_csv_whole_decimal_ids_keep_their_value(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    with open(path, "w") as f:
        f.write('id,name\n631.0,"A, B"\n,C\nx,D\n')
    rows = read_csv_table(spark, path, schema="id bigint, name string").collect()
    assert sorted(((r.id, r.name) for r in rows), key=str) == sorted([(631, "A, B"), (None, "C"), (None, "D")], key=str)


def test_export_quotes_padded_text_and_replaces_an_earlier_one(spark, tmp_path):
    schema = "competition_id string, name string"
    first = spark.createDataFrame([("a", " padded ")], schema).coalesce(1)
    second = spark.createDataFrame([("b", 'say "x",\ny '), (None, ""), ("c", "NA")], schema).coalesce(1)
    for table in (first, second, first.limit(0)):
        path = export_csv_snapshot(spark, {"competitions": table}, str(tmp_path)) + "/competitions"
        text = "\n".join(r[0] for r in spark.read.text(path + "/*.txt").collect())
        if table is first:
            assert text == 'competition_id,name\na," padded "'
            # a plain reader finds this export alone
            _same(spark.read.csv(path, header=True), table)
        _same(read_csv_table(spark, path, schema=schema), table)
        if table is second:
            # ingest takes null tokens as null
            rows = read_source(spark, str(tmp_path), "competitions", "csv").collect()
            assert sorted(map(tuple, rows), key=str) == [("b", 'say "x",\ny '), ("c", None), (None, None)]
