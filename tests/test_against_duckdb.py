"""Each job compared with its DuckDB statement on the small and the odd tables."""

import os

import pytest

from tests.compare import assert_same, data_dir
from touchline.plans import (
    cleaning_jobs,
    feed_jobs,
    history_jobs,
    layer_jobs,
    mart_jobs,
    quality_jobs,
    star_jobs,
)
from touchline.plans.result_sql import statements
from touchline.streaming import appearances_ingest, game_feed_stream, performance_stream, snapshot_history_stream

MODULES = [
    cleaning_jobs,
    feed_jobs,
    history_jobs,
    layer_jobs,
    mart_jobs,
    quality_jobs,
    star_jobs,
    appearances_ingest,
    game_feed_stream,
    performance_stream,
    snapshot_history_stream,
]

# Jobs that store every layer take longer; they are compared at one scale.
SLOW = {"silver_layer_build", "gold_layer_build", "full_refresh_run", "csv_snapshot_export"}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(statements()))
def test_small_tables(spark, name):
    sf = data_dir("sf0.001")
    assert_same(job(name)(spark, sf), statements()[name], sf)


needs_odd = pytest.mark.skipif(
    not os.path.isdir(data_dir("odd")), reason="no odd tables beside the scales"
)


@needs_odd
@pytest.mark.parametrize("name", sorted(set(statements()) - SLOW))
def test_odd_tables(spark, name):
    sf = data_dir("odd")
    assert_same(job(name)(spark, sf), statements()[name], sf)
