"""Windows cut into ranges give the result of one plain window per key."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.operators import windows
from touchline.operators.windows import running_value, trailing_aggregate


def _rows(df):
    def norm(x):
        return "nan" if isinstance(x, float) and math.isnan(x) else x

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("size", [2, 3, 5])
def test_trailing_aggregate_equals_a_plain_window(spark, size):
    # one key holds most rows; ties, nulls, NaN, a null key, months without rows
    pick = random.Random(size)
    start = date(2024, 1, 1)
    rows = [
        (pick.choice(["hot"] * 8 + ["cold", None]), pick.choice([None, start + timedelta(days=pick.randrange(400))]), v)
        for v in pick.choices([None, float("nan"), 1.0, 2.0, 5.0], k=300)
    ]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    frame = Window.partitionBy("k").orderBy(F.asc_nulls_last("d"), F.asc_nulls_last("v")).rowsBetween(1 - size, 0)
    v = F.when(~F.isnan("v"), F.col("v"))
    assert _rows(trailing_aggregate(df, "k", "d", ["v"], "v", size, "avg", "m")) == _rows(df.withColumn("m", F.avg(v).over(frame)))
    whole = df.fillna(0.0).replace(float("nan"), 0.0)
    got = trailing_aggregate(whole, "k", "d", ["v"], "v", size, "sum", "m")
    assert _rows(got) == _rows(whole.withColumn("m", F.sum("v").over(frame)))


def test_running_values_join_up_over_ranges(spark, monkeypatch):
    monkeypatch.setattr(windows, "RANGE_LENGTH", 7)
    rows = [(k, i, i % 3 if i % 4 else None) for k in ("a", "b", None) for i in range(0, 60, 1 if k else 9)]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    w = Window.partitionBy("k").orderBy("i")
    before = F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    assert _rows(running_value(df, "k", "i", "v", "sum_before", "o")) == _rows(df.withColumn("o", before))
    upto = F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    assert _rows(running_value(df, "k", "i", "v", "max_upto", "o")) == _rows(df.withColumn("o", upto))
