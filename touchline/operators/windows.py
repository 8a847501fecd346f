"""Windows over long keys, cut into ranges so that no key has to fit one task.

A window partitioned by a key sorts all rows of the key in one task. Here a
key is always cut into ranges of its order (calendar months, or blocks of
line numbers), each range is a window of its own, and what a range needs from
the ranges before it is worked out from a few values per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions in one range of a running scan.
RANGE_LENGTH = 100_000


def _aggregate(kind: str, v: Column) -> Column:
    if kind == "avg":
        return F.avg(F.when(~F.isnan(v), v))
    if kind == "sum":
        return F.sum(v)
    raise ValueError(f"unknown aggregate {kind}")


def trailing_aggregate(
    df: DataFrame, key: str, date: str, ties: list[str], value: str, size: int, kind: str, out: str
) -> DataFrame:
    """Add ``out``: the ``kind`` ("avg" or "sum") of ``value`` over each row
    and up to ``size - 1`` rows before it, within ``key`` by ``date``, then
    ``ties`` (ascending, nulls last). ``value`` must be one of the ``ties``,
    so that rows in a tie are equal. Averages skip nulls and NaN and are null
    when nothing is left. A null key is a key of its own.

    Each month of a key is one window. It starts with the last ``size - 1``
    rows of earlier months, which are found among the last rows of that many
    months before it.
    """
    if size < 2:
        raise ValueError("a trailing window has two rows or more")
    order = [F.asc_nulls_last(c) for c in (date, *ties)]
    rows = df.withColumn("_month", F.trunc(date, "month"))
    month = [key, "_month"]

    latest_first = Window.partitionBy(*month).orderBy(*[F.desc_nulls_first(c) for c in (date, *ties)])
    last = rows.withColumn("_back", F.row_number().over(latest_first)).where(F.col("_back") < size)
    # at most size - 1 rows a month, oldest first
    row = F.struct((-F.col("_back")).alias("_place"), date, *ties)
    tails = last.groupBy(*month).agg(F.sort_array(F.collect_list(row)).alias("_tail"))
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_last("_month")).rowsBetween(-(size - 1), -1)
    carried = tails.select(*month, F.flatten(F.collect_list("_tail").over(earlier)).alias("_rows"))
    first = F.greatest(F.size("_rows") - (size - 2), F.lit(1))
    carried = carried.select(*month, F.posexplode(F.slice("_rows", first, size - 1)))
    carried = carried.select(*month, F.col("pos").alias("_carried"), *[F.col(f"col.{c}").alias(c) for c in (date, *ties)])

    both = rows.unionByName(carried, allowMissingColumns=True)
    frame = Window.partitionBy(*month).orderBy(F.asc_nulls_last("_carried"), *order).rowsBetween(-(size - 1), 0)
    both = both.withColumn(out, _aggregate(kind, F.col(value)).over(frame))
    return both.where(F.col("_carried").isNull()).select(*df.columns, out)


def running_value(df: DataFrame, key: str, position: str, value: str, kind: str, out: str) -> DataFrame:
    """Add ``out``, within ``key`` by ``position`` (a number, once per key):
    the sum of ``value`` over the rows before each row (``kind`` "sum_before")
    or its maximum up to the row ("max_upto"). Every ``RANGE_LENGTH``
    positions are scanned on their own; ranges are joined up by their totals."""
    rows = df.withColumn("_range", F.floor(F.col(position) / RANGE_LENGTH))
    span = Window.partitionBy(key, "_range").orderBy(position)
    earlier = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    if kind == "sum_before":
        total, zero = F.sum, F.lit(0)
        inner = F.coalesce(F.sum(value).over(span.rowsBetween(Window.unboundedPreceding, -1)), zero)
        joined = F.col("_inner") + F.coalesce("_before", zero)
    elif kind == "max_upto":
        total = F.max
        inner = F.max(value).over(span.rowsBetween(Window.unboundedPreceding, 0))
        joined = F.greatest("_inner", "_before")
    else:
        raise ValueError(f"unknown running value {kind}")
    totals = rows.groupBy(F.col(key).alias("_key"), F.col("_range").alias("_at")).agg(total(value).alias("_total"))
    totals = totals.select("_key", "_at", total("_total").over(earlier).alias("_before"))
    match = F.col(key).eqNullSafe(F.col("_key")) & F.col("_range").eqNullSafe(F.col("_at"))
    return rows.withColumn("_inner", inner).join(totals, match, "left").select(*df.columns, joined.alias(out))
