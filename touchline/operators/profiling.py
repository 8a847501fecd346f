"""Column profiles: null counts and exact or estimated distinct counts.

A table is read once and reshaped into (column, value) pairs, so a profile
of any number of columns is one grouped aggregation with map-side partial
aggregation: the shuffle carries one partial result per column (estimated)
or per distinct value (exact), never a buffer per column in one wide row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _present(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def column_values(df: DataFrame) -> DataFrame:
    """(column_name, value) for every cell; value is the cell as text, null
    when the cell is null or NaN. Text values are kept exactly."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.when(_present(df, c), F.col(c).cast("string")).alias("value"))
        for c in df.columns
    ]
    return df.select(F.inline(F.array(*cells)))


def column_profile(df: DataFrame, table_name: str | None = None, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row per column: total rows, null count (NaN counts as null) and the
    number of distinct non-null values, exact or as a HyperLogLog++ estimate
    with relative standard deviation ``rsd``."""
    cells = column_values(df)
    if exact:
        per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        out = per_value.groupBy("column_name").agg(
            F.sum("_n").cast("long").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("value").cast("long").alias("distinct_count"),
        )
    else:
        out = cells.groupBy("column_name").agg(
            F.count(F.lit(1)).cast("long").alias("total_rows"),
            F.count_if(F.col("value").isNull()).cast("long").alias("null_count"),
            F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
        )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), *out.columns)
    return out


def profile_tables(tables: dict[str, DataFrame], exact: bool = False, rsd: float = 0.01) -> DataFrame:
    """:func:`column_profile` of several tables, stacked."""
    parts = [column_profile(df, name, exact=exact, rsd=rsd) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
