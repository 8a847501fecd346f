"""Generic relational building blocks: unions, key-set joins, unpivots,
trailing windows and the latest-row pick."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union all rows by column name; a column missing on one side is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def align_to(df: DataFrame, target_schema, extra_last: bool = True) -> DataFrame:
    """Cast ``df`` to the names and types of ``target_schema``; columns it
    lacks become typed nulls, columns the target lacks are appended."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target_schema.fields
    ]
    if extra_last:
        names = {f.name for f in target_schema.fields}
        cols += [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols)


def missing_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Distinct non-null child keys with no equal parent key, and the number
    of child rows carrying each. The child is aggregated before the join, so
    a hot key costs one row, not a skewed partition."""
    counts = child.where(F.col(child_key).isNotNull()).groupBy(child_key).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_pk")).distinct()
    return counts.join(keys, counts[child_key] == keys["_pk"], "left_anti")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """For each key, the values of ``columns`` on the row with the greatest
    ``order`` tuple (a partial aggregation: no group is gathered in one task)."""
    ordering = F.struct(*[F.col(c) for c in order])
    value = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(value, ordering).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first in ascending ``order``, nulls last (a
    partial aggregation: no group is gathered in one task)."""
    place = F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))])
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*df.columns), place).alias("_first"))
    return first.select("_first.*")


def unpivot_sides(df: DataFrame, sides: list[dict[str, Column]]) -> DataFrame:
    """Turn each row into one row per side, in one pass (no self-union)."""
    names = list(sides[0].keys())
    structs = [F.struct(*[side[n].alias(n) for n in names]) for side in sides]
    return df.select(F.inline(F.array(*structs)))


def sort_nulls_last(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ascending sort on ``columns``, nulls last (text sorts as text)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in columns])


def distinct_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of either key set (null equals null)."""
    return a.unionByName(b).distinct()


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (null equals null). Each side is
    made distinct first, so copies of one row collapse in the map-side
    aggregation before anything is joined."""
    return a.distinct().subtract(b.select(*a.columns).distinct())
