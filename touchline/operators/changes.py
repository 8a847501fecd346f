"""What changed between two snapshots of a table, and tables brought up to date
by it.

Rows are compared as wholes, since raw tables repeat keys and leave them null.
Lineage columns take no part. Null equals null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.cleaning import data_columns


DIGEST = ["_h1", "_h2"]


def same_columns(old: DataFrame, new: DataFrame) -> bool:
    """Both snapshots have the same data columns, by name and type."""
    return {c: old.schema[c].dataType for c in data_columns(old)} == {c: new.schema[c].dataType for c in data_columns(new)}


def row_digest(cols: list[str]) -> list[Column]:
    """A row as two 64-bit hashes. Hashing skips nulls, so the places that
    are null are hashed along."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in cols])
    return [F.xxhash64(nulls, *cols).alias("_h1"), F.xxhash64(*reversed(cols), nulls).alias("_h2")]


def changed_digests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Digests of the distinct rows that only one snapshot has, with ``change``
    = added or removed."""
    cols = data_columns(new)
    sides = old.select(*row_digest(cols), F.lit(1).alias("_side")).unionByName(new.select(*row_digest(cols), F.lit(2).alias("_side")))
    held = sides.groupBy(*DIGEST).agg(F.bit_or("_side").alias("_side"))
    return held.where("_side < 3").select(*DIGEST, F.when(F.col("_side") == 1, "removed").otherwise("added").alias("change"))


def snapshot_changes(old: DataFrame, new: DataFrame, digests: DataFrame | None = None) -> DataFrame:
    """Distinct rows that only one snapshot has, with ``change`` = added or
    removed. They are fetched by their ``digests``, those of
    :func:`changed_digests`. If these are stored and known to be few, mark them
    for broadcast: then the rows of the snapshots are read but not shuffled."""
    cols = data_columns(new)
    digests = changed_digests(old, new) if digests is None else digests

    def fetched(rows: DataFrame, change: str) -> DataFrame:
        of_side = digests.where(F.col("change") == change).select(*DIGEST)
        found = rows.select("*", *row_digest(cols)).join(of_side, DIGEST, "left_semi").drop(*DIGEST)
        return found.dropDuplicates(cols).withColumn("change", F.lit(change))

    return fetched(old, "removed").unionByName(fetched(new, "added"))


def matching(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` that agree with a row of ``keys`` in all its columns
    (or, with ``left_anti``, those that agree with none)."""
    of = keys.select(*[F.col(c).alias(f"_of_{c}") for c in keys.columns])
    same = F.lit(True)
    for c in keys.columns:
        same = same & df[c].eqNullSafe(of[f"_of_{c}"])
    return df.join(of, same, how)


def with_row_changes(table: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``table`` without the rows in ``removed``, each taken out as often as it
    stands there, and with those in ``added``. Only rows with the digest of a
    removed one are counted; all others pass as they are, and aren't shuffled if
    ``removed`` is marked for broadcast."""
    cols = data_columns(table)
    lineage = [c for c in table.columns if c not in cols]
    gone = removed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_gone"))
    touched = removed.select(*row_digest(cols)).distinct()
    rows = table.select("*", *row_digest(cols))
    copies = rows.join(touched, DIGEST, "left_semi").groupBy(*cols)
    copies = copies.agg(F.count(F.lit(1)).alias("_copies"), *[F.max(c).alias(c) for c in lineage])
    both = copies.select(*table.columns, "_copies").unionByName(
        gone.select(*cols, (-F.col("_gone")).alias("_copies")), allowMissingColumns=True
    )
    left = both.groupBy(*cols).agg(F.sum("_copies").alias("_copies"), *[F.max(c).alias(c) for c in lineage])
    left = left.where(F.col("_copies") > 0).select(*table.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    others = rows.join(touched, DIGEST, "left_anti").select(*table.columns)
    return others.unionByName(left.drop("_copy")).unionByName(added.select(*table.columns))
