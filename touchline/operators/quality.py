"""Rule-driven data-quality checks.

Every check returns rows of ``(table_name, check_type, column_name, passed,
failed_count, total_rows)``; checks only report and never reject rows or
stop a run. A suite of rules scans each table once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from touchline.operators.cleaning import data_columns, drop_exact_duplicates
from touchline.operators.relational import missing_keys

RESULT_SCHEMA = (
    "table_name string, check_type string, column_name string, passed boolean, failed_count bigint, total_rows bigint"
)
RESULT_COLUMNS = ["table_name", "check_type", "column_name", "passed", "failed_count", "total_rows"]


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _key_text(df: DataFrame, column: str) -> Column:
    """A key column as text that is equal where the values are."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        c = c + F.lit(0.0)  # the two zeros are one value
    return c.cast("string")


def _result_rows(agg: DataFrame, table_name: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Reshape a one-row aggregate into one result row per check."""
    rows = F.array(
        *[
            F.struct(
                F.lit(check_type).alias("check_type"),
                F.lit(column).alias("column_name"),
                F.col(alias).cast("long").alias("failed_count"),
            )
            for check_type, column, alias in checks
        ]
    )
    out = agg.select(F.col("_total").cast("long").alias("total_rows"), F.inline(rows))
    return out.select(
        F.lit(table_name).alias("table_name"),
        "check_type",
        "column_name",
        (F.col("failed_count") == 0).alias("passed"),
        "failed_count",
        "total_rows",
    )


def check_columns(
    df: DataFrame,
    table_name: str,
    not_null: list[str] = (),
    ranges: list[tuple[str, float | None, float | None]] = (),
) -> DataFrame | None:
    """Null and range rules of one table in one aggregation.

    A null rule counts null values (NaN counts as null). A range rule counts
    values below ``lo`` or above ``hi`` (inclusive bounds, either optional);
    null and NaN pass. Rules on absent columns are skipped.
    """
    rules = _column_rules(df, not_null, ranges)
    if not rules:
        return None
    counts = [F.count_if(fails).alias(f"_failed_{i}") for i, (_, _, fails) in enumerate(rules)]
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *counts)
    return _result_rows(agg, table_name, [(kind, col, f"_failed_{i}") for i, (kind, col, _) in enumerate(rules)])


def _column_rules(df: DataFrame, not_null, ranges) -> list[tuple[str, str, Column]]:
    """Check type, column and failing condition of each rule whose column exists."""
    rules = [("null", c, _is_missing(df, c)) for c in not_null if c in df.columns]
    for col, lo, hi in ranges:
        if col not in df.columns:
            continue
        c, bad = F.col(col), F.lit(False)
        if lo is not None:
            bad = bad | (c < F.lit(lo))
        if hi is not None:
            bad = bad | (c > F.lit(hi))
        rules.append(("range", col, ~_is_missing(df, col) & bad))
    return rules


def check_nulls(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame | None:
    """Null count per column; passes at zero nulls."""
    return check_columns(df, table_name, not_null=columns)


def check_ranges(df: DataFrame, table_name: str, ranges) -> DataFrame | None:
    """Out-of-range count per column; ``ranges`` holds (column, lo, hi)."""
    return check_columns(df, table_name, ranges=ranges)


def check_referential(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, table_name: str
) -> DataFrame:
    """Distinct non-null child keys missing from the parent (not rows);
    ``total_rows`` counts every child row."""
    orphans = missing_keys(child, parent, child_key, parent_key).agg(F.count(F.lit(1)).alias("_orphans"))
    total = child.agg(F.count(F.lit(1)).alias("_total"))
    agg = _one_row_join(orphans, total)
    return _result_rows(agg.withColumnRenamed("_orphans", "_failed"), table_name, [("referential", child_key, "_failed")])


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side (an equi-join on a constant)."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def check_duplicates(df: DataFrame, table_name: str, key_columns: list[str]) -> DataFrame:
    """Surplus rows per key: rows minus distinct keys, null keys equal each
    other, so three rows with one key count 2."""
    per_key = df.groupBy(*key_columns).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_total"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_dups"),
    )
    return _result_rows(agg, table_name, [("duplicate", ",".join(key_columns), "_dups")])


def union_results(results: list[DataFrame | None]) -> DataFrame:
    """All results as one table, empty if no rule applied."""
    present = [r for r in results if r is not None]
    if not present:
        return SparkSession.active().createDataFrame([], RESULT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), present)


def run_quality_suite(
    tables: dict[str, DataFrame],
    null_rules,
    range_rules,
    referential_rules,
    duplicate_rules,
) -> DataFrame:
    """Run every rule whose table and columns exist; one row per check.

    Each table is scanned once for all its rules. A row gives one entry to
    count for its null and range rules, and one per key rule with its key;
    a parent table gives its keys to the rules that refer to it. All entries
    meet in one grouping, combined before the shuffle. Only references between
    columns of different types are compared by a join of their own.
    """
    checks, entries, joined = [], {}, []
    width = max([len([r for r in (*null_rules, *range_rules) if r[0] == t]) for t in tables], default=0)

    def entry(table: str, group: int, key: list[Column], own: bool = True, fails=()) -> None:
        counts = [c.cast("int") for c in fails] + [F.lit(0)] * (width - len(fails))
        entries.setdefault(table, []).append(
            F.struct(
                F.lit(group).alias("_group"),
                F.array(*key).cast("array<string>").alias("_key"),
                F.lit(int(own)).alias("_rows"),
                F.lit(int(not own)).alias("_parents"),
                *[c.alias(f"_failed_{i}") for i, c in enumerate(counts)],
            )
        )

    group = 0
    for table in dict.fromkeys(r[0] for r in (*null_rules, *range_rules)):
        if table not in tables:
            continue
        rules = _column_rules(
            tables[table], [c for t, c in null_rules if t == table], [r[1:] for r in range_rules if r[0] == table]
        )
        if rules:
            entry(table, group, [], fails=[fails for _, _, fails in rules])
            checks += [(group, i + 3, table, kind, col) for i, (kind, col, _) in enumerate(rules)]
            group += 1
    for child, ck, parent, pk in referential_rules:
        if not (child in tables and parent in tables and ck in tables[child].columns and pk in tables[parent].columns):
            continue
        if tables[child].schema[ck].dataType != tables[parent].schema[pk].dataType:
            joined.append(check_referential(tables[child], tables[parent], ck, pk, child))
            continue
        entry(child, group, [_key_text(tables[child], ck)])
        entry(parent, group, [_key_text(tables[parent], pk)], own=False)
        checks.append((group, 1, child, "referential", ck))
        group += 1
    for table, keys in duplicate_rules:
        if table in tables and all(k in tables[table].columns for k in keys):
            entry(table, group, [_key_text(tables[table], k) for k in keys])
            checks.append((group, 2, table, "duplicate", ",".join(keys)))
            group += 1
    if not checks:
        return union_results(joined)

    rows = reduce(lambda a, b: a.unionByName(b), [tables[t].select(F.inline(F.array(*e))) for t, e in entries.items()])
    failed = [f"_failed_{i}" for i in range(width)]
    per_key = rows.groupBy("_group", "_key").agg(*[F.sum(c).alias(c) for c in ("_rows", "_parents", *failed)])
    orphan = (F.col("_rows") > 0) & (F.col("_parents") == 0) & F.get("_key", F.lit(0)).isNotNull()
    counts = [F.count_if(orphan), F.sum(F.col("_rows") - 1), *[F.sum(c) for c in failed]]
    totals = per_key.groupBy("_group").agg(F.sum("_rows").alias("_total"), F.array(*counts).alias("_counts"))
    columns = ["_of", "_slot", "table_name", "check_type", "column_name"]
    listed = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, check)]) for check in checks])
    results = rows.sparkSession.range(1).select(F.inline(listed)).join(totals, F.col("_of") == F.col("_group"), "left")
    count = F.coalesce(F.element_at("_counts", F.col("_slot")), F.lit(0)).cast("long")  # empty tables have no entries
    results = results.select(
        "table_name",
        "check_type",
        "column_name",
        (count == 0).alias("passed"),
        count.alias("failed_count"),
        F.coalesce("_total", F.lit(0)).cast("long").alias("total_rows"),
    )
    return union_results([results, *joined])


def summarize(results: DataFrame) -> DataFrame:
    """Checks run, passed and failed."""
    return results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed"),
    ).select("total_checks", "passed", (F.col("total_checks") - F.col("passed")).alias("failed"))


def report_document(results: DataFrame, run_date: str) -> DataFrame:
    """One row holding the whole report: run date, every result and the summary.
    The number of results is the number of rules, not of data rows."""
    summary = summarize(results)
    packed = results.agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in RESULT_COLUMNS]))).alias("results")
    )
    doc = _one_row_join(packed, summary)
    return doc.select(
        F.lit(run_date).alias("run_date"),
        "results",
        F.struct("total_checks", "passed", "failed").alias("summary"),
    )


def _screen(df: DataFrame, key: str, rules: list[tuple[str, Column]], marks: list[tuple[DataFrame, Column]] = ()) -> DataFrame:
    """Distinct rows of ``df`` (lineage aside) with ``broken_rules``, the
    names of the rules each breaks, and ``quarantined``, whether there are
    any. A ``key`` that several different rows share breaks a rule of its
    own. ``marks`` are (table, condition) pairs joined before the rules."""
    rows = drop_exact_duplicates(df, data_columns(df))
    shared = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    shared = shared.select(F.col(key).alias("_shared"), F.lit(True).alias("_is_shared"))
    out = rows.join(shared, F.col(key).eqNullSafe(F.col("_shared")), "left")
    for table, condition in marks:
        out = out.join(table, condition, "left")
    rules = [*rules, (f"shared_{key}", F.col("_is_shared"))]
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))
    return out.select(*df.columns, names.alias("broken_rules")).withColumn("quarantined", F.size("broken_rules") > 0)


def screen_appearances(appearances: DataFrame, players: DataFrame) -> DataFrame:
    """Appearances with the trust rules each breaks: no player or game id,
    negative minutes or goals, an unknown player, an id on different rows."""
    known = players.where(F.col("player_id").isNotNull()).select(F.col("player_id").alias("_player")).distinct()
    rules = [
        ("null_player_id", F.col("player_id").isNull()),
        ("null_game_id", F.col("game_id").isNull()),
        ("negative_minutes", F.col("minutes_played") < 0),
        ("negative_goals", F.col("goals") < 0),
        ("orphan_player", F.col("player_id").isNotNull() & F.col("_player").isNull()),
    ]
    return _screen(appearances, "appearance_id", rules, [(known, F.col("player_id") == F.col("_player"))])


def screen_games(games: DataFrame) -> DataFrame:
    """Games with the trust rules each breaks: no id, an id on different rows."""
    return _screen(games, "game_id", [("null_game_id", F.col("game_id").isNull())])


def rule_violations(
    appearances: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Raw appearance rows breaking a default rule, one row per row and rule.

    Rules: null_player_id, null_game_id, negative_minutes, negative_goals,
    orphan_player (player id absent from players) and duplicate_appearance_id
    (the id is on more than one row). Keys are aggregated before they are
    joined back, so a hot key is one row on the small side.
    """
    cols = appearances.columns
    dup_ids = (
        appearances.groupBy("appearance_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col("appearance_id").alias("_dup_id"), F.lit(True).alias("_dup"))
    )
    known = players.where(F.col("player_id").isNotNull()).select(F.col("player_id").alias("_pk")).distinct()
    known = known.withColumn("_known", F.lit(True))
    df = appearances.join(dup_ids, appearances["appearance_id"].eqNullSafe(dup_ids["_dup_id"]), "left")
    df = df.join(known, df["player_id"] == known["_pk"], "left")
    rules = [
        ("null_player_id", F.col("player_id").isNull()),
        ("null_game_id", F.col("game_id").isNull()),
        ("negative_minutes", F.col("minutes_played") < 0),
        ("negative_goals", F.col("goals") < 0),
        ("orphan_player", F.col("player_id").isNotNull() & F.col("_known").isNull()),
        ("duplicate_appearance_id", F.col("_dup").isNotNull()),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return df.select(*cols, F.explode(broken).alias("rule"))
