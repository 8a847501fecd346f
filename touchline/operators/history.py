"""Type 2 slowly changing history.

A versioned table carries ``effective_date``, ``end_date`` and
``is_current``; a version is valid on ``[effective_date, end_date)``.
Tracked columns are compared null-safely (null to null is no change), so
re-applying a snapshot changes nothing.

Two ways to apply incoming rows:

* :func:`scd2_merge` applies one snapshot: a full outer join of the current
  versions with the incoming rows, emitting one or two versions per key.
* :func:`scd2_replay` applies many dated snapshots at once: the rows of each
  key are ordered by date and a row opens a version exactly when its tracked
  values differ from the row before it, which is the current version at that
  time. It costs one shuffle on the key however many days are applied.

:func:`scd2_restate` corrects a history when snapshots arrive after later ones
have been applied; :func:`version_changes` lists what a correction moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


VERSION_COLUMNS = ["effective_date", "end_date", "is_current"]


def _date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def stamp_first_load(df: DataFrame, as_of) -> DataFrame:
    """Every row becomes a current version valid from ``as_of``."""
    return df.withColumns(
        {
            "effective_date": _date(as_of),
            "end_date": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )


def adopt_unversioned(history: DataFrame, as_of) -> DataFrame:
    """Stamp a table without version columns as current since ``as_of``;
    a versioned table is returned as it is."""
    if "effective_date" in history.columns:
        return history
    return stamp_first_load(history, as_of)


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def one_row_per_key(incoming: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """One incoming row per key: the greatest ``order_by`` tuple wins. Without
    ``order_by`` a key on two different rows fails the job when it runs."""
    if order_by:
        # a partial aggregation: each task keeps its best row per key
        cols = incoming.columns
        best = incoming.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order_by])).alias("_best")
        )
        return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])
    distinct = incoming.dropDuplicates()
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    guarded = F.when(n > 1, F.raise_error(F.lit("incoming rows repeat a key with different values"))).otherwise(
        F.col(keys[0])
    )
    # The check rides on a key column so that it cannot be pruned away.
    return distinct.withColumn(keys[0], guarded)


def _align_history(history: DataFrame, incoming: DataFrame):
    """Give a versioned table and incoming rows the same data columns: the
    history's, then incoming extras (null on older versions), typed as the
    history types them."""
    hist_cols = [c for c in history.columns if c not in VERSION_COLUMNS]
    extra = [c for c in incoming.columns if c not in hist_cols and c not in VERSION_COLUMNS]
    data_cols = hist_cols + extra
    types = {f.name: f.dataType for f in history.schema.fields}
    types.update({f.name: f.dataType for f in incoming.schema.fields if f.name in extra})
    hist = history.select(
        *[F.col(c) if c in history.columns else F.lit(None).cast(types[c]).alias(c) for c in data_cols],
        *VERSION_COLUMNS,
    )
    inc = incoming.select(
        *[
            (F.col(c).try_cast(types[c]) if c in incoming.columns else F.lit(None).cast(types[c])).alias(c)
            for c in data_cols
        ]
    )
    return hist, inc, data_cols


def detect_changes(current: DataFrame, incoming: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """Each incoming key with ``change`` = new, changed or unchanged."""
    cur = current.select(*keys, *[F.col(c).alias(f"_c_{c}") for c in tracked], F.lit(True).alias("_seen"))
    inc = incoming.select(*keys, *tracked)
    j = inc.join(cur, keys, "left")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    change = F.when(F.col("_seen").isNull(), "new").when(changed, "changed").otherwise("unchanged")
    return j.select(*keys, change.alias("change"))


def scd2_merge(
    history: DataFrame | None,
    incoming: DataFrame,
    keys: list[str],
    tracked: list[str],
    as_of,
    order_by: list[str] | None = None,
) -> DataFrame:
    """Merge one snapshot into a versioned table.

    New keys are inserted; keys whose tracked values changed get their
    current version closed on ``as_of`` and the incoming row inserted;
    untracked changes are discarded; keys absent from the snapshot and closed
    versions are untouched. Incoming columns the history lacks are added.
    """
    incoming = one_row_per_key(incoming, keys, order_by)
    if history is None:
        return stamp_first_load(incoming, as_of)
    history = adopt_unversioned(history, as_of)
    hist, inc_typed, data_cols = _align_history(history, incoming)
    out_cols = data_cols + VERSION_COLUMNS

    closed = hist.where(~F.col("is_current"))
    cur = hist.where(F.col("is_current"))
    c = cur.select(*[F.col(x).alias(f"_c_{x}") for x in out_cols], F.lit(True).alias("_has_cur"))
    n = inc_typed.select(*[F.col(x).alias(f"_n_{x}") for x in data_cols], F.lit(True).alias("_has_new"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"_c_{k}").eqNullSafe(F.col(f"_n_{k}"))
    j = c.join(n, cond, "full")
    changed = F.lit(False)
    for t in tracked:
        changed = changed | ~F.col(f"_c_{t}").eqNullSafe(F.col(f"_n_{t}"))
    has_cur, has_new = F.col("_has_cur").isNotNull(), F.col("_has_new").isNotNull()
    d = _date(as_of)
    cur_kept = F.struct(*[F.col(f"_c_{x}").alias(x) for x in out_cols])
    cur_closed = F.struct(
        *[F.col(f"_c_{x}").alias(x) for x in data_cols],
        F.col("_c_effective_date").alias("effective_date"),
        d.alias("end_date"),
        F.lit(False).alias("is_current"),
    )
    inserted = F.struct(
        *[F.col(f"_n_{x}").alias(x) for x in data_cols],
        d.alias("effective_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"),
    )
    versions = (
        F.when(has_cur & has_new & changed, F.array(cur_closed, inserted))
        .when(has_cur, F.array(cur_kept))
        .otherwise(F.array(inserted))
    )
    merged = j.select(F.inline(versions))
    return closed.select(*out_cols).unionByName(merged.select(*out_cols))


def scd2_replay(
    history: DataFrame,
    batches: DataFrame,
    keys: list[str],
    tracked: list[str],
    date_column: str,
) -> DataFrame:
    """Apply dated snapshots (at most one row per key and date) in date order.

    ``history`` must be versioned. For each key its current version and its
    incoming rows are ordered by date (the stored version first on a tie);
    an incoming row opens a version when it is the key's first row or its
    tracked values differ from the previous row. Each version ends where the
    next one starts. Closed versions pass through untouched, and incoming
    rows dated before a key's current version are ignored, so applying the
    same snapshots again changes nothing.
    """
    at = batches[date_column].cast("date")
    hist_data, inc_data, data_cols = _align_history(history, batches.withColumn("_at", at).drop(date_column))
    data_cols = [c for c in data_cols if c != "_at"]
    closed = hist_data.where(~F.col("is_current")).select(*data_cols, *VERSION_COLUMNS)
    cur = hist_data.where(F.col("is_current")).select(
        *data_cols, F.col("effective_date").alias("_at"), F.lit(0).alias("_src")
    )
    inc = inc_data.select(*data_cols, F.col("_at").cast("date").alias("_at"), F.lit(1).alias("_src"))
    rows = cur.unionByName(inc)
    # rows dated before a key's current version are already history
    since = F.max(F.when(F.col("_src") == 0, F.col("_at"))).over(Window.partitionBy(*keys))
    rows = rows.withColumn("_since", since)
    rows = rows.where((F.col("_src") == 0) | F.col("_since").isNull() | (F.col("_at") >= F.col("_since")))
    rows = rows.drop("_since")
    w = Window.partitionBy(*keys).orderBy("_at", "_src")
    first = F.lag(F.lit(1)).over(w).isNull()
    changed = F.lit(False)
    for t in tracked:
        changed = changed | ~F.col(t).eqNullSafe(F.lag(F.col(t)).over(w))
    opens = rows.withColumn("_opens", (F.col("_src") == 0) | first | changed).where("_opens")
    nxt = F.lead(F.col("_at")).over(w)
    versions = opens.select(
        *data_cols,
        F.col("_at").alias("effective_date"),
        nxt.alias("end_date"),
        nxt.isNull().alias("is_current"),
    )
    return closed.unionByName(versions)


def _same_key(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & a[k].eqNullSafe(b[f"_of_{k}"])
    return cond


def scd2_restate(
    history: DataFrame,
    batches: DataFrame,
    late: DataFrame,
    keys: list[str],
    tracked: list[str],
    date_column: str,
) -> DataFrame:
    """Correct a history for dated snapshots that came too late.

    A version says when values changed, not on which days they were seen, so
    what a late row means for the days after it follows from ``batches``: all
    snapshots received so far, the late ones included, at most one row per
    key and date. ``late`` holds the late rows (only keys and date are used).

    Versions from before a key's first late day stay. The one valid on that
    day is open again, and the key's snapshots are replayed from there. Other
    keys pass through. The result is that of :func:`scd2_replay` over all
    snapshots in date order, whatever order they came in, so the same late
    rows can be applied again. Snapshots must be younger than the rows the
    history started from.
    """
    day = late[date_column].cast("date")
    first = late.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(F.min(day).alias("_late_from"))
    of = [c for c in first.columns if c != "_late_from"]

    marked = history.join(first, _same_key(history, first, keys), "left").drop(*of)
    untouched = marked.where(F.col("_late_from").isNull()).drop("_late_from")
    earlier = marked.where(F.col("effective_date") < F.col("_late_from"))
    reopened = F.col("end_date").isNull() | (F.col("end_date") >= F.col("_late_from"))
    earlier = earlier.withColumns(
        {"end_date": F.when(~reopened, F.col("end_date")), "is_current": reopened}
    ).drop("_late_from")

    since = batches.join(first, _same_key(batches, first, keys) & (batches[date_column].cast("date") >= F.col("_late_from")))
    replayed = scd2_replay(earlier, since.drop(*of, "_late_from"), keys, tracked, date_column)
    return untouched.unionByName(replayed, allowMissingColumns=True)


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that only one of two histories holds, null equal to null:
    ``change`` (added if only ``after`` has it, else removed) and its columns."""
    cols = after.columns
    sides = before.select(*cols, F.lit(-1).alias("_side")).unionByName(after.select(*cols, F.lit(1).alias("_side")))
    held = sides.groupBy(*cols).agg(F.min("_side").alias("_min"), F.max("_side").alias("_max"))
    change = F.when(F.col("_max") > 0, "added").otherwise("removed")
    return held.where(F.col("_min") == F.col("_max")).select(change.alias("change"), *cols)


def change_events(history: DataFrame, keys: list[str], column: str, order: str = "effective_date") -> DataFrame:
    """Versions (other than a key's first) whose ``column`` differs from the
    previous version's, with the value before and after."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(F.col(column)).over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    df = history.select(*keys, F.col(order), F.col(column), prev.alias("_prev"), has_prev.alias("_has_prev"))
    return df.where(F.col("_has_prev") & ~F.col(column).eqNullSafe(F.col("_prev"))).select(
        *keys, F.col(order), F.col("_prev").alias("from"), F.col(column).alias("to")
    )


def as_of_lookup(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    date_column: str,
    value: str,
    alias: str,
) -> DataFrame:
    """Attach to each fact row the ``value`` of the version of its key valid
    on the fact's date (null when none is). Versions of a key never overlap,
    so each fact row matches at most one version."""
    h = history.select(
        F.col(key).alias("_hk"),
        F.col("effective_date").alias("_from"),
        F.col("end_date").alias("_to"),
        F.col(value).alias(alias),
    )
    d = facts[date_column]
    cond = (facts[key] == h["_hk"]) & (h["_from"] <= d) & (h["_to"].isNull() | (h["_to"] > d))
    return facts.join(h, cond, "left").drop("_hk", "_from", "_to")


def apply_history_policy(
    table_name: str,
    history: DataFrame | None,
    incoming: DataFrame,
    as_of,
    policies: dict[str, tuple[list[str], list[str]]],
    order_by: list[str] | None = None,
) -> DataFrame:
    """Keep history of a table as its policy says: tables with a policy
    ``(keys, tracked)`` get a type 2 merge; any other table is replaced by
    the incoming snapshot."""
    if table_name not in policies:
        return incoming
    keys, tracked = policies[table_name]
    return scd2_merge(history, incoming, keys, tracked, as_of, order_by=order_by)
