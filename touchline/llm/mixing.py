"""Choose documents so that a corpus follows target weights over a tree.

The tree's levels are columns, such as domain, language and source. A token
budget enters at the root and is shared out among the children of each node by
weight. A child that can't use its share takes what it has, and the rest goes
to its siblings; since a node never gets more than its own leaves can supply,
a shortage reaches other branches only once the whole branch is exhausted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrow_text import stored

HASH_RANGES = 4096


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children (columns ``weight``
    and ``supply``): those whose supply is small for their weight are filled
    up first, and the others share the remainder by weight."""
    ratio = F.col("supply") / F.col("weight")
    up = Window.partitionBy(*parent).orderBy(ratio, F.col("node")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parent)
    nodes = nodes.where("weight > 0 and supply > 0")
    left = F.col("budget") - F.coalesce(F.sum("supply").over(up), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(up), F.lit(0.0))
    level = nodes.withColumn("ratio", ratio).withColumn("level", left / open_weight)
    # the first child that its share doesn't fill sets the level for all after it
    settled = level.withColumn("cut", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(whole))
    return settled.withColumn(
        "budget",
        F.when(F.col("cut").isNull() | (F.col("ratio") <= F.col("level")), F.col("supply")).otherwise(
            F.col("weight") * F.col("cut")
        ),
    )


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[str, dict[str, float] | None], budget: float) -> DataFrame:
    """Token budget of every leaf. ``supply`` has the level columns and
    ``supply``; ``weights`` gives, per level, the weight of a value among its
    siblings (1 where none is given, 0 to leave it out), or None if siblings
    are to share in proportion to their column ``size``."""
    nodes = None
    above: list[str] = []
    for level in levels:
        if weights.get(level, {}) is None:
            weight = F.sum("size").cast("double")
        else:
            given = weights.get(level) or {"": 1.0}
            table = F.create_map(*[F.lit(v) for k, w in given.items() for v in (k, float(w))])
            weight = F.coalesce(table[F.col(level)], F.lit(1.0))
        children = supply.groupBy(*above, level).agg(
            F.sum("supply").cast("double").alias("supply"), weight.alias("weight")
        )
        joined = children.join(nodes, above) if above else children.withColumn("budget", F.lit(float(budget)))
        shared = _share_out(joined.withColumn("node", F.col(level)), above or [F.lit(0)])
        above.append(level)
        nodes = shared.select(*above, "budget")
    return nodes


def _keeping_budget(sizes: DataFrame, levels: list[str], weights: dict[str, dict[str, float] | None], max_epochs: int) -> float:
    """The budget that loses the least text to the weights: enough to take
    every document once, but no more than the shortest leaf can follow in
    ``max_epochs`` of its documents, and never less than all tokens."""
    # nodes that can supply any budget get their exact shares of one token
    ample = sizes.select(*levels, "size", F.when(F.col("size") > 0, 1.0).otherwise(0.0).alias("supply"))
    shares = leaf_budgets(ample, levels, weights, 1.0).withColumnRenamed("budget", "share")
    at_share = F.col("size") / F.col("share")
    found = sizes.join(shares, levels).agg(F.sum("size"), F.max(at_share), F.min(at_share)).first()
    total, all_once, shortest = (float(v or 0) for v in found)
    return max(total, min(all_once, shortest * max_epochs))


def mix_documents(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float] | None] | None = None,
    budget_share: float | None = 0.5,
    max_epochs: int = 4,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How often each document is taken: the id, the level columns,
    ``n_tokens`` and ``copies`` (0 for documents left out).

    ``levels`` names the tree's levels from the root down, each with the
    expression that places a row (a null value is the leaf ``unknown``). The
    budget is ``budget_share`` of all tokens (words between ASCII white space);
    with None it follows from the data: at least all tokens of the leaves that
    have a weight, and more where further epochs of short leaves let the others
    keep more of their documents at the target weights.
    A leaf's documents are put in a seeded random order, anew for each epoch,
    and its tokens are taken from the front of those epochs, at most
    ``max_epochs`` of them; a document is taken if its middle is within the budget.
    Null and wordless texts have no tokens and are never taken.

    The place of a document in its leaf's order is the tokens of the hash
    ranges before its own plus those before it in its range, so one source
    with a third of all rows is spread over all tasks.
    """
    names = list(levels)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in levels.items()],
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("n_tokens"),
        ),
        "mixing",
    )
    sizes = rows.groupBy(*names).agg(F.sum("n_tokens").alias("size"))
    if budget_share is None:
        budget = _keeping_budget(sizes, names, weights or {}, max_epochs)
    else:
        budget = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] * budget_share
    supply = sizes.withColumn("supply", F.col("size") * max_epochs)
    budgets = leaf_budgets(supply, names, weights or {}, budget)
    leaves = sizes.join(budgets, names, "left").select(
        *names, "size", F.coalesce("budget", F.lit(0.0)).alias("budget")
    )
    whole = F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size"))).otherwise(0).cast("int")
    leaves = leaves.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * F.col("size"))
    placed = rows.join(leaves, names).withColumn("order", F.xxhash64(F.lit(seed), "whole", "id"))
    placed = placed.withColumn("range", F.pmod("order", F.lit(HASH_RANGES)))
    ranges = placed.groupBy(*names, "range").agg(F.sum("n_tokens").alias("in_range"))
    earlier = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*names, "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*names, "range").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    copies = F.when(F.col("n_tokens") > 0, F.col("whole") + (begins + F.col("n_tokens") / 2 < F.col("rest")).cast("int")).otherwise(0)
    return placed.join(ranges, [*names, "range"]).select(
        F.col("id").alias(id_col), *names, "n_tokens", copies.cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame, levels: dict[str, Column], id_col: str = "doc_id", **options) -> DataFrame:
    """The documents as the mix has them, all columns kept: a row per copy.
    Rows that share an id are taken alike."""
    taken = mix_documents(docs, levels, id_col=id_col, **options).groupBy(F.col(id_col).alias("_taken_id"))
    taken = taken.agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = docs.join(taken, docs[id_col].eqNullSafe(taken["_taken_id"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
