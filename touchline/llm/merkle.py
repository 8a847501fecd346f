"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one hash tree per group, and the groups' roots the
leaves of a last tree above them. Whoever holds a row, its proof and the root
can tell whether the row is what the manifest was made from.

Proofs come from pointer jumping. A node holds the siblings on the way to one
of its ancestors, at first to its parent. Joining the nodes to their ancestors
and appending what these hold doubles the distance, so that a tree of any
height needs about log2(height) joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrow_text import stored

#: About how many leaves the lower levels of a tree are built from at a time.
BLOCK_LEAVES = 256


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values in order: ``-`` for a null, else the length
    of its text in bytes, a colon and the text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def up(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(_text(step["before"]), digest, _text(step["after"])), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_text(s["before"]), _text(s["after"]))), ""), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(digests: Column, start, length) -> Column:
    return F.array_join(F.slice(digests, start, length), "")


def _siblings(digests: Column, index: Column, fan_out: int) -> Column:
    """What stands before and after a node among its parent's children."""
    place = index % fan_out
    return F.struct(
        F.unhex(_joined(digests, index - place + 1, place)).alias("before"),
        F.unhex(_joined(digests, index + 2, fan_out - 1 - place)).alias("after"),
    )


def _ranked(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``pos``, a row's place in its group from 0, and ``size``, the
    group's rows. Rows are sorted across all tasks, so no group has to fit one."""
    rows = leaves.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # row numbers hold for the tasks that ran, so they are stored before they are used
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "manifest")
    task = F.shiftright("row", 33).alias("task")
    parts = rows.groupBy(group, task).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    # a row per task and group in it
    window = Window.partitionBy(group)
    before = F.sum("n").over(window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        group, "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(window).alias("size")
    )
    parts = stored(parts, "manifest")  # of known size, so that Spark can tell whether to broadcast it
    return (
        rows.withColumn("task", task)
        .join(parts, [group, "task"])
        .withColumn("pos", F.col("row") + F.col("shift"))
        .drop("row", "task", "shift")
    )


def _blocks(nodes: DataFrame, group: str, fan_out: int, height: int) -> DataFrame:
    """Nodes of one level (``pos``, ``digest``, and the ``size`` of the level)
    in runs of ``fan_out ** height``, with the levels above each run up to
    that height, or to the root where that comes first."""
    width = fan_out**height
    steps = sum((F.col("size") > fan_out**k).cast("int") for k in range(height))
    members = [c for c in nodes.columns if c not in (group, "size", "pos")]
    runs = nodes.groupBy(group, "size", F.floor(F.col("pos") / width).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("pos", *members))).alias("rows")
    )

    def parents(levels: Column, _: Column) -> Column:
        children = F.element_at(levels, -1)
        heads = F.sequence(F.lit(1), F.size(children), F.lit(fan_out))
        return F.concat(levels, F.array(F.transform(heads, lambda i: F.sha2(_joined(children, i, fan_out), 256))))

    levels = F.aggregate(
        F.slice(F.sequence(F.lit(0), steps), F.lit(2), steps),
        F.array(F.transform("rows", lambda r: r["digest"])),
        parents,
    )
    return runs.withColumn("levels", levels)


def _nodes(blocks: DataFrame, group: str, fan_out: int, height: int, base: int) -> DataFrame:
    """Every node of the blocks but the roots and, at the bottom, the leaves:
    its ``level``, ``pos`` in it, and ``path``, the step to its parent."""
    level, digests = F.col("level"), F.col("digests")
    return (
        blocks.select(group, "block", F.posexplode("levels").alias("level", "digests"))
        .where((level >= (0 if base else 1)) & (level < height) & ((F.col("block") > 0) | (F.size(digests) > 1)))
        .withColumn("first", F.col("block") * F.element_at(F.array(*[F.lit(fan_out ** (height - k)) for k in range(height)]), level + 1))
        .select(
            group,
            (level + base).alias("level"),
            "first",
            F.posexplode(F.transform(digests, lambda _, i: F.array(_siblings(digests, i, fan_out)))).alias("at", "path"),
        )
        .select(group, "level", (F.col("first") + F.col("at")).alias("pos"), "path")
    )


def _climb(leaves: DataFrame, nodes: DataFrame, group: str, fan_out: int, height: int) -> DataFrame:
    """Lengthen the leaves' paths from one step to the whole way.

    When paths have ``reach`` steps, only levels at multiples of it are still
    needed: a leaf goes on at level ``reach``, a node that many levels above."""
    reach = 1
    while reach < height:
        nodes = stored(nodes, "manifest")
        nearer = F.col("level") % (2 * reach) == 0
        ahead = nodes.where(~nearer).select(
            group,
            (F.col("level") - reach).alias("level"),
            F.col("pos").alias("ancestor"),
            F.col("path").alias("more"),
        )
        ancestor = F.floor(F.col("pos") / fan_out**reach).alias("ancestor")
        path = F.concat("path", F.coalesce("more", F.array())).alias("path")

        def jump(rows: DataFrame, keys: list[str], ahead: DataFrame) -> DataFrame:
            other = [c for c in rows.columns if c != "path"]
            return rows.select("*", ancestor).join(ahead, [*keys, "ancestor"], "left").select(*other, path)

        leaves = jump(leaves, [group], ahead.where("level = 0").drop("level"))
        nodes = jump(nodes.where(nearer), [group, "level"], ahead)
        reach *= 2
    return leaves


def _trees(leaves: DataFrame, group: str, order: list[str], fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Builds a tree over ``digest`` per group. Returns the leaves with their
    ``path`` to the group's root, and the roots as ``group, digest``."""
    height = max(k for k in range(1, 9) if k == 1 or fan_out**k <= BLOCK_LEAVES)
    width = fan_out**height
    rows = _ranked(leaves, group, order)
    most = rows.agg(F.max("size")).first()[0] or 0
    blocks = stored(_blocks(rows, group, fan_out, height), "manifest")
    digests = F.element_at("levels", 1)
    step = F.when(F.col("size") > 1, F.array(_siblings(F.col("digests"), F.col("at"), fan_out))).otherwise(F.array())
    placed = (
        blocks.select(group, "size", digests.alias("digests"), F.posexplode("rows").alias("at", "row"))
        .select(group, "row.*", step.alias("path"))
    )
    top, roots, nodes, base = F.element_at(F.element_at("levels", -1), 1).alias("digest"), [], [], 0
    while True:
        roots.append(blocks.where(F.col("size") <= width).select(group, top))
        nodes.append(_nodes(blocks, group, fan_out, height, base))
        base += height
        if most <= width:
            break
        above = blocks.where(F.col("size") > width).select(
            group, F.ceil(F.col("size") / width).alias("size"), F.col("block").alias("pos"), top
        )
        most = -(-most // width)
        blocks = stored(_blocks(above, group, fan_out, height), "manifest")
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    return _climb(placed, union(nodes), group, fan_out, base), union(roots)


def manifest(
    leaves: DataFrame, group_col: str, id_col: str, leaf_col: str, keep: tuple[str, ...] = (), fan_out: int = 2
) -> DataFrame:
    """Proofs of every row: ``id_col``, ``leaf_col`` and the columns in
    ``keep``, then ``subroot`` (of the row's group), ``root`` and ``proof``.

    ``leaf_col`` holds the rows' digests (see ``record_digest``). The leaves of
    a group stand in ascending order of ``id_col``, then of the digest, so
    repeated rows have places of their own. Every ``fan_out`` neighbours become
    the digest of their digests, level by level, until one is left. The groups'
    roots, ordered by the group's text with null first, are joined likewise. A
    proof has a step per level with the digests before and after the node that
    the step starts from; ``fold`` turns leaf and proof into the root. A lone
    leaf is its own root. An empty table has no rows.
    """
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("group"),
        F.col(id_col).alias("id"),
        F.col(leaf_col).alias("digest"),
        F.struct(F.lit(0).alias("none"), *keep).alias("kept"),
    )
    rows, subroots = _trees(rows, "group", ["id", "digest"], fan_out)
    subroots = stored(subroots.select(F.lit(0).alias("all"), F.col("group").alias("name"), "digest"), "manifest")
    groups, root = _trees(subroots, "all", ["name"], fan_out)
    groups = groups.join(root.withColumnRenamed("digest", "root"), "all").select(
        F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", F.col("path").alias("last")
    )
    return rows.join(stored(groups, "manifest"), "group").select(
        F.col("id").alias(id_col),
        F.col("digest").alias(leaf_col),
        *[F.col("kept")[c].alias(c) for c in keep],
        "subroot",
        "root",
        F.concat("path", "last").alias("proof"),
    )
