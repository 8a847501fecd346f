"""Windows of fixed width that occur more than once in a corpus.

Every window gets an anchor that depends on its content alone, so equal
windows have equal anchors wherever they stand. Consecutive windows with one
anchor form a segment, and only segments travel: a small row each, dealt out by
anchor. Segments that are equal as a whole are settled there. Only where one
anchor stands in different segments is their content fetched and compared,
by the method of the calling operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import stored

_SEGMENT = ("anchor", "digest", "id", "key", "start", "count")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, key, text``: the key tells rows with equal or null ids apart by
    their text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text, F.col(id_col)).alias("key"), text.alias("text"))


def equal_runs(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every run of equal values within a row."""
    if not len(values):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    heads = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (row[1:] != row[:-1])]))
    return heads, np.diff(np.append(heads, len(values)))


def _settle(anchor: np.ndarray, digest: np.ndarray, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by anchor and digest, at most two of each: which are
    repeated as a whole, and which have to be compared."""
    new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
    new_block = new_anchor | np.concatenate([[True], digest[1:] != digest[:-1]])
    block = np.cumsum(new_block) - 1
    group = np.cumsum(new_anchor) - 1
    twice = (np.bincount(block) > 1)[block]
    mixed = (np.bincount(group[new_block]) > 1)[group]
    return twice & ~new_block if keep_first else twice, mixed & new_block


def _classify(keep_first: bool):
    """Task function over segments sorted by anchor, digest, id and start. A
    third and later copy of a segment is settled at once, so what is held of
    an anchor doesn't grow with the copies of one passage."""

    def out(rows: pa.Table, repeated: np.ndarray, ask: np.ndarray):
        rows = rows.drop_columns(["digest"]).append_column("repeated", pa.array(repeated))
        return rows.append_column("ask", pa.array(ask)).filter(pa.array(repeated | ask)).to_batches()

    def settled(rows: pa.Table):
        return out(rows, *_settle(rows["anchor"].to_numpy(), rows["digest"].to_numpy(), keep_first))

    def run(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            if not rows.num_rows:
                continue
            anchor = rows["anchor"].to_numpy()
            heads, lengths = equal_runs(rows["digest"].to_numpy(), anchor)
            later = np.arange(len(anchor)) - np.repeat(heads, lengths) > 1
            if later.any():
                yield from out(rows.filter(pa.array(later)), np.ones(later.sum(), dtype=bool), np.zeros(later.sum(), dtype=bool))
                rows, anchor = rows.filter(pa.array(~later)), anchor[~later]
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield from settled(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None:
            yield from settled(held)

    return run


def repeated_windows(
    texts: DataFrame,
    segments: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    contents: Callable[[str, list[tuple[int, int]]], list[bytes]],
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    keep_first: bool,
) -> DataFrame:
    """Runs of repeated windows: ``id, key, start, count``.

    ``texts`` comes from ``keyed``. ``segments`` turns its batches into rows of
    ``anchor, digest, id, key, start, count``; ``contents`` cuts what has to be
    compared out of a text; ``compare`` gets those rows sorted by anchor, id
    and start and returns repeated runs. With ``keep_first`` the earliest
    occurrence (by id, then start) doesn't count as repeated.
    """
    kind = texts.schema["id"].dataType.simpleString()
    place = f"id {kind}, key bigint, start bigint, count bigint"
    found = (
        texts.mapInArrow(segments, f"anchor bigint, digest bigint, {place}")
        .repartition("anchor")
        .sortWithinPartitions(*_SEGMENT[:3], "start", "key")
        .mapInArrow(_classify(keep_first), f"anchor bigint, {place}, repeated boolean, ask boolean")
    )
    found = stored(found, "repeats")
    asked = found.where("ask").groupBy("id", "key")
    asked = asked.agg(F.collect_list(F.struct("start", "count", "anchor", "repeated")).alias("asked"))
    both = asked.select(F.col("id").alias("asked_id"), F.col("key").alias("asked_key"), "asked")

    def cut(batches):
        for batch in batches:
            rows = {n: [] for n in ("anchor", "id", "key", "start", "count", "repeated", "content")}
            for name, key, text, parts in zip(*(batch.column(c).to_pylist() for c in ("id", "key", "text", "asked"))):
                parts = {(p["start"], p["count"]): p for p in parts}  # equal rows ask once
                for part, content in zip(parts.values(), contents(text, list(parts))):
                    for field in ("anchor", "start", "count", "repeated"):
                        rows[field].append(part[field])
                    rows["id"].append(name)
                    rows["key"].append(key)
                    rows["content"].append(content)
            types = [pa.int64(), batch.schema.field("id").type, pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))

    compared = (
        texts.join(both, texts.id.eqNullSafe(both.asked_id) & (texts.key == both.asked_key))
        .select("id", "key", "text", "asked")
        .mapInArrow(cut, f"anchor bigint, {place}, repeated boolean, content binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id", "start", "key")
        .mapInArrow(compare, place)
    )
    return found.where("repeated").select("id", "key", "start", "count").unionByName(compared)


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``id, text, runs``: every text with its repeated runs (null if none)."""
    by_text = runs.groupBy(F.col("id").alias("run_id"), F.col("key").alias("run_key"))
    by_text = by_text.agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    same = texts.id.eqNullSafe(by_text.run_id) & (texts.key == by_text.run_key)
    return texts.join(by_text, same, "left").select("id", "text", "runs")


def covered(runs, width: int, length: int) -> np.ndarray:
    """Start and end of the maximal stretches covered by windows that start in
    ``runs``; touching stretches are one."""
    if not runs:
        return np.zeros((0, 2), dtype=np.int64)
    marks = np.zeros(length + 1, dtype=np.int64)
    starts = np.array([r["start"] for r in runs], dtype=np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + np.array([r["count"] for r in runs], dtype=np.int64) - 1 + width, -1)
    inside = np.concatenate([[0], np.cumsum(marks[:-1]) > 0, [0]]).astype(np.int8)
    return np.flatnonzero(np.diff(inside)).reshape(-1, 2)
