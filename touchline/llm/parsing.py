"""Document fingerprints from locally consistent parsing.

A text is cut into phrases, the phrases into phrases of phrases, and so on.
Where a cut falls is decided by deterministic coin tossing: each symbol is
compared with the one before it, and the place and value of their lowest
differing bit become its label. A few rounds leave labels below six, unequal
side by side, and a phrase starts at every local maximum. The decision looks a
few symbols around only, so equal passages get the same phrases, and by hashing
the same names, wherever they stand. A fingerprint is a min-wise sample of the
names from the second level up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import BYTE_VALUES, RangeHash, mix64, text_bytes, text_slices

LEVELS = (2, 3, 4, 5)
BINS = 64
EMPTY = 0xFFFF


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels of one round of coin tossing. A row's first symbol is compared
    with its own complement."""
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    differ = symbols ^ before
    differ[differ == 0] = 1
    place = np.bitwise_count((differ & (~differ + differ.dtype.type(1))) - differ.dtype.type(1))
    return (place << 1 | ((symbols >> place.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def next_level(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every row, from bytes or lower names. ``starts``
    gives the first symbol of each row and the end of the last one; the same
    is returned for the new level."""
    if not len(names):
        return np.zeros(0, dtype=np.uint64), starts
    # a run of one symbol becomes one symbol, named by it and the run's length
    heads = np.zeros(len(names) + 1, dtype=bool)
    heads[starts] = True
    heads[1:-1] |= names[1:] != names[:-1]
    runs = np.flatnonzero(heads[:-1])
    lengths = np.diff(np.append(runs, len(names)))
    starts = np.searchsorted(runs, starts)
    labels = names[runs]
    symbols = BYTE_VALUES[labels] if labels.dtype == np.uint8 else labels.copy()
    long = np.flatnonzero(lengths > 1)
    symbols[long] = mix64(symbols[long] ^ mix64(lengths[long].astype(np.uint64)))
    first = np.unique(starts[starts < len(runs)])
    for _ in range(3 if labels.dtype == np.uint8 else 4):
        labels = _toss(labels, first)
    cut = np.zeros(len(runs), dtype=bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    cut[first[1:] - 1] = False  # a row's last symbol has no right neighbour
    cut[first] = True
    begins = np.flatnonzero(cut)
    return RangeHash(symbols).of(begins, np.append(begins[1:], len(runs))), np.searchsorted(begins, starts)


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``BINS`` 16-bit values per text: each phrase name falls in a
    bin and the smallest value of a bin is kept. A text too short for phrases
    of the second level is named as a whole; an empty text leaves all empty."""
    data, starts = text_bytes(column)
    least = np.full(len(column) * BINS, EMPTY, dtype=np.uint16)
    names = data
    for level in range(1, max(LEVELS) + 1):
        names, starts = next_level(names, starts)
        if level in LEVELS and len(names):
            mixed = mix64(names ^ np.uint64(level))
            row = np.repeat(np.arange(len(column), dtype=np.int64) * BINS, np.diff(starts))
            value = np.minimum(mixed >> np.uint64(48), np.uint64(EMPTY - 1)).astype(np.uint16)
            np.minimum.at(least, row + (mixed & np.uint64(BINS - 1)).astype(np.int64), value)
    return least.reshape(-1, BINS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrase names that two texts have in common (0 to 1),
    row by row; two empty texts are alike."""
    used = (a != EMPTY) | (b != EMPTY)
    return np.where(used.any(axis=1), ((a == b) & used).sum(axis=1) / np.maximum(1, used.sum(axis=1)), 1.0)


def _hex(rows: np.ndarray) -> list[str]:
    return [r.tobytes().hex() for r in rows.astype(">u2")]


def _edited(text: str, following: str) -> str:
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _in_ranges(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, extra`` in descending order of id (nulls last) within each
    partition, the partitions being ranges of ids. The first document after a
    partition's last is added to it, marked ``extra``; the overall first
    follows the overall last.

    The ranges follow the distribution of the ids, one per shuffle partition,
    so only one id per partition comes to the driver and each text moves once.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranged = rows.select("id").where("id is not null").repartitionByRange(parts, "id")
    highest = ranged.groupBy(F.spark_partition_id()).agg(F.max("id").alias("top")).distinct()
    tops = sorted(r.top for r in highest.select("top").collect())

    @F.arrow_udf("array<int>")
    def ranges_of(ids: pa.Array) -> pa.Array:
        if not tops:
            return pa.array([[0]] * len(ids), pa.list_(pa.int32()))
        known = ids.fill_null(tops[0]).to_numpy(zero_copy_only=False)
        own = np.minimum(np.searchsorted(np.array(tops), known), len(tops) - 1)
        on_top = (np.array(tops)[own] == known) & ids.is_valid().to_numpy(zero_copy_only=False)
        out = [[r, (r + 1) % len(tops)] if t else [r] for r, t in zip(own.tolist(), on_top.tolist())]
        return pa.array(out, pa.list_(pa.int32()))

    placed = rows.select("id", "text", F.posexplode(ranges_of("id")).alias("extra", "part"))
    return (
        placed.repartitionById(max(1, len(tops)), "part")
        .sortWithinPartitions("extra", F.col("id").desc_nulls_last(), F.xxhash64("text"))
        .select("id", "text", "extra")
    )


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and a changed version of it, whose last
    third of code points (rounded down) is replaced by the first as many of the
    next document in descending order of id.

    Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    changed text's and to the next document's fingerprint). A null text is
    empty; rows with equal ids are ordered by their texts.
    """
    schema = (
        "id {}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    rows = _in_ranges(docs, id_col, text_col)

    def compare(ids, texts, kind):
        changed = [_edited(a, b) for a, b in zip(texts, texts[1:])]
        own, edited = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(changed, pa.large_string()))
        columns = [
            pa.array(ids[:-1], kind),
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
            pa.array(_hex(own[:-1]), pa.string()),
            pa.array(_hex(edited), pa.string()),
            pa.array(likeness(own[:-1], edited), pa.float64()),
            pa.array(likeness(own[:-1], own[1:]), pa.float64()),
        ]
        names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches):
        ids, texts, first, closed = [], [], None, False
        for piece in text_slices(batches, "text"):
            kind = piece.schema.field("id").type
            for name, text, extra in zip(*(piece.column(c).to_pylist() for c in ("id", "text", "extra"))):
                if closed:
                    break
                first = text if first is None else first
                closed = bool(extra)
                ids.append(name)
                texts.append(text)
            if len(ids) > 1:
                yield compare(ids, texts, kind)
                ids, texts = ids[-1:], texts[-1:]
        if ids and not closed:
            yield compare([*ids, None], [*texts, first], kind)

    return rows.mapInArrow(run, schema.format(rows.schema["id"].dataType.simpleString())).withColumnRenamed("id", id_col)
