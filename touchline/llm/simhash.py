"""SimHash near-duplicate groups, with candidates pruned by pigeonring filtering.

A fingerprint is cut into five consecutive segments, thought of as a ring. If
two fingerprints differ in at most ``max_bits`` bits, then starting from some
segment every chain of 1, 2, ... segments differs in at most its proportional
share of the budget. With a budget under five bits the first segment of that
chain is equal and the second differs in at most one bit, so one of its halves
is equal too: that is the key on which candidates meet. The longer chains and
then the whole distance are checked on the candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from touchline.llm.arrow_text import stored, text_slices
from touchline.llm.components import connected_components

SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit, width
BLOCK_ROWS = 4096


def _shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b" ".join(words)
    if len(words) <= shingle:
        return np.array([xxh64_intdigest(joined, 42)], dtype=np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    firsts = [0, *(ends[:-shingle] + 1).tolist()]
    return np.array(
        [xxh64_intdigest(joined[a:b], 42) for a, b in zip(firsts, ends[shingle - 1 :].tolist())], dtype=np.uint64
    )


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of one text: a bit is set if over half of the hashes of
    its word shingles (repeats included) have it."""
    hashes = _shingle_hashes(text, shingle)
    if not len(hashes):
        return 0
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for a in range(0, len(lanes), 1 << 16):
        ones += np.unpackbits(lanes[a : a + (1 << 16)], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id_col`` and the signed 64-bit ``fingerprint`` of every row's whole
    text. Words are separated by ASCII white space after lower-casing A-Z; a
    text of fewer words than a shingle counts as one shingle, and a null or
    wordless text has fingerprint 0."""

    def run(batches):
        for piece in text_slices(batches, "text"):
            texts = piece.column("text").cast(pa.binary()).to_pylist()
            codes = np.array([simhash(t or b"", shingle) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.record_batch([piece.column("id"), pa.array(codes)], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def _segment(code: Column, k: int) -> Column:
    first, width = SEGMENTS[k % 5]
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << width) - 1))


def _meeting_keys(code: Column) -> Column:
    keys = []
    for k in range(5):
        head, after, half = _segment(code, k), _segment(code, k + 1), SEGMENTS[(k + 1) % 5][1] // 2
        for part, low in ((0, after.bitwiseAND(F.lit((1 << half) - 1))), (1, F.shiftrightunsigned(after, half))):
            keys.append(F.shiftleft(head, 16) + F.shiftleft(low, 4) + F.lit(2 * k + part))
    return F.array(*keys)


def _chains_hold(difference: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether every chain from segment ``starts`` stays within its share."""
    widths = [np.uint64(((1 << w) - 1) << f) for f, w in SEGMENTS]
    masks = np.array(
        [[np.bitwise_or.reduce([widths[(k + i) % 5] for i in range(n)]) for n in range(1, 6)] for k in range(5)],
        dtype=np.uint64,
    )
    holds = np.ones(len(difference), dtype=bool)
    for n in range(1, 6):
        holds &= np.bitwise_count(difference & masks[starts, n - 1]) <= n * max_bits // 5
    return holds


def _link_group(keys: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest that connects what the pairs within each key connect; ``keys``
    is sorted. Pairs are compared at distance 1, 2, ... in the sorted order,
    and those already connected are skipped, so no list of pairs is built."""
    root = np.arange(len(keys))
    left, step = np.arange(len(keys) - 1), 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        apart = left[root[left] != root[left + step]]
        starts = (keys[apart] & 15) >> 1
        apart = apart[_chains_hold(codes[apart] ^ codes[apart + step], starts, max_bits)]
        ends = apart + step
        while len(apart):
            a, b = root[apart], root[ends]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while True:
                further = root[root]
                if np.array_equal(further, root):
                    break
                root = further
            open_ = root[apart] != root[ends]
            apart, ends = apart[open_], ends[open_]
        step += 1
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return codes[linked], codes[root[linked]]


def near_links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect every two fingerprints of ``codes`` (one
    column, distinct) which differ in at most ``max_bits`` bits.

    The links form a forest for each meeting key rather than all pairs. A key
    with more than ``BLOCK_ROWS`` fingerprints is dealt out as pairs of blocks
    of about that size, each compared in a group of its own.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("five segments support distances of 0 to 4 bits")
    keyed = codes.select(F.col(codes.columns[0]).alias("code")).select(
        "code", F.explode(_meeting_keys(F.col("code"))).alias("key")
    )
    blocks = keyed.groupBy("key").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("code"), F.col("n")).cast("int")
    other = F.sequence(F.lit(0), F.col("n") - 1)
    pairs = F.transform(other, lambda x: F.least(x, own) * F.col("n") + F.greatest(x, own))
    dealt = (
        keyed.join(blocks.where("n > 1"), "key", "left")
        .select("key", "code", F.explode(F.when(F.col("n") > 1, pairs).otherwise(F.array(F.lit(0)))).alias("part"))
        .repartition("key", "part")
        .sortWithinPartitions("key", "part", "code")
    )

    def run(batches):
        rest = None
        for batch in batches:
            rows = [batch.column(c).to_numpy() for c in ("key", "part", "code")]
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows)]
            change = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0))
            cut = change[-1] + 1 if len(change) else 0
            rest = [x[cut:] for x in rows]
            yield from links([x[:cut] for x in rows])
        if rest is not None:
            yield from links(rest)

    def links(rows):
        key, part, code = rows
        if len(key) < 2:
            return
        # groups of one key but different block pairs must not be compared
        group = np.concatenate([[0], np.cumsum((np.diff(key) != 0) | (np.diff(part) != 0))])
        a, b = _link_group((group << 4) | (key & 15), code.view(np.uint64), max_bits)
        yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(run, "a bigint, b bigint")


def _hex(column: str) -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others, by distances of at most ``max_bits`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lower-case
    hex digits), ``component_id``, the smallest id in the group, and ``group``,
    a name no other group has. Rows with
    equal fingerprints are one node of the graph, so thousands of copies cost
    no more than one. A null id belongs to its text's group and never names it
    unless the group has no other id.
    """
    coded = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    nodes = coded.groupBy("fingerprint").agg(F.min(id_col).alias("low"))
    groups = connected_components(near_links(nodes.select("fingerprint"), max_bits))
    placed = nodes.join(groups, nodes.fingerprint == groups.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = placed.join(named, "component").select("fingerprint", "component_id", _hex("component").alias("group"))
    return coded.join(ids, "fingerprint").select(id_col, _hex("fingerprint").alias("fingerprint"), "component_id", "group")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, all columns kept, with one row left of each group of
    near duplicates: the one with the smallest id (a null id comes last)."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col(id_col).isNull(), id_col, "fingerprint")).alias("kept"))
    kept = first.select(F.col(f"kept.{id_col}").alias("_kept_id"), F.col("kept.fingerprint").alias("_kept_code"))
    shingle = options.get("shingle", 4)

    def coded(batches):
        for piece in text_slices(batches, text_col):
            codes = [f"{simhash(t or b'', shingle):016x}" for t in piece.column(text_col).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(codes)], names=[*piece.schema.names, "_code"])

    rows = docs.mapInArrow(coded, StructType([*docs.schema.fields, StructField("_code", StringType())]))
    same = (F.col("_code") == F.col("_kept_code")) & F.col(id_col).eqNullSafe(F.col("_kept_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_code", id_col]).select(*docs.columns)
