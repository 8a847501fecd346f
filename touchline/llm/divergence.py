"""How far the word use of a language's sources differs.

Two passes over the texts. The first counts exactly in how many documents of
its language a term occurs and keeps the common ones. These get a minimal
perfect hash: n terms map to the numbers 0 to n - 1 with a few bits each, and
the terms themselves are kept in that order, so that any other term is told
apart. The second pass adds up occurrences in dense arrays, one per group of
language and source, whose slots are these numbers.
"""

from __future__ import annotations

import pickle
import zlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrow_text import LOWER, mix64, stored, text_bytes, text_slices

SCALE = 10**9
SHARD_TERMS = 1 << 16
PASS_BYTES = 64 << 20  # of terms and hashes sent to all tasks for one reading of the texts
DENSE_SLOTS = 1 << 22  # counted per task before results are handed on
BLOCK_SLOTS = 4096

#: True for the bytes of terms: ASCII letters and everything beyond ASCII.
IS_TERM = np.zeros(256, dtype=bool)
IS_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Every term of a text column in lower case, and the row it stands in."""
    data, offsets = text_bytes(column)
    solid = IS_TERM[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = solid[cuts]  # a text's first term does not go on from the text before
    letters = LOWER[data[solid]]
    starts = np.flatnonzero(begins[solid])
    bounds = pa.py_buffer(np.append(starts, len(letters)).astype(np.int32))
    terms = pa.StringArray.from_buffers(len(starts), bounds, pa.py_buffer(np.ascontiguousarray(letters)))
    return terms, np.searchsorted(offsets, np.flatnonzero(begins), side="right") - 1


def _term_hashes(terms: pa.Array) -> np.ndarray:
    return pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)


class PerfectHash:
    """Numbers ``0 .. n - 1`` for n distinct terms.

    Each level is a bitmap about as long as the terms still to be placed.
    Terms that fall on a bit alone are placed there, the others go on to the
    next level; a term's number is the count of set bits before its own.
    """

    LEVELS = 40

    def __init__(self, terms: pa.Array):
        hashes = _term_hashes(terms)
        left, self.sizes, bitmaps = np.arange(len(terms)), [], []
        while len(left) and len(self.sizes) < self.LEVELS:
            size = 2 * len(left) + 1
            place = self._place(hashes[left], len(self.sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            self.sizes.append(size)
            bitmaps.append(alone)
            left = left[~alone[place]]
        flat = np.concatenate([*bitmaps, np.zeros(1, dtype=bool)])
        self.bits, self.ranks = np.packbits(flat, bitorder="little"), self._count(flat)
        #: Terms that no level could part (equal hashes) follow in this order.
        self.rest = terms.take(pa.array(left))
        slots = self._slots(terms, hashes)
        self.terms = terms.take(pa.array(np.argsort(slots)))

    @staticmethod
    def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _count(flat: np.ndarray) -> np.ndarray:
        """Set bits before every 64th bit."""
        steps = np.add.reduceat(flat, np.arange(0, len(flat), 64), dtype=np.int64)
        return (np.cumsum(steps) - steps).astype(np.uint32)

    def _slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(terms), -1, dtype=np.int64), np.arange(len(terms)), 0
        words = np.frombuffer(np.append(self.bits, np.zeros(-len(self.bits) % 8, np.uint8)).tobytes(), dtype="<u8")
        for level, size in enumerate(self.sizes):
            at = base + self._place(hashes[left], level, size)
            shift = (at & 63).astype(np.uint64)
            hit = (words[at >> 6] >> shift & np.uint64(1)).astype(bool)
            below = words[at >> 6] & ((np.uint64(1) << shift) - np.uint64(1))
            slots[left[hit]] = (self.ranks[at >> 6] + np.bitwise_count(below))[hit]
            left, base = left[~hit], base + size
        if len(self.rest) and len(left):
            found = pc.index_in(terms.take(pa.array(left)), self.rest).fill_null(-1).to_numpy(zero_copy_only=False)
            total = int(np.unpackbits(self.bits).sum())
            slots[left] = np.where(found < 0, -1, total + found)
        return slots

    def __getitem__(self, terms: pa.Array) -> np.ndarray:
        """The number of each term, -1 for one that was not given at first."""
        slots = self._slots(terms, _term_hashes(terms))
        known = self.terms.take(pa.array(slots, mask=slots < 0))
        return np.where(pc.equal(known, terms).fill_null(False).to_numpy(zero_copy_only=False), slots, -1)


def _combined(batches, keys: list[str], most: int = 1 << 19):
    """Adds up ``n`` of small record batches by their keys within the task,
    handing results on whenever more than ``most`` different keys are held."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > 4 * most:
            table = _summed(held, keys)
            held, rows = table.to_batches(), table.num_rows
            if rows > most:
                yield from held
                held, rows = [], 0
    if held:
        yield from _summed(held, keys).to_batches()


def _summed(batches: list[pa.RecordBatch], keys: list[str]) -> pa.Table:
    return pa.Table.from_batches(batches).group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms that at least ``min_docs`` documents of a language have:
    ``lang, term``. Counts cover every whole text of ``docs``."""

    def per_slice(batches):
        for piece in text_slices(batches, "text"):
            terms, rows = terms_of(piece.column("text"))
            terms, langs = terms.dictionary_encode(), piece.column("lang").dictionary_encode()
            size = len(terms.dictionary) + 1
            seen = np.unique(rows * size + terms.indices.to_numpy())  # a term once per document
            pairs, n = np.unique(langs.indices.to_numpy()[seen // size] * np.int64(size) + seen % size, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // size)), terms.dictionary.take(pa.array(pairs % size)), pa.array(n)],
                names=["lang", "term", "n"],
            )

    counted = docs.select("lang", "text").mapInArrow(
        lambda batches: _combined(per_slice(batches), ["lang", "term"]), "lang string, term string, n bigint"
    )
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).drop("n")


def _hashed(terms: DataFrame) -> DataFrame:
    """Perfect hashes of each language's terms, in shards of about
    ``SHARD_TERMS``: ``lang, shard, shards, n, bytes, hash`` and ``first``, the
    language's terms in earlier shards."""

    def build(table: pa.Table) -> pa.Table:
        found = PerfectHash(table.column("term").combine_chunks())
        blob = pickle.dumps(found)
        head = table.slice(0, 1).select(["lang", "shard", "shards"])
        for name, value in (("n", len(found.terms)), ("bytes", len(blob)), ("hash", blob)):
            head = head.append_column(name, pa.array([value]))
        return head

    shards = F.ceil(F.count("*") / SHARD_TERMS).alias("shards")
    sized = terms.join(stored(terms.groupBy("lang").agg(shards), "divergence"), "lang")
    built = (
        sized.withColumn("shard", F.crc32("term") % F.col("shards"))
        .groupBy("lang", "shard")
        .applyInArrow(build, "lang string, shard bigint, shards bigint, n bigint, bytes bigint, hash binary")
    )
    built = stored(built, "divergence")
    before = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = built.select("lang", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return built.join(firsts, ["lang", "shard"])


def _recount(docs: DataFrame, hashed: DataFrame) -> DataFrame:
    """Occurrences of the hashed terms: ``lang, source, slot, n``.

    The hashes go to all tasks. If they are larger than ``PASS_BYTES`` in all,
    the texts are read once for every so many bytes of them."""
    spark = docs.sparkSession
    sizes = hashed.select("lang", "shard", "bytes").orderBy("lang", "shard").collect()  # a row per shard
    ends = np.cumsum([r.bytes for r in sizes])
    counts = []
    for part in range(int(ends[-1] // PASS_BYTES) + 1 if sizes else 0):
        chosen = [(r.lang, r.shard) for r, end in zip(sizes, ends) if end // PASS_BYTES == part]
        if not chosen:
            continue
        low, high = (F.struct(F.lit(lang).alias("lang"), F.lit(shard).cast("bigint").alias("shard")) for lang, shard in (chosen[0], chosen[-1]))
        key = F.struct("lang", "shard")
        tables: dict[str, dict] = {}
        for r in hashed.where((key >= low) & (key <= high)).drop("bytes", "n").collect():
            tables.setdefault(r.lang, {"shards": r.shards, "parts": {}})["parts"][r.shard] = (r.first, bytes(r.hash))
        counts.append(docs.mapInArrow(_counter(spark.sparkContext.broadcast(tables)), "lang string, source string, slot bigint, n bigint"))
    if not counts:
        return spark.createDataFrame([], "lang string, source string, slot bigint, n bigint")
    return reduce(DataFrame.unionByName, counts).groupBy("lang", "source", "slot").agg(F.sum("n").alias("n"))


def _counter(tables):
    """The second pass over one task's texts."""

    def run(batches):
        parts = {
            (lang, shard): (first, pickle.loads(blob))
            for lang, t in tables.value.items()
            for shard, (first, blob) in t["parts"].items()
        }
        dense: dict[tuple, np.ndarray] = {}

        def flush():
            for (lang, source, shard), counts in dense.items():
                slots = np.flatnonzero(counts)
                names = [pa.array([name]).take(pa.array(np.zeros(len(slots), dtype=np.int64))) for name in (lang, source)]
                yield pa.RecordBatch.from_arrays(
                    [*names, pa.array(slots + parts[lang, shard][0]), pa.array(counts[slots])],
                    names=["lang", "source", "slot", "n"],
                )
            dense.clear()

        for piece in text_slices(batches, "text"):
            terms, rows = terms_of(piece.column("text"))
            terms = terms.dictionary_encode()
            size, words = len(terms.dictionary) + 1, terms.dictionary
            names = list(zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist()))
            groups = {name: k for k, name in enumerate(dict.fromkeys(names))}
            group = np.array([groups[name] for name in names], dtype=np.int64)
            pairs, n = np.unique(group[rows] * size + terms.indices.to_numpy(), return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(len(groups) + 1) * size)
            sums = np.fromiter((zlib.crc32(w.as_buffer()) for w in words), np.int64, len(words))
            slots: dict[tuple, np.ndarray] = {}
            for (lang, source), k in groups.items():
                codes, found = pairs[bounds[k] : bounds[k + 1]] % size, n[bounds[k] : bounds[k + 1]]
                for shard in tables.value.get(lang, {"parts": {}})["parts"]:
                    if (lang, shard) not in slots:
                        own = sums % tables.value[lang]["shards"] == shard
                        slots[lang, shard] = np.full(len(words), -1)
                        slots[lang, shard][own] = parts[lang, shard][1][words.filter(pa.array(own))]
                    at = slots[lang, shard][codes]
                    if (lang, source, shard) not in dense:
                        if sum(map(len, dense.values())) > DENSE_SLOTS:
                            yield from flush()
                        dense[lang, source, shard] = np.zeros(len(parts[lang, shard][1].terms), dtype=np.int64)
                    dense[lang, source, shard][at[at >= 0]] += found[at >= 0]
        yield from flush()

    return run


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in parts of ``SCALE``, in whole numbers."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return 1 + F.call_function("div", above, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(19,0)"))


def _distance(p, q):
    return (p - q) * (p - q)


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """Compares the term shares of every group of language and source:
    ``lang, source, part, item, value, rank``.

    Terms are runs of letters, A-Z in lower case; those in at least
    ``min_docs`` documents of the language count. Shares are smoothed by two
    occurrences and kept as whole numbers p in parts of a thousand million, so
    results are exact. Two shares differ by (p - q)^2 / (p + q), rounded down.

    Part ``pair`` has a row for each other source of the language with the sum
    over all terms. Part ``term`` has the ``top`` terms that the source uses more
    than its language does. Ranks go by falling value, then by item. A null is
    read as empty text, repeated rows count each, and a language without common
    terms has pairs of value 0. Texts of any length are read whole.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    hashed = _hashed(stored(common_terms(docs, min_docs), "divergence"))
    counts = stored(_recount(docs, hashed), "divergence")
    vocabulary = hashed.groupBy("lang").agg(F.sum("n").alias("terms"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(vocabulary, "lang", "left")
        .fillna(0, ["total", "terms"])
    )
    groups = stored(groups, "divergence")
    pairs, terms = _pairs(counts, groups), _leading_terms(counts, groups, hashed, top)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        for part, rows in (("pair", pairs), ("term", terms))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of all sources of a language, block by block of its
    terms: ``lang, source, item, value``."""
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, min(BLOCK_SLOTS, DENSE_SLOTS // most))
    blocks = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("terms") - 1) / width)))).alias("block")
    spread = groups.select("*", _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"), blocks) if most else groups
    filled = counts.join(groups, ["lang", "source"]).select(
        "lang",
        F.floor(F.col("slot") / width).alias("block"),
        "source",
        (F.col("slot") % width).alias("slot"),
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
    )

    def compare(filled: pa.Table, groups: pa.Table) -> pa.Table:
        names = groups.column("source").combine_chunks()
        block, terms = (groups.column(c)[0].as_py() for c in ("block", "terms"))
        shares = np.repeat(groups.column("p").to_numpy()[:, None], min(width, terms - block * width), axis=1)
        row = pc.index_in(filled.column("source"), names).to_numpy()
        shares[row, filled.column("slot").to_numpy()] = filled.column("p").to_numpy()
        first, second, value = [], [], []
        for k in range(len(names) - 1):
            rest = shares[k + 1 :]
            value.append((_distance(shares[k], rest) // (shares[k] + rest)).sum(axis=1))
            first.append(np.full(len(rest), k))
            second.append(np.arange(k + 1, len(names)))
        first, second, value = (np.concatenate([*x, np.zeros(0, dtype=np.int64)]) for x in (first, second, value))
        lang = pa.array([groups.column("lang")[0].as_py()]).take(pa.array(first * 0))
        return pa.table({"lang": lang, "source": names.take(pa.array(first)), "item": names.take(pa.array(second)), "value": value})

    half = (
        filled.groupBy("lang", "block")
        .cogroup(spread.groupBy("lang", "block"))
        .applyInArrow(compare, "lang string, source string, item string, value bigint")
    )
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    # a pair may come either way round from different blocks
    return half.select("lang", "value", both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _leading_terms(counts: DataFrame, groups: DataFrame, hashed: DataFrame, top: int) -> DataFrame:
    """The terms a source uses more than its language, as far as their values
    may be among the ``top``: ``lang, source, item, value``."""

    def names(batches):
        for batch in batches:
            for lang, first, blob in zip(*(batch.column(c).to_pylist() for c in ("lang", "first", "hash"))):
                terms = pickle.loads(blob).terms
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array(np.arange(first, first + len(terms))), terms],
                    names=["lang", "slot", "item"],
                )

    terms = hashed.select("lang", "first", "hash").mapInArrow(names, "lang string, slot bigint, item string")
    all_groups = groups.groupBy("lang").agg(F.sum("total").alias("all"))
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("used"), F.col("all"), F.col("terms"))
    above = (
        counts.withColumn("used", F.sum("n").over(Window.partitionBy("lang", "slot")))
        .join(groups, ["lang", "source"])
        .join(all_groups, "lang")
        .select("lang", "source", "slot", p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "slot", F.call_function("div", _distance(F.col("p"), F.col("q")), F.col("p") + F.col("q")).alias("value"))
    )
    ties = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    return above.withColumn("place", ties).where(F.col("place") <= top).join(terms, ["lang", "slot"]).select("lang", "source", "item", "value")
