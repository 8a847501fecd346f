"""Token ids in a compact binary form with random access.

A block of ids is kept as directly addressable codes. Each id is cut into
8-bit chunks, lowest first. Level k holds chunk k of the ids that have one, in
order, and a bitmap that says which of them go on to level k + 1. A directory
with the number of set bits before every 512th bit turns a position on one
level into the position on the next, so any id is found in a few steps without
decoding what stands before it.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.arrow_text import text_slices

RANK_STEP = 512
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 1 << 20


def encode_codes(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids. Layout, little
    endian: number of levels; then per level its length, its chunks, and, but
    for the last, its bitmap and rank directory."""
    rest, levels = np.asarray(ids, dtype=np.uint32), []
    while True:
        chunk, more = (rest & 255).astype(np.uint8), rest > 255
        if not more.any():
            levels.append(struct.pack("<Q", len(chunk)) + chunk.tobytes())
            break
        bits = np.packbits(more, bitorder="little")
        per_step = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(per_step)[:-1]]).astype("<u4")
        levels.append(struct.pack("<Q", len(chunk)) + chunk.tobytes() + bits.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
    return struct.pack("<B", len(levels)) + b"".join(levels)


class Codes:
    """Read access to what ``encode_codes`` wrote."""

    def __init__(self, blob: bytes):
        self.levels, at = [], 1
        count = blob[0]
        for k in range(count):
            (n,) = struct.unpack_from("<Q", blob, at)
            at += 8
            sizes = [n, -(-n // 8), 4 * -(-n // RANK_STEP)] if k + 1 < count else [n, 0, 0]
            parts = []
            for size, kind in zip(sizes, (np.uint8, np.uint8, "<u4")):
                parts.append(np.frombuffer(blob, dtype=kind, count=size // np.dtype(kind).itemsize, offset=at))
                at += size
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, position: int) -> int:
        """One id, from a byte per level and a count of at most 64 bytes."""
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * k)
            if not len(bits) or not bits[position >> 3] >> (position & 7) & 1:
                return value
            step = position // RANK_STEP
            before = bits[step * RANK_STEP // 8 : position >> 3]
            part = int(bits[position >> 3]) & ((1 << (position & 7)) - 1)
            position = int(ranks[step]) + int(np.bitwise_count(before).sum()) + part.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        out = np.zeros(len(self), dtype=np.uint32)
        where = np.arange(len(self))
        for k, (chunks, bits, _) in enumerate(self.levels):
            out[where] |= chunks.astype(np.uint32) << np.uint32(8 * k)
            if len(bits):
                where = where[np.unpackbits(bits, count=len(chunks), bitorder="little").view(bool)]
        return out


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across
    white space, remembering the ids of words it has met.

    New words are encoded many at a time with a space between them; the
    offsets of the tokens tell whose they are. If the tokenizer is seen to
    split ASCII letters from the punctuation after them, such words go to its
    vocabulary model piece by piece, so that ``The``, ``the`` and ``the,``
    share work. The memory is emptied when it holds ``CACHED_WORDS``.
    """

    _PIECES = re.compile(r"([A-Za-z]+)([.,;:!?]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}  # word -> its ids as 32-bit integers
        self.splits = self._ids("Ab,.") == self._piece("ab") + self._piece(",.")

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.known[piece] = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        if self.splits:
            rest = []
            for word in words:
                if parts := self._PIECES.fullmatch(word):
                    self.known[word] = self._piece(parts[1].lower()) + self._piece(parts[2])
                else:
                    rest.append(word)
            words = rest
        for a in range(0, len(words), 128):
            some = words[a : a + 128]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1)
            begins = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
            cuts = (4 * np.searchsorted(begins, ends)).tolist()
            ids = np.array(found.ids, dtype=np.uint32).tobytes()
            self.known.update((w, ids[i:j]) for w, i, j in zip(some, [0, *cuts], cuts))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        split = []
        for text in texts:
            for space in "\t\n\v\f\r":
                text = text.replace(space, " ")
            split.append(text.split(" "))
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(sorted(new))
        ids_of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, words)), dtype=np.uint32) for words in split]


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and store the ids under ``path`` in ascending
    order of ``id_col`` (nulls first, repeated ids side by side).

    A null or empty text has the end id alone. The folder is a Parquet table
    with a row per block: ``shard`` and ``block`` give the order, ``first`` is
    the number of ids before the block in its shard, ``ids`` and ``ends`` say
    which documents it holds and where each ends, and ``codes`` holds the token
    ids. ``tokenizer`` is the path of a tokenizers file on every machine.
    """

    def run(batches):
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        names, tokens, size = [], [], 0

        def flush():
            ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([block], pa.int32()),
                    pa.array([first], pa.int64()),
                    pa.array([names], pa.list_(kind)),
                    pa.array([ends], pa.list_(pa.int64())),
                    pa.array([encode_codes(np.concatenate(tokens))], pa.binary()),
                ],
                names=["shard", "block", "first", "ids", "ends", "codes"],
            )

        for piece in text_slices(batches, "text"):
            kind = piece.schema.field("id").type
            texts = [t or "" for t in piece.column("text").to_pylist()]
            for name, ids in zip(piece.column("id").to_pylist(), _encoder(tokenizer).encode(texts)):
                names.append(name)
                tokens.append(np.append(ids, np.uint32(end_id)))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield flush()
                    block, first = block + 1, first + size
                    names, tokens, size = [], [], 0
        if names:
            yield flush()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind_name = rows.schema["id"].dataType.simpleString()
    (
        rows.repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(
            run,
            f"shard int, block int, first bigint, ids array<{kind_name}>, ends array<bigint>, codes binary",
        )
        .write.parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per stored document: its id, ``start`` (ids of all documents before
    it), ``n_tokens``, and ``ids_crc32`` over its ids as little-endian unsigned
    32-bit integers. Read from the files alone."""
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("size"))
    # one row per shard, so this window is no larger than the list of tasks
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for offset, names, ends, codes in zip(
                *(batch.column(c).to_pylist() for c in ("base", "ids", "ends", "codes"))
            ):
                ids = Codes(codes).all().astype("<u4")
                ends = np.array(ends, dtype=np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, batch.schema.field("ids").type.value_type),
                        pa.array(offset + starts),
                        pa.array(ends - starts),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["id", "start", "n_tokens", "ids_crc32"],
                )

    return (
        blocks.join(offsets, "shard")
        .select((F.col("offset") + F.col("first")).alias("base"), "ids", "ends", "codes")
        .mapInArrow(run, f"id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
        .withColumnRenamed("id", id_col)
    )
