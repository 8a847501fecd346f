"""Repeated word sequences, found by recompression.

Texts become strings of symbols, first one per word. Rounds then replace runs
of one symbol, and pairs of a left-hand and a right-hand symbol, by new ones.
A symbol's side and a new symbol's name are hashes of what it stands for, so
every task names equal runs and pairs alike without a shared dictionary. Each
symbol knows which words its existence depends on. If a window holds them all,
every other place with the same words has the symbol too: the widest such
symbol leads from one occurrence of a sequence to the others, whose words are
then compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrow_text import BYTE_VALUES, RangeHash, mix64, row_words, text_bytes, text_slices
from touchline.llm.repeats import covered, equal_runs, keyed, repeated_windows, with_runs

ROUNDS = 3
PHRASE = 6  # words from a symbol's first on that an anchor is named by
COMPARED_WINDOWS = 1 << 20
_PLACE_BITS = np.uint64(26)


class Symbols:
    """Symbols of one round: ``name``, first word and end (``begin``, ``end``),
    the words they depend on (``low`` to ``high``), and the text they are in."""

    def __init__(self, name, begin, end, low, high, row):
        self.name, self.begin, self.end, self.low, self.high, self.row = name, begin, end, low, high, row

    def _lows_before(self) -> np.ndarray:
        """What the symbol before depends on; a text's first symbol depends on
        there being none, which no window can hold."""
        low = np.concatenate([[0], self.low[:-1]])
        first = np.concatenate([[True], self.row[1:] != self.row[:-1]])
        return np.where(first, self.begin - 1, low)

    def _highs_after(self) -> np.ndarray:
        high = np.concatenate([self.high[1:], [0]])
        last = np.concatenate([self.row[1:] != self.row[:-1], [True]])
        return np.where(last, self.end + 1, high)

    def merge_runs(self) -> tuple[Symbols, np.ndarray]:
        """Name every maximal run; also tells which symbols are new."""
        heads, lengths = equal_runs(self.name, self.row)
        tails, new = heads + lengths - 1, lengths > 1
        name = self.name[heads]
        name[new] = mix64(name[new] ^ mix64(lengths[new].astype(np.uint64)))
        low = np.minimum(self.low[heads], self._lows_before()[heads])
        high = np.maximum(self.high[tails], self._highs_after()[tails])
        return Symbols(name, self.begin[heads], self.end[tails], low, high, self.row[heads]), new

    def merge_pairs(self, turn: int) -> tuple[Symbols, np.ndarray]:
        """Name every left-hand symbol together with a right-hand one after it."""
        right = mix64(self.name + np.uint64(turn)) >> np.uint64(63) == 1
        pair = np.zeros(len(right), dtype=bool)
        pair[:-1] = ~right[:-1] & right[1:] & (self.row[1:] == self.row[:-1])
        second = np.concatenate([[False], pair[:-1]])
        low = np.where(right, np.minimum(self.low, self._lows_before()), self.low)
        high = np.where(right, self.high, np.maximum(self.high, self._highs_after()))
        name, end, at = self.name.copy(), self.end.copy(), np.flatnonzero(pair)
        name[at] = mix64(name[at] * np.uint64(3) + mix64(self.name[at + 1]))
        end[at] = self.end[at + 1]
        low[at] = np.minimum(self.low[at], self.low[at + 1])
        high[at] = np.maximum(self.high[at], self.high[at + 1])
        keep = ~second
        return Symbols(name[keep], self.begin[keep], end[keep], low[keep], high[keep], self.row[keep]), pair[keep]


def window_anchors(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window of ``width`` words at each word (meaningful if the window
    is within its text), the symbol that leads to it: of those the window
    determines, the widest, and the leftmost if it recurs. Returns a value for
    each occurrence of a symbol, and its anchor, named by the phrase it begins."""
    n = len(words)
    place = np.arange(n)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    phrase = min(PHRASE, width)
    hashes = RangeHash(words)
    phrases = hashes.of(place, np.minimum(place + phrase, n))
    levels = [np.full(n, np.iinfo(np.uint64).max) for _ in range(width.bit_length())]

    def offer(symbols: Symbols, new: np.ndarray):
        """Let new symbols compete for every window that determines them."""
        rows = np.flatnonzero(new & (np.maximum(symbols.high, symbols.begin + phrase) - symbols.low <= width))
        begin, last = symbols.begin[rows], symbols.low[rows]
        first = np.maximum(np.maximum(symbols.high[rows], begin + phrase) - width, 0)
        rows, begin, last, first = (x[last >= 0] for x in (rows, begin, last, first))
        size = np.minimum(symbols.end[rows] - begin, 63).astype(np.uint64)
        key = (np.uint64(63) - size) << np.uint64(58) | mix64(symbols.name[rows] ^ phrases[begin]) >> np.uint64(6)
        key = key >> _PLACE_BITS << _PLACE_BITS | begin.view(np.uint64)
        span = last - first + 1
        power = np.frexp(span)[1] - 1
        for k, level in enumerate(levels):
            some = power == k
            np.minimum.at(level, first[some], key[some])
            np.minimum.at(level, last[some] + 1 - (1 << k), key[some])

    symbols = Symbols(words, place, place + 1, place, place + 1, row)
    offer(symbols, np.ones(n, dtype=bool))
    for turn in range(ROUNDS):
        symbols, new = symbols.merge_runs()
        offer(symbols, new)
        symbols, new = symbols.merge_pairs(turn)
        offer(symbols, new)
    for k in range(len(levels) - 1, 0, -1):
        half = 1 << (k - 1)
        levels[k - 1] = np.minimum(levels[k - 1], levels[k])
        levels[k - 1][half:] = np.minimum(levels[k - 1][half:], levels[k][:-half])
    place = (levels[0] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).view(np.int64)
    return levels[0], mix64(levels[0] >> _PLACE_BITS) ^ phrases[np.minimum(place, n - 1)]


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    starts, ends, rows = row_words(data, offsets)
    return RangeHash(BYTE_VALUES[data]).of(starts, ends), rows


def _segments(width: int):
    def run(batches):
        for piece in text_slices(batches, "text", 1 << 20):
            words, offsets = _word_hashes(piece.column("text"))
            lengths = np.maximum(np.diff(offsets) - width + 1, 0)
            if not lengths.sum():
                continue
            chosen, anchors = window_anchors(words, offsets, width)
            row = np.repeat(np.arange(len(lengths)), lengths)
            at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths - offsets[:-1], lengths)
            heads, counts = equal_runs(chosen[at], row)
            begin, row = at[heads], row[heads]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[begin].view(np.int64)),
                    pa.array(RangeHash(words).of(begin, begin + counts + width - 1).view(np.int64)),
                    piece.column("id").take(pa.array(row)),
                    piece.column("key").take(pa.array(row)),
                    pa.array(begin - offsets[row]),
                    pa.array(counts),
                ],
                names=["anchor", "digest", "id", "key", "start", "count"],
            )

    return run


def _later_windows(batches):
    """Of the windows compared under one anchor, those that are not the first
    with their words; rows come in the order of the corpus."""

    def runs(rows, kind):
        windows = np.concatenate([np.frombuffer(r[4], dtype=np.uint64) for r in rows])
        owner = np.repeat(np.arange(len(rows)), [len(r[4]) // 8 for r in rows])
        anchors = np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64)
        _, first = np.unique(windows ^ mix64(anchors)[owner], return_index=True)
        later = np.ones(len(windows), dtype=bool)
        later[first] = False
        heads, counts = equal_runs(later, owner)
        heads, counts = heads[later[heads]], counts[later[heads]]
        before = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        whose = owner[heads]
        starts = np.array([r[3] for r in rows], dtype=np.int64)[whose] + heads - before[whose]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][1] for i in whose], kind),
                pa.array([rows[i][2] for i in whose], pa.int64()),
                pa.array(starts, pa.int64()),
                pa.array(counts, pa.int64()),
            ],
            names=["id", "key", "start", "count"],
        )

    rows, size, kind = [], 0, None
    for batch in batches:
        kind = batch.schema.field("id").type
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "key", "start", "content"))):
            if size >= COMPARED_WINDOWS and row[0] != rows[-1][0]:
                yield runs(rows, kind)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4]) // 8
    if rows:
        yield runs(rows, kind)


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``width`` consecutive words
    that also starts earlier: in a document with a smaller id, or before it in
    the same one. Windows are judged on the input.

    Words are separated by ASCII white space and compared as they are. Returns
    the id, ``n_words``, ``n_removed``, ``kept`` (the remaining words joined by
    single spaces) and ``kept_sha256``. A null text has no words and a null id
    comes before all others; among rows with equal ids and different texts the
    order is fixed but arbitrary, and rows equal in both keep what either keeps.
    """

    def contents(text, parts):
        words, _ = _word_hashes(pa.array([text], pa.large_string()))
        hashes = RangeHash(words)
        starts = [np.arange(start, start + count) for start, count in parts]
        return [hashes.of(s, s + width).tobytes() for s in starts]

    texts = keyed(docs, id_col, text_col)
    runs = repeated_windows(texts, _segments(width), contents, _later_windows, keep_first=True)

    def finish(batches):
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words = text.encode().split()
                spans = covered(found, width, len(words)).tolist()
                ends = [0, *(b for _, b in spans)]
                kept = [w for a, b in zip(ends, [*(a for a, _ in spans), len(words)]) for w in words[a:b]]
                joined = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), joined.decode(), hashlib.sha256(joined).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["id", "n_words", "n_removed", "kept", "kept_sha256"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words bigint, n_removed bigint, kept string, kept_sha256 string"
    return with_runs(texts, runs).mapInArrow(finish, schema).withColumnRenamed("id", id_col)
