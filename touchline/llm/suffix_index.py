"""Long repeated byte strings, found with a run-length Burrows-Wheeler index.

Repetitive text has a Burrows-Wheeler transform of few runs. For suffixes in
sorted order, the match with the suffix before is one byte shorter than that
of the preceding text position, except where a run begins; the same holds for
the suffix after where a run ends. So match lengths are compared directly at
the sampled run ends only, and streaming once over the text gives them for all
other positions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrow_text import BYTE_VALUES, RangeHash, text_bytes, text_slices
from touchline.llm.repeats import covered, equal_runs, keyed, repeated_windows, with_runs

GRAM = 128
INDEX_BYTES = 1 << 20  # a Python worker needs about 120 bytes for each while it builds an index
_PLACE_BITS = np.uint64(28)
_SEPARATOR = 255  # no byte of a UTF-8 text


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by prefix doubling from eight bytes on; only
    suffixes that are still tied are sorted again."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    word = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        word = word << np.uint64(8) | padded[k : k + n]
    order = np.argsort(word)
    new = np.concatenate([[True], word[order][1:] != word[order][:-1]])
    # the last seven words are padded; ties with real zero bytes are settled by length
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    rank[n] = 0
    width = 8
    group = rank[order] - 1
    open_ = np.flatnonzero(np.bincount(group, minlength=n)[group] > 1)
    while len(open_):
        at = order[open_]
        key = (rank[at].astype(np.uint64) << np.uint64(32)) | rank[np.minimum(at + width, n)].astype(np.uint64)
        turn = np.argsort(key)
        at, key = at[turn], key[turn]
        order[open_] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        place = np.maximum.accumulate(np.where(new, open_, 0))
        rank[at] = place + 1
        sizes = np.diff(np.append(np.flatnonzero(new), len(at)))
        open_ = open_[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order


def _common(data: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, up to ``most``
    (by halving steps over range hashes)."""
    hashes, n = RangeHash(BYTE_VALUES[data]), len(data)
    length, step = np.zeros(len(a), dtype=np.int64), 1 << (most.bit_length() - 1)
    while step:
        far = length + step
        fits = (np.maximum(a, b) + far <= n) & (far <= most)
        x, y = (a + length)[fits], (b + length)[fits]
        same = hashes.of(x, x + step) == hashes.of(y, y + step)
        length[np.flatnonzero(fits)[same]] += step
        step //= 2
    return length


class RunLengthIndex:
    """The runs of a text's Burrows-Wheeler transform with the suffixes at
    both ends of each run."""

    def __init__(self, data: np.ndarray):
        self.data = data
        order = suffix_array(data)
        transform = data[order - 1]
        # every separator ends a run, so that no match is followed across one
        apart = np.cumsum(transform == _SEPARATOR)
        self.heads, lengths = equal_runs(transform, apart)
        tails = self.heads + lengths - 1
        self.symbols, self.lengths = transform[self.heads], lengths
        self.first, self.last = order[self.heads], order[tails]
        self.before = order[np.maximum(self.heads - 1, 0)]
        self.after = order[np.minimum(tails + 1, len(order) - 1)]

    def match_lengths(self, most: int) -> np.ndarray:
        """For each text position, the longest prefix of its suffix that
        starts elsewhere too. ``most`` is the length of the longest content
        between separators, beyond which no match matters."""
        n = len(self.data)
        best = np.zeros(n, dtype=np.int64)
        where = np.arange(n)
        for own, other, missing in ((self.first, self.before, 0), (self.last, self.after, len(self.first) - 1)):
            reach = np.zeros(n, dtype=np.int64)
            length = _common(self.data, own, other, most)
            length[missing] = 0
            reach[own] = own + length
            best = np.maximum(best, np.maximum.accumulate(reach) - where)
        return best


def repeated_in(contents: list[bytes], width: int) -> list[np.ndarray]:
    """Per content, whether the window at each start occurs elsewhere in any
    of them."""
    data = np.frombuffer(bytes([_SEPARATOR]).join([*contents, b""]), dtype=np.uint8)
    long = RunLengthIndex(data).match_lengths(max(map(len, contents)) + 1) >= width
    out, at = [], 0
    for content in contents:
        out.append(long[at : at + len(content) - width + 1])
        at += len(content) + 1
    return out


def _segments(width: int, gram: int):
    """A window's anchor is the string of ``gram`` bytes in it with the least
    hash, together with half of the other bytes: those before it if the window
    has so many there, else those after it. A segment is the windows that
    share one occurrence of an anchor. The longer string tells apart the
    surroundings in which a common phrase stands, so that few segments of
    different content meet under one anchor."""
    more = (width - gram) // 2

    def run(batches):
        for piece in text_slices(batches, "text", 1 << 19):
            data, offsets = text_bytes(piece.column("text"))
            lengths = np.maximum(np.diff(offsets) - width + 1, 0)
            if not lengths.sum():
                continue
            hashes = RangeHash(BYTE_VALUES[data])
            starts = np.arange(len(data) - gram + 1)
            grams = hashes.of(starts, starts + gram)
            # the place in the low bits makes the leftmost of equal strings win
            least, span, wanted = grams >> _PLACE_BITS << _PLACE_BITS | starts.view(np.uint64), 1, width - gram + 1
            while 2 * span <= wanted:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            windows = len(data) - width + 1
            least = np.minimum(least[:windows], least[wanted - span : wanted - span + windows])
            place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).view(np.int64)
            place = place - np.where(place - np.arange(windows) >= more, more, 0)
            row = np.repeat(np.arange(len(lengths)), lengths)
            first = np.cumsum(lengths) - lengths
            at = np.arange(len(row)) - np.repeat(first - offsets[:-1], lengths)
            heads, counts = equal_runs(place[at], row)
            begin, row = at[heads], row[heads]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes.of(place[begin], place[begin] + gram + more).view(np.int64)),
                    pa.array(hashes.of(begin, begin + counts + width - 1).view(np.int64)),
                    piece.column("id").take(pa.array(row)),
                    piece.column("key").take(pa.array(row)),
                    pa.array(begin - offsets[row]),
                    pa.array(counts),
                ],
                names=["anchor", "digest", "id", "key", "start", "count"],
            )

    return run


def _compare(width: int):
    """Index the contents of whole anchors, about ``INDEX_BYTES`` at a time."""

    def runs(rows, kind):
        names, keys, starts, known = [], [], [], []
        for (name, key, start, repeated, _), long in zip(rows, repeated_in([r[4] for r in rows], width)):
            if repeated:
                continue
            heads, counts = equal_runs(long, np.zeros(len(long), dtype=np.int8))
            hit = long[heads]
            names += [name] * int(hit.sum())
            keys += [key] * int(hit.sum())
            starts += (start + heads[hit]).tolist()
            known += counts[hit].tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array(names, kind), pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(known, pa.int64())],
            names=["id", "key", "start", "count"],
        )

    def run(batches):
        rows, size, last, kind = [], 0, None, None
        for batch in batches:
            kind = batch.schema.field("id").type
            anchors = batch.column("anchor").to_pylist()
            fields = [batch.column(c).to_pylist() for c in ("id", "key", "start", "repeated", "content")]
            for anchor, row in zip(anchors, zip(*fields)):
                if size >= INDEX_BYTES and anchor != last:
                    yield runs(rows, kind)
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[4]), anchor
        if rows:
            yield runs(rows, kind)

    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts
    anywhere else in the corpus, in the same document or another. Overlaps
    count, and all strings are judged on the input.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    stretches), ``kept`` (the remaining bytes) and ``kept_sha256``. A null
    text is empty; texts shorter than ``width`` stay whole.
    """
    gram = min(GRAM, width // 2)

    def contents(text, parts):
        data = text.encode()
        return [data[start : start + count - 1 + width] for start, count in parts]

    texts = keyed(docs, id_col, text_col)
    runs = repeated_windows(texts, _segments(width, gram), contents, _compare(width), keep_first=False)

    def finish(batches):
        for batch in text_slices(batches, "text"):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data = text.encode()
                spans = covered(found, width, len(data)).tolist()
                ends = [0, *(b for _, b in spans)]
                kept = b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(data)]))
                rows.append((len(data), len(data) - len(kept), len(spans), kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    return with_runs(texts, runs).mapInArrow(finish, schema).withColumnRenamed("id", id_col)
