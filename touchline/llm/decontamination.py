"""Find benchmark passages in a corpus with one Aho-Corasick automaton.

Benchmark items (questions, answers) and documents are normalised alike: A-Z
in lower case, words made of letters, digits and non-ASCII characters, joined
by single spaces. The automaton holds every window of consecutive item words
and reads each document once; the places where it matches are mapped back to
the words of the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import text_slices

#: Byte -> byte: ASCII other than letters and digits separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Benchmark text held by one automaton; a larger benchmark is read as
#: several, one after the other in the same pass over the documents.
AUTOMATON_BYTES = 16 << 20


def normalised_words(text: bytes | None) -> list[bytes]:
    """Words of a text as both sides of the comparison see them."""
    return (text or b"").translate(_WORD_BYTES).split()


def item_windows(text: bytes | None, window: int) -> list[bytes]:
    """Every run of ``window`` words of an item; a shorter item is one window."""
    words = normalised_words(text)
    return [b" ".join(words[i : i + window]) for i in range(max(1, len(words) - window + 1))] if words else []


def _line(words: list[bytes]) -> str:
    """Words with a space before and after each, as the automaton has them."""
    return f" {b' '.join(words).decode()} "


def _automaton(items, window: int):
    import ahocorasick

    owners: dict[bytes, set[int]] = {}
    for at, (_, text) in enumerate(items):
        for words in item_windows(text, window):
            owners.setdefault(words, set()).add(at)
    machine = ahocorasick.Automaton()
    for words, at in owners.items():
        machine.add_word(_line([words]), (words.count(b" ") + 1, tuple(at)))
    if owners:
        machine.make_automaton()
    return machine if owners else None


def _scan(items, window: int):
    """Task function: adds the hit word positions and the items found."""
    names = [name for name, _ in items]

    def run(batches):
        machine = _automaton(items, window)
        for piece in text_slices(batches, "text"):
            hits, found, counts = piece.column("hits").to_pylist(), piece.column("found").to_pylist(), []
            for row, text in enumerate(piece.column("text").cast(pa.binary()).to_pylist()):
                words = normalised_words(text)
                counts.append(len(words))
                if machine is None:
                    continue
                line = _line(words)
                spaces, spans, seen = None, [], set()
                for end, (length, owners) in machine.iter(line):
                    if spaces is None:
                        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), dtype=np.uint32) == 32)
                    last = int(np.searchsorted(spaces, end))
                    spans.append((last - length, last))
                    seen.update(owners)
                if spans:
                    marked = set(hits[row])
                    reach = 0
                    for a, b in sorted(spans):
                        marked.update(range(max(a, reach), b))
                        reach = max(reach, b)
                    hits[row] = sorted(marked)
                    found[row] = sorted({*found[row], *(names[i] for i in seen if names[i] is not None)})
            yield pa.record_batch(
                [
                    piece.column("id"),
                    piece.column("text"),
                    pa.array(counts, pa.int64()),
                    pa.array(hits, pa.list_(pa.int32())),
                    pa.array(found, pa.list_(pa.string())),
                ],
                names=["id", "text", "n_words", "hits", "found"],
            )

    return run


def _slices(benchmark: DataFrame, item_id: str, item_text: str):
    """The benchmark in pieces that one automaton may hold, read in turn."""
    rows = benchmark.select(F.col(item_id).cast("string"), F.encode(F.col(item_text).cast("string"), "utf-8"))
    part, size = [], 0
    for name, text in rows.toLocalIterator():
        part.append((name, bytes(text or b"")))
        size += len(part[-1][1])
        if size >= AUTOMATON_BYTES:
            yield part
            part, size = [], 0
    yield part


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Per document: the id, ``n_words``, ``hits`` (positions of words inside
    any occurrence of a benchmark window, ascending) and ``found`` (ids, as
    text, of the items with an occurring window, ascending).

    Null and wordless texts have no words and no hits; null or wordless items
    match nothing; an item without an id still marks words but isn't listed.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<int>").alias("hits"),
        F.array().cast("array<string>").alias("found"),
    )
    for items in _slices(benchmark, item_id, item_text):
        rows = rows.mapInArrow(_scan(items, window), rows.schema)
    return rows.select(F.col("id").alias(id_col), "n_words", "hits", "found")


def clean_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """The documents, all columns kept, in which no benchmark window occurs."""

    def without(items):
        def run(batches):
            machine = _automaton(items, window)
            for piece in text_slices(batches, text_col):
                texts = piece.column(text_col).cast(pa.binary()).to_pylist() if machine else ()
                hit = [next(machine.iter(_line(normalised_words(t))), None) is not None for t in texts]
                yield piece.filter(pa.array([not h for h in hit], pa.bool_())) if machine else piece

        return run

    for items in _slices(benchmark, item_id, item_text):
        docs = docs.mapInArrow(without(items), docs.schema)
    return docs
