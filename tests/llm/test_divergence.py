"""The comparison of sources against plain Python, on made-up rows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from touchline.llm import divergence


def expected(rows, min_docs, top):
    rows = [tuple(v or "" for v in row) for row in rows]
    words = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r[2])] for r in rows]
    found = []
    for lang in {r[0] for r in rows}:
        df = Counter(w for r, ws in zip(rows, words) if r[0] == lang for w in set(ws))
        kept = sorted(w for w, n in df.items() if n >= min_docs)
        counts = {r[1]: Counter() for r in rows if r[0] == lang}
        for r, ws in zip(rows, words):
            if r[0] == lang:
                counts[r[1]].update(w for w in ws if df[w] >= min_docs)
        everything = sum(counts.values(), Counter())
        share = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (c.total() + 2 * len(kept)) for w in kept}
        q, shares = share(everything), {s: share(c) for s, c in counts.items()}
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for source, p in shares.items():
            pairs = [(-sum(far(p[w], o[w]) for w in kept), other) for other, o in shares.items() if other != source]
            terms = [(-far(p[w], q[w]), w) for w in kept if counts[source][w] and p[w] > q[w]]
            for part, values in (("pair", sorted(pairs, key=lambda v: (v[0], v[1].encode()))), ("term", sorted(terms, key=lambda v: (v[0], v[1].encode()))[:top])):
                found += [(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(values)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"SHARD_TERMS": 7, "PASS_BYTES": 3000, "DENSE_SLOTS": 20, "BLOCK_SLOTS": 5}])
def test_results_equal_plain_counting(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(divergence, name, value)
    random.seed(5)
    words = [f"{a}{b}" for a in ("so", "Über", "ta", "né", "K", "x") for b in ("", "n", "ÿa", "ra", "Z")]
    texts = [" ,1".join(random.choices(words, [1 / (k + 1) for k in range(30)], k=random.randint(0, 30))) for _ in range(240)]
    rows = [(random.choice(["en", "de", None]), random.choice(["a", "b", "b", "b", None, "é"]), text) for text in texts]
    rows += [("en", "a", None), ("en", "a", "so " * 200_000), ("fr", "a", "rare"), ("fr", "b", ""), ("fr", "c", None), ("it", "a", "12")] + rows[:9]
    docs = spark.createDataFrame([(*r, 1, "") for r in rows], "lang string, source string, text string, n int, term string")
    found = divergence.source_divergence(docs.repartition(4), min_docs=10, top=5)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 5)


def test_an_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_perfect_hash_numbers_its_terms_and_no_others(monkeypatch):
    terms = pa.array([f"word{k}é" for k in range(20000)])
    for levels in (40, 2):  # with two levels most terms are left to the list
        monkeypatch.setattr(divergence.PerfectHash, "LEVELS", levels)
        found = divergence.PerfectHash(terms)
        assert sorted(found[terms].tolist()) == list(range(20000))
        assert found.terms.take(pa.array(found[terms])).equals(terms)
        assert (found[pa.array([f"other{k}" for k in range(5000)] + ["", None])] == -1).all()
