"""Counts, base scores and edited texts against plain Python on made-up rows,
with null, empty and very long texts among them."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from touchline.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    pick = random.Random(3)
    words = ["Ball", "goal", "tor", "é", " x", "ÄB", "😀", "the", "THE", "a"]
    texts = {k: " ".join(pick.choices(words, k=pick.randrange(1, 60))) for k in range(0, 80, 2)}
    texts |= {81: None, 83: "", 85: " \t\n", 87: "x", 89: texts[4], 91: texts[4], -5: "ab", 10**12: "Lone word"}
    return texts | {93: " ".join(pick.choices(words, k=120_000))}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, texts = str(tmp_path_factory.mktemp("corpus")), _texts()
    rows = [(k, t, "en", "s1") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_base_scores_and_counts(spark, corpus):
    folder, texts = corpus

    def tokens(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*WORD.findall(lowered), None]  # None: the end of the text

    held_out = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in texts}
    counts = Counter(t for k, text in texts.items() if not held_out[k] for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    found = queries.document_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        own = tokens(texts[r.doc_id])
        base = math.fsum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert (r.held_out, r.train_tokens, r.n_tokens) == (held_out[r.doc_id], total, len(own))
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9) and math.isfinite(r.score) and r.score < 0


def test_edited_texts_and_likeness(spark, corpus):
    folder, texts = corpus
    order = sorted(texts, reverse=True)
    after = dict(zip(order, [*order[1:], order[0]]))
    found = {r.doc_id: r for r in queries.fingerprint_likeness(spark, folder).collect()}
    assert sorted(found) == sorted(texts)
    for k, r in found.items():
        text, following = texts[k] or "", texts[after[k]] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if edited == text:
            assert r.edited_fingerprint == r.fingerprint and r.near_edited == 1
        if following == text:
            assert r.near_next == 1
    assert found[89].fingerprint == found[91].fingerprint == found[4].fingerprint
    assert found[93].near_edited > 0.4
