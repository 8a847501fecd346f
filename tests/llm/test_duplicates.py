"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from touchline.llm import recompression, simhash, suffix_index

SCHEMA = "doc_id bigint, text string, key string, anchor int, fingerprint string"


def made_up_texts():
    """Texts made up for the test: passages shared at odd offsets, copies,
    periodic text, nulls, empty and wordless texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = prose(90)
    texts = [None, "", "  \n", "one", "to " * 300, "to " * 150 + "end", prose(400), shared, shared]
    texts += [f"{prose(rng.randint(0, 40))} {shared[: rng.randint(100, 500)]} {prose(20)}" for _ in range(20)]
    base = prose(200).split()
    for k in range(12):
        base[k * 7] = f"x{k}"
        texts.append(" ".join(base))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_simhash_groups_match_all_pairs(docs):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    codes = []
    for text in made_up_texts():
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 4)
    assert [found[i].fingerprint for i in range(len(codes))] == [f"{c:016x}" for c in codes]
    assert [found[i].component_id for i in range(len(codes))] == group


def test_pigeonring_links_find_every_near_fingerprint(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)  # also takes crowded keys apart
    rng = random.Random(1)
    codes = {0}
    for _ in range(40):
        center = rng.getrandbits(64)
        codes |= {center} | {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for _ in range(5)}
    signed = np.array(sorted(codes), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(c,) for c in signed], "code bigint")).collect()
    root = {c: c for c in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                assert find(a) == find(b)


def test_one_document_stays_of_each_group(docs):
    kept = simhash.one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_repeated_bytes_match_counting(docs):
    width = 60
    texts = [(t or "").encode() for t in made_up_texts()]
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    for row in suffix_index.remove_repeated_bytes(docs, width=width).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - width + 1):
            if seen[text[i : i + width]] > 1:
                gone[i : i + width] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) > 0).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), spans)
        assert (bytes(row.kept), row.kept_sha256) == (kept, hashlib.sha256(kept).hexdigest())


def test_a_passage_in_thousands_of_surroundings_matches_counting(spark):
    rng, width = random.Random(11), 60
    around = ["".join(rng.choices("abcdef ", k=40)) for _ in range(300)]
    passage = "a phrase of fifty-five letters that stands everywhere. "
    texts = [rng.choice(around) + passage + rng.choice(around) for _ in range(3000)]
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    for row in suffix_index.remove_repeated_bytes(docs, width=width).collect():
        text, gone = texts[row.doc_id], set()
        for i in range(len(text) - width + 1):
            if seen[text[i : i + width]] > 1:
                gone.update(range(i, i + width))
        assert bytes(row.kept).decode() == "".join(c for i, c in enumerate(text) if i not in gone)


def test_suffix_order_and_match_lengths():
    data = np.frombuffer(b"banana\xffbandana\x00\xff\x00\xffaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa\xff", dtype=np.uint8)
    text = data.tobytes()
    assert suffix_index.suffix_array(data).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lengths = suffix_index.RunLengthIndex(data).match_lengths(40)
    for i in range(len(text)):
        inside = text.index(b"\xff", i) - i
        best = max(n for n in range(inside + 1) if n == 0 or text.find(text[i : i + n]) != i or text.find(text[i : i + n], i + 1) > 0)
        assert min(lengths[i], inside) == best


def test_repeated_words_match_scanning_in_order(docs):
    width, seen = 20, set()
    found = {r.doc_id: r for r in recompression.remove_repeated_words(docs, width=width).collect()}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            if window in seen:
                gone[k : k + width] = [True] * width
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words), sum(gone), kept)


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicate_groups, simhash.one_per_group, suffix_index.remove_repeated_bytes, recompression.remove_repeated_words]
)
def test_empty_tables_and_null_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, None, None, None, None), (None, "some words", None, None, None)], SCHEMA)
    assert operator(rows).count() == 2
