"""Encoding by guess and check against the tokenizers library, on made-up
texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import speculative_bpe

ODD = [
    None,
    "",
    " \t\n ",
    "Don't STOP!!, we'll see...",
    "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "no break 　wide \u0085 next\x1cfile",
    "é ́x İ ẞ ﬁ ΣΑΣ ١٢ \U0001d518",
    "z" * 5000 + " " + "ab" * 3000,
    "the same text",
    "the same text",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_encode_and_decode_as_the_library_does(spark, path):
    rows = [(k // 2 * 2, text, "clash") for k, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3)
    found = speculative_bpe.decode_documents(speculative_bpe.encode_documents(docs, path), path)
    library = Tokenizer.from_file(path)
    want = []
    for k, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((k, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert speculative_bpe.encode_documents(docs.where(F.lit(False)), path).count() == 0


def test_random_words_merge_as_the_library_does(path):
    random.seed(7)
    letters = ["aeinorst", "ab", "éüßa", "0123", "'-.,"]
    words = ["".join(random.choices(random.choice(letters), k=random.randint(1, 24))) for _ in range(20000)]
    found = speculative_bpe.SpeculativeEncoder(path).encode(words)
    library = Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)
    assert [ids.tolist() for ids in found] == [known.ids for known in library]


def test_neighbours_are_compatible_exactly_if_merging_leaves_them(path):
    rules = speculative_bpe.SpeculativeEncoder(path).rules
    inner = [i for text, i in rules.id_of.items() if not text.endswith(speculative_bpe.END)]
    text_of = {i: text for text, i in rules.id_of.items()}
    random.seed(3)
    pairs = np.array([[random.choice(inner), random.choice(inner)] for _ in range(3000)])
    for (a, b), good in zip(pairs.tolist(), rules.compatible(pairs[:, 0], pairs[:, 1]).tolist()):
        symbols = np.array([rules.id_of[c] for c in text_of[a] + text_of[b]])
        merged, _ = rules.merge(symbols, symbols * 0)
        assert (merged.tolist() == [a, b]) == good


def test_unknown_ids_are_left_out(spark, path):
    rows = spark.createDataFrame([(1, [320, 10**6, -1, None, 49407]), (2, None)], "doc_id int, ids array<int>")
    texts = {r.doc_id: r.decoded for r in speculative_bpe.decode_documents(rows, path).collect()}
    assert texts == {1: Tokenizer.from_file(path).id_to_token(320) + " <|endoftext|>", 2: ""}
