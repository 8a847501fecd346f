"""The dataset manifest against hash trees built with plain Python, on
made-up rows."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from touchline.llm import merkle, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, proof string, digest int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, fan_out):
    """Root, and per leaf the siblings before and after on every level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, k in zip(paths, at):
            first = k - k % fan_out
            path.append(("".join(leaves[first:k]), "".join(leaves[k + 1 : first + fan_out])))
        leaves = [sha(*leaves[k : k + fan_out]) for k in range(0, len(leaves), fan_out)]
        at = [k // fan_out for k in at]
    return (leaves or [None])[0], paths


def expected(rows, fan_out):
    """Sorted (id, leaf, subroot, root, proof) of rows of id, group, leaf."""
    groups = {}
    for name, group, digest in rows:
        groups.setdefault(group, []).append((name, digest))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, d in sorted(groups[g])], fan_out) for g in order}
    root, tops = tree([trees[g][0] for g in order], fan_out)
    return sorted(
        (name, digest, trees[g][0], root, path + top)
        for g, top in zip(order, tops)
        for (name, digest), path in zip(sorted(groups[g]), trees[g][1])
    )


@pytest.mark.parametrize("fan_out, block", [(2, 4), (2, 256), (3, 9), (5, 2)])
def test_proofs_equal_plain_trees(spark, monkeypatch, fan_out, block):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block)
    sizes = {"en": 70, "de": 16, None: 5, "": 1, "é": 9, "z": 17}
    rows = [(k // 2 if g == "en" else k, g, sha(str(k % 60))) for g, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "id int, lang string, leaf string").repartition(5)
    found = merkle.manifest(docs, "lang", "id", "leaf", fan_out=fan_out)
    assert found.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    steps = [
        (r.id, r.leaf, r.subroot, r.root, [(s.before.hex(), s.after.hex()) for s in r.proof]) for r in found.collect()
    ]
    assert sorted(steps) == expected(rows, fan_out)


def test_changed_lengths_break_their_proofs(spark, tmp_path):
    rows = [(k, f"text {k}é" if k % 5 else None, ["en", "de", None][k % 3], "s", k if k % 4 else None, "", 1) for k in range(60)]
    rows += [(100, "x" * 3_000_000, "en", None, 3_000_000, None, None), (101, "", "fr", "s", 0, "", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    leaves = {r[0]: leaf(r[0], r[3], r[2], r[4], r[1]) for r in rows}
    want = {r[0]: r for r in expected([(r[0], r[2], leaves[r[0]]) for r in rows], 2)}
    found = queries.manifest_proofs(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        _, own, subroot, root, path = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (own, subroot, root)
        assert r.proof_sha256 == sha(*(a + b for a, b in path))
        n_chars = rows[r.doc_id if r.doc_id < 60 else r.doc_id - 40][4]
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0 or n_chars is None)
        assert r.verified == (r.folded_root == root)


def test_an_empty_table_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], "id int, lang string, leaf string")
    assert merkle.manifest(docs, "lang", "id", "leaf").count() == 0
