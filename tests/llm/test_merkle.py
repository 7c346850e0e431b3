"""The Merkle manifest against a tree built row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cairn.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return hashed("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def tree(nodes):
    """The root of some hashes, and each one's neighbours on the way up."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        nodes, owners = [hashed(nodes[i] for i in r) for r in runs], [[x for i in r for x in owners[i]] for r in runs]
    return nodes[0], proofs


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        members = sorted(((r[0] is not None, r[0] or 0, leaf_of(r)) for r in by_source[name]))
        trees.append((members, *tree([m[2] for m in members])))
    root, above = tree([t[1] for t in trees])
    return [(doc_id if known else None, leaf, subroot, root, hashed(own + up)) for (members, subroot, proofs), up in zip(trees, above)
            for (known, doc_id, leaf), own in zip(members, proofs)], root


def made_rows(sizes):
    return [(i + 1, source, None if i % 7 == 0 else "en", i if i % 5 else None, None if i % 11 == 0 else f"Téxt {i}" * (i % 4))
            for source, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("digits", [1, 3])
def test_manifest_equals_a_tree_built_by_hand(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)  # 1: trees of several blocks
    monkeypatch.setattr(merkle, "BLOCK", 16 ** digits)
    rows = made_rows({"a": 700, None: 17, "": 1, "é": 16, "b": 2, **{f"s{i}": 1 for i in range(13)}})
    rows += [rows[0], rows[0], (None, "a", None, None, None)]  # made-up repeated rows and a row without an id
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = merkle.verify(merkle.manifest(docs), F.col("leaf")).collect()
    want, root = expected(rows)
    key = lambda r: (r[0] or 0, *r[1:])
    assert sorted([(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found], key=key) == sorted(want, key=key)
    assert all(r["verified"] and r["folded_root"] == root for r in found)


def test_changed_rows_are_noticed(spark):
    docs = spark.createDataFrame([(*r, "x") for r in made_rows({"a": 40, "b": 1})], SCHEMA)
    changed = F.when(F.col("doc_id") == 5, merkle.digest(F.lit("other")))
    found = merkle.verify(merkle.manifest(docs, keep={"changed": changed}), F.coalesce("changed", "leaf")).collect()
    assert all(r["verified"] == (r["doc_id"] != 5) for r in found) and len(found) == 41


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, "long " * 100_000, "x")], SCHEMA)
    row, = merkle.verify(merkle.manifest(docs), F.col("leaf")).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf_of((1, None, None, None, "long " * 100_000)) and row["proof"] == []
    assert merkle.manifest(docs.limit(0)).collect() == []
