"""Hash trees and proofs against a plain tree built in memory."""

import hashlib

from pyspark.sql import functions as F

from punctuality.llm import merkle_manifest
from punctuality.llm.merkle_manifest import LEAF_COLUMNS, leaf_digest, proofs
from tests.llm.texts import SCHEMA, odd_documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root and, for every leaf, the siblings on its way up; None where a node has none."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, at):
            path.append(nodes[place ^ 1] if place ^ 1 < len(nodes) else None)
        at = [place // 2 for place in at]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_proofs(rows):
    trees = {}
    for r in rows:
        leaf = plain_leaf([r[0], r[3], r[2], r[4], r[1]])
        trees.setdefault(r[2], []).append(((r[0] is not None, r[0] or 0, leaf), r[0], leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = [plain_tree([leaf for *_, leaf in sorted(trees[n])]) for n in names]
    root, above = plain_tree([subroot for subroot, _ in built])
    return [
        (doc_id, leaf, subroot, root, path + up)
        for n, (subroot, paths), up in zip(names, built, above)
        for (_, doc_id, leaf), path in zip(sorted(trees[n]), paths)
    ]


def documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs, leaf_digest([docs[c] for c in LEAF_COLUMNS])


def test_proofs_match_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "SPAN", 2)
    rows = odd_documents() + [(1000 + i, "x", ["de", "fr", "é"][i % 3 if i < 6 else 0], None, i, None, None) for i in range(40)]
    docs, copy = documents(spark, rows)
    found = proofs(docs, copy).collect()
    assert all(r.verified and r.folded_root == r.root for r in found)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.path) for r in found]
    assert sorted(got, key=repr) == sorted(plain_proofs(rows), key=repr)


def test_altered_copies_fail(spark):
    rows = [(i, f"text {i}", "en", "web", 6, None, None) for i in range(300)]
    docs, _ = documents(spark, rows)
    altered = F.when(docs["doc_id"] % 10 == 0, F.lit("other text")).otherwise(docs["text"])
    found = proofs(docs, leaf_digest([docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"], altered])).collect()
    assert {r.doc_id for r in found if not r.verified} == set(range(0, 300, 10))
    assert len({r.folded_root for r in found}) == 31


def test_one_document_and_none(spark):
    docs, copy = documents(spark, [(1, None, None, None, None, None, None)])
    row = proofs(docs, copy).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.path == [] and row.verified
    docs, copy = documents(spark, [])
    assert proofs(docs, copy).collect() == []
