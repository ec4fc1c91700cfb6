"""SimHash fingerprints and groups against all pairs of a small table."""

import random

import xxhash

from punctuality.llm.simhash_dedup import fingerprint, fingerprint_links, near_duplicates, tree_links, without_near_duplicates
from tests.llm.texts import SCHEMA, odd_documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_groups_match_all_pairs(spark):
    rows = odd_documents()
    prints = [plain_fingerprint(r[1]) for r in rows]
    label = plain_components(sorted(set(prints)), 2)
    least = {}
    for r, f in zip(rows, prints):
        least[label[f]] = min((i for i in (least.get(label[f]), r[0]) if i is not None), default=None)
    want = sorted(((r[0], f"{f:016x}", least[label[f]]) for r, f in zip(rows, prints)), key=repr)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((tuple(r) for r in near_duplicates(docs).collect()), key=repr) == want
    kept = {i for i, _, c in want if i == c}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted((r[0] for r in rows if r[0] in kept), key=repr)


def test_crowded_shards_lose_no_link(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = set(centres) | {rng.getrandbits(64) for _ in range(100)}
    for c in centres:
        for _ in range(150):
            c ^= 1 << rng.randrange(64)
            values.add(c if rng.random() < 0.5 else c ^ 1 << rng.randrange(64))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, tree_size=8).collect()
    mask = (1 << 64) - 1
    assert all(((r.a & mask) in values) and ((r.b & mask) in values) for r in links)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for r in links:
        parent[root(r.a & mask)] = root(r.b & mask)
    want = plain_components(sorted(values), 2)
    by_root = {}
    for v in values:
        by_root.setdefault(root(v), set()).add(want[v])
    assert all(len(s) == 1 for s in by_root.values()) and len(by_root) == len(set(want.values()))


def test_tree_reports_a_link_for_each_member():
    assert sorted(tree_links([0, 1, 3, 1 << 20 | 0xFF], 1)) == [(1, 0), (3, 0)]


def test_long_text_in_several_blocks(monkeypatch):
    monkeypatch.setattr("punctuality.llm.simhash_dedup.HASHES_AT_ONCE", 7)
    text = "a bc def gh i jk lmn o pq rst " * 5
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
