"""Repeated strings against a dictionary of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from punctuality.llm import repeated_text
from punctuality.llm.repeated_text import remove_repeats, remove_repeats_job, stretches
from punctuality.llm.suffix_array import common_prefixes, suffix_array
from punctuality.llm.tables import written
from tests.llm.texts import SCHEMA, odd_documents, prose


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for size, letters in ((0, 1), (1, 1), (50, 1), (300, 2), (500, 4)):
        data = bytes(rng.randrange(letters) for _ in range(size))
        order = suffix_array(np.frombuffer(data, np.uint8))
        want = sorted(range(size), key=lambda i: data[i:])
        assert order.tolist() == want
        shared = common_prefixes(np.frombuffer(data, np.uint8), order, np.array([0, size // 3]), np.array([size // 3, size - size // 3]), 20)
        for i in range(1, size):
            a, b = data[want[i - 1] :], data[want[i] :]
            assert shared[i] == min(20, next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not b for b, g in zip(b"\0" + gone, gone))
        yield len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)


@pytest.mark.parametrize("shard_stretches", [2048, 3])
def test_matches_all_windows(spark, shard_stretches):
    rng = random.Random(8)
    rows = [r for r in odd_documents() if len(r[1] or "") < 50_000]
    passage = prose(rng, 30)
    extra = [f"{prose(rng, rng.randint(0, 9))} {passage[rng.randint(0, 20) : rng.randint(60, 200)]}{prose(rng, 5)}" for _ in range(60)]
    extra += ["ab" * 200, "x" * 90, "x" * 41, "x" * 40, passage * 3, "-" * 3000 + "a", "=+" * 700 + "b", "b" + "=+" * 650, "q" * 41, "r" * 40]
    rows += [(1000 + i, t, None, None, None, "own", i) for i, t in enumerate(extra)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = remove_repeats(docs, length=40, anchor_bytes=12, shard_stretches=shard_stretches)
    assert found.columns == [*docs.columns, "n_bytes", "n_removed", "n_spans", "kept"]
    want = [(r[0], *x) for r, x in zip(rows, plain([(r[1] or "").encode() for r in rows], 40))]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_uniform_text_has_fewer_stretches_than_random_text():
    data = np.random.default_rng(0).integers(0, 256, 1_000_000).astype(np.uint8)
    usual = len(stretches(data, np.array([0, len(data)]), 200, 40)[0])
    for unit in (b"-", b"=+", b"0123456789"):
        data = np.frombuffer(unit * (1_000_000 // len(unit)), np.uint8)
        assert len(stretches(data, np.array([0, len(data)]), 200, 40)[0]) < usual / 2


def test_default_length_and_digests(spark, tmp_path):
    """Passages just below, at and above the shortest that is removed, beside runs of one pattern."""
    rng = random.Random(4)
    passage = prose(rng, 100)
    texts = [f"{prose(rng, 40)}|{passage[at : at + size]}|{prose(rng, 40)}" for size in (198, 199, 200, 201, 350) for at in (0, 3)]
    texts += ["-" * 100_000, "-" * 70_000 + prose(rng, 50), "ab" * 120, "z" * 200, "w" * 201, "", None, texts[0]]
    docs = spark.createDataFrame([(i, t, None, None, None, None, i) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = [(i, *x[:3], hashlib.sha256(x[3]).hexdigest()) for i, x in enumerate(plain([(t or "").encode() for t in texts], 200))]
    assert sorted(tuple(r) for r in remove_repeats_job(spark, str(tmp_path)).collect()) == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_crowded_near_copies_take_no_row_for_every_window(spark, monkeypatch):
    """Copies with one changed word each, too many for a shard, make fewer rows in later steps than in the first."""
    rng = random.Random(6)
    words = prose(rng, 150).split(" ")
    texts = []
    for i in range(200):
        at = rng.randrange(len(words))
        texts.append(" ".join([*words[:at], f"changed{i}", *words[at + 1 :]]))
    rows = {}

    def counted(df, job):
        table = written(df, job)
        rows.setdefault(job, []).append(table.count())
        return table

    monkeypatch.setattr(repeated_text, "written", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = remove_repeats(docs, shard_stretches=40)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect())
    assert got == [(i, *x) for i, x in enumerate(plain([t.encode() for t in texts], 200))]
    assert max(max(n) for n in rows.values()) == rows["stretches"][0], rows
