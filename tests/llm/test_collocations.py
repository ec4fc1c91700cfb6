"""Phrase counts and scores against plain dictionaries."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from punctuality.llm import bitmaps, collocations as module
from punctuality.llm.collocations import collocations
from tests.llm.texts import SCHEMA, odd_documents

UPPER = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for r in rows:
        lang = r[2] or "und"
        for piece in re.split("[.,;:!?\n-\r]", (r[1] or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        scores = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scores.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scores)[:top], start=1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return found


def prose(rng, words):
    pool = ["the", "cat", "sat", "on", "a", "Mat", "é", "new", "york", "of", "in"]
    return "".join(rng.choice(pool) + rng.choice(["  ", " ", " ", " ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(words))


@pytest.mark.parametrize("bits", [26, 8])
def test_matches_plain_counts(spark, monkeypatch, bits):
    monkeypatch.setattr(bitmaps, "BITS", bits)
    rng = random.Random(11)
    rows = odd_documents()[:60] + [(i, prose(rng, 80), ["en", "de", None][i % 3], None, None, None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, min_count=4, top=150).collect())
    want = sorted(plain_collocations(rows, 4, 150))
    assert len(got) > 200 and got == want


def test_words_of_one_bucket_count_for_their_own_language(spark):
    names = [f"w{i}" for i in range(150_000)]
    seeds = [np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64) for lang in ("de", "en")]
    text = " ".join(names).encode()
    de, en = [module.Words(np.frombuffer(text, np.uint8), np.array([0, len(text)]), np.array([0]), seed).keys >> np.uint64(32) for seed in seeds]
    _, of_de, of_en = np.intersect1d(de, en, return_indices=True)
    assert len(of_de)
    rows = [("de", f"{names[of_de[0]]} a b"), ("en", f"c {names[of_en[0]]}")]
    found = module.count_runs(spark.createDataFrame(rows, "lang string, text string").coalesce(1), []).groupBy("lang").sum("n")
    assert sorted(tuple(r) for r in found.collect()) == [("de", 3), ("en", 2)]


def test_scores_past_64_bits_are_exact(spark):
    a, n, left, right = 3_000_000_000_001, 9_000_000_000_000_007, 3_000_000_000_011, 7_000_000_000_123
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(module._score(row.a, row.n, row.l, row.r)).first()[0] == 1000 * a * n // (left * right)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
