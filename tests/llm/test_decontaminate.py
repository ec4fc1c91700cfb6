"""Shared word windows against a search for every window in every document."""

import hashlib
import re

import pytest

from punctuality.llm.decontaminate import contamination_report, without_contamination
from tests.llm.texts import SCHEMA, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def items_from(rows):
    texts = [r[1] for r in rows if r[1]]
    return [
        ("b", " ".join(texts[5].split()[3:25])),
        ("a", texts[41]),
        ("short", " ".join(words(texts[7])[2:5])),
        ("none", "absent " * 12),
        ("empty", "..."),
        ("b", " ".join(texts[9].split()[:11]).upper()),
        (None, None),
    ]




@pytest.mark.parametrize("set_size", [1000, 9])
def test_report_matches_plain_search(spark, set_size):
    rows = odd_documents()
    items = items_from(rows)
    want = []
    for r in rows:
        own, hit, names = words(r[1]), set(), set()
        for name, text in items:
            item = words(text)
            windows = {tuple(item[i : i + 10]) for i in range(max(1, len(item) - 9))} if item else set()
            for w in windows:
                for i in range(len(own) - len(w) + 1):
                    if tuple(own[i : i + len(w)]) == w:
                        hit.update(range(i, i + len(w)))
                        names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        want.append((r[0], len(own), len(hit), len(names), digest, bool(hit)))
    docs, tests = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id string, text string")
    got = [tuple(r) for r in contamination_report(docs, tests, set_size=set_size).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    clean = without_contamination(docs, tests, set_size=set_size)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id for r in clean.collect()), key=repr) == sorted((w[0] for w in want if not w[5]), key=repr)


def test_cut_removes_only_the_shared_words(spark):
    leak = "one two three four five six seven eight nine ten, eleven"
    docs = spark.createDataFrame([(1, f"Été before, {leak.upper()}! After it."), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", leak)], "item_id string, text string")
    got = {r.doc_id: r.text for r in without_contamination(docs, items, cut=True).collect()}
    assert got == {1: "Été before, ! After it.", 2: "clean", 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame(odd_documents()[:3], SCHEMA)
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in contamination_report(docs, nothing).collect()] == [0, 0, 0]
    assert contamination_report(spark.createDataFrame([], SCHEMA), docs.selectExpr("doc_id item_id", "text")).collect() == []
