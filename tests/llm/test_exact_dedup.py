"""Exact duplicates against a dictionary of whole texts."""

import hashlib

from punctuality.llm.exact_dedup import exact_duplicates
from tests.llm.texts import SCHEMA, odd_documents

UPPER = {c: c + 32 for c in range(65, 91)}


def test_groups_equal_whole_texts(spark):
    rows = odd_documents()
    groups = {}
    for r in rows:
        groups.setdefault((r[1] or "").translate(UPPER), []).append(r[0])
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    got = [tuple(r) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA), first_digit=4).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
