"""Licence texts in other layouts and spellings."""

import textwrap

from punctuality.llm.license_scan import scan_licenses
from punctuality.llm.license_texts import BSD_3_CLAUSE, ISC, KNOWN_LICENSES, MIT, long_licenses, without_numbers
from tests.llm.texts import SCHEMA, odd_documents


def test_known_texts_are_found(spark):
    rewritten = "Copyright (c) 2020 Someone\n\n" + MIT.upper().replace("SUBLICENSE", "sublicence").replace(". ", ".\n  ").replace('"', "“")
    texts = [rewritten, ISC + " And more.", "Some prose.\n * released under the MIT LICENCE\nMore prose.", "Licensed under CC BY-NC 4.0.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in scan_licenses(docs, spark.createDataFrame(KNOWN_LICENSES, "license string, text string")).collect()}
    assert [rows[i].license for i in range(6)] == ["MIT", None, None, "CC-BY-NC-4.0", None, None]
    assert [rows[i].notices for i in range(6)] == [[], [], ["MIT"], [], [], []]


def test_copyright_lines_do_not_count(spark):
    marks = ["(c) 2020 Name", "© 2020 Name", " * (C) Name", "(c) Copyright 2020 Name", "Copyright © 2020 Name"]
    points = "(a) one thing\n(b) another\n%s"
    texts = [f"{mark}\n\n{text}" for mark in marks for text in (MIT, ISC)] + [points % "(c) a third", points % "(c) 2020 Name"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = [*KNOWN_LICENSES, ("points", "(a) one thing (b) another (c) a third")]
    found = {r.doc_id: r.license for r in scan_licenses(docs, spark.createDataFrame(known, "license string, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == ["MIT", "ISC"] * len(marks) + ["points", None]


def test_long_licenses_are_found_in_any_layout(spark):
    whole = dict(reversed(long_licenses()))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC-BY-4.0", "CC0-1.0"} <= set(whole)
    bsd = "Copyright (c) 2020, Name\nAll rights reserved.\n\n"
    texts = [*whole.items(), ("BSD-3-Clause", bsd + BSD_3_CLAUSE), ("BSD-3-Clause", bsd + without_numbers(BSD_3_CLAUSE))]
    texts.append(("GPL-3.0", whole["GPL-3.0"].partition("How to Apply")[0]))
    for name, text in [("MIT", MIT), ("BSD-3-Clause", BSD_3_CLAUSE), ("Apache-2.0", whole["Apache-2.0"]), ("MPL-2.0", whole["MPL-2.0"])]:
        texts += [(name, "\n\n".join(textwrap.fill(p, width, break_on_hyphens=False) for p in text.split("\n\n"))) for width in (*range(50, 100, 3), 9_999)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in scan_licenses(docs, spark.createDataFrame(KNOWN_LICENSES, "license string, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    known = spark.createDataFrame(KNOWN_LICENSES, "license string, text string")
    rows = scan_licenses(docs, known).collect()
    assert len(rows) == docs.count() and all(r.license is None and r.notices == [] for r in rows)
    assert scan_licenses(docs.where("false"), known).collect() == []
    assert len(scan_licenses(docs, known.where("false")).collect()) == docs.count()
