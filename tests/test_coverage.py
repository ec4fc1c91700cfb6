"""Coverage, archive and export-file checks."""

from __future__ import annotations

import io
import os
import zipfile

import duckdb
import pytest

from punctuality.plans import ingest
from tests.conftest import assert_same_rows, sf_dir


def _member_lines(tables_dir):
    """CSV member lines of every archive, read with Python's zipfile as an independent check."""
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT archive_name, year, month, content FROM read_parquet('{tables_dir}/ontime_archives.parquet')"
    ).fetchall()
    out, inventory = [], {}
    for name, year, month, content in rows:
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            inventory[name] = (name, year, month, 0, None, None, None)
            continue
        members = [i for i in z.infolist() if not i.is_dir()]
        csv = [i for i in members if i.filename.lower().endswith(".csv")]
        data_lines = 0
        for info in csv:
            text = z.read(info).decode("utf-8")
            lines = text.splitlines()
            data_lines += max(len(lines) - 1, 0)
            out += [(f"{name}/{info.filename}", i + 1, line) for i, line in enumerate(lines)]
        inventory[name] = (name, year, month, len(members), len(csv), sum(i.file_size for i in csv), data_lines)
    return out, inventory, rows


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ingest_archives_equals_ingest_of_member_texts(spark, sf, scratch_dir):
    d = sf_dir(sf)
    lines, _, _ = _member_lines(d)
    con = duckdb.connect()
    con.execute("CREATE TABLE ontime_csv_lines(file_name VARCHAR, line_no BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO ontime_csv_lines VALUES (?, ?, ?)", lines)
    got = ingest.ingest_archives_job(spark, d, os.path.join(scratch_dir, "t"))
    assert_same_rows(got, con, ingest.INGEST_FLIGHTS_SQL)
