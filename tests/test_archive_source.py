"""The archive source against the ingest of the same archives, at once and as a stream."""

from __future__ import annotations

import os
import zipfile

import pytest

from punctuality.plans import ingest
from punctuality.sources import archive_source


def lay_down(rows, folder):
    for r in rows:
        os.makedirs(os.path.join(folder, str(r.year)), exist_ok=True)
        with open(os.path.join(folder, str(r.year), r.archive_name), "wb") as out:
            out.write(r.content)


def streamed(spark, folder, base):
    rows = spark.readStream.format(archive_source.NAME).load(folder)
    query = rows.writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/rows")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/rows")


def test_archives_of_one_name_stay_apart(spark, scratch_dir):
    archive_source.register(spark)
    for year in ("2023", "2024"):
        os.makedirs(f"{scratch_dir}/{year}")
        with zipfile.ZipFile(f"{scratch_dir}/{year}/1.ZIP", "w") as out:
            out.writestr("data/legs.CSV", f'"FlightDate","Origin","Flight_Number_Reporting_Airline",\r\n{year}-01-02,"Q, ""A""",12.00,\r\n')
            out.writestr("readme.html", "no data")
    rows = spark.read.format(archive_source.NAME).load(f"file:{scratch_dir}").collect()
    assert sorted((r.archive, r.member, r.line_no, str(r.Date), r.Origin, r.FlightNumber, r.Dest) for r in rows) == [
        (f"{y}/1.ZIP", "data/legs.CSV", 2, f"{y}-01-02", 'Q, "A"', "12", None) for y in ("2023", "2024")
    ]


def test_unreadable_archive_is_named(spark, scratch_dir):
    archive_source.register(spark)
    with open(f"{scratch_dir}/broken.zip", "wb") as out:
        out.write(b"not an archive; made up for the test")
    with pytest.raises(Exception, match="broken.zip"):
        spark.read.format(archive_source.NAME).load(scratch_dir).collect()
