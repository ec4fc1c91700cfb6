"""Folders of delivered ZIP archives as a table source of their own.

After ``register(spark)`` a folder is read at once or as a stream::

    spark.read.format("flight_archives").load("/data/archives")
    spark.readStream.format("flight_archives").load("/data/archives")

Every ZIP file in the folder and its subfolders is one partition. Its CSV
members are read line by line, so a task holds a few thousand lines at a time.
Rows are typed as by the ingest jobs and name where they come from. A stream
remembers the archives it has read by their paths below the folder: none is lost
or read twice after a restart, and its offsets grow with the number of archives.
"""

from __future__ import annotations

import csv
import io
import posixpath
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from punctuality.schema import CANONICAL_TO_RAW, FLIGHT_COLUMNS, FLIGHT_SCHEMA

NAME = "flight_archives"
LINES_PER_BATCH = 10_000
_ORIGIN = "archive string, member string, line_no long"
_ARROW = {"string": pa.string(), "double": pa.float64(), "int": pa.int32(), "date": pa.date32()}


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; ``file:/a`` is read like ``file:///a``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _archives(path: str) -> list[str]:
    """Paths of all ZIP files below the folder, in order."""
    system, root = _folder(path)
    files = system.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(posixpath.relpath(f.path, root) for f in files if f.is_file and f.path.lower().endswith(".zip"))


def _typed(texts: list[str | None], name: str, kind: str) -> pa.Array:
    column = pa.array(texts, pa.string())
    if kind == "date" or (kind == "string" and name != "FlightNumber"):
        return column.cast(_ARROW[kind])
    number = column.cast(pa.float64())
    if kind == "double":
        return number
    whole = pc.trunc(number).cast(pa.int64())
    return whole.cast(pa.string()) if name == "FlightNumber" else whole.cast(pa.int32())


def _member_rows(archive: str, member: str, text: io.TextIOWrapper) -> Iterator[pa.RecordBatch]:
    lines = csv.reader(text)
    header = next(lines, None)
    if header is None:
        return
    names = [name.replace('"', "") for name in header]
    places = {name: names.index(raw) for name, _ in FLIGHT_COLUMNS if (raw := CANONICAL_TO_RAW.get(name, name)) in names}
    while True:
        rows, numbers = [], []
        for row in islice(lines, LINES_PER_BATCH):
            if len(row) != len(names):
                raise ValueError(f"bad export line {archive}/{member}:{lines.line_num}: field count differs from header")
            rows.append(row)
            numbers.append(lines.line_num)
        if not rows:
            return
        columns = [pa.array([archive] * len(rows)), pa.array([member] * len(rows)), pa.array(numbers, pa.int64())]
        for name, dtype in FLIGHT_COLUMNS:
            place = places.get(name)
            texts = [None] * len(rows) if place is None else [row[place] or None for row in rows]
            try:
                columns.append(_typed(texts, name, dtype.simpleString()))
            except pa.ArrowInvalid as error:
                raise ValueError(f"bad export lines {archive}/{member}:{numbers[0]}-{numbers[-1]}: cannot parse {name}: {error}") from error
        yield pa.RecordBatch.from_arrays(columns, ["archive", "member", "line_no", *FLIGHT_SCHEMA.names])


def read_archive(folder: str, archive: str) -> Iterator[pa.RecordBatch]:
    """Typed rows of the CSV members of one archive below ``folder``."""
    system, root = _folder(folder)
    try:
        with system.open_input_file(posixpath.join(root, archive)) as file, zipfile.ZipFile(file) as members:
            for info in members.infolist():
                if not info.is_dir() and info.filename.lower().endswith(".csv"):
                    with members.open(info) as raw:
                        yield from _member_rows(archive, info.filename, io.TextIOWrapper(raw, encoding="utf-8", newline=""))
    except (zipfile.BadZipFile, OSError, EOFError, UnicodeDecodeError) as error:
        raise ValueError(f"cannot read archive {archive}: {error}") from error


class ArchivePartition(InputPartition):
    """One archive of a folder."""


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[ArchivePartition]:
        return [ArchivePartition(archive) for archive in _archives(self.folder)]

    def read(self, partition: ArchivePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None and partition.value is not None:
            yield from read_archive(self.folder, partition.value)


class ArchiveStreamReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"archives": []}

    def latestOffset(self) -> dict:
        return {"archives": _archives(self.folder)}

    def partitions(self, start: dict, end: dict) -> list[ArchivePartition]:
        return [ArchivePartition(archive) for archive in sorted(set(end["archives"]) - set(start["archives"]))]

    def read(self, partition: ArchivePartition) -> Iterator[pa.RecordBatch]:
        yield from read_archive(self.folder, partition.value)


class FlightArchives(DataSource):
    """Flight legs of all ZIP archives in a folder."""

    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> str:
        return ", ".join([_ORIGIN, *[f"{name} {dtype.simpleString()}" for name, dtype in FLIGHT_COLUMNS]])

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"])

    def streamReader(self, schema: StructType) -> ArchiveStreamReader:
        return ArchiveStreamReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``flight_archives`` known to the session."""
    spark.dataSource.register(FlightArchives)
