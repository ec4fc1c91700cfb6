"""Benchmark decontamination: training text that repeats the text of test items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. A test item's windows are its n-grams of words; an item with
fewer words is one window. The set of windows is broadcast, and every window
of every document is looked up by a rolling hash. Each hit is then verified
word by word against the items, so a hash collision marks nothing.

The set is broadcast in blocks of bounded size: one pass over the documents
for each, so the benchmark may be as large as it likes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.llm.arrow_text import text_of, text_slices
from punctuality.llm.rolling_hash import range_hashes
from punctuality.llm.tables import ROW, packed_with_text, read, text_column, unpacked, written

WINDOW_WORDS = 10
# Windows in one broadcast set, about 200 bytes each.
SET_SIZE = 200_000

# Odd multiplier of the rolling hash over words.
_WORD_STEP = 0xC2B2AE3D27D4EB4F

_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in ``data``, and how many words stand before each offset."""
    inside = np.concatenate(([False], _WORD_BYTE[data], [False]))
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a word ends with its document
    starts_here[joined] = ends_here[joined] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` neighbouring words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    count = len(words) - n + 1
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_WORD_STEP) + words[i : i + count]
    return out ^ (out >> np.uint64(32))


class WindowSet:
    """Windows of test items by hash, for one block of them."""

    def __init__(self, windows: dict[bytes, list[str]]):
        self.items = windows
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths: dict[int, list[int]] = {}
        for window in windows:
            data = np.frombuffer(window, np.uint8)
            starts, ends, _ = words_of(data, np.array([0, len(data)]))
            lengths.setdefault(len(starts), []).append(int(window_hashes(range_hashes(data, starts, ends), len(starts))[0]))
        for n, hashes in lengths.items():
            known = np.unique(np.array(hashes, np.uint64))
            seen = np.zeros(1 << 22, bool)
            seen[known & np.uint64(len(seen) - 1)] = True
            self.by_length[n] = known, seen

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Window lengths with the first words of windows whose hash is known."""
        for n, (known, seen) in self.by_length.items():
            hashes = window_hashes(words, n)
            maybe = np.flatnonzero(seen[hashes & np.uint64(len(seen) - 1)])
            at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            yield n, maybe[known[at] == hashes[maybe]]


def item_windows(text: str | None, n: int) -> Iterator[bytes]:
    """The distinct windows of a test item, its words joined by spaces."""
    data = _LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    starts, ends, _ = words_of(data, np.array([0, len(data)]))
    raw = data.tobytes()
    words = [raw[a:b] for a, b in zip(starts, ends)]
    if words:
        yield from {b" ".join(words[i : i + n]): None for i in range(max(1, len(words) - n + 1))}


def window_sets(items: DataFrame, id_col: str, text_col: str, n: int, set_size: int) -> Iterator[WindowSet]:
    """All windows of the items, in sets of bounded size; the driver holds one set at a time."""
    windows: dict[bytes, list[str]] = {}
    held = 0
    for item, text in items.select(items[id_col].cast("string"), items[text_col].cast("string")).toLocalIterator():
        for window in item_windows(text, n):
            if held >= set_size:
                yield WindowSet(windows)
                windows, held = {}, 0
            windows.setdefault(window, []).append(item or "")
            held += 1
    if windows:
        yield WindowSet(windows)


def _scan(docs: DataFrame, inside: str | None, windows: WindowSet) -> DataFrame:
    """``docs`` (packed rows with ``_words, _spans, _items``) with the hits of one set of windows added.

    A span is a run of hit words, as its first and its last byte's successor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    names = docs.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            spans, items = batch.column("_spans").to_pylist(), batch.column("_items").to_pylist()
            for first, end, data, offsets in text_slices(text_of(batch, inside)):
                data = _LOWER[data]
                starts, ends, before = words_of(data, offsets)
                n_words[first:end] = np.diff(before)
                words = range_hashes(data, starts, ends)
                hits: dict[int, tuple[set[tuple[int, int]], set[str]]] = {}
                for n, found in known.candidates(words):
                    rows = np.searchsorted(before, found, side="right") - 1
                    whole = found + n <= before[rows + 1]
                    for w, row in zip(found[whole].tolist(), rows[whole].tolist()):
                        key = b" ".join([data[a:b].tobytes() for a, b in zip(starts[w : w + n], ends[w : w + n])])
                        if (of := known.items.get(key)) is not None:
                            at, names_hit = hits.setdefault(row, (set(), set()))
                            at.add((w, w + n))
                            names_hit.update(of)
                for row, (at, names_hit) in hits.items():
                    base = offsets[row]
                    new = [(int(starts[w] - base), int(ends[w] - base)) for w in sorted({w for a, b in at for w in range(a, b)})]
                    old = [(s["start"], s["end"]) for s in spans[first + row]]
                    spans[first + row] = [{"start": a, "end": b} for a, b in sorted({*old, *new})]
                    items[first + row] = sorted({*items[first + row], *names_hit})
            out = {"_words": pa.array(n_words), "_spans": pa.array(spans, batch.schema.field("_spans").type), "_items": pa.array(items, batch.schema.field("_items").type)}
            yield pa.RecordBatch.from_arrays([out.get(c, batch.column(c)) for c in names], names)

    return docs.mapInArrow(scan, docs.schema)


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    set_size: int = SET_SIZE,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every document with the words that it shares with test items.

    Returns packed rows (see ``packed_with_text``) of the columns ``keep``
    with ``_words`` (number of words), ``_spans`` (the hit words, as byte
    ranges of the UTF-8 text, in order) and ``_items`` (sorted ids, as
    strings, of the items with a window in the text; a null id counts as
    empty). A null text has no words.
    """
    rows, inside = packed_with_text(docs, text_col, keep)
    marked = rows.select(
        "*",
        F.lit(0).cast("long").alias("_words"),
        F.array().cast("array<struct<start: long, end: long>>").alias("_spans"),
        F.array().cast("array<string>").alias("_items"),
    )
    passes = 0
    for windows in window_sets(items, item_id_col, item_text_col, window_words, set_size):
        marked = _scan(written(marked, "decontamination") if passes else marked, inside, windows)
        passes += 1
    return marked if passes else _scan(marked, inside, WindowSet({}))


def contamination_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """Per document: ``<id_col>, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``items_sha256`` is the digest of the hit items' ids, sorted as strings
    and joined by commas.
    """
    marked = mark_contamination(docs, items, keep=[id_col], **options)
    return marked.select(
        F.col(ROW).getField(id_col).alias(id_col),
        F.col("_words").alias("n_words"),
        F.size("_spans").cast("long").alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "_items"), 256).alias("items_sha256"),
        (F.size("_spans") > 0).alias("contaminated"),
    )


def without_contamination(docs: DataFrame, items: DataFrame, cut: bool = False, text_col: str = "text", **options: object) -> DataFrame:
    """``docs`` without the documents that share a window with a test item; all columns are kept.

    With ``cut``, documents stay and only the hit words go from their text,
    with what separates neighbouring ones.
    """
    marked = mark_contamination(docs, items, text_col=text_col, **options)
    if not cut:
        return unpacked(marked.where(F.size("_spans") == 0))
    text = text_column(text_col if docs.schema[text_col].dataType == T.StringType() else None)
    stops = F.concat("_spans", F.array(F.struct(F.octet_length(text).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))))
    raw = text.cast("binary")

    def gap(stop: Column, i: Column) -> Column:
        begin = F.when(i == 0, F.lit(0).cast("long")).otherwise(F.element_at("_spans", F.greatest(i, F.lit(1))).getField("end"))
        piece = raw.substr((begin + 1).cast("int"), (stop.getField("start") - begin).cast("int")).cast("string")
        between = (i > 0) & (i < F.size("_spans")) & ~piece.rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")
        return F.when(between, F.lit("")).otherwise(piece)

    kept = F.when(F.size("_spans") == 0, text).otherwise(F.concat_ws("", F.transform(stops, gap)))
    return unpacked(marked, kept.alias(text_col))


def contamination_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that all documents share with the benchmark's items."""
    return contamination_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
