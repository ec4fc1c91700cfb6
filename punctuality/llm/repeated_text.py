"""Removal of long strings that occur more than once in a corpus, with suffix arrays.

Every byte that lies in a repeated string of ``length`` bytes goes. Sorting all
suffixes of a large corpus is out of reach, and nearly all of them are unique,
so the search first narrows down where repeats can be:

1. Each window of ``length`` bytes chooses an anchor, the 40 bytes in it with
   the smallest hash. Equal windows choose equal anchors, so a window whose
   anchor occurs once is unique. Neighbouring windows with equal anchors form a
   stretch, a few for every ``length`` bytes. Where a text repeats itself at
   once, as in a rule of dashes, a stretch holds its anchor several times.
2. Stretches that occur twice as a whole are repeated, every byte of them.
3. The rest, different stretches around a common anchor and those that hold
   theirs several times, are where repeats begin and end. They are dealt into shards by anchor. Each shard sorts its
   suffixes, and common prefixes of neighbours tell which windows repeat.
4. Too many different stretches around one anchor, as many near copies have, do
   not fit a shard. They are searched in the same way again, as texts of their
   own and with longer anchors. Fewer stretches differ around a longer anchor,
   and one as long as a window leaves hardly any difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.arrow_text import text_slices
from punctuality.llm.bloom import asked, bloom_filter, blocks_for
from punctuality.llm.rolling_hash import OTHER_STEP, range_hashes
from punctuality.llm.suffix_array import common_prefixes, suffix_array
from punctuality.llm.tables import read, unpacked, written

REPEAT_BYTES = 200
ANCHOR_BYTES = 40
# Different stretches of one anchor that a shard may hold, and bytes that are sorted at once.
SHARD_STRETCHES = 2048
SHARD_BYTES = 1 << 20
# Longer stretches, which only text that repeats itself at once has, are cut after so many windows.
STRETCH_WINDOWS = 256
# The most keys that can each have more than their share of all rows.
LARGE_KEYS = 1000
# Bytes that are hashed at once, few enough for the processor's cache.
BLOCK_BYTES = 1 << 16
# Never part of UTF-8, so no match crosses it.
SEPARATOR = 0xFF


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with equal anchors in the texts ``data[offsets[i]:offsets[i + 1]]``.

    Returns the text of each run, its first and its last window's start in that
    text, the hashes of the anchor and of all bytes of the run, and whether the
    run holds its anchor at several places.
    """
    width = length - anchor_bytes + 1
    found = []
    for begin in range(0, max(len(data) - length + 1, 0), BLOCK_BYTES):
        part = data[begin : begin + BLOCK_BYTES + length - 1]
        places = np.arange(len(part) - anchor_bytes + 1)
        hashes = range_hashes(part, places, places + anchor_bytes)
        ordered = (hashes >> np.uint64(24) << np.uint64(24)) | places.astype(np.uint64)
        blocks = np.concatenate((ordered, np.full(-len(ordered) % width, np.iinfo(np.uint64).max))).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = np.arange(len(part) - length + 1)
        anchors = (np.minimum(behind[windows], ahead[windows + width - 1]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        text = np.searchsorted(offsets, windows + begin, side="right") - 1
        inside = windows + begin + length <= offsets[text + 1]
        windows, anchors, text = windows[inside], anchors[inside], text[inside]
        if not len(windows):
            continue
        moved = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))))
        anchor, of = hashes[anchors[moved]], text[moved]
        other = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])))
        part_of_run = (moved - np.maximum.accumulate(np.where(other, moved, 0))) // STRETCH_WINDOWS
        other[1:] |= part_of_run[1:] != part_of_run[:-1]
        new, anchor = moved[other], anchor[other]
        end = np.concatenate((new[1:], [len(windows)])) - 1
        first, last, text = windows[new], windows[end], text[new]
        whole = range_hashes(part, first, last + length, OTHER_STEP)
        found.append((text, first + begin - offsets[text], last + begin - offsets[text], anchor, whole, anchors[new] != anchors[end]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.empty(0, t) for t in (int, int, int, "u8", "u8", bool))


def _all_stretches(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """``key, first, last, anchor, whole, several`` of all stretches of ``key, text``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                text, *numbers, several = stretches(data, offsets, length, anchor_bytes)
                columns = [batch.column(0).slice(row, end - row).take(pa.array(text)), *(pa.array(x.view(np.int64)) for x in numbers), pa.array(several)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "first", "last", "anchor", "whole", "several"])

    return texts.mapInArrow(scan, "key binary, first long, last long, anchor long, whole long, several boolean")


def _joined_evenly(rows: DataFrame, counts: DataFrame, on: list[str], how: str) -> DataFrame:
    """``rows`` joined to ``counts``, which holds the number ``n`` of rows of each key.

    Keys that have more than a share of all rows are broadcast, so that no task
    gets all rows of such a key. There are never more than ``LARGE_KEYS``.
    """
    large = F.col("n") > rows.count() / LARGE_KEYS
    hot = F.broadcast(counts.where(large))
    rest = rows.join(hot, on, "left_anti").join(counts.where(~large), on, how)
    return rows.join(hot, on, how).unionByName(rest)


def repeated_windows(contexts: list[bytes], length: int) -> np.ndarray:
    """Which windows of the contexts, one after the other, occur twice among them."""
    joined = np.frombuffer(b"".join(c + bytes([SEPARATOR]) for c in contexts), np.uint8)
    sizes = np.array([len(c) + 1 for c in contexts])
    starts = np.cumsum(sizes) - sizes
    order = suffix_array(joined)
    like_before = common_prefixes(joined, order, starts, sizes, length) >= length
    repeated = np.zeros(len(joined), bool)
    repeated[order] = like_before | np.concatenate((like_before[1:], [False]))
    counts = sizes - length
    return repeated[np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]


def _search_shards(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of ``shard, key, first, context``: ``key, start, end`` of their bytes."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        repeated = repeated_windows([r[2] for r in rows], length)
        counts = np.array([len(r[2]) - length + 1 for r in rows])
        of = np.repeat(np.arange(len(rows)), counts)
        start = np.array([r[1] for r in rows])[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Neighbouring repeated windows make one span.
        hit = np.flatnonzero(repeated)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (np.diff(of[hit]) > 0)
        first, last = hit[new], hit[np.flatnonzero(np.concatenate((new[1:], [True])))] if len(hit) else hit
        keys = pa.array([r[0] for r in rows], pa.binary()).take(pa.array(of[first]))
        return pa.RecordBatch.from_arrays([keys, pa.array(start[first]), pa.array(start[last] + length)], ["key", "start", "end"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, shard = [], 0, None
        for batch in batches:
            for at, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if at != shard and size > SHARD_BYTES:  # several small shards are sorted together
                    yield solve(held)
                    held, size = [], 0
                shard = at
                held.append(row)
                size += len(row[2])
        if held:
            yield solve(held)

    dealt = contexts.select("shard", "key", "first", "context").repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(search, "key binary, start long, end long")


def _with_context(places: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``shard, key, first, last`` with ``context``, the bytes of those windows in the text ``key``."""
    places = written(places.groupBy("key").agg(F.collect_list(F.struct("shard", "first", "last")).alias("places")), "unclear-stretches")
    blocks = blocks_for(places.count())
    near = asked(texts, "key", bloom_filter(places, "key", blocks), blocks).where("_listed")
    near = near.groupBy("key").agg(F.first("text").cast("binary").alias("text")).join(places, "key")

    def cut(p: Column) -> Column:
        context = F.col("text").substr((p["first"] + 1).cast("int"), (p["last"] - p["first"] + length).cast("int"))
        return F.struct(p["shard"].alias("shard"), p["first"].alias("first"), p["last"].alias("last"), context.alias("context"))

    return near.select("key", F.explode(F.transform("places", cut)).alias("c")).select("key", "c.*")


def _search_crowded(contexts: DataFrame, length: int, anchor_bytes: int, shard_stretches: int) -> DataFrame:
    """Like ``_search_shards``, for stretches too many for a shard: each is searched as a text of its own."""
    place = [F.unhex(F.lpad(F.hex(c), 16, "0")) for c in ("first", "last")]
    pieces = written(contexts.select(F.concat("key", *place).alias("key"), F.col("context").alias("text")), "crowded-stretches")
    found = _spans(pieces, length, anchor_bytes, shard_stretches)
    first = F.conv(F.hex(F.substring("key", -16, 8)), 16, 10).cast("long")
    key = F.col("key").substr(F.lit(1), F.octet_length("key") - 16)
    return found.select(key.alias("key"), (first + F.col("start")).alias("start"), (first + F.col("end")).alias("end"))


def _spans(texts: DataFrame, length: int, anchor_bytes: int, shard_stretches: int) -> DataFrame:
    """``key, start, end`` of repeated strings in ``key, text``; together they cover all."""
    found = _all_stretches(texts, length, anchor_bytes)
    times = F.sum(F.when(F.col("several"), 2).otherwise(1))
    common = written(found.groupBy("anchor").agg(times.alias("times")).where(F.col("times") > 1).select("anchor"), "common-anchors")
    blocks = blocks_for(common.count())
    found = asked(found, "anchor", bloom_filter(common, "anchor", blocks), blocks).where("_listed").drop("_listed")
    found = written(found, "stretches")

    place = F.struct("key", "first", "last")
    variants = found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at"), F.first("several").alias("several"))
    variants = written(variants, "stretch-variants")
    whole = _joined_evenly(found, variants.where(F.col("n") > 1), ["anchor", "whole"], "left_semi")
    spans = whole.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    unsettled = F.max(F.col("several") & (F.col("n") == 1))
    mixed = variants.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), unsettled.alias("unsettled")).where((F.col("n") > 1) | F.col("unsettled"))
    mixed = written(mixed.drop("unsettled"), "mixed-anchors")
    # Stretches around an anchor as long as a window differ only in their number of windows.
    crowded = (F.col("n") > shard_stretches) & F.lit(anchor_bytes < length)

    def contexts(anchors: DataFrame) -> DataFrame:
        unclear = _joined_evenly(variants.drop("n"), anchors, ["anchor"], "inner")
        return _with_context(unclear.select(F.col("anchor").alias("shard"), "at.key", "at.first", "at.last"), texts, length)

    spans = spans.unionByName(written(_search_shards(contexts(mixed.where(~crowded)), length), "repeated-windows"))
    crowds = mixed.where(crowded)
    if crowds.isEmpty():
        return spans
    return spans.unionByName(_search_crowded(contexts(crowds), length, (anchor_bytes + length + 1) // 2, shard_stretches))


def repeated_spans(texts: DataFrame, length: int = REPEAT_BYTES, anchor_bytes: int = ANCHOR_BYTES, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """``key, spans`` for every text of ``key, text`` that holds a repeated string; spans may overlap.

    ``key`` is a digest of the text, so equal texts have one key.
    """
    return _spans(texts, length, anchor_bytes, shard_stretches).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _without(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes of ``spans``, and how many runs were taken out."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            runs += 1
            kept.append(text[at:start])
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def remove_repeats(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, **options: int) -> DataFrame:
    """``docs`` without the bytes of any string of ``length`` bytes that also starts elsewhere.

    Elsewhere is another document or another place of the same one; all
    strings are judged before anything is removed, and none reaches over the
    end of a document. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the bytes that stay, which may begin or end within a
    character. A null text counts as empty, and repeated rows repeat each
    other. The columns ``keep`` (default: all) stay; those named like a result
    are replaced.
    """
    own = docs.select(*[docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)])
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    key = F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in own.columns]).alias("_row"), key.alias("key"), text.alias("text"))
    spans = written(repeated_spans(rows.select("key", "text"), **options), "repeated-spans")
    blocks = blocks_for(spans.count())
    known = asked(rows, "key", bloom_filter(spans, "key", blocks), blocks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_without(t.encode(), s or []) for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist())]
            columns = [batch.column("_row"), batch.column("n_bytes"), pa.array([r for _, r in found], pa.int64()), pa.array([k for k, _ in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "n_bytes", "n_spans", "kept"])

    size = F.octet_length("text").cast("long").alias("n_bytes")
    whole = known.where(~F.col("_listed")).select("_row", size, F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    pieces = known.where("_listed").join(spans, "key", "left").select("_row", "text", "spans", size)
    done = whole.unionByName(pieces.mapInArrow(cut, whole.schema))
    return unpacked(done, F.col("n_bytes"), (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.col("n_spans"), F.col("kept"))


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it is repeated text, and the digest of the rest."""
    found = remove_repeats(read(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
