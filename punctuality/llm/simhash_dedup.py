"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has 64 bits; each is 1 if more than half of the hashes of the
document's word shingles have it set. Documents link if their fingerprints
differ in few bits, and a group is everything reachable over links.

Links are searched among distinct fingerprints. With a radius of r bits, two
linked fingerprints agree on at least one of r + 1 blocks of their bits, so
each fingerprint joins the shards named by its blocks. A shard's BK-tree keys
the children of a node by their Hamming distance to it, so a search follows
only the edges within the radius. A crowded shard is cut again by the bits its
members do not share yet, for the same reason without losing a link, until
every tree is small. A shard reports each member's link to the smallest one it
is connected with, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.arrow_text import text_slices
from punctuality.llm.components import connected_components
from punctuality.llm.tables import packed, read, unpacked, written

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints that one BK-tree may hold.
TREE_SIZE = 256
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()
    last = min(shingle_words, len(words)) - 1
    spans, total, ones = zip(starts, ends[last:]), len(words) - last, np.zeros(64, np.int64)
    for done in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - done)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for (a, b), _ in zip(spans, range(n))), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, shingle_words: int, columns: list[str]) -> DataFrame:
    """``columns`` of every row with the fingerprint of its text, as a signed long named ``_fp``."""
    rows = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(columns)], docs[text_col].cast("string").alias("text"))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty(batch.num_rows, "<u8")
            for first, end, data, offsets in text_slices(batch.column(len(columns))):
                raw = data.tobytes()
                for row in range(first, end):
                    found[row] = fingerprint(raw[offsets[row - first] : offsets[row - first + 1]], shingle_words)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(found.view(np.int64))], [*batch.schema.names[: len(columns)], "_fp"]
            )

    schema = rows.drop("text").withColumn("_fp", F.lit(0).cast("long")).schema
    return rows.mapInArrow(fingerprints, schema)


def tree_links(fingerprints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links of each fingerprint to the smallest one it is connected with, found in one BK-tree."""
    parent = {f: f for f in fingerprints}

    def root(f: int) -> int:
        while parent[f] != f:
            parent[f] = f = parent[parent[f]]
        return f

    children: dict[int, dict[int, int]] = {fingerprints[0]: {}}
    for new in fingerprints[1:]:
        node, reach = fingerprints[0], [fingerprints[0]]
        while reach:  # search: only edges within the radius of the distance to the node
            near = reach.pop()
            distance = (near ^ new).bit_count()
            if distance <= radius:
                a, b = root(near), root(new)
                parent[max(a, b)] = min(a, b)
            reach += [c for d, c in children[near].items() if abs(d - distance) <= radius]
        while (distance := (node ^ new).bit_count()) in children[node]:  # insert
            node = children[node][distance]
        children[node][distance] = new
        children[new] = {}
    for f in fingerprints:
        if (least := root(f)) != f:
            yield f, least


def _blocks(free: int, count: int) -> list[int]:
    """The set bits of ``free`` dealt into ``count`` masks of neighbouring bits."""
    bits = [b for b in range(64) if free >> b & 1]
    return [m for i in range(count) if (m := sum(1 << b for b in bits[i * len(bits) // count : (i + 1) * len(bits) // count]))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cut(shards: DataFrame, free_masks: list[int], radius: int) -> tuple[DataFrame, list[int]]:
    """Every fingerprint in the shards named by the blocks of its free bits, and the masks then left free."""
    parts, left = [], []
    for free in free_masks:
        keys = []
        for block in _blocks(free, radius + 1):
            named = F.xxhash64("shard", F.lit(_signed(block)), F.col("fp").bitwiseAND(F.lit(_signed(block))))
            keys.append(F.struct(named.alias("shard"), F.lit(_signed(free & ~block)).alias("free")))
            left.append(free & ~block)
        parts.append(F.when(F.col("free") == F.lit(_signed(free)), F.array(*keys)))
    cut = shards.select("fp", F.explode(F.coalesce(*parts)).alias("k"))
    return cut.select("fp", "k.shard", "k.free"), sorted(set(left))


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (distinct longs ``fp``) within ``radius`` bits."""
    whole = fingerprints.select("fp", F.lit(0).cast("long").alias("shard"), F.lit(-1).cast("long").alias("free"))
    shards, masks = _cut(whole, [(1 << 64) - 1], radius)
    small = []
    while True:
        crowded = written(shards.groupBy("shard").count().where(F.col("count") > tree_size), "crowded-shards")
        if crowded.isEmpty():
            small.append(shards)
            break
        sized = shards.join(crowded, "shard", "left")
        small.append(sized.where(F.col("count").isNull()).select("fp", "shard", "free"))
        shards, masks = _cut(sized.where(F.col("count").isNotNull()), masks, radius)
        shards = written(shards, "shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, members = None, []
        pairs: list[tuple[int, int]] = []
        for batch in batches:
            shards = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.diff(shards, prepend=shards[:1] + 1)) if len(shards) else []
            fps = batch.column(1).to_numpy().view("<u8").tolist()
            for a, b in zip(starts, [*starts[1:], len(fps)]):
                if shards[a] != shard:
                    pairs += tree_links(members, radius) if len(members) > 1 else ()
                    shard, members = shards[a], []
                members += fps[a:b]
            yield as_batch(pairs)
            pairs = []
        yield as_batch(tree_links(members, radius) if len(members) > 1 else [])

    def as_batch(pairs: Iterator[tuple[int, int]] | list[tuple[int, int]]) -> pa.RecordBatch:
        found = np.array(list(pairs), "<u8").reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    dealt = reduce(DataFrame.unionByName, small).select("shard", "fp").repartition("shard").sortWithinPartitions("shard", "fp")
    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: ``<id_col>, fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of all documents reachable over
    links of at most ``max_distance`` bits. Null and empty texts have
    fingerprint zero and link like any other. Null ids are passed over when
    the smallest id is sought. Other columns are ignored.
    """
    marked = written(with_fingerprints(docs, text_col, shingle_words, [id_col]), "fingerprints")
    groups = _groups(marked.select(F.col("c0").alias("id"), F.col("_fp").alias("fp")), max_distance)
    return marked.join(groups, F.col("_fp") == F.col("fp")).select(
        F.col("c0").alias(id_col), F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def _groups(marked: DataFrame, max_distance: int) -> DataFrame:
    """For every fingerprint of ``id, fp``, the smallest id of its component, as ``fp, least``."""
    distinct = written(marked.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    component = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    placed = distinct.join(component, distinct["fp"] == component["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    placed = written(placed, "placed-fingerprints")
    return placed.join(placed.groupBy("component").agg(F.min("first").alias("least")), "component").select("fp", "least")


def without_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns are kept. Rows repeated under the same id are all kept or all
    dropped; a row with a null id stays only if its group has no other id.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return unpacked(packed(docs, docs[id_col].alias("_id")).join(kept, F.col("_id").eqNullSafe(F.col("_kept")), "left_semi"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, tables_dir, "documents"))
