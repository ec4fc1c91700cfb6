"""Shards that all hold the corpus's mixture, by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source; the rank,
plus a hashed part of one that is the source's own, is divided by the source's
size. This places each row between 0 and 1, so every source is spread evenly
over that range, and so are many sources of a single row. All rows are then sorted by that fractional
rank and cut into shards of equal length.

Both rankings are spread over the cluster: a rank is the number of rows in the
buckets before a row's own, plus its place in that bucket. No source and no
shard is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from punctuality.llm.mixing import uniform
from punctuality.llm.tables import packed, read, unpacked, written

SHARDS = 40
SEED = 29
BUCKET_ROWS = 5_000
# What a stored row takes beside its text.
ROW_BYTES = 16


def _ranked(rows: DataFrame, place: Column, order: list[str], buckets: int, within: str | None = None) -> DataFrame:
    """``rows`` with ``_rank`` (from 0) by ``place``, which lies in [0, 1] and rises with ``order``.

    With ``within``, rows are ranked for each value of that column, and
    ``_size`` is how many rows have it.
    """
    keys = [within] if within else []
    rows = rows.withColumn("_bucket", F.least(F.floor(place * buckets), F.lit(buckets - 1)).cast("int"))
    counts = written(rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n")), "bucket-counts")
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = F.sum("_n").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        *[F.col(k).alias("_same") for k in keys], F.col("_bucket").alias("_at"), F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("_size")
    )
    place_in = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    same = F.col("_bucket") == F.col("_at")
    if within:
        same &= F.col(within).eqNullSafe(F.col("_same"))
    return rows.withColumn("_place", place_in).join(starts, same).withColumn("_rank", F.col("_before") + F.col("_place") - 1)


def shard_rows(
    docs: DataFrame, shards: int = SHARDS, source_col: str = "source", id_col: str = "doc_id", seed: int = SEED, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps in a shard).

    Row counts of any two shards differ by at most one, and each source has
    its share of every shard, up to rounding. A null source is a source of
    its own. Rows that are equal in all columns are spread like any others.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    hashed = F.xxhash64(docs[id_col], F.xxhash64(*[docs[f"`{c}`"] for c in docs.columns]), F.lit(seed))
    # Equal rows are counted and numbered, for else they would share one hash and stay together.
    equal = packed(docs, docs[source_col].cast("string").alias("_source"), hashed.alias("_hash")).groupBy("_row", "_source", "_hash")
    # Written once, so that a row keeps its key and texts are not read for the rankings.
    rows = written(equal.agg(F.count(F.lit(1)).alias("_copies")).withColumn("_key", F.monotonically_increasing_id()), "distinct-rows")
    total = rows.agg(F.sum("_copies")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // bucket_rows))
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")

    places = rows.select("_key", "_source", "_hash", copy).withColumn("_u", uniform(F.col("_hash"), F.col("_copy")))
    places = _ranked(places, F.col("_u"), ["_u", "_key", "_copy"], buckets, "_source")
    # Each source starts at its own place, for else all sources of one row would lie in the middle.
    start = uniform(F.col("_source"), F.lit(seed))
    places = places.select("_key", "_copy", ((F.col("_rank") + start) / F.col("_size")).alias("_fraction"))
    places = _ranked(places, F.col("_fraction"), ["_fraction", "_key", "_copy"], buckets)
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(_rank * {shards} div {max(total, 1)} * {total} + {shards - 1}) div {shards}")
    places = places.select("_key", "_copy", shard.cast("int").alias("shard"), (F.col("_rank") - first).alias("slot"))
    return unpacked(rows.select("_row", "_key", copy).join(places, ["_key", "_copy"]), F.col("shard"), F.col("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where every document goes: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes and those of the row around it. Shards
    hold equally many rows (``law`` is ``rows``); another number of shards
    deals all rows anew, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "source",
    )
    placed = shard_rows(rows, shards)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return shard_documents(read(spark, tables_dir, "documents"))
