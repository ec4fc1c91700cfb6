"""Every shard holds its share of every source."""

import math
from collections import Counter

from pyspark.sql import functions as F

from punctuality.llm.mixing import uniform
from punctuality.llm.sharding import SEED, SHARDS, shard_documents, shard_rows
from tests.llm.texts import SCHEMA, odd_documents


def test_shards_match_the_mixture(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7))
    docs = spark.range(7_001).select(F.col("id").alias("doc_id"), source.alias("source"))
    rows = shard_rows(docs, shards=13, bucket_rows=100).collect()
    sizes, sources = Counter(r.shard for r in rows), Counter(r.source for r in rows)
    assert set(sizes) == set(range(13)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(13) for i in range(sizes[s])]
    for (_, s), n in Counter((r.shard, r.source) for r in rows).items():
        assert abs(n - sources[s] / 13) <= 2
    # Ranked by plain sorting, a row's place in its source fixes its shard.
    for s in sources:
        own = [r.shard for r in sorted((r for r in rows if r.source == s), key=lambda r: (r.shard, r.slot))]
        for i, shard in enumerate(own):
            assert abs(shard - math.floor((i + 0.5) / len(own) * 13)) <= 1


def test_equal_rows_are_spread(spark):
    docs = spark.range(1_000).select(F.greatest("id", F.lit(99)).alias("doc_id"), F.lit("s").alias("source"))
    rows = shard_rows(docs, shards=10).collect()
    assert Counter(r.doc_id for r in rows) == Counter({99: 100} | {i: 1 for i in range(100, 1_000)})
    copies = Counter(r.shard for r in rows if r.doc_id == 99)
    assert len(copies) == 10 and max(copies.values()) < 25


def test_small_sources_are_spread(spark):
    source = F.when(F.col("id") < 1_000, "large").otherwise(F.concat(F.lit("s"), F.col("id")))
    rows = shard_rows(spark.range(2_000).select(F.col("id").alias("doc_id"), source.alias("source")), shards=10).collect()
    small = Counter(r.shard for r in rows if r.source != "large")
    assert len(small) == 10 and min(small.values()) > 60 and max(small.values()) < 140


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumn("slot", F.lit("old"))
    rows = shard_rows(docs, shards=5).collect()
    assert len(rows) == docs.count()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(5) for i in range(Counter(r.shard for r in rows)[s])]
    few = shard_rows(docs.limit(3), shards=5).collect()
    assert sorted(r.slot for r in few) == [0, 0, 0] and len({r.shard for r in few}) == 3
    assert shard_rows(docs.where("false")).collect() == []


def test_document_sizes(spark):
    docs = spark.createDataFrame([(1, "é", "s"), (2, None, None)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in shard_documents(docs).collect()}
    assert (rows[1].size, rows[2].size, rows[2].text_crc32, rows[1].law, rows[1].grown_shard) == (18, 16, 0, "rows", None)


def test_places_match_plain_sorting(spark):
    """The usual number of shards, against ranks from lists that are sorted whole."""
    source = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, F.concat(F.lit("s"), F.col("id") % 40))
    docs = spark.range(2_015).select(F.col("id").alias("doc_id"), source.alias("source"))
    chance = uniform(F.xxhash64("doc_id", F.xxhash64("doc_id", "source"), F.lit(SEED)), F.lit(1).cast("long"))
    rows = docs.select("*", chance.alias("chance"), uniform(F.col("source"), F.lit(SEED)).alias("start")).collect()
    fractions = []
    for name in {r.source for r in rows}:
        own = sorted((r for r in rows if r.source == name), key=lambda r: r.chance)
        fractions += [((rank + r.start) / len(own), r.doc_id) for rank, r in enumerate(own)]
    want, filled = {}, Counter()
    for rank, (_, doc_id) in enumerate(sorted(fractions)):
        shard = rank * SHARDS // len(rows)
        want[doc_id] = (shard, filled[shard])
        filled[shard] += 1
    assert len(filled) == 40
    assert {r.doc_id: (r.shard, r.slot) for r in shard_rows(docs, bucket_rows=50).collect()} == want
