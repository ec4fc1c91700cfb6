"""Poisson replication: counts, weights and odd rows."""

import math
from collections import Counter

from pyspark.sql import functions as F

from punctuality.llm.mixing import SEED, mix_sources, uniform, with_distribution
from tests.llm.texts import SCHEMA, odd_documents


def test_distribution_function(spark):
    for rate in (0.0, 0.3, 4.0, 64.0, 200.0):
        row = with_distribution(spark.createDataFrame([(rate,)], "_rate double")).first()
        mean, total, p = rate / row._draws, 0.0, math.exp(-rate / row._draws)
        for k, below in enumerate(row._below):
            total += p
            assert abs(below - total) < 1e-12
            p *= mean / (k + 1)
        assert abs(total - 1) < 1e-12 and mean <= 64


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "mid").otherwise("off").alias("source")
    )
    weights = spark.createDataFrame([("big", 1.0), ("mid", 3.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    copies = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.max("copy").alias("most")).collect()}
    assert set(copies) == {"big", "mid"}
    assert abs(copies["big"].n - 7_500) < 400 and abs(copies["mid"].n - 22_500) < 800
    per_doc = docs.where("source = 'mid'").join(mixed.groupBy("doc_id").count(), "doc_id", "left").fillna(0)
    mean, spread = per_doc.agg(F.avg("count"), F.var_samp("count")).first()
    assert abs(mean - 7.5) < 0.3 and abs(spread - 7.5) < 0.9  # a Poisson number's variance is its mean
    first = mixed.orderBy("order").limit(200).agg(F.avg("doc_id")).first()[0]
    assert 10_000 < first < 20_000


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    mixed = mix_sources(docs, flatten=1.0)
    assert mixed.columns == [*docs.columns, "copy", "order"]
    rows = mixed.collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()} and len(rows) > 20
    assert sorted(map(repr, rows)) == sorted(map(repr, mix_sources(docs, flatten=1.0).collect()))
    assert mix_sources(docs.where("false")).collect() == []


def test_copies_match_inversion_one_by_one(spark):
    """One small source among large ones, so that its documents are repeated often."""
    docs = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("é"), F.col("id").cast("int") % 50).alias("text"), F.when(F.col("id") < 5, "rare").when(F.col("id") % 3 > 0, "web").alias("source")
    )
    key = F.xxhash64("doc_id", F.xxhash64("text"), F.lit(SEED))
    rows = docs.select("doc_id", "text", "source", F.array(*[uniform(key, F.lit(i)) for i in range(1, 9)]).alias("chances")).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(r.text.encode()) + 1
    scale = sum(sizes.values()) / sum(math.sqrt(n) for n in sizes.values())
    want = {}
    for r in rows:
        rate = scale / math.sqrt(sizes[r.source])
        draws = max(1, math.ceil(rate / 64))
        copies = 0
        for chance in r.chances[:draws]:
            p = below = math.exp(-rate / draws)
            k = 0
            while below <= chance:
                k += 1
                p *= rate / draws / k
                below += p
            copies += k
        if copies:
            want[r.doc_id] = copies
    assert max(want.values()) > 10
    assert {r.doc_id: r["count"] for r in mix_sources(docs).groupBy("doc_id").count().collect()} == want
