"""A full filter still finds every key, and never shuffles the rows that are asked."""

from pyspark.sql import functions as F

from punctuality.llm import bloom


def test_more_keys_than_the_filter_is_made_for(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 20)
    keys = spark.range(0, 2_000, 2).select(F.col("id").cast("string").alias("key"))
    blocks = bloom.blocks_for(keys.count())
    assert blocks == 20
    rows = spark.range(2_000).select("id", F.col("id").cast("string").alias("key"))
    found = bloom.asked(rows, "key", bloom.bloom_filter(keys, "key", blocks), blocks)
    listed = {r.id for r in found.where("_listed").collect()}
    assert listed >= set(range(0, 2_000, 2)) and len(listed) < 2_000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
