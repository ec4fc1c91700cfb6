"""A raw corpus made ready for training, in stages that each write a table.

``STAGES`` lists them in order. Each takes the session, the documents that the
stage before it kept, and the folder of the input tables, and returns documents
with the same columns; the last adds where each one is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.decontaminate import without_contamination
from punctuality.llm.language_id import UNDETERMINED, identify_languages, train_labeller
from punctuality.llm.mixing import mix_sources
from punctuality.llm.sharding import shard_rows
from punctuality.llm.simhash_dedup import without_near_duplicates
from punctuality.llm.tables import read
from punctuality.sources.locations import run_dir

# A text whose best language is less likely than this is in none of the learned ones.
MIN_LANGUAGE_SCORE = 0.4
# Benchmark items with fewer words, such as "Yes", say nothing about where a document comes from.
MIN_ITEM_WORDS = 5


class NoLabelledDocumentsError(ValueError):
    """No document says what language it is in, so no language can be learned."""


def in_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are written in one of the labelled languages.

    Null texts and texts without letters have no language and go. Documents
    of which none is labelled are an error, for they would all go.
    """
    if docs.where(F.col("lang").isNotNull()).isEmpty() and not docs.isEmpty():
        raise NoLabelledDocumentsError("label some documents in the column lang")
    found = identify_languages(docs, train_labeller(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id.

    Null and empty texts are one group. A document with a null id stays only if
    no other of its group has an id.
    """
    return without_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item of ``MIN_ITEM_WORDS`` or more."""
    items = read(spark, tables_dir, "benchmark")
    words = F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+"))
    return without_contamination(docs, items.where(words >= MIN_ITEM_WORDS))


def in_target_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources count for more, in random order."""
    return mix_sources(docs).select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard and slot that they are stored in."""
    return shard_rows(docs)


STAGES = [
    ("language", in_known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("mixture", in_target_mixture),
    ("shards", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = read(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
