"""Exact duplicate documents by distributed most-significant-digit radix partitioning.

Documents are split by their leading bytes, and every group that still holds
several documents is split again by the bytes that follow, until a group is a
single document or its texts have ended. Equal groups are equal byte for byte;
no digest decides. Each pass reads a digit of several bytes, longer ones the
deeper it gets, so even texts of gigabytes need few passes, and only documents
that still share everything read so far take part in the next one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.bloom import asked, bloom_filter, blocks_for
from punctuality.llm.tables import ascii_lower, read, written

FIRST_DIGIT = 64
DIGIT_GROWTH = 64


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first_digit: int = FIRST_DIGIT
) -> DataFrame:
    """For every document, which one of its equals stays.

    Texts are equal if identical after lower-casing A-Z; a null text counts as
    empty, and empty texts equal each other. Returns one row per input row:
    ``<id_col>, keep_id, group_size, kept, text_sha256``. The largest id of a
    group stays; null ids count as smallest, and rows that share the largest
    id all stay, being the same document twice. Other columns are ignored.

    A group's size and largest id are aggregated before the shuffle, and the
    join that splits a group is one that adaptive execution can divide, so a
    text with very many copies is never gathered in one task.
    """
    text = ascii_lower(F.coalesce(docs[text_col].cast("string"), F.lit("")))
    active = docs.select(docs[id_col].alias("id"), text.alias("text")).select(
        "id", F.sha2("text", 256).alias("sha"), F.col("text").cast("binary").alias("text")
    )
    settled, end = [], first_digit
    while True:
        head = F.substring("text", 1, end)
        shared = active.groupBy(head.alias("head")).agg(F.count(F.lit(1)).alias("size"), F.max("id").alias("keep"))
        shared = written(shared.where(F.col("size") > 1), "radix-groups")
        # A filter of the shared heads settles nearly all other documents where they are.
        blocks = blocks_for(shared.count())
        known = asked(active.withColumn("head", head), "head", bloom_filter(shared, "head", blocks), blocks)
        settled.append(known.where(~F.col("_listed")).select("id", "sha", F.lit(1).cast("long").alias("size"), F.col("id").alias("keep")))
        # The text travels as head and tail: the key is a part of it, not a copy.
        split = known.where("_listed").select("id", "sha", "head", F.substring("text", end + 1, 2**31 - 1).alias("tail"))
        goes_on = F.col("size").isNotNull() & (F.length("head") == end)
        passed = written(
            split.join(shared, "head", "left").select(
                "id",
                "sha",
                F.coalesce("size", F.lit(1)).alias("size"),
                F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep"),
                F.when(goes_on, F.concat("head", "tail")).alias("text"),
            ),
            "radix-pass",
        )
        settled.append(passed.where(F.col("text").isNull()).drop("text"))
        active = passed.where(F.col("text").isNotNull()).select("id", "sha", "text")
        if active.isEmpty():
            break
        end *= DIGIT_GROWTH
    return reduce(DataFrame.unionByName, settled).select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read(spark, tables_dir, "documents"))
