"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: the share of the mixture it should have,
against the share it has. A document's number of copies is drawn from the
Poisson distribution with that mean, by inverting the distribution at a number
that a seeded hash gives the document. So each copy count depends on the
document alone, a rerun gives the same mixture, and no source is ever counted
or ranked in one place. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.tables import packed, read, unpacked, written

SEED = 17
# Rates above this are drawn as a sum of several equal Poisson numbers.
MAX_STEP_RATE = 64.0
# exp(-64) * 64**k / k! is below the precision of a double from here on.
MAX_STEP_COPIES = 256


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def repetition_rates(docs: DataFrame, weights: DataFrame | None, source_col: str, text_col: str, flatten: float) -> DataFrame:
    """``_of, _rate``: how often each source should be repeated to keep the corpus's size in bytes."""
    sizes = docs.groupBy(docs[source_col].cast("string").alias("_of")).agg(
        F.sum(F.coalesce(F.octet_length(docs[text_col].cast("string")), F.lit(0)) + 1).cast("double").alias("size")
    )
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        target = weights.groupBy(weights[source_col].cast("string").alias("_target")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(target, F.col("_of").eqNullSafe(F.col("_target")), "left").fillna(0.0, ["weight"])
    weighed = written(weighed, "source-weights")
    size, weight = weighed.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.lit(size / weight if weight else 0.0) * F.col("weight") / F.col("size")
    return weighed.select("_of", rate.alias("_rate"))


def with_distribution(rates: DataFrame) -> DataFrame:
    """Adds ``_draws``, the number of Poisson numbers to sum, and ``_below``, the distribution function of each."""
    draws = F.greatest(F.lit(1), F.ceil(F.col("_rate") / MAX_STEP_RATE)).cast("int")
    mean = F.col("_rate") / draws
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("below"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["below"], F.array(F.element_at(state["below"], -1) + p)).alias("below"))

    below = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_STEP_COPIES)), first, add, lambda state: state["below"])
    # Beyond the precision of a double the function no longer grows.
    return rates.select("*", draws.alias("_draws"), F.array_distinct(below).alias("_below"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    flatten: float = 0.5,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` repeated so that sources have the target weights in bytes, in a random order.

    ``weights`` has ``<source_col>, weight``; a source it does not name gets
    none, and weights need not sum to 1. Without it, a source weighs its size
    to the power ``flatten``, which lifts small sources. The result is about
    as large as the input. Adds ``copy`` (1 for a document's first copy) and
    ``order`` (random; sorts the mixture); columns of these names are
    replaced. A null source is a source of its own, and a null text weighs as
    an empty one. Rows repeated under the same id and text are repeated alike.
    """
    rates = written(with_distribution(repetition_rates(docs, weights, source_col, text_col, flatten)), "repetition-rates")
    text_hash = F.xxhash64(docs[text_col])
    rows = packed(docs, docs[source_col].cast("string").alias("_source"), F.xxhash64(docs[id_col], text_hash, F.lit(seed)).alias("_key"))
    drawn = F.transform(
        F.sequence(F.lit(1), F.col("_draws")),
        lambda i: F.size(F.filter("_below", lambda below: below <= uniform(F.col("_key"), i))),
    )
    copies = F.aggregate(drawn, F.lit(0), lambda a, b: a + b)
    repeated = (
        rows.join(rates, F.col("_source").eqNullSafe(F.col("_of")))
        .select("_row", "_key", copies.alias("_copies"))
        .where(F.col("_copies") > 0)
        .select("_row", "_key", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
        .select("_row", "_copy", F.xxhash64("_key", "_copy").alias("_order"))
    )
    # Hashed keys deal the copies at random, and each partition is sorted at random.
    shuffled = repeated.repartition("_order").sortWithinPartitions("_order")
    return unpacked(shuffled, F.col("_copy").alias("copy"), F.col("_order").alias("order"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that small sources count for more."""
    return mix_sources(read(spark, tables_dir, "documents"))
