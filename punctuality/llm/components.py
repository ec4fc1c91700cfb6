"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node, component``.

    ``links`` has ``a, b``, in any direction. Every pass hangs the larger
    neighbours of each node on its smallest neighbour, then its smaller
    neighbours too, until all nodes hang on the smallest of their component.
    Neighbours are never gathered: a pass needs only their minimum, which is
    aggregated before the shuffle, and a join that can divide a busy node.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars = written(links.where(F.col("a") != F.col("b")).select(high, low).distinct(), "components")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = stars.select(F.explode(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))).alias("e"))
        both = both.select(F.col("e.high").alias("node"), F.col("e.low").alias("other"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (
            both.where(F.col("other") > F.col("node"))
            .join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
            .distinct()
        )
        large = written(large, "components")
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(root, "high").select(
            F.explode(F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e")
        )
        stars = written(small.select("e.high", "e.low").where(F.col("high") != F.col("low")).distinct(), "components")
