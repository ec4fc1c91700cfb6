"""A manifest that proves, document by document, what a dataset held.

The documents of every language are the leaves of a binary hash tree, and the
roots of the languages are the leaves of one more tree. Its root stands for the
whole dataset: any change to any document changes it.

The trees are stored as records that map a digest to the nodes below it, so the
records form a graph addressed by content. One record holds ``SPAN`` levels,
which keeps both the records and the number of passes small. A proof is found
by descent from the root: the digits of a leaf's rank choose the child at each
level, and the children not chosen are what a reader needs to fold the leaf's
digest back into the root. Leaves that share the digits read so far descend as
one, so no step gathers more than one record's nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.llm.tables import written

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels of a tree held by one record: at most 2**SPAN leaves and the nodes above them.
SPAN = 8
_NODES = "array<string>"
_LEVELS = "array<array<string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of one document. Every value is preceded by its length, so values cannot run into each other."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``rank``, their place from 0 within their ``tree`` by ``order``.

    Rows are range-partitioned, so a tree with most of the leaves is dealt over
    many tasks; a place is the number of rows in earlier tasks plus the place
    within the task.
    """
    keys = ["tree", *order]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    rows = written(rows, "manifest-order").withColumn("_task", F.shiftright("_at", 33))
    tasks = rows.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    placed = rows.join(tasks, ["tree", "_task"])
    return placed.select(*leaves.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("rank"))


def _parents(nodes: Column) -> Column:
    """One level up: every two neighbours become one node; a last one alone does too."""
    firsts = F.filter(nodes, lambda _, i: i % 2 == 0)
    return F.transform(firsts, lambda node, i: digest(node, F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _climbed(nodes: Column, levels: Column) -> Column:
    """``nodes`` and the ``levels`` levels above them."""
    steps = F.filter(F.sequence(F.lit(0), levels), lambda i: i > 0)
    return F.aggregate(
        steps, F.array(nodes).cast(_LEVELS), lambda all_levels, _: F.concat(all_levels, F.array(_parents(F.element_at(all_levels, -1)))).cast(_LEVELS)
    )


def hash_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the tree of every ``tree`` from its leaves ``tree, rank, digest``.

    Returns the records, one table for every ``SPAN`` levels from the leaves
    up, as ``digest, below`` (the levels below the record's node, lowest
    first), and the roots as ``tree, root, depth``.
    """
    last = leaves.groupBy("tree").agg(F.max("rank").alias("last"))
    depths = last.select("tree", F.when(F.col("last") == 0, F.lit(0)).otherwise(F.length(F.bin("last"))).alias("depth"))
    depths = written(depths, "manifest-depths")
    deepest = depths.agg(F.max("depth")).first()[0] or 0
    nodes = leaves.join(depths, "tree").select("tree", "rank", "digest", "depth")
    records, roots = [], []
    for base in range(0, max(deepest, 1), SPAN):
        runs = nodes.groupBy("tree", "depth", F.shiftright("rank", SPAN).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("nodes")
        )
        levels = F.least(F.col("depth") - base, F.lit(SPAN))
        runs = runs.withColumn("levels", _climbed(F.transform("nodes", lambda n: n["digest"]), levels))
        runs = runs.select(
            "tree", "depth", F.col("run").alias("rank"), F.element_at("levels", -1)[0].alias("digest"),
            F.slice("levels", 1, F.size("levels") - 1).alias("below"),
        )
        runs = written(runs, "manifest-records")
        records.append(runs.select("digest", "below").dropDuplicates(["digest"]))
        done = F.col("depth") <= base + SPAN
        roots.append(runs.where(done).select("tree", F.col("digest").alias("root"), "depth"))
        nodes = runs.where(~done).select("tree", "rank", "digest", "depth")
    return records, reduce(DataFrame.unionByName, roots)


def _siblings(below: Column, place: Column) -> Column:
    """From the levels of one record, the neighbour of the way to leaf ``place`` at each level; null if it has none."""
    return F.transform(below, lambda nodes, level: F.get(nodes, F.call_function("shiftright", place, level).bitwiseXOR(F.lit(1)).cast("int")))


def descend(records: list[DataFrame], roots: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (``tree, rank`` and any other columns) with the ``path`` of siblings from their leaf to the top.

    ``roots`` has ``tree, root, depth, above``, where ``above`` is the path
    from the tree's root on. Each step opens the records of the nodes reached,
    found by their digests.
    """
    run = F.shiftright("rank", SPAN).alias("rank")
    asked = [requests.select("tree", run).distinct()]
    for _ in records[1:]:
        asked.append(asked[-1].select("tree", run).distinct())
    reached = None
    for step in reversed(range(len(records))):
        entered = roots.where((F.greatest("depth", F.lit(1)) > step * SPAN) & (F.col("depth") <= (step + 1) * SPAN))
        entered = entered.select("tree", F.lit(0).cast("long").alias("rank"), F.col("root").alias("digest"), F.array("above").cast(_LEVELS).alias("segments"))
        reached = entered if reached is None else reached.unionByName(entered)
        opened = reached.join(records[step], "digest")
        if step:
            children = opened.select("tree", "rank", "segments", "below", F.posexplode(F.get("below", F.lit(0))).alias("digit", "digest"))
            reached = children.select(
                "tree",
                (F.shiftleft("rank", SPAN) + F.col("digit")).alias("rank"),
                "digest",
                F.concat("segments", F.array(_siblings(F.col("below"), F.col("digit")))).cast(_LEVELS).alias("segments"),
            )
            reached = written(reached.join(asked[step - 1], ["tree", "rank"], "left_semi"), "manifest-descent")
    found = requests.withColumn("_run", run).join(opened.select("tree", F.col("rank").alias("_run"), "segments", "below"), ["tree", "_run"])
    digit = F.col("rank").bitwiseAND(F.lit((1 << SPAN) - 1)).cast("int")
    # The way down met the top segment first; a proof begins at the leaf.
    path = F.flatten(F.reverse(F.concat("segments", F.array(_siblings(F.col("below"), digit)))))
    return found.select(*requests.columns, path.cast(_NODES).alias("path"))


def folded(leaf: Column, place: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest, its place among all leaves and its path of siblings."""

    def step(state: Column, sibling: Column) -> Column:
        right = state["place"] % 2 == 1
        other = F.coalesce(sibling, F.lit(""))
        up = digest(F.when(right, other).otherwise(state["node"]), F.when(right, state["node"]).otherwise(other))
        return F.struct(up.alias("node"), F.shiftright(state["place"], 1).alias("place"))

    start = F.struct(leaf.alias("node"), place.cast("long").alias("place"))
    return F.aggregate(path, start, step, lambda state: state["node"])


def proofs(docs: DataFrame, received: Column, id_col: str = "doc_id", tree_col: str = "lang", columns: Sequence[str] = LEAF_COLUMNS) -> DataFrame:
    """The manifest's proof for every document, and whether a received copy passes it.

    ``received`` is the digest of the copy (see ``leaf_digest``), over columns
    of ``docs``. Returns one row per input row: ``<id_col>, leaf, subroot,
    root``, the sibling digests from the leaf up as ``path`` (null where a node
    has no sibling) with the leaf's ``place``, the root that the copy folds to
    as ``folded_root``, and ``verified``, true if that is the root.

    Nulls have an encoding of their own; a null tree column is a tree of its
    own and comes first. Leaves are ordered by id, nulls first, and those of
    one id by digest, so repeated rows are leaves side by side. An empty table
    gives no rows. Columns other than ``columns`` are ignored.
    """
    # A null tree sorts before every named one.
    tree = F.coalesce(F.concat(F.lit("="), docs[tree_col].cast("string")), F.lit(""))
    rows = docs.select(
        tree.alias("tree"), docs[id_col].alias("id"), leaf_digest([docs[c] for c in columns]).alias("digest"), received.alias("received")
    )
    leaves = written(ranked(rows, ["id", "digest", "received"]), "manifest-leaves")
    records, roots = hash_trees(leaves)
    tops = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"), F.col("depth").alias("levels"))
    tops = written(ranked(tops, ["name"]), "manifest-tops")
    top_records, top = hash_trees(tops)
    top = top.withColumn("above", F.array().cast(_NODES))
    trees = descend(top_records, top, tops).select(
        F.col("name").alias("tree"), F.col("digest").alias("root"), F.col("levels").alias("depth"), F.col("rank").alias("tree_rank"), F.col("path").alias("above")
    )
    trees = written(trees, "manifest-trees")
    root = top.first()
    found = descend(records, trees, leaves).join(trees.drop("above"), "tree")
    place = F.call_function("shiftleft", F.col("tree_rank"), F.col("depth")) + F.col("rank")
    found = found.select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.lit(root["root"] if root else None).cast("string").alias("root"),
        "path", place.alias("place"), folded(F.col("received"), place, F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
