"""Conversations rebuilt from messages that quote what they answer.

Mail and forum replies carry their history as lines marked ``>``, one mark for
each level. Those quotes say which message is answered, but would repeat the
same text in every later message of a training conversation. Quoted passages
are normalised, hashed and looked up among the messages that said them before,
as a whole and line by line, for many replies quote only what they answer. Then
the quotes are dropped and the messages ordered by reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from punctuality.llm.tables import packed, unpacked, written

MARKS = r"^(?:> ?)+"
# The line that mail programs put above a quote, such as "On Monday, Ann wrote:".
ATTRIBUTION = r"(?i)\b(?:wrote|writes|schrieb|écrit|escribió)\b[^\n]*:\s*$"


def _words(text: Column) -> Column:
    """Words in lower case with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " "))


def quote_levels(text: Column) -> tuple[Column, Column]:
    """The lines of a message without their quote marks, and how many marks each had."""
    lines = F.split(F.regexp_replace(text, "\r\n?", "\n"), "\n")
    levels = F.transform(lines, lambda line: F.length(F.replace(F.regexp_extract(line, MARKS, 0), F.lit(" "), F.lit(""))))
    return F.transform(lines, lambda line: F.regexp_replace(line, MARKS, "")), levels


def passages(lines: Column, levels: Column) -> Column:
    """Runs of neighbouring lines of one level, as ``level, hash`` of their normalised words; those without words are left out."""
    begins = F.transform(levels, lambda level, i: (i == 0) | (level != F.element_at(levels, F.greatest(i, F.lit(1)))))
    marked = F.zip_with(
        F.arrays_zip(lines.alias("line"), levels.alias("level")),
        begins,
        lambda x, begin: F.concat(F.when(begin, F.concat(F.lit("\0"), x["level"].cast("string"), F.lit("\1"))).otherwise(F.lit("")), F.translate(x["line"], "\0\1", "  ")),
    )
    runs = F.split(F.array_join(marked, "\n"), "\0")
    words = F.transform(
        runs,
        lambda run: F.struct(
            F.substring_index(run, "\1", 1).try_cast("int").alias("level"),
            _words(F.substring_index(run, "\1", -1)).alias("words"),
        ),
    )
    return _hashed(words, "")


def _hashed(found: Column, kind: str) -> Column:
    some = F.filter(found, lambda p: p["words"] != "")
    return F.transform(some, lambda p: F.struct(p["level"].alias("level"), F.sha2(F.concat(F.lit(kind), p["words"]), 256).alias("hash")))


def single_lines(lines: Column, levels: Column) -> Column:
    """Every line as ``level, hash`` of its normalised words, repeats and lines without words left out."""
    words = F.zip_with(lines, levels, lambda line, level: F.struct(level.alias("level"), _words(line).alias("words")))
    return F.array_distinct(_hashed(words, "line "))


def passage_keys(messages: DataFrame) -> DataFrame:
    """``scope, id, sent, level, whole, agreed, key`` of every passage and every line.

    A passage (``whole`` is 1) has its hash alone as a key, and with all that is
    quoted one level deeper (``agreed`` is 1). A message and a quote of it have
    the same keys; a quote of a part of it has those of the part's lines.
    """
    levels = F.array_distinct(F.transform("passages", lambda p: p["level"]))
    at_level = F.transform(
        levels, lambda level: F.struct(level, F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == level), lambda p: p["hash"]), ""))
    )
    said = messages.select("scope", "id", "sent", F.map_from_entries(at_level).alias("by_level"), "passages", "single_lines")
    parts = [F.transform(name, lambda p: F.struct(p["level"].alias("level"), p["hash"].alias("hash"), F.lit(whole).alias("whole"))) for name, whole in (("passages", 1), ("single_lines", 0))]
    said = said.select("scope", "id", "sent", "by_level", F.explode(F.concat(*parts)).alias("p"))
    deeper = F.when(F.col("p.whole") == 1, F.try_element_at("by_level", F.col("p.level") + 1))
    keys = F.array(F.col("p.hash"), F.concat("p.hash", deeper))
    keyed = said.select("scope", "id", "sent", "p.level", "p.whole", F.posexplode(keys).alias("agreed", "key")).where(F.col("key").isNotNull())
    return keyed.withColumn("key", F.unhex(F.md5("key")))


def latest_said(keyed: DataFrame) -> DataFrame:
    """Every quote of ``passage_keys`` with ``origin``, the latest message (``sent, id``) that said it earlier.

    Rows are cut into ranges by key and time, so a passage said very often is
    looked up in many tasks; what was said last before a range is carried on.
    """
    ranges = written(keyed.repartitionByRange("scope", "key", "sent").withColumn("range", F.spark_partition_id()), "passage-ranges")
    said = F.when(F.col("level") == 0, F.struct("sent", "id"))
    same = ["range", "scope", "key"]
    # Only the first key of a range can have begun in one before.
    cut = ranges.groupBy("range").agg(F.min(F.struct("scope", "key")).alias("first")).select("first.*").distinct()
    ends = ranges.join(F.broadcast(cut), ["scope", "key"]).groupBy(*same).agg(F.max(said).alias("end"))
    earlier = Window.partitionBy("scope", "key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*same, F.max("end").over(earlier).alias("carried"))
    # Of one time, quotes come first, for they can only quote what was sent before.
    before = Window.partitionBy(*same).orderBy("sent", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, -1)
    found = ranges.withColumn("origin", F.max(said).over(before)).where(F.col("level") > 0).join(F.broadcast(carried), same, "left")
    return found.withColumn("origin", F.coalesce("origin", "carried")).where(F.col("origin").isNotNull())


def reply_links(messages: DataFrame) -> DataFrame:
    """``scope, id, parent`` for every message that quotes an earlier one of its scope.

    ``messages`` has ``scope, id, sent, passages, single_lines``. A quote belongs to the
    latest earlier message that said it, if possible to one that itself quoted
    what stands one level deeper. Of the messages quoted, the least nested is
    the one answered, then one that is quoted whole, then the one with most
    passages that agree so, then with most passages and lines quoted, then the
    latest.
    """
    keyed = passage_keys(messages.where(F.col("scope").isNotNull() & F.col("sent").isNotNull()))
    votes = latest_said(keyed).groupBy("scope", "id", "origin").agg(
        F.min("level").alias("level"), F.max("whole").alias("whole"), F.sum("agreed").alias("agreed"), F.count(F.lit(1)).alias("passages")
    )
    best = F.max(F.struct(-F.col("level"), "whole", "agreed", "passages", "origin.sent", F.col("origin.id").alias("parent")))
    return votes.groupBy("scope", "id").agg(best.alias("best")).select("scope", "id", "best.parent")


def conversation_roots(links: DataFrame) -> DataFrame:
    """``scope, id, root, depth`` of every message with a parent, by doubling the distance looked back in each pass."""
    above = written(links.select("scope", "id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")), "replies")
    while True:
        further = above.select("scope", F.col("id").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        joined = above.join(further, ["scope", "root"], "left")
        if joined.where(F.col("_root").isNotNull()).isEmpty():
            return above
        above = written(
            joined.select("scope", "id", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")),
            "replies",
        )


def reply_conversations(
    messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", scope_col: str = "mailbox", text_col: str = "text"
) -> DataFrame:
    """``messages`` as conversations in reply order, without their quotes.

    Links are sought within ``scope_col`` (a mailbox, list or forum), and only
    to messages sent earlier. Adds ``conversation`` (id of its first message),
    ``reply_to`` (null for that one) and ``depth`` (replies since); the text
    loses its quoted lines and the line that names who is quoted. Sorted by conversation, depth and time sent. A null
    text stays null and quotes nothing. Messages with a null scope, id or time
    stand alone. Messages repeated under one id are one message, sent when the
    first of them was. Columns named like a result are replaced.
    """
    text = messages[text_col].cast("string")
    lines, levels = quote_levels(text)
    rows = packed(messages, messages[scope_col].alias("scope"), messages[id_col].alias("id"), messages[sent_col].alias("sent"), lines.alias("lines"), levels.alias("levels"))
    # Written once, for else the lines would be parsed again for every use of one.
    rows = written(rows, "quote-levels")
    parsed = rows.select("scope", "id", "sent", *[parts(F.col("lines"), F.col("levels")).alias(parts.__name__) for parts in (passages, single_lines)])
    # Were a message sent at several times, replies could lead back to themselves.
    times = rows.where(F.col("id").isNotNull()).groupBy("scope", "id").agg(F.min("sent").alias("first"), F.max("sent").alias("last"))
    again = written(times.where(F.col("first") < F.col("last")).select("scope", "id", "first"), "repeated-messages")
    parsed = parsed.where(F.col("id").isNotNull()).join(again, ["scope", "id"], "left").withColumn("sent", F.coalesce("first", "sent"))
    links = written(reply_links(parsed), "reply-links")
    placed = conversation_roots(links).join(links, ["scope", "id"])
    names_quoted = lambda x, i: x["lines"].rlike(ATTRIBUTION) & (F.coalesce(F.get("levels", i + 1), F.lit(0)) > 0)
    own = F.filter(F.arrays_zip("lines", "levels"), lambda x, i: (x["levels"] == 0) & ~names_quoted(x, i))
    own_text = F.when(F.col("lines").isNotNull(), F.trim(F.array_join(F.transform(own, lambda x: x["lines"]), "\n"), F.lit(" \n")))
    ordered = rows.join(placed, ["scope", "id"], "left").select(
        "_row", "sent", own_text.alias("own"), F.coalesce("root", "id").alias("root"), "parent", F.coalesce("depth", F.lit(0)).alias("depth")
    )
    return unpacked(
        ordered.orderBy("root", "depth", "sent"),
        F.col("own").alias(text_col),
        F.col("root").alias("conversation"),
        F.col("parent").alias("reply_to"),
        "depth",
    )
