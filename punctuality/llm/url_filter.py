"""URL filtering against a list of hosts and path prefixes.

A rule is a canonical URL without scheme, such as ``example.net/en/``. It fits
its host and all subdomains, for paths that start with the rule's path. Every
URL names the few rules that could fit it: each parent domain with each prefix
of a listed length. A blocked Bloom filter, one 256-bit block for each key,
stops nearly all of those that are not listed. What passes meets the list in an
exact hash join, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.bloom import asked, bloom_filter, blocks_for
from punctuality.llm.tables import ascii_lower, packed, read, unpacked, written

ALLOW, BLOCK = "allow", "block"
DEFAULT_RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host (after the first ``://``, A-Z lower-cased) and its path without query and fragment; empty if there are none."""
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(x, F.lit("")) for x in (ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``rule, verdict``. The longest fitting rule decides; without
    one, ``rule`` is null and the verdict is ``default``. If a rule is listed
    with both verdicts, it blocks. A null URL, and one without ``://``, has an
    empty host and path, and fits no rule. Columns of ``pages`` named like a
    result are replaced.
    """
    listed = rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    listed = written(listed, "url-rules")
    sizes = listed.select((F.length("rule") - F.locate("/", "rule") + 1).alias("n")).where(F.locate("/", "rule") > 0).distinct()
    prefix_lengths = sorted(r.n for r in sizes.collect())  # at most as many as a path has characters
    blocks = blocks_for(listed.count())

    host, path = host_and_path(F.col("_url"))
    located = packed(pages, pages[url_col].cast("string").alias("_url")).select("_row", host.alias("_host"), path.alias("_path"))
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels) - i + 1), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in prefix_lengths]).cast("array<int>"), lambda n: n <= F.length("_path"))
    places = located.where(F.col("_host") != "").select("_host", "_path").distinct()
    keys = places.select("_host", "_path", F.explode(domains).alias("domain"), lengths.alias("lengths")).select(
        "_host", "_path", "domain", F.explode("lengths").alias("n")
    )
    keys = keys.select("_host", "_path", F.concat("domain", F.substring(F.col("_path"), F.lit(1), F.col("n"))).alias("key"))
    possible = asked(keys, "key", bloom_filter(listed, "rule", blocks), blocks).where("_listed")
    fitting = possible.join(listed, possible["key"] == listed["rule"])
    best = fitting.groupBy("_host", "_path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return unpacked(
        located.join(best, ["_host", "_path"], "left"),
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the default rules on the URL of every page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")
    return judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
