"""Known licences in a corpus, found by the digest of their canonical text.

Copies of a licence differ in case, punctuation, line breaks, copyright lines
and spelling. After those are normalised they are the same string, so one hash
join of digests finds them. A document is looked up as a whole, and so is each
of its lines, for the one-line notices that grant a licence by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.license_texts import KNOWN_LICENSES
from punctuality.llm.tables import read, written

# Spellings that count as equal; the second stands for both.
EQUIVALENT_WORDS = (
    ("licence", "license"),
    ("licences", "licenses"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("sub license", "sublicense"),
    ("organisation", "organization"),
    ("organisations", "organizations"),
    ("authorised", "authorized"),
    ("recognised", "recognized"),
    ("favour", "favor"),
    ("fulfilment", "fulfillment"),
    ("acknowledgement", "acknowledgment"),
    ("non infringement", "noninfringement"),
    ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owners"),
    ("per cent", "percent"),
    ("whilst", "while"),
)

# Words after "copyright" where a line only goes on with a sentence of the licence.
SENTENCE = (
    r"holders?|owners?|ownership|notices?|laws?|lines?|disclaimers?|interests?|licenses?|licences?|permission|statements?|treaty|patents?|doctrines|"
    r"and|or|on|of|in|is|are|if|also|like|those|resulting|the software|the library"
)
# A line whose first word or mark claims copyright, with room for what must follow the mark (c).
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:copyright\b(?![^\p{L}\p{N}\n]+(?:" + SENTENCE + r")\b)|©|\(c\)%s|all rights reserved\b)[^\n]*+"
)


def canonical_lines(text: Column) -> Column:
    """The lines of a licence text in canonical form: lower-case words, without copyright lines and empty ones.

    Words are letters and digits with single spaces between them. Of two
    neighbouring equal words to respell, the second stays as it is.
    """
    lower = F.lower(text)
    # After a point (b), a line that begins with (c) is the next point, unless it names a year.
    plain = F.when(lower.contains("(b)"), F.regexp_replace(lower, COPYRIGHT_LINE % r"(?=[^\n]*\b\d{4}\b)", "")).otherwise(
        F.regexp_replace(lower, COPYRIGHT_LINE % "", "")
    )
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}\n]++", " "), F.lit(" "))
    plain = F.regexp_replace(plain, r" ?\n[ \n]*+", " \n ")
    for spelling, standard in EQUIVALENT_WORDS:
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical_text(lines: Column) -> Column:
    """The canonical lines as one text, with spellings of two words that a line break had parted."""
    text = F.concat(F.lit(" "), F.array_join(lines, " "), F.lit(" "))
    for spelling, standard in EQUIVALENT_WORDS:
        if " " in spelling:
            text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.trim(text)


def known_digests(licenses: DataFrame) -> DataFrame:
    """``length, digest, license`` of the canonical text of each row of ``license, text``; the first name wins."""
    canonical = canonical_text(canonical_lines(F.col("text")))
    named = licenses.select("license", canonical.alias("text")).where(F.col("text") != "")
    return named.groupBy(F.length("text").alias("length"), F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``<id_col>, text_digest, license, notices``.

    ``text_digest`` is the SHA-256 of the canonical text, ``license`` the
    known licence that the whole text is (else null), and ``notices`` the
    sorted names of those found as a line of a longer text. A null text counts
    as empty and is no licence. Other columns are ignored.

    Only lines as long as a known text are hashed. The results of the one pass
    over the texts are a few digests a document; known texts are joined by
    digest, and repeated documents are looked up once.
    """
    known = written(known_digests(licenses), "known-licenses")
    lengths = F.array(*[F.lit(r.length) for r in known.select("length").distinct().collect()]).cast("array<int>")
    lines = docs.select(docs[id_col].alias("id"), canonical_lines(F.coalesce(docs[text_col].cast("string"), F.lit(""))).alias("lines"))
    digest = F.sha2(canonical_text(F.col("lines")), 256)
    notices = F.transform(F.filter("lines", lambda line: F.array_contains(lengths, F.length(line))), lambda line: F.sha2(line, 256))
    found = written(lines.select("id", digest.alias("digest"), F.array_distinct(notices).alias("notices")), "license-digests")

    names = known.select(F.col("digest").alias("known"), "license")
    texts = found.where(F.size("notices") > 0).select("digest", F.explode("notices").alias("known")).distinct()
    in_lines = texts.where(F.col("digest") != F.col("known")).join(names, "known").groupBy("digest").agg(F.sort_array(F.collect_set("license")).alias("names"))
    whole = found.join(names, F.col("digest") == F.col("known"), "left")
    return whole.drop("notices", "known").join(in_lines, "digest", "left").select(
        F.col("id").alias(id_col), F.col("digest").alias("text_digest"), "license", F.coalesce("names", F.array().cast("array<string>")).alias("notices")
    )


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences among all documents and their lines."""
    return scan_licenses(read(spark, tables_dir, "documents"), spark.createDataFrame(KNOWN_LICENSES, "license string, text string"))
