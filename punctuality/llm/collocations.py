"""Phrases whose words keep company far more often than chance would have it.

Phrases of up to five words are counted through their longest windows alone.
Every word starts one window: itself and the words that follow it in its piece
of text, padded with nulls where the piece ends. A phrase occurs wherever a
window starts with it, so Spark's ROLLUP over the window's columns sums the
counts of all shorter phrases, and no phrase is ever cut out of the text by
itself.

A phrase cannot be more frequent than the words, pairs and triples in it.
Windows therefore end before one that is too rare, which leaves all counts that
matter unchanged and lets most windows fall together before they are shuffled.
What is frequent is marked in bitmaps of a fixed size; two keys that share a
bit only keep a window longer than needed.

Words travel as 64-bit hashes that include the language, and get their
spelling back at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.llm.arrow_text import text_slices
from punctuality.llm.bitmaps import bitmap, may_hold
from punctuality.llm.rolling_hash import OTHER_STEP, range_hashes
from punctuality.llm.tables import read, written
from punctuality.operators.topk import rank_top_k

MIN_COUNT = 100
TOP = 2000
LONGEST = 5
# Windows end before the first rare run of up to so many words.
FILTERED = 3
UNKNOWN_LANGUAGE = "und"
_WINDOW = [f"w{i}" for i in range(1, LONGEST + 1)]
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2


class Words:
    """The words of many texts: where they are, their keys, and which ones follow the word before in its piece.

    ``langs`` numbers the language of each text, and ``seeds`` sets the keys of every language apart.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, seeds: np.ndarray):
        self.data = _LOWER[np.insert(data, offsets[1:-1], ord("\n"))]
        kind = _KIND[self.data]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.lang = langs[np.searchsorted(offsets[:-1] + np.arange(len(offsets) - 1), self.starts, side="right") - 1]
        self.keys = range_hashes(self.data, self.starts, self.ends) ^ seeds[self.lang]
        piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        self.linked = piece[1:] == piece[:-1]

    def spelled(self, which: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode() for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def _runs(words: Words, frequent: list[Broadcast]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Runs of words from every word on, given bitmaps of the frequent runs of one word, two words and so on.

    Returns the keys of the runs that are one word longer than those, which of
    them can be frequent, and for each known length which runs are.
    """
    size, known = len(words.keys), []
    keys, possible = words.keys, np.ones(size, bool)
    for length, bits in enumerate(frequent, start=1):
        often = possible & may_hold(bits.value, keys)
        known.append(often)
        more = max(size - length, 0)
        mixed = keys[:more] * np.uint64(OTHER_STEP) + words.keys[length:]
        keys = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(OTHER_STEP)
        possible = often[:more] & often[1 : more + 1] & words.linked[length - 1 :]
        keys, possible = np.append(keys, np.zeros(size - more, np.uint64)), np.append(possible, np.zeros(size - more, bool))
    return keys, possible, known


def _counted(texts: DataFrame, schema: str, count: Callable[[Words], tuple[np.ndarray, list[pa.Array]]]) -> DataFrame:
    """What ``count`` finds in every slice of ``lang, text``: the word each row comes from, and columns to follow its ``lang``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            seeds = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in langs.dictionary.to_pylist()]
            seeds = np.frombuffer(b"".join(seeds), np.uint64)
            for first, end, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets, langs.indices.to_numpy()[first:end], seeds)
                if len(words.starts):
                    at, columns = count(words)
                    lang = langs.dictionary.take(pa.array(words.lang[at]))
                    yield pa.RecordBatch.from_arrays([lang, *columns], names)

    return texts.mapInArrow(run, schema)


def count_runs(texts: DataFrame, frequent: list[Broadcast]) -> DataFrame:
    """Occurrences ``n`` of the runs one word longer than the ``frequent`` ones, if those within are frequent.

    Runs are told apart by 32 bits (``bucket``), which is enough to find the rare ones. Those of
    different languages stay apart, so that every language keeps its number of words.
    """

    def count(words: Words) -> tuple[np.ndarray, list[pa.Array]]:
        keys, possible, _ = _runs(words, frequent)
        which = np.flatnonzero(possible)
        buckets = keys[which] >> np.uint64(32) << np.uint64(32) | words.lang[which].astype(np.uint64)
        buckets, at, n = np.unique(buckets, return_index=True, return_counts=True)
        return which[at], [pa.array((buckets >> np.uint64(32)).view(np.int64)), pa.array(n)]

    return _counted(texts, "lang string, bucket long, n long", count)


def frequent_buckets(counts: DataFrame, min_count: int) -> Broadcast:
    often = counts.groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return bitmap(often.select(F.shiftleft("bucket", 32).alias("key")), "key")


def count_windows(texts: DataFrame, frequent: list[Broadcast]) -> DataFrame:
    """The longest window from every frequent word, as ``lang, w1 ... w5, n``; null after its end."""

    def count(words: Words) -> tuple[np.ndarray, list[pa.Array]]:
        known = [np.append(often, np.zeros(LONGEST, bool)) for often in _runs(words, frequent)[2]]
        keys = np.append(words.keys, np.zeros(LONGEST, np.uint64))
        first = np.flatnonzero(known[0])
        inside, window = np.ones(len(first), bool), []
        whole = np.zeros(len(first), np.uint64)
        for place in range(LONGEST):
            # The longest known run that ends at this place of the window.
            length = min(place + 1, len(known))
            inside = inside & known[length - 1][first + place + 1 - length]
            word = np.where(inside, keys[first + place], np.uint64(0))
            window.append((word, ~inside))
            whole = whole * np.uint64(OTHER_STEP) + word
            whole ^= whole >> np.uint64(31)
        _, at, n = np.unique(whole, return_index=True, return_counts=True)
        return first[at], [*[pa.array(word[at].view(np.int64), mask=past[at]) for word, past in window], pa.array(n)]

    schema = "lang string, " + ", ".join(f"{w} long" for w in _WINDOW) + ", n long"
    return _counted(texts, schema, count).groupBy("lang", *_WINDOW).agg(F.sum("n").alias("n"))


def spellings(texts: DataFrame, wanted: Broadcast) -> DataFrame:
    """The words behind ``wanted`` keys, as ``key, word``."""

    def spell(words: Words) -> tuple[np.ndarray, list[pa.Array]]:
        which = np.flatnonzero(may_hold(wanted.value, words.keys))
        keys, at = np.unique(words.keys[which], return_index=True)
        return which[at], [pa.array(keys.view(np.int64)), pa.array(words.spelled(which[at]), pa.string())]

    return _counted(texts, "lang string, key long, word string", spell).select("key", "word").distinct()


def phrase_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """All phrases with at least ``min_count`` occurrences, as ``lang, phrase`` (keys of its words), ``a``."""
    sums = windows.rollup("lang", *_WINDOW).agg(F.sum("n").alias("a"), F.grouping_id().alias("summed"))
    whole = F.lit(False)
    for length, last in enumerate(_WINDOW, start=1):
        whole |= (F.col("summed") == (1 << (LONGEST - length)) - 1) & F.col(last).isNotNull()
    sums = sums.where(whole & (F.col("a") >= min_count))
    return written(sums.select("lang", F.array_compact(F.array(*_WINDOW)).alias("phrase"), "a"), "phrase-counts")


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), in whole numbers of up to 38 digits."""
    a, n, left, right = [c.cast("decimal(19,0)") for c in (a, n, left, right)]
    return F.call_function("div", a * n * F.lit(1000).cast("decimal(4,0)"), left * right)


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with their weakest cut: ``lang, phrase, a, l, r, n, score``.

    Phrases that only ever occur inside one longer phrase are left out.
    """
    length = F.size("phrase")
    longer = phrases.where(length > 2).select(
        F.explode(F.array(F.slice("phrase", 1, length - 1), F.slice("phrase", 2, length - 1))).alias("phrase"), "a"
    )
    free = phrases.where(length > 1).join(longer, ["phrase", "a"], "left_anti").join(totals, "lang")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.withColumn("head", F.slice("phrase", 1, F.col("k"))).withColumn("tail", F.slice("phrase", F.col("k") + 1, length - F.col("k")))
    heads = phrases.select(F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = phrases.select(F.col("phrase").alias("tail"), F.col("a").alias("r"))
    cuts = cuts.join(heads, "head").join(tails, "tail")
    cut = F.struct(_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(cut).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of every language by how much oftener they occur than their parts suggest.

    Texts are lower-cased (A-Z), divided into pieces at line ends and at
    ``. , ; : ! ?``, and those into words at spaces and tabs. A phrase has two to
    five words of one piece and at least ``min_count`` occurrences. Its score is
    floor(1000 * a * n / (l * r)): its own occurrences, all words of the
    language, and the occurrences of its two parts at the cut that gives the
    lowest score. Phrases that only occur inside one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``. Ties are broken by ``a``,
    then by the phrase. A null language counts as ``und``, a null text as
    empty; repeated rows count each time; other columns are ignored. An empty
    table gives no rows.
    """
    lang = F.coalesce(docs[lang_col].cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), docs[text_col].cast("string").alias("text"))
    words = written(count_runs(texts, []).groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "word-counts")
    frequent = [frequent_buckets(words, min_count)]
    while len(frequent) < FILTERED:
        frequent.append(frequent_buckets(count_runs(texts, frequent), min_count))
    phrases = phrase_counts(count_windows(texts, frequent), min_count)
    found = scored(phrases, words.groupBy("lang").agg(F.sum("n").alias("n")))
    # Only phrases that may be among the first need their words; of equal ones all stay until they can be compared.
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    found = written(found.withColumn("place", place).where(F.col("place") <= top).drop("place"), "phrase-scores")
    wanted = bitmap(found.select(F.explode("phrase").alias("key")), "key")
    spelled = (
        found.select("phrase", F.posexplode("phrase").alias("at", "key"))
        .join(spellings(texts, wanted), "key")
        .groupBy("phrase")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("phrase", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("text"))
    )
    named = found.join(spelled, "phrase").drop("phrase").withColumnRenamed("text", "phrase")
    best = rank_top_k(named, [F.desc("score"), F.desc("a"), "phrase"], top, ["lang"])
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(read(spark, tables_dir, "documents"))
