"""Phrases whose words stand together far more often than they would by chance.

Every n-gram is counted under a 64-bit fingerprint, beside pointers to the
documents it stands in; its words are read only if it is frequent. A frequent
n-gram contains only frequent ones, so longer n-grams are counted only where
both shorter ones within them are frequent. The tests for that use filters of
a fixed size: on a larger corpus they let more through, and the joins behind
them still decide exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .fingerprints import SECOND_BASE, Words, slices, split_words
from .staging import stage

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\f\r"
UNKNOWN = "und"
_FILTER_BITS = 27  # 16 MB
_LOW = (1 << 32) - 1


def _filter(spark: SparkSession, numbers: DataFrame) -> Broadcast:
    """Which values of the top bits occur among the unsigned `number`s: an array of a fixed size, whatever the table holds."""
    top = F.shiftrightunsigned("number", 64 - _FILTER_BITS) + 1  # the bitmap functions number bits from one
    words = numbers.select(top.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    for r in words.toLocalIterator():
        at = (r["bucket"] - 1) * 4096
        found[at : at + 4096] |= np.frombuffer(r["bits"], np.uint8)
    return spark.sparkContext.broadcast(found)


def _passes(found: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    bit = numbers >> np.uint64(64 - _FILTER_BITS)
    return (found[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _per_slice(docs: DataFrame, schema: str, body: Callable[[Words, np.ndarray, np.ndarray, pa.RecordBatch], Iterator[dict]]) -> DataFrame:
    """`body(words, language key of each word's text, document key of each word's text, rows)` on every slice of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), SPACES, BREAKS)
                keys = [part.column(c).to_numpy().astype(np.uint64)[words.texts] for c in ("lang_key", "doc_key")]
                yield from map(pa.RecordBatch.from_pydict, body(words, *keys, part))

    return docs.mapInArrow(run, schema)


def _count(docs: DataFrame, sizes: list[int], fingerprint_bits: int, shorter: Broadcast | None = None) -> DataFrame:
    """How often each n-gram of the given sizes occurs, with the least and greatest pointer to an occurrence.

    A pointer holds a second fingerprint in its upper half and the document's
    key in the lower one: if the upper halves differ, two phrases share a number.
    """

    def body(words: Words, lang: np.ndarray, doc: np.ndarray, _: pa.RecordBatch) -> Iterator[dict]:
        for n in sizes:
            first = words.firsts(n)
            if shorter is not None:
                both = np.zeros(len(words.starts) + 1, bool)
                inner = words.firsts(n - 1)
                both[inner] = _passes(shorter.value, _numbers(words, inner, n - 1, lang, fingerprint_bits))
                first = first[both[first] & both[first + 1]]
            if not len(first):
                continue
            numbers = _numbers(words, first, n, lang, fingerprint_bits)
            pointers = words.ngrams(first, n, SECOND_BASE) & ~np.uint64(_LOW) | doc[first]
            order = np.argsort(numbers, kind="stable")
            numbers, pointers = numbers[order], pointers[order].view(np.int64)
            at = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
            yield {
                "number": numbers[at].view(np.int64),
                "size": np.full(len(at), n, np.int8),
                "found": np.diff(np.append(at, len(numbers))),
                "low": np.minimum.reduceat(pointers, at),
                "high": np.maximum.reduceat(pointers, at),
            }

    counts = _per_slice(docs, "number long, size byte, found long, low long, high long", body)
    return counts.groupBy("number", "size").agg(F.sum("found").alias("found"), F.min("low").alias("low"), F.max("high").alias("high"))


def _numbers(words: Words, first: np.ndarray, n: int, lang: np.ndarray, bits: int) -> np.ndarray:
    """Fingerprints of n-grams within their language."""
    return ((words.ngrams(first, n) ^ lang[first]) * np.uint64(0xD6E8FEB86659FD93)) & ~np.uint64((1 << (64 - bits)) - 1)


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, min_count: int = 10, fingerprint_bits: int = 64) -> DataFrame:
    """lang, phrase, n_words and found (occurrences) of every phrase of up to `max_words` words with at least `min_count` occurrences.

    The empty phrase is listed too: it stands before every word, so its count
    is the number of words of the language. Phrases end at punctuation and
    line breaks. A null language counts as `und`, a null text has no words.
    Counts are exact: where two phrases share a fingerprint, they are counted
    again by their words. Fewer `fingerprint_bits` only make that more common.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col(lang), F.lit(UNKNOWN))
    docs = docs.select(
        F.col(text).alias("text"),
        language.alias("lang"),
        F.xxhash64(language).alias("lang_key"),
        F.xxhash64(F.col(text), language).bitwiseAND(F.lit(_LOW)).alias("doc_key"),
    )
    slim = docs.drop("lang")
    counted = stage(spark, _count(slim, list(range(min(2, max_words) + 1)), fingerprint_bits).where(F.col("found") >= min_count), "frequent-ngrams")
    longest = counted
    for n in range(3, max_words + 1):
        shorter = _filter(spark, longest.where(F.col("size") == n - 1))
        longest = stage(spark, _count(slim, [n], fingerprint_bits, shorter).where(F.col("found") >= min_count), "frequent-ngrams")
        counted = counted.unionByName(longest)
    return stage(spark, _materialise(docs, counted, max_words, fingerprint_bits).where(F.col("found") >= min_count), "frequent-phrases")


def _materialise(docs: DataFrame, counted: DataFrame, max_words: int, fingerprint_bits: int) -> DataFrame:
    """Reads each counted n-gram's words in the document that its pointer names; n-grams that share a number are counted by their words."""
    shared = F.shiftright("low", 32) != F.shiftright("high", 32)
    counted = counted.withColumns({"shared": shared, "doc_key": F.col("low").bitwiseAND(F.lit(_LOW))})
    # a phrase is read in one document, or in all where its number is shared
    in_document = F.when(F.col("shared"), F.col("number")).otherwise(F.col("number").bitwiseXOR(F.shiftleft("doc_key", 32)))
    chosen = _filter(docs.sparkSession, counted.select(in_document.alias("number")))

    def body(words: Words, lang: np.ndarray, doc: np.ndarray, rows: pa.RecordBatch) -> Iterator[dict]:
        names = rows.column("lang").to_pylist()
        for n in range(max_words + 1):
            first = words.firsts(n)
            numbers = _numbers(words, first, n, lang, fingerprint_bits)
            keep = _passes(chosen.value, numbers ^ doc[first] << np.uint64(32)) | _passes(chosen.value, numbers)
            first, numbers = first[keep], numbers[keep]
            if len(first):
                yield {
                    "number": numbers.view(np.int64),
                    "size": np.full(len(first), n, np.int8),
                    "doc_key": doc[first].view(np.int64),
                    "lang": [names[t] for t in words.texts[first].tolist()],
                    "phrase": [words.phrase(f, n) for f in first.tolist()],
                }

    read = _per_slice(docs, "number long, size byte, doc_key long, lang string, phrase string", body).alias("r")
    read = read.groupBy("number", "size", "doc_key", "lang", "phrase").agg(F.count("*").alias("seen"))
    both = read.join(counted.withColumnRenamed("doc_key", "pointer"), ["number", "size"]).where(F.col("shared") | (F.col("doc_key") == F.col("pointer")))
    occurrences = F.when(F.first("shared"), F.sum("seen")).otherwise(F.first("found"))
    return both.groupBy("lang", "phrase", F.col("size").cast("int").alias("n_words")).agg(occurrences.alias("found"))


def collocations(phrases: DataFrame, keep: int = 2000, covered: int = 50) -> DataFrame:
    """Each language's `keep` best phrases: lang, rank, phrase, a, l, r, n, score.

    `phrases` is the result of `frequent_phrases`. A phrase that occurs a times
    is cut in two at every place; with l and r the occurrences of the parts, the
    cut scores floor(1000000 * a * a / (l * r)), and the lowest score counts. A
    phrase is left out if a longer one contains it and has `covered` percent of
    its occurrences or more. Ties go to the more frequent phrase, then to the
    lesser one in byte order.
    """
    parts = phrases.select("lang", "phrase", "found")
    found = phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("found").alias("a"), F.split("phrase", " ").alias("words"))
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.select("lang", "phrase", "a", "words", "n_words", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("rest"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("found").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("found").alias("r")), ["lang", "rest"])
    # both parts occur at least as often as the phrase, so the quotient is at most a million
    cuts = cuts.withColumn("score", F.expr("(cast(a as decimal(19, 0)) * a * 1000000) div (cast(l as decimal(19, 0)) * r)"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = found.where("n_words > 2").select("lang", "a", "words", "n_words", F.explode(F.expr("sequence(2, n_words - 1)")).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, n_words - length + 1)")).alias("start"))
    inner = inner.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    open_ = lowest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    totals = phrases.where("n_words = 0").select("lang", F.col("found").alias("n"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each part of a language first, so that no task ranks a whole language
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = open_.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= keep)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= keep)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
