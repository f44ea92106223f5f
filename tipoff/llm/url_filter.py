"""URL rules held in cascades of Bloom filters.

A rule names a host and the start of a path and allows or blocks what lies
under it. The keys a URL could match (its host's suffixes with its path's
starts, in the shapes that the rules have) are tested against filters, so no
table of rules is joined to the pages.

One Bloom filter would let some unlisted keys pass. A cascade removes them:
level 1 holds the listed keys, level 2 the unlisted keys of the corpus that
pass level 1, level 3 the listed keys that pass level 2, and so on until
nothing passes wrongly. Over the keys it was built from, the answer is exact.
With the first level's error rate near listed/unlisted, every level holds
about as many keys as are listed, so the filters' size follows the rules, not
the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import lower_ascii, stage


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    action: str

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BloomFilter:
    """Bits as 64-bit words; `salt` sets its hash functions apart from other levels'."""

    words: tuple[int, ...]
    hashes: int
    salt: int

    def may_hold(self, key: Column) -> Column:
        # the text becomes an array literal when the plan is optimised
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hit = F.lit(True)
        for at in _positions(key, len(self.words) * 64, self.hashes, self.salt):
            hit = hit & (F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), (at % 64).cast("int")) == 1)
        return hit


def _positions(key: Column, bits: int, hashes: int, salt: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(salt * 64 + i)), F.lit(bits)) for i in range(hashes)]


def bloom_filter(keys: DataFrame, count: int, error: float, salt: int) -> BloomFilter:
    """A filter of the column `key`, its bits set by a distributed aggregate of one row for each 64-bit word."""
    size = max(1, math.ceil(count * 1.44 * math.log2(1 / error) / 64))
    hashes = max(1, round(math.log2(1 / error)))
    at = F.explode(F.array(*_positions(F.col("key"), size * 64, hashes, salt))).alias("at")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int"))
    found = keys.select(at).groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    words = dict((r["word"], r["bits"]) for r in found)
    return BloomFilter(tuple(words.get(i, 0) for i in range(size)), hashes, salt)


def cascade(spark: SparkSession, listed: DataFrame, universe: DataFrame, salt: int = 0) -> list[BloomFilter]:
    """Levels that tell the listed keys from all others among `universe`; both have one column `key`.

    Nothing listed gives no levels. Repeated and null keys do no harm.
    """
    listed = listed.where("key is not null").distinct()
    n = listed.count()
    if not n:
        return []
    others = max(1, universe.select(F.approx_count_distinct("key")).first()[0] - n)
    error = min(0.5, math.sqrt(0.5) * n / others)
    levels = [bloom_filter(listed, n, error, salt)]
    inside, outside = listed, universe.where("key is not null")
    while True:
        # of the side that the last level does not hold, what passes it all the same
        wrong = outside.where(levels[-1].may_hold(F.col("key")))
        if len(levels) == 1:
            wrong = wrong.distinct().join(listed, "key", "left_anti")
        wrong = stage(spark, wrong, "cascade-level")
        n = wrong.count()
        if not n:
            return levels
        levels.append(bloom_filter(wrong, n, 0.5, salt + len(levels)))
        inside, outside = wrong, inside


def is_listed(levels: list[BloomFilter], key: Column) -> Column:
    """The first level that a key fails decides: an odd one says unlisted, an even one listed."""
    held = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        held = F.when(levels[i].may_hold(key), held).otherwise(F.lit(i % 2 == 1))
    return held


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _candidates(rules: list[Rule], host: Column, path: Column) -> Column:
    """The keys that could be rules for this URL, one for each shape (labels of host, length of path) of the rules."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    return F.array(*[
        F.struct(F.length(key).alias("length"), F.length(suffix).alias("host_length"), key.alias("key"))
        for labels, size in shapes
        for suffix in [F.substring_index(host, ".", -labels)]
        for key in [F.concat(suffix, F.substring(path, 1, size))]
    ])


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict of each URL (columns of these names are replaced).

    A rule fits its host and all subdomains where the path starts with the
    rule's; the longest fitting rule decides, and `default` where none fits.
    Null and malformed URLs have an empty host and path, a null rule and the
    default verdict. An empty list of rules gives every URL the default.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    if not rules:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    universe = pages.select(F.explode(_candidates(rules, host, path)).alias("c")).select("c.key")
    actions = sorted({r.action for r in rules})
    levels = {
        a: cascade(spark, spark.createDataFrame([(r.key,) for r in rules if r.action == a], "key string"), universe, 1000 * i)
        for i, a in enumerate(actions)
    }

    def action(key: Column) -> Column:
        return F.coalesce(*[F.when(is_listed(levels[a], key), F.lit(a)) for a in actions])

    keys = F.transform(_candidates(rules, F.col("host"), F.col("path")), lambda c: F.struct(c["length"], c["host_length"], c["key"], action(c["key"]).alias("action")))
    best = F.array_max(F.filter(keys, lambda c: c["action"].isNotNull()))
    return judged.withColumn("_best", best).withColumns({
        "rule": F.col("_best.key"), "verdict": F.coalesce(F.col("_best.action"), F.lit(default)),
    }).drop("_best")
