"""Removes lines that a corpus repeats, exactly or nearly.

Each line is the set of its shingles, five characters from every position,
so lines without blanks are compared like all others. The set's minima under
several orders are the line's MinHash signature; numpy makes it inside tasks.
Lines that agree in all minima of a band share a bucket:

1. Every line is compared with its bucket's least. Large groups of near copies
   join up that way in linear time.
2. Lines still outside the component of their bucket's least are compared with
   all lines of the bucket that are in another component than theirs.
3. Where very many lines are outside, the bucket is first split by further
   minima, and its parts are treated like buckets.

A sketch holds eight bits of each minimum. Pairs whose sketches differ in far more
bits than those of similar lines do are left out. The others are verified by the exact
Jaccard index of their shingles and joined to components, and the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .shingles import windows
from .staging import stage

#: Characters of a shingle.
_SIZE = 5
#: Longs of a sketch, with eight minima each.
_LONGS = 4
#: The minima in each band of a signature: eight bands of neighbours, then four across those.
_BANDS = [*(range(i, i + 4) for i in range(0, 32, 4)), *(range(i, 32, 8) for i in range(4))]
#: Bits in which two sketches may differ. Lines with a Jaccard index of 0.75 differ in 32 on average, with a deviation of 11.
_APART = 80
#: Lines outside the main component from which a bucket is split.
_CROWDED = 512
#: Characters that are hashed at once, so that the numbers stay in the processor's cache; a longer line is hashed whole.
_CHUNK = 1 << 16
#: Pairs that are verified at once.
_PAIRS = 1000
#: Bits of the filter that picks the lines whose texts are needed for verification.
_FILTER_BITS = 1 << 26


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _minima(lines: list[str]) -> np.ndarray:
    """One row for each order and one column for each line, which has a shingle's length at least."""
    hashes = windows(_codes("".join(lines)), _SIZE)
    ends = np.cumsum([len(line) for line in lines])
    # a line's shingles, then those that reach into the next line
    borders = np.stack([np.r_[0, ends[:-1]], ends - (_SIZE - 1)], 1).ravel()[:-1]
    rank, step = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    out = np.empty((8 * _LONGS, len(lines)), np.uint32)
    for row in out:
        row[:] = np.minimum.reduceat(rank, borders)[::2]
        rank += step
    return out


def _band_key(minima: np.ndarray, band: int) -> np.ndarray:
    """One number for each line from its minima in a band."""
    key = np.full(minima.shape[1], band + 1, np.uint64)
    for row in minima:
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + row
    return key * np.uint64(0x9E3779B97F4A7C15)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(h, keys, b0, b1, ...) for each distinct (h, line) of a batch: the keys of its buckets, and its sketch."""
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch.column(0).to_numpy(), return_index=True)[1]))
        lines = batch.column(1).to_pylist()
        if not lines:
            continue
        sizes = np.cumsum([len(line) for line in lines]) // _CHUNK
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(lines)]
        minima = np.concatenate([_minima(lines[a:b]) for a, b in zip(cuts, cuts[1:])], 1)
        bands = [_band_key(minima[[*band]], i) for i, band in enumerate(_BANDS)]
        keys = pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1, dtype=np.int32) * len(_BANDS)), pa.array(np.stack(bands, 1).ravel().view(np.int64)))
        sketch = np.ascontiguousarray((minima >> np.uint32(8)).astype(np.uint8).T).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), keys, *[pa.array(sketch[:, i]) for i in range(_LONGS)]], ["h", "keys", *_sketch()])


def _sketch() -> list[str]:
    return [f"b{i}" for i in range(_LONGS)]


def _signatures(lines: DataFrame) -> DataFrame:
    """(h, keys, b0, b1, ...) for each line; copies in different batches give equal rows."""
    schema = "h long, keys array<long>, " + ", ".join(f"{b} long" for b in _sketch())
    return lines.select("h", "line").mapInArrow(_sign, schema)


def _possible(x: str, y: str) -> Column:
    """Whether two sketches are as close as those of similar lines."""
    return sum((F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in _sketch()), F.lit(0)) <= _APART


def _verify(similarity: float):
    """Keeps the pairs (a, b) of texts x and y with a Jaccard index of `similarity` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _PAIRS) for whole in batches for at in range(0, whole.num_rows, _PAIRS)):
            xs, ys, good = batch.column("x").to_pylist(), batch.column("y").to_pylist(), []
            sets = {text: np.unique(windows(_codes(text), _SIZE)) for text in {*xs, *ys}}
            for one, two in zip(map(sets.get, xs), map(sets.get, ys)):
                both = len(np.intersect1d(one, two, assume_unique=True))
                good.append(both >= similarity * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _texts(needed: DataFrame, lines: DataFrame) -> DataFrame:
    """(h, line) of the lines whose h is in `needed`, once each.

    A filter of fixed size keeps most other lines out of the shuffle; what it lets through, the join drops.
    """
    cell = F.pmod("h", F.lit(_FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int"))
    filled = needed.groupBy(F.floor(cell / 64).alias("cells")).agg(F.bit_or(bit).alias("bits"))
    met = lines.withColumn("cells", F.floor(cell / 64)).join(F.broadcast(filled), "cells").where(F.col("bits").bitwiseAND(bit) != 0)
    return met.select("h", "line").dropDuplicates(["h"]).join(needed, "h")


def _similar(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingles have a Jaccard index of `similarity` or more."""
    pairs = stage(pairs.sparkSession, pairs, "line-pairs")
    needed = pairs.select(F.col("a").alias("h")).union(pairs.select("b")).distinct()
    texts = stage(pairs.sparkSession, _texts(needed, lines), "line-texts")
    side = lambda h, line: texts.select(F.col("h").alias(h), F.col("line").alias(line))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(_verify(similarity), "a long, b long")


def _ordered(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Each pair of different lines once, as (a, b)."""
    return pairs.where(F.col(x) != F.col(y)).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _shared(buckets: DataFrame) -> DataFrame:
    """The buckets that hold two different lines or more, with each line once."""
    bucket = Window.partitionBy("key")
    ends = buckets.withColumns({"least": F.min("h").over(bucket), "greatest": F.max("h").over(bucket)})
    return ends.where("least != greatest").drop("least", "greatest").dropDuplicates(["key", "h"])


def _split(buckets: DataFrame, turn: int) -> DataFrame:
    """The buckets' lines dealt anew, once by each of the eight minima in one long of their sketches."""
    byte = lambda i: F.call_function("shiftright", F.col(f"map.b{turn}"), F.lit(8 * i)).bitwiseAND(F.lit(255))
    parts = F.array(*[F.xxhash64("key", F.lit(8 * turn + i), byte(i)) for i in range(8)])
    return _shared(buckets.select(F.explode(parts).alias("key"), "h", "map"))


def _placed(lines: DataFrame, groups: DataFrame, line: str, component: str) -> DataFrame:
    """`lines` with the component of the column `line`; a line without links is its own."""
    named = groups.select(F.col("node").alias(line), F.col("component").alias(component))
    return lines.join(named, line, "left").withColumn(component, F.coalesce(component, line))


def _groups(signatures: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """(h, component) of all lines that are similar to another one of a bucket, directly or through others."""
    spark = signatures.sparkSession
    maps = signatures.select("h", *_sketch()).dropDuplicates(["h"]).select("h", F.struct(*_sketch()).alias("map"))
    buckets = _shared(signatures.select(F.explode("keys").alias("key"), "h"))
    buckets = stage(spark, buckets.join(maps, "h").select("key", "h", "map"), "line-buckets")
    links = None
    for turn in range(_LONGS + 1):
        lows = buckets.groupBy("key").agg(F.min_by(F.struct(F.col("h").alias("low"), F.col("map").alias("low_map")), "h").alias("least")).select("key", "least.*")
        led = buckets.join(lows, "key")
        found = _similar(_ordered(led.where(_possible("map", "low_map")), "h", "low"), lines, similarity)
        links = stage(spark, found if links is None else links.union(found), "line-links")

        groups = components(links)
        placed = stage(spark, _placed(_placed(led.drop("low_map"), groups, "h", "component"), groups, "low", "main"), "line-places")
        outside = placed.where("component != main").select("key", F.col("h").alias("other"), F.col("component").alias("apart"), F.col("map").alias("other_map"))
        # after the last turn a bucket's lines agree in a minimum of every long: they are few or alike
        crowded = (F.col("n") > _CROWDED) & F.lit(turn < _LONGS)
        sizes = outside.groupBy("key").agg(F.count("*").alias("n")).select("key", crowded.alias("crowded"))
        late = outside.join(sizes.where("not crowded"), "key").join(placed.select("key", "h", "component", "map"), "key")
        late = late.where((F.col("component") != F.col("apart")) & _possible("map", "other_map"))
        # the components so far stand for the links that made them
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        links = stage(spark, known.union(_similar(_ordered(late, "h", "other"), lines, similarity)), "line-links")
        if turn == _LONGS or sizes.where("crowded").isEmpty():
            return components(links).withColumnRenamed("node", "h")
        buckets = stage(spark, _split(placed.join(sizes.where("crowded"), "key"), turn), "line-parts")


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.75, least_chars: int = 30,
) -> DataFrame:
    """`docs` without repeated lines, and n_removed, how many each lost (replaced if there).

    Of the lines whose shingles have a Jaccard index of
    `similarity` or more, directly or through others, the one in the smallest
    document id stays, and there the first. Lines shorter than `least_chars`
    have too few shingles for that: of them only equal ones are repeats. Blank
    lines part paragraphs and always stay, as do null and empty texts.
    Rows with equal id and text are one document and keep the same lines.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("n", "line"))
    rows = rows.where(F.col("line").rlike(r"\S")).withColumn("h", F.xxhash64("line"))
    lines = stage(spark, rows.drop("line"), "lines")

    # a line shorter than a shingle is similar to equal ones only
    long = rows.where(F.length("line") >= max(least_chars, _SIZE)).select("h", "line")
    groups = _groups(stage(spark, _signatures(long), "line-signatures"), long, similarity)
    placed = lines.join(groups, "h", "left").withColumn("component", F.coalesce("component", "h"))
    first = placed.groupBy("component").agg(F.min(F.struct("id", "doc", "n")).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    later = placed.join(first, "component").where(~F.struct("id", "doc", "n").eqNullSafe(F.col("first")))
    lost = later.groupBy(F.col("id").alias("_id"), F.col("doc").alias("_doc")).agg(F.collect_set("n").alias("_lost"))
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_doc"))
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_lost", i))
    return docs.join(lost, same, "left").withColumns({
        text: F.when(F.col("_lost").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")),
        "n_removed": F.coalesce(F.size("_lost"), F.lit(0)),
    }).drop("_id", "_doc", "_lost")
