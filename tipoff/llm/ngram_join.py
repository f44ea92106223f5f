"""Exact Jaccard self-join of documents on word shingles, by grouped prefixes.

1. Documents with the same set of shingles become one node.
2. Shingles get one global order, rare ones first, by counts over all
   documents in a sketch of fixed size. Two sets with a Jaccard index of t or
   more share at least k shingles among the first n - ceil(t n) + k of each (or
   all they must share, if that is less than k). Only these prefixes are
   shuffled. Any order gives the same result; this one gives short lists.
3. Nodes with the same prefix and size become one group. All filters work on
   groups; the first node of a group stands for it.
4. A shingle in few prefixes proposes all its pairs of groups. They are
   counted, and a pair stays only if it can reach k with the crowded shingles
   of both.
5. A crowded shingle proposes no pairs. A pair that only crowded shingles show
   lies between two groups that have k or more of them, that is, made of very
   common passages. In each crowded list these are compared with a few pivots.
   Near copies join up that way in linear time.
6. The first nodes of proposed groups are verified on the whole sets, and every
   other node with the first of its own group. Then groups are expanded: what
   is not yet in one component with the members of its group, of a proposed
   group or of its crowded list is verified with each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .shingles import WordHashes, blocks, shingle_set
from .staging import stage

#: Shingles that two prefixes must share, and the longest list that proposes all its pairs.
SHARED, CROWDED = 8, 64
#: Size of the sketch that counts shingles, and the parts in which it is added up.
_CELLS, _SLICES = 1 << 22, 256
#: Bits of the filter that picks the documents whose sets are needed for verification.
_FILTER_BITS = 1 << 24


def _key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _least_overlap(n, percent: int):
    """Shingles that a set of n must share with any partner."""
    return -(-percent * n // 100)


def shingle_classes(docs: DataFrame, size: int) -> np.ndarray:
    """For each of _CELLS classes of shingles how common they are: the logarithm of their count over all documents.

    Every task counts in an array of fixed size, and the arrays are added up in
    slices, so neither grows with the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, cells = WordHashes(), np.zeros(_CELLS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                cells[shingle_set(text, known, size) % np.uint64(_CELLS)] += 1
        if cells.any():
            yield pd.DataFrame({"slice": range(_SLICES), "counts": [c.tobytes() for c in np.split(cells, _SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["slice"], batch["counts"]):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pd.DataFrame({"slice": list(sums), "counts": [np.log2(c + 1.0).astype(np.uint8).tobytes() for c in sums.values()]})

    schema = "slice int, counts binary"
    found = docs.select("text").mapInPandas(count, schema).repartition("slice").mapInPandas(add, schema).toPandas()
    classes = np.zeros((_SLICES, _CELLS // _SLICES), np.uint8)
    for at, counts in zip(found["slice"], found["counts"]):
        classes[at] = np.frombuffer(counts, np.uint8)
    return classes.ravel()


def _sketch(classes, size: int, percent: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, common = WordHashes(), classes.value
        for batch in batches:
            for start, stop in blocks(batch["text"]):
                rows = []
                for text in batch["text"].iloc[start:stop]:
                    s = shingle_set(text, known, size)
                    n = len(s)
                    ordered = s[np.argsort(common[s % np.uint64(_CELLS)], kind="stable")]
                    prefix = ordered[: n - _least_overlap(n, percent) + SHARED]
                    rows.append((n, _key(s), _key(np.append(prefix, np.uint64(n))), prefix.view(np.int64)))
                ids = batch["doc_id"].iloc[start:stop].astype("Int64").array
                yield pd.DataFrame(rows, columns=["n", "key", "prefix_key", "prefix"]).assign(doc_id=ids)[["doc_id", "n", "key", "prefix_key", "prefix"]]

    return sketch


def _pair_columns(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _fits(a: str, b: str, percent: int):
    """Sets whose sizes lie too far apart can't be similar."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _verify(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets reach the threshold."""
    spark = docs.sparkSession
    pairs = stage(spark, pairs.select("a", "b").distinct(), "pairs")
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes, "node").select("node", "key", "doc_id")
    needed = stage(spark, needed, "needed")
    # a filter of fixed size keeps most other documents out of the shuffle; what it lets through, the join drops
    at = lambda c: F.pmod(F.xxhash64(c), F.lit(_FILTER_BITS))
    bits = np.zeros(_FILTER_BITS, bool)
    bits[needed.select(at("doc_id").alias("at")).distinct().toPandas()["at"].to_numpy(np.int64)] = True
    wanted = spark.sparkContext.broadcast(np.packbits(bits))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, filled = WordHashes(), np.unpackbits(wanted.value)
        for batch in batches:
            found = [shingle_set(t, known, size) for t in batch["text"][filled[batch["at"]] > 0]]
            yield pd.DataFrame({"key": [_key(s) for s in found], "shingles": [s.tobytes() for s in found]})

    whole = docs.where("doc_id is not null").select("text", at("doc_id").alias("at")).mapInPandas(sets, "key binary, shingles binary")
    whole = stage(spark, whole.join(needed.select("key", "node"), "key").dropDuplicates(["node"]).select("node", "shingles"), "sets")

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    side = lambda node, name: whole.select(F.col("node").alias(node), F.col("shingles").alias(name))
    found = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInPandas(similar, "a long, b long")
    return stage(spark, found, "similar")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75, size: int = 5) -> DataFrame:
    """One row for each document: doc_id, n_shingles and component_id, the smallest id that links lead to.

    Two documents link when 100 * shared shingles >= percent * all their
    shingles. A text of fewer than `size` words is one shingle; a null, empty
    or blank text has none and links with nothing. Every link counts, also in
    groups of any size; copies are held once and not paired. Repeated ids give
    a row each. A null id stays null and has the component of its text's other
    copies, null if there are none. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    classes = spark.sparkContext.broadcast(shingle_classes(docs, size))
    sketches = stage(spark, docs.mapInPandas(_sketch(classes, size, percent), "doc_id long, n int, key binary, prefix_key binary, prefix array<long>"), "sketches")
    filled = sketches.where("n > 0")
    unique = filled.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("prefix_key").alias("prefix_key"))
    unique = stage(spark, unique.withColumn("member", F.monotonically_increasing_id()), "sets")
    # a group goes by the name of its first member
    groups = unique.groupBy("prefix_key").agg(F.min("member").alias("node"), F.first("n").alias("n"), F.count("*").alias("members"))
    prefixes = filled.groupBy("prefix_key").agg(F.first("prefix").alias("prefix"))
    grouped = stage(spark, groups.join(prefixes, "prefix_key"), "groups")
    nodes = stage(spark, unique.join(grouped.select("prefix_key", F.col("node").alias("group"), "members"), "prefix_key").select(F.col("member").alias("node"), "key", "doc_id", "n", "group", "members"), "nodes")

    posts = grouped.select("node", "n", F.explode("prefix").alias("shingle"))
    listed = posts.groupBy("shingle").agg(F.count("*").alias("listed")).where("listed > 1")
    shared = stage(spark, posts.join(listed, "shingle").select("shingle", "node", "n", (F.col("listed") > CROWDED).alias("crowded")), "shared")
    crowds = shared.groupBy("node").agg(F.count_if("crowded").alias("crowds"))

    few = shared.where("not crowded").join(crowds, "node").drop("crowded")
    left, right = (few.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "crowds")]) for s in "xy")
    met = left.join(right, "shingle").where((F.col("node_x") < F.col("node_y")) & _fits("n_x", "n_y", percent))
    counted = met.groupBy(F.col("node_x").alias("a"), F.col("node_y").alias("b")).agg(
        F.count("*").alias("met"), F.first(F.least("crowds_x", "crowds_y")).alias("crowds"), F.first(F.greatest("n_x", "n_y")).alias("n")
    )
    proposed = counted.where(F.col("met") + F.col("crowds") >= F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100)))

    proposed = stage(spark, proposed.select("a", "b"), "proposed")

    # groups that crowded shingles alone could link
    heavy = crowds.join(grouped, "node").where(F.col("crowds") >= F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))).select("node", "n")
    lists = stage(spark, shared.where("crowded").select("shingle", "node").join(heavy, "node"), "crowded")
    rank = lambda i: F.struct(F.xxhash64("node", F.lit(i)), "node", "n")
    pivots = lists.groupBy("shingle").agg(F.array(*[F.min(rank(i)) for i in range(4)]).alias("pivots"))
    to_pivots = lists.join(pivots, "shingle").select("node", "n", F.explode(F.array_distinct("pivots")).alias("p"))
    to_pivots = to_pivots.where((F.col("node") != F.col("p.node")) & _fits("n", "p.n", percent)).select(*_pair_columns("node", "p.node"))
    several = nodes.where("members > 1")
    to_first = several.where("node != group").select(F.col("group").alias("a"), F.col("node").alias("b"))
    links = _verify(docs, nodes, proposed.union(to_pivots).union(to_first), size, percent)
    linked = components(links)

    # expansion of groups with several members: each with its own group and with proposed ones
    placed = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stage(spark, placed.select("node", "n", "group", "members", "component"), "placed")
    x, y = (placed.select(*[F.col(c).alias(f"{c}_{s}") for c in placed.columns]) for s in "xy")
    own = several.select(F.col("group").alias("a"), F.col("group").alias("b")).distinct()
    large = several.select("group").distinct()
    either = proposed.join(large, F.col("a") == F.col("group"), "left_semi").union(proposed.join(large, F.col("b") == F.col("group"), "left_semi"))
    expanded = own.union(either).distinct().join(x, F.col("a") == F.col("group_x")).join(y, F.col("b") == F.col("group_y"))
    expanded = expanded.where("component_x != component_y").select(*_pair_columns("node_x", "node_y"))

    # in each crowded list, nodes outside the first pivot's component against all that are in another one than theirs
    crowd = lists.select("shingle", F.col("node").alias("group")).join(placed, "group")
    main = crowd.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("group", F.lit(0)), F.col("node") != F.col("group"), "component"))["component"].alias("main"))
    crowd = stage(spark, crowd.join(main, "shingle"), "crowd")
    rest = crowd.where("component != main").select("shingle", F.col("node").alias("r"), F.col("n").alias("n_r"), F.col("component").alias("c_r"))
    late = rest.join(crowd, "shingle").where((F.col("component") != F.col("c_r")) & _fits("n", "n_r", percent)).select(*_pair_columns("node", "r"))
    late = stage(spark, late.union(expanded).distinct(), "late")
    if not late.isEmpty():
        linked = components(links.union(_verify(docs, nodes, late, size, percent)))

    members = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(names, "component").select("key", "component_id")
    return sketches.join(named, "key", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
