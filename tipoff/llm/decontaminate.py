"""Finds benchmark questions in documents, also with other numbers, names and units.

Words become a template: numbers, names and units after a number turn into
placeholders, all else is lower-cased without marks. A capital marks a name; at
the start of a sentence and in words all in capitals only if no benchmark text
has the word in lower case.
Windows of the template are hashed and joined with those of the benchmark. A
copy keeps the order of its windows, so only those that lie equally far apart
on both sides are put together, and their values compared: a re-parameterised
question swaps each value for one other value throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shingles import blocks, windows, windows_of_sizes
from .staging import stage

NUMBER = regex.compile(r"[+\-−$€£]?\p{N}+(?:[.,:/]\p{N}+)*[%‰]?")
EDGES = regex.compile(r"^[^\p{L}\p{N}$€£+\-−]+|[^\p{L}\p{N}%‰]+$")
#: Signs that stand for themselves in a formula.
OPERATORS = frozenset("+ * / × ÷ = ^ < >".split())
#: Units of measure and money, in the singular and plural forms that texts use.
UNITS = frozenset(
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles "
    "mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces pound pounds ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees".split()
)
_NUMBER, _NAME, _UNIT = 1, 2, 3
_FILTER = 1 << 22
#: Words kept between texts.
_KNOWN = 500_000
_WINDOW = "item_id long, at int, width int, windows int, window long, literal boolean, item_slots array<string>"


def _core(word: str) -> tuple[str, str]:
    """The word without marks around it, and also without signs."""
    core = EDGES.sub("", word)
    return core, core.strip("+-−$€£")


def _hash(plain: str) -> int:
    return xxhash.xxh3_64_intdigest(plain.lower().encode()) | 8  # smaller ones are placeholders, 0 is no word


class Texts(NamedTuple):
    """Some texts as one row of template hashes, with the text and the word that each belongs to."""

    hashes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    words: list[str]

    def slots(self, at: int, size: int) -> list[str]:
        """The values behind the placeholders of a window; a name can have several words."""
        found = []
        for i in range(at, at + size):
            if self.hashes[i] <= _UNIT:
                stop = self.place[i + 1] if i + 1 < len(self.place) else len(self.words)
                parts = [self.words[self.place[i]], *(w for w in self.words[self.place[i] + 1 : stop] if any(map(str.isalnum, w)))]
                found.append(" ".join(p.strip(".,;:!?\"'()") for p in parts).lower())
        return found


class Template(dict):
    """Turns texts into template hashes; each distinct word is looked at once."""

    def __init__(self, ordinary: np.ndarray):
        self.ordinary = ordinary
        self.table = np.zeros(1024, [("inside", np.uint64), ("first", np.uint64), ("ends", bool), ("unit", bool)])

    def __missing__(self, word: str) -> int:
        core, plain = _core(word)
        inside = first = _hash(plain) if plain else _hash(word) if word in OPERATORS else 0
        if plain and NUMBER.fullmatch(core):
            inside = first = _NUMBER
        elif len(plain) > 1 and plain[0].isupper() and (plain[1:].islower() or plain.isupper()):
            first = first if self.ordinary[first % _FILTER] else _NAME
            inside = first if plain.isupper() else _NAME
        n = len(self)
        if n == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[n] = inside, first, word.rstrip("\"')]»”").endswith((".", "!", "?", ":")), plain.lower() in UNITS
        self[word] = n
        return n

    def read(self, texts: list[str | None]) -> Texts:
        if len(self) > _KNOWN:
            self.clear()
        split = [(t or "").split() for t in texts]
        words = [w for s in split for w in s]
        owner = np.repeat(np.arange(len(split)), [len(s) for s in split])
        known = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        known = self.table[known]
        new = np.ones(len(words), bool)
        new[1:] = owner[1:] != owner[:-1]
        starts = new.copy()
        starts[1:] |= known["ends"][:-1]
        hashes = np.where(starts, known["first"], known["inside"])
        hashes[1:][known["unit"][1:] & (hashes[:-1] == _NUMBER) & ~new[1:]] = _UNIT
        hashes[1:][(hashes[1:] == _NAME) & (hashes[:-1] == _NAME) & ~starts[1:]] = 0  # one name of several words
        place = np.flatnonzero(hashes)
        return Texts(hashes[place], owner[place], place, words)


def _ordinary_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = {w for text in batch["text"] for w in text.split() if w == w.lower()}
        yield pd.DataFrame({"at": sorted({_hash(plain) % _FILTER for w in words if (plain := _core(w)[1])})}, dtype="int64")


def _benchmark_windows(size: int, least: int, ordinary):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        template = Template(np.unpackbits(ordinary.value))
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                read = template.read([text])
                width = min(size, len(read.hashes))
                if not width:
                    continue
                plain = np.concatenate([[0], np.cumsum(read.hashes > _UNIT)])
                telling = np.flatnonzero(plain[width:] - plain[:-width] >= least)
                literal = not len(telling)
                at = range(len(read.hashes) - width + 1) if literal else telling.tolist()
                keys = windows(read.hashes, width).view(np.int64)
                rows += [(item, i, width, len(at), keys[i], literal, read.slots(i, width)) for i in at]
            yield pd.DataFrame(rows, columns=["item_id", "at", "width", "windows", "window", "literal", "item_slots"])

    return cut


def _document_windows(shared, ordinary, sizes: set[int]):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, template = np.unpackbits(shared.value).astype(bool), Template(np.unpackbits(ordinary.value))
        for batch in batches:
            ids, texts = batch["row"].to_numpy(), list(batch["text"])
            for start, stop in blocks(texts):
                read, rows = template.read(texts[start:stop]), []
                for size, keys in windows_of_sizes(read.hashes, sizes):
                    whole = read.owner[: len(keys)] == read.owner[size - 1 :]
                    for i in np.flatnonzero(held[keys % np.uint64(_FILTER)] & whole).tolist():
                        rows.append((ids[start + read.owner[i]], i - np.searchsorted(read.owner, read.owner[i]), keys[i].view(np.int64), read.slots(i, size)))
                yield pd.DataFrame(rows, columns=["row", "place", "window", "slots"])

    return find


def _same(asked: Column, found: Column) -> Column:
    """Equal values; where a copy begins or ends, a name can run on into its surroundings."""
    return F.concat(F.lit(" "), found, F.lit(" ")).contains(F.concat(F.lit(" "), asked, F.lit(" ")))


def _filter_bits(spark, places: DataFrame):
    """A broadcast filter of fixed size with the given places (column `at`) set."""
    bits = np.zeros(_FILTER, bool)
    bits[places.select("at").distinct().toPandas()["at"].to_numpy(np.int64)] = True
    return spark.sparkContext.broadcast(np.packbits(bits))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
    size: int = 8, least_words: int = 4, least_share: float = 0.5,
) -> DataFrame:
    """One row for each document and benchmark item found in it.

    An item counts as found when `least_share` of its windows of `size` words
    match in one place of the document (up to `size` words put in or left out)
    and the slot values agree: each value of the item stands for one value of
    the document in at least half of the cases. A shorter item is one window.
    Windows count if they have `least_words` words beside placeholders. An item
    without any, such as a formula, is found only word for word.

    Columns: doc_id, item_id, matched and all windows of the item, their share,
    and `reworded`, true if any slot holds another value. Null and empty texts
    on either side match nothing, nor do rows with a null id. Repeated rows
    count once, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("item_id is not null and text is not null").dropDuplicates()
    ordinary = _filter_bits(spark, items.mapInPandas(_ordinary_words, "at long"))
    items = stage(spark, items.mapInPandas(_benchmark_windows(size, least_words, ordinary), _WINDOW), "benchmark-windows")
    # a filter of fixed size spares most windows the shuffle; what it lets through, the join decides
    shared = _filter_bits(spark, items.select(F.pmod("window", F.lit(_FILTER)).alias("at")))
    # an item shorter than a window is one window of its own length
    sizes = {r["width"] for r in items.select("width").distinct().collect()}

    ids = docs.select(F.col(doc_id).cast("long").alias("row"), F.col(text).alias("text")).where("row is not null and text is not null")
    found = ids.mapInPandas(_document_windows(shared, ordinary, sizes), "row long, place long, window long, slots array<string>")
    # a passage may stand in very many documents: its windows are spread over 16 keys
    salted = found.withColumn("salt", F.pmod("row", F.lit(16)))
    keys = items.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(15))))
    met = salted.join(keys, ["window", "salt"]).where(~F.col("literal") | F.forall(F.zip_with("item_slots", "slots", _same), lambda same: same))
    # one place of the document holds each window of an item once, so these sets are no longer than the item
    copies = met.groupBy("row", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.max("windows").alias("windows"), F.collect_set(F.struct("at", "item_slots", "slots")).alias("met")
    )
    swaps = F.array_distinct(F.flatten(F.transform("met", lambda m: F.zip_with(m["item_slots"], m["slots"], lambda x, y: F.struct(x.alias("asked"), y.alias("found"))))))
    copies = copies.select("row", "item_id", "shift", "windows", F.size(F.array_distinct(F.transform("met", lambda m: m["at"]))).alias("matched"), swaps.alias("swaps"))
    agree = 2 * F.size(F.array_distinct(F.transform("swaps", lambda s: s["asked"]))) >= F.size("swaps")
    copies = copies.where(agree).withColumn("reworded", F.exists("swaps", lambda s: ~_same(s["asked"], s["found"])))
    # words put in or left out move the rest of a copy a little
    near = Window.partitionBy("row", "item_id").orderBy("shift").rangeBetween(0, size)
    whole = copies.select(
        F.col("row").alias("doc_id"), "item_id", "windows",
        F.least(F.sum("matched").over(near), F.col("windows")).cast("int").alias("matched"), F.max("reworded").over(near).alias("reworded"),
    )
    best = whole.groupBy("doc_id", "item_id").agg(F.max(F.struct("matched", (~F.col("reworded")).alias("same"), "windows")).alias("best"))
    share = F.col("best.matched") / F.col("best.windows")
    return best.where(share >= least_share).select("doc_id", "item_id", "best.matched", "best.windows", share.alias("share"), (~F.col("best.same")).alias("reworded"))
