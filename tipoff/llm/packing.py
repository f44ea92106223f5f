"""Packing token sequences by harmonic classes.

Class k holds pieces that take 1/k of a sequence, so k of them fill one
exactly, whichever they are. A document is cut into whole sequences and, for
what remains, into pieces of 1/2, 1/4, 1/8 ... of a sequence: the binary
digits of its length. Bins of one class then need nothing from other classes
or documents: a piece's place follows from its rank in its class, and ranks
from small counts for each partition. What a class has left for its last bins
is laid out in sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bpe import id_bytes
from .staging import stage

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, size_class int, part int, at long"


def cuts(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces in order: whole sequences, then falling powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _cut_documents(vocabulary: str, end_id: int, capacity: int):
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, part, seen = id_bytes(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                ids = memoryview(b"".join([*ids_of.split(text or ""), end]))
                start, total = 0, len(ids) // 4
                for length in cuts(total, capacity):
                    size = length.bit_length() - 1
                    rows.append((doc_id, start, length, crc32(ids[start * 4 : (start + length) * 4]), total, size, part, seen[size]))
                    seen[size] += 1
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class", "part", "at"]).astype({"doc_id": "Int64"})

    return cut


def pack(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of each document: where it starts, its length and checksum, and its place in a sequence.

    A document is its identifiers under the vocabulary file (readable on every
    executor) and then `end_id`; a null or empty text is that one identifier.
    Every identifier lies in one piece. Sequences hold `capacity` tokens (a
    power of two) or a smaller power of two, without gaps. Repeated documents
    are packed as often as they come, and a null id stays null. Other columns
    are left out. An empty table gives no pieces.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text))
    # each partition numbers the pieces of each class as it cuts them; the staged files fix those numbers
    pieces = stage(spark, rows.mapInPandas(_cut_documents(vocabulary, end_id, capacity), _PIECES), "pieces")
    by_part = pieces.groupBy("size_class", "part").agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("size_class")
    starts = by_part.select(
        "size_class", "part",
        F.sum("n").over(of_class).alias("total"),
        (F.sum("n").over(of_class.orderBy("part")) - F.col("n")).alias("first"),
    )
    placed = pieces.join(starts, ["size_class", "part"]).withColumn("rank", F.col("first") + F.col("at"))
    levels = capacity.bit_length() - 1
    share = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(levels) - F.col("size_class"))
    full = F.floor(F.col("total") / share)
    # the last bins: as many pieces as the binary digits of the rest say, largest first
    rest, past = F.col("total") - full * share, F.col("rank") - full * share
    last_bin, last_slot = F.lit(None).cast("long"), F.lit(None).cast("long")
    for b in range(levels):
        before = F.shiftleft(F.shiftright(rest, b + 1), b + 1)
        here = (F.getbit(rest, F.lit(b)) == 1) & (past >= before)
        last_bin = F.when(here & (past < before + (1 << b)), full + levels - b).otherwise(last_bin)
        last_slot = F.when(here & (past < before + (1 << b)), past - before).otherwise(last_slot)
    whole = F.col("rank") < full * share
    nth = F.when(whole, F.floor(F.col("rank") / share)).otherwise(last_bin)
    slot = F.when(whole, F.col("rank") % share).otherwise(last_slot)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (nth * (levels + 1) + F.col("size_class")).cast("long").alias("sequence_id"),
        (slot * F.col("length")).cast("long").alias("offset"),
    )
