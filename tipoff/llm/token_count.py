"""Token counts by byte-pair merging with a heap and a linked list.

A piece starts as its bytes. A heap holds the ranks of adjacent pairs; the
lowest is merged, its neighbours in the linked list form new pairs, and stale
heap entries are skipped. Each merge takes away one symbol, so the count is
the number of bytes less the number of merges: no identifiers are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import PieceValues, byte_pairs

#: Stretches of text whose counts a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000


def merged_length(piece: bytes, merges: dict[int, int]) -> int:
    """Symbols left of one piece after all merges (`merges` as in `BytePairs`)."""
    symbols, left = list(piece), len(piece)
    if left < 2:
        return left
    find, end = merges.get, left
    heap = [m >> 20 << 32 | i for i in range(end - 1) if (m := find(symbols[i] << 20 | symbols[i + 1])) is not None]
    if not heap:
        return left
    heapify(heap)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    while heap:
        top = heappop(heap)
        i = top & 0xFFFFFFFF
        j = after[i]
        if j >= end or symbols[i] < 0:
            continue
        m = find(symbols[i] << 20 | symbols[j])
        if m is None or m >> 20 != top >> 32:
            continue  # one of the two has been merged since
        merged = symbols[i] = m & 0xFFFFF
        symbols[j] = -1
        left -= 1
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (m := find(merged << 20 | symbols[k])) is not None:
                heappush(heap, m >> 20 << 32 | i)
        if (h := before[i]) >= 0 and (m := find(symbols[h] << 20 | merged)) is not None:
            heappush(heap, m >> 20 << 32 | h)
    return left


def piece_counter(vocabulary: str) -> PieceValues:
    """Measures texts in tokens."""
    pairs = byte_pairs(vocabulary)
    length = lru_cache(REMEMBERED)(lambda piece: merged_length(piece.encode(), pairs.merges))
    return PieceValues(pairs.special, lambda pieces: sum(map(length, pieces)), 1, REMEMBERED)


def token_counter(vocabulary: str):
    """A function from pandas texts to their token counts (a null text has none)."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = piece_counter(vocabulary)
        for texts in batches:
            yield pd.Series([sum(counts.split(t or "")) for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 512) -> DataFrame:
    """`docs` with n_bytes, n_tokens and over_limit (more tokens than `limit`); columns of these names are replaced.

    `vocabulary` is the path of a byte-level BPE file as the `tokenizers`
    library writes it, readable on every executor. A null text counts as
    empty. Rows are neither joined nor shuffled.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_counter(vocabulary)(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
