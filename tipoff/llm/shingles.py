"""Word shingles as 64-bit numbers, made with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class WordHashes(dict):
    """The hash of each word seen, up to a quarter of a million at a time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of `size` values; a shorter row is one run, an empty one none."""
    n = len(hashes)
    if not n:
        return hashes
    width = min(size, n)
    out = hashes[: n - width + 1] * _FACTOR
    for i in range(1, width):
        out ^= out >> _SHIFT
        out += hashes[i : n - width + 1 + i]
        out *= _FACTOR
    return out ^ (out >> _SHIFT)


def shingle_set(text: str | None, known: WordHashes, size: int = 5) -> np.ndarray:
    """The distinct shingles of a text, sorted: A-Z lower-cased, words between white space."""
    words = (text or "").encode().lower().split()
    return np.unique(windows(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), size))


def windows_of_sizes(hashes: np.ndarray, sizes: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Each size that fits, with what `windows` gives for it; all are made in one pass."""
    out = hashes * _FACTOR
    for size in range(1, min(max(sizes, default=0), len(hashes)) + 1):
        if size > 1:
            out = out[:-1]
            out ^= out >> _SHIFT
            out += hashes[size - 1 :]
            out *= _FACTOR
        if size in sizes:
            yield size, out ^ (out >> _SHIFT)


def blocks(texts: Iterable[str | None], characters: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about that many characters, at least one text each: what a task works on at once."""
    start = stop = size = 0
    for text in texts:
        stop, size = stop + 1, size + len(text or "")
        if size >= characters:
            yield start, stop
            start, size = stop, 0
    if start < stop:
        yield start, stop
