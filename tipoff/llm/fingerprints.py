"""Fingerprints of all words and word n-grams of a batch of texts, from prefix polynomials in numpy.

Arithmetic is modulo 2^64. With P[i] the sum of value[j] * base^j over j < i,
the run from a to b has the fingerprint (P[b] - P[a]) / base^a: it depends on
the run alone, not on where it stands, and any run costs one subtraction.
Words are runs of bytes, n-grams are runs of word fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Two odd numbers, which have inverses modulo 2^64: fingerprints of one base can check those of the other.
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
SPACES = b" \t\n\x0b\f\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@lru_cache(maxsize=8)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1); tables are made for sizes that are powers of two, so that batches share them."""
    return _power_table(base, 1 << max(16, n.bit_length()))[:n]


def run_fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Fingerprints of the runs [start, end) of `values`, scrambled so that all their bits are usable."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]
    found ^= found >> np.uint64(32)
    return found * np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: bytes from `starts` to `ends`, the number of their text, and the piece that they stand in."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    pieces: np.ndarray
    _found: dict[int, np.ndarray] = field(default_factory=dict)

    def fingerprints(self, base: int = BASE) -> np.ndarray:
        if base not in self._found:
            values = self.data.astype(np.uint64)
            values += np.uint64(1)  # a zero byte counts as well
            self._found[base] = run_fingerprints(values, self.starts, self.ends, base)
        return self._found[base]

    def firsts(self, n: int) -> np.ndarray:
        """The first word of every run of n words within one piece; with n = 0, every word."""
        if n < 2:
            return np.arange(len(self.starts))
        return np.flatnonzero(self.pieces[: max(0, len(self.pieces) - n + 1)] == self.pieces[n - 1 :])

    def ngrams(self, firsts: np.ndarray, n: int, base: int = BASE) -> np.ndarray:
        """Fingerprints of the runs of n words from `firsts` on; the empty run has 0."""
        return self.fingerprints(base)[firsts] if n == 1 else run_fingerprints(self.fingerprints(base), firsts, firsts + n, base)

    def phrase(self, first: int, n: int) -> str:
        """The n words from `first` on, joined by blanks."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first : first + n], self.ends[first : first + n])).decode()


def split_words(texts: pa.Array, spaces: bytes = SPACES, breaks: bytes = b"") -> Words:
    """The words between `spaces` and `breaks`, with A-Z lower-cased. Breaks also end a piece, as the end of a text does; null texts have no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]].tobytes().translate(_LOWER)
    bounds = bounds - bounds[0]
    kinds = np.frombuffer(raw.translate(bytes(1 if b in spaces else 2 if b in breaks else 0 for b in range(256))), np.uint8)
    word = np.concatenate([[False], kinds == 0, [False]])
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
    owner = np.searchsorted(bounds, starts, "right") - 1
    ended = np.cumsum(kinds == 2, dtype=np.int32)[starts] if breaks else 0
    return Words(np.frombuffer(raw, np.uint8), starts, ends, owner, owner + ended)


def slices(batch: pa.RecordBatch, text: str, size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most `size` bytes of text, or one longer text each."""
    at = total = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
        if i > at and total + n > size:
            yield batch.slice(at, i - at)
            at, total = i, 0
        total += n
    if at < batch.num_rows:
        yield batch.slice(at)
