"""Byte-level BPE vocabularies: how a text falls into pieces that never merge with each other."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex

#: The split pattern of byte-level BPE: contractions, words, numbers, other marks, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _bytes_shown() -> dict[str, int]:
    """A tokenizer file writes each byte as a printable character: which stands for which."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _special(spec: dict) -> re.Pattern | None:
    """Finds the strings that the file adds to the vocabulary; each is one token."""
    added = [t["content"] for t in spec.get("added_tokens") or []]
    return re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None


class BytePairs:
    """The merges of a tokenizer file: `merges[left << 20 | right] = rank << 20 | merged`, single bytes being symbols 0 to 255."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _bytes_shown()
        self.merges: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            merged = symbols.setdefault(left + right, len(symbols))
            self.merges[symbols[left] << 20 | symbols[right]] = rank << 20 | merged
        self.special = _special(spec)


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One copy for each Python worker."""
    return BytePairs(path)


@lru_cache(maxsize=2)
def id_bytes(path: str) -> PieceValues:
    """Measures texts in identifiers, each as four little-endian bytes; one copy for each Python worker.

    tiktoken does the merging, several times faster than a whole call of
    `tokenizers` for each stretch. It merges by identifier, so the file's
    identifiers must follow its merges, as they do in byte-level BPE files.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    shown, vocabulary = _bytes_shown(), spec["model"]["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in spec["model"]["merges"]]
    if merged != sorted(merged) or len(set(merged)) < len(merged) or merged[0] < 256:
        raise ValueError(f"{path}: identifiers don't follow the merges")
    added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    encode = tiktoken.Encoding(path, pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    if len(set(added.values())) > 1:
        raise ValueError(f"{path}: one special string at most is supported")
    pack = lambda ids: array("I", ids).tobytes()
    return PieceValues(_special(spec), lambda pieces: pack(encode("".join(pieces))), pack(added.values()), 1_000_000)


class _BlanksMeet(Exception):
    """A blank is followed by more white space or the end, so the text can't be cut there."""


class PieceValues(dict):
    """What `measure` makes of a text's pieces, remembered for each stretch between blanks.

    A piece never runs past a blank that other text follows, so such a stretch
    can be measured by itself. `split` returns the measures in text order,
    with `special` for each special string.
    """

    def __init__(self, cut: re.Pattern | None, measure, special, limit: int):
        self.cut, self.measure, self.special, self.limit = cut, measure, special, limit

    def __missing__(self, stretch: str):
        if not stretch or stretch[0].isspace():
            raise _BlanksMeet
        if len(self) >= self.limit:
            self.clear()
        self[stretch] = value = self.measure(PIECES.findall(" " + stretch))
        return value

    def _plain(self, text: str) -> list:
        first, *rest = text.split(" ")
        try:
            return [self.measure(PIECES.findall(first)), *map(self.__getitem__, rest)]
        except _BlanksMeet:
            return [self.measure(PIECES.findall(text))]

    def split(self, text: str) -> list:
        cut = self.cut
        if cut is None or not cut.search(text):
            return self._plain(text)
        out = self._plain((parts := cut.split(text))[0])
        for part in parts[1:]:
            out += [self.special, *self._plain(part)]
        return out
