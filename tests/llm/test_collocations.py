"""Phrase counts and scores against brute force. All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tipoff.llm import collocations
from tipoff.llm.fingerprints import split_words

WORDS = "new york city of the river bank hot dog stand é漢 a".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(3)
    text = lambda n: "".join(WORDS[i] + gap for i, gap in zip(rng.zipf(1.4, n) % len(WORDS), rng.choice([" ", "  ", "\t", ", ", ".\n", " New York City "], n)))
    rows = [(i, text(60), [None, "en", "de"][i % 3], 7) for i in range(60)]
    rows += [(90, None, "en", 1), (91, "", "en", 1), (None, " ,. ", None, 1), (92, text(9000), "en", 1), (90, "hot dog " * 12, "fr", 1), (90, "hot dog " * 12, "fr", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, found int")


def brute(rows, min_count=10, longest=3, keep=2000):
    counts = {}
    for r in rows:
        count = counts.setdefault(r["lang"] or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), r["text"] or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(v for k, v in f.items() if len(k) == 1)
        scored = []
        candidates = {k: a for k, a in f.items() if len(k) > 1 and a >= min_count}
        for k, a in candidates.items():
            score, _, l, r = min((1000000 * a * a // (f[k[:c]] * f[k[c:]]), c, f[k[:c]], f[k[c:]]) for c in range(1, len(k)))
            inside = lambda x: len(x) > len(k) and any(x[i : i + len(k)] == k for i in range(len(x)))
            if not any(inside(x) and 100 * b >= 50 * a for x, b in candidates.items()):
                scored.append((-score, -a, " ".join(k).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:keep])]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 8])  # with 8 bits most phrases share a number with others
def test_collocations_match_brute_force(docs, bits):
    found = collocations.collocations(collocations.frequent_phrases(docs, fingerprint_bits=bits), keep=25)
    wanted = brute(docs.collect(), keep=25)
    assert len(wanted) > 50
    assert sorted(map(tuple, found.collect())) == wanted


def test_longer_phrases(docs):
    found = collocations.collocations(collocations.frequent_phrases(docs, max_words=4, min_count=20))
    assert sorted(map(tuple, found.collect())) == brute(docs.collect(), 20, 4)


def test_no_documents(spark, docs):
    assert collocations.collocations(collocations.frequent_phrases(docs.limit(0))).count() == 0


def test_fingerprints_depend_on_the_words_alone():
    texts = pa.array(["one Two three", None, "", "x one two", "two threeone", "two three"])
    words = split_words(texts)
    pairs = dict(zip(map(tuple, np.stack([words.texts[words.firsts(2)], words.firsts(2)], 1).tolist()), words.ngrams(words.firsts(2), 2).tolist()))
    by_phrase = {}
    for (_, first), number in pairs.items():
        by_phrase.setdefault(words.phrase(first, 2), set()).add(number)
    assert set(by_phrase) == {"one two", "two three", "x one", "two threeone"}
    assert all(len(v) == 1 for v in by_phrase.values()) and len(set.union(*by_phrase.values())) == 4
