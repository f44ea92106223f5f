"""Language-model scores by prediction with partial matching (PPM).

The model is a trie of byte contexts: what followed each of the last five
bytes of a word, four, three ... none, counted over the training texts. A byte
is looked up in its longest known context; if it never followed there, the
model escapes to the next shorter one, where the bytes already ruled out no
longer take part (symbol exclusion). A text's score is the sum of its bytes'
log10 probabilities: words between white space, each closed by a blank, and an
end mark. The text's own earlier words, and what last followed the same
word, adapt that chance, so a text that repeats itself is cheap. Contexts begin at the blank before a word, so the trie grows out of
the table of word counts, and each distinct word is scored once.

No run is left out for being rare. Frequent ones are at hand in the tasks, the
others meet their chances in a join. Every run of a word in the training texts
is known; only new words escape to shorter contexts.

Beside it stands a word-frequency score with additive smoothing. Frequent
words travel to the tasks with their counts and scores; rare ones meet them in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

ORDER = 5
#: Contexts shorter than this are at hand with all that followed them; there are few of them in any amount of text.
SHORT = 3
END = b"\n"  # stands in no word
ALPHABET = 257
#: Weights of the text's own words so far and of the one that last followed the same word.
OWN_WORDS, OWN_PAIRS = 0.1, 0.2


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class ByteTrie:
    """Log10 probabilities of bytes from counts of byte runs (context and the byte that follows)."""

    def __init__(self, runs: dict[bytes, int], tokens: int, symbols: int):
        self.follow: dict[bytes, dict[int, int]] = {}
        for run, n in runs.items():
            self.follow.setdefault(run[:-1], {})[run[-1]] = n
        self.met = {c: sum(f.values()) for c, f in self.follow.items()}
        if self.follow:
            self.met |= {b"": symbols, b" ": tokens}

    def _byte(self, run: bytes, longer: dict[bytes, dict[int, int]] = {}) -> float:
        """The last byte of `run` after the others; `longer` holds what followed contexts that the trie leaves out."""
        context, symbol, chance, ruled_out = run[:-1], run[-1], 1.0, set()
        while True:
            if (follow := longer.get(context) or self.follow.get(context)) is not None:
                free = {s: n for s, n in follow.items() if s not in ruled_out}
                met = self.met[context] if context in self.met else sum(follow.values())
                left = met - sum(n for s, n in follow.items() if s in ruled_out)
                if left + len(free) > 0:
                    if symbol in free:
                        return math.log10(chance * free[symbol] / (left + len(free)))
                    chance *= (left - sum(free.values()) + len(free)) / (left + len(free))
                    ruled_out |= free.keys()
            if not context:
                return math.log10(chance / max(1, ALPHABET - len(ruled_out)))
            context = context[1:]


def adapted(words: list[bytes], known: dict[bytes, float]) -> tuple[float, list[bytes], list[float], list[float]]:
    """The score of a text's `known` words, adapting to it word by word, and its other words with two numbers each.

    Another word with score s adds log10(share * 10^s + own).
    """
    seen, followed, last = {}, {}, None
    new_word, new_pair = math.log10(1 - OWN_WORDS), math.log10(1 - OWN_PAIRS)
    total, rare, shares, owns = 0.0, [], [], []
    for t, word in enumerate(words):
        score, times, guess = known.get(word), seen.get(word, 0), followed.get(last)
        if score is None or times:
            share = 1 - OWN_WORDS if t else 1.0  # the first word has nothing before it
            own = OWN_WORDS * times / t if times else 0.0
            if guess is not None:
                share, own = (1 - OWN_PAIRS) * share, (1 - OWN_PAIRS) * own + OWN_PAIRS * (guess == word)
            if score is None:
                rare.append(word)
                shares.append(share)
                owns.append(own)
            else:
                total += math.log10(share * 10**score + own)
        else:
            total += score + (new_word if t else 0.0) + (new_pair if guess is not None else 0.0)
        seen[word] = times + 1
        followed[last] = word
        last = word
    return total, rare, shares, owns


@dataclass
class LanguageModel:
    """Words and byte runs as tables, the frequent words and the short runs also at hand."""

    words: DataFrame  # word binary, n long, score double
    frequent: dict[bytes, tuple[int, float]]
    table: DataFrame  # run long, n long, chance double
    runs: dict[bytes, int]
    tokens: int
    distinct: int
    symbols: int


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: Counter[bytes] = Counter()
        for text in batch.iloc[:, 0]:
            found.update(text_words(text))
        found[END] = len(batch)
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})


def _runs(words: list[bytes]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The word of each byte in all ` word `, and for each length up to ORDER + 1 the bytes that end a run, with the runs.

    A run is a number: its bytes, and its length in the top byte.
    """
    spelled = [b" " + w + (b"" if w == END else b" ") for w in words]
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    text = np.frombuffer(b"".join(spelled), np.uint8).astype(np.uint64)
    at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def by_length():
        run = np.zeros(len(text), np.uint64)
        for length in range(1, ORDER + 2):
            earlier = np.concatenate([np.zeros(length - 1, np.uint64), text[: len(text) - length + 1]])[: len(text)]
            run = run | earlier << np.uint64(8 * (length - 1))
            ends = np.flatnonzero((at >= length - 1) & (at > 0))  # the first blank is context only
            yield ends, (run[ends] | np.uint64(length << 56)).view(np.int64)

    return np.repeat(np.arange(len(words)), sizes), by_length()


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        owner, lengths = _runs(batch["word"].tolist())
        weight, keys, counts = batch["n"].to_numpy(np.int64)[owner], [], []
        for ends, runs in lengths:
            found, place = np.unique(runs, return_inverse=True)
            keys.append(found)
            counts.append(np.bincount(place, weight[ends], len(found)).astype(np.int64))
        yield pd.DataFrame({"run": np.concatenate(keys), "n": np.concatenate(counts)})


def _spell(at_hand):
    """For each word the sum of the chances at hand, and its other runs: the longest one that ends at each byte."""

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, chances = at_hand.value
        for batch in batches:
            owner, lengths = _runs(batch["word"].tolist())
            longest = np.zeros(len(owner), np.int64)
            for ends, runs in lengths:
                longest[ends] = runs
            owner, longest = owner[longest > 0], longest[longest > 0]
            place = np.minimum(np.searchsorted(known, longest), len(known) - 1)
            found = known[place] == longest
            sums = np.bincount(owner[found], chances[place[found]], len(batch))
            others = np.split(longest[~found], np.searchsorted(owner[~found], np.arange(1, len(batch))))
            yield batch.assign(score=sums, others=others)

    return spell


_BYTES = (1 << 56) - 1


def _length(run: str) -> Column:
    return F.shiftright(run, 56)


def _context(run: str) -> Column:
    """A run without its last byte."""
    return F.shiftright(F.col(run).bitwiseAND(_BYTES), 8) + (_length(run) - 1) * F.lit(1 << 56)


def _as_bytes(run: int) -> bytes:
    return (run & _BYTES).to_bytes(7, "big")[7 - (run >> 56) :]


def _word_scores(words: DataFrame, table: DataFrame, at_hand, new_runs=None) -> DataFrame:
    """`words` (with a column word) and their scores. `new_runs` gives the chances of runs that the table doesn't hold."""
    spark = words.sparkSession
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    spelled = words.mapInPandas(_spell(at_hand), f"{kinds}, score double, others array<long>").withColumn("id", F.monotonically_increasing_id())
    spelled = stage(spark, spelled, "spelled")
    others = spelled.select("id", F.explode("others").alias("run"))
    if new_runs is None:
        met = others.join(table.select("run", "chance"), "run")
    else:
        asked = stage(spark, others.join(table.select("run", "chance"), "run", "left"), "asked")
        new = new_runs(asked.where("chance is null").select("run").distinct())
        met = asked.where("chance is not null").union(asked.where("chance is null").select("run", "id").join(new, "run"))
    rest = met.groupBy("id").agg(F.sum("chance").alias("rest"))
    return spelled.join(rest, "id", "left").select(*words.columns, (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def _at_hand(table: DataFrame, least: float):
    """Runs met `least` times or more and their chances, in the order of the runs."""
    found = table.where(F.col("n") >= least).select("run", "chance").toPandas().sort_values("run")
    # no run is 0, so that a search always has a place to look at
    return np.append(0, found["run"].to_numpy(np.int64)), np.append(0.0, found["chance"].to_numpy(float))


def train(docs: DataFrame, text: str = "text", least_word: float = 1e-6, least_run: float = 5e-7) -> LanguageModel:
    """Counts words and byte runs over all of `docs`.

    Words with a share of `least_word` of all tokens are kept at hand, at most
    1/least_word of them, and so are runs with a share of `least_run` of all
    bytes while words are scored. Both bounds hold for any amount of text and
    change no score. An empty table gives a model that finds every byte equally likely.
    """
    spark = docs.sparkSession
    counts = docs.select(text).mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stage(spark, counts, "word-counts")
    size = F.length("word") + F.when(F.col("word") == END, 0).otherwise(1)
    tokens, distinct, symbols = counts.agg(F.sum("n"), F.count("*"), F.sum(F.col("n") * size)).first()
    tokens, symbols = tokens or 0, symbols or 0

    table = counts.mapInPandas(_count_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    same = Window.partitionBy(_context("run"))
    chance = F.log10(F.col("n") / (F.sum("n").over(same) + F.count("*").over(same)))
    table = stage(spark, table.withColumn("chance", chance), "runs")
    at_hand = spark.sparkContext.broadcast(_at_hand(table, least_run * symbols))
    words = stage(spark, _word_scores(counts, table, at_hand), "words")
    frequent = words.where(F.col("n") >= least_word * tokens).toPandas()
    short = table.where(_length("run") <= SHORT).toPandas()
    return LanguageModel(
        words, dict(zip(map(bytes, frequent["word"]), zip(frequent["n"].tolist(), frequent["score"].tolist()))), table,
        dict(zip(map(_as_bytes, short["run"].tolist()), short["n"].tolist())), tokens, distinct, symbols,
    )


def _new_runs(model: LanguageModel):
    """(run, chance) for runs that the training texts don't hold: they escape to shorter contexts."""
    shared = model.table.sparkSession.sparkContext.broadcast((model.runs, model.tokens, model.symbols))

    def escape(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = ByteTrie(*shared.value)
        for batch in batches:
            chances = []
            for run, followers, counts in zip(batch["run"], batch["followers"], batch["counts"]):
                longer: dict[bytes, dict[int, int]] = {}
                for follower, n in zip(map(_as_bytes, followers.tolist()), counts.tolist()):
                    longer.setdefault(follower[:-1], {})[follower[-1]] = n
                chances.append(trie._byte(_as_bytes(run), longer))
            yield pd.DataFrame({"run": batch["run"], "chance": chances})

    def chances(runs: DataFrame) -> DataFrame:
        end = lambda size: F.col("context").bitwiseAND(F.lit((1 << 8 * size) - 1)) + F.lit(size << 56)
        ends = [F.when(_length("context") >= size, end(size)) for size in range(SHORT, ORDER + 1)]
        contexts = runs.withColumn("context", _context("run")).select("run", F.explode(F.array(*ends)).alias("context"))
        followers = model.table.where(_length("run") > SHORT).select(_context("run").alias("context"), F.col("run").alias("follower"), "n")
        met = contexts.where("context is not null").join(followers, "context").select("run", "follower", "n")
        met = met.union(runs.select("run", F.lit(None).cast("long"), F.lit(None).cast("long")))
        found = met.groupBy("run").agg(F.collect_list("follower").alias("followers"), F.collect_list("n").alias("counts"))
        return found.mapInPandas(escape, "run long, chance double")

    return chances


def _score(shared, total: float):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs = {w: math.log10(n + 0.1) for w, (n, _) in shared.value.items()}
        known = {w: s for w, (_, s) in shared.value.items()}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = [*text_words(text), END]
                score, *others = adapted(words, known)
                base = math.fsum(logs[w] for w in words if w in logs) - len(words) * total
                rows.append((len(words), len(words) - len(others[0]), base, score, *others))
            scored = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "word", "share", "own"])
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True).astype({"doc_id": "Int64"}), scored], axis=1)

    return score


def score(docs: DataFrame, model: LanguageModel, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document with both scores (log10 probabilities of the whole text) and its counts of tokens.

    A null or empty text is its end mark. Repeated ids give a row each; other
    columns than the id, the text and what `held_out` reads are left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model.frequent)
    total = math.log10(model.tokens + 0.1 * (model.distinct + 1))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text).alias("text"))
    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, word array<binary>, share array<double>, own array<double>"
    scored = stage(spark, rows.mapInPandas(_score(shared, total), kinds).withColumn("row", F.monotonically_increasing_id()), "scored")

    rare = scored.select("row", F.inline(F.arrays_zip("word", "share", "own")))
    rare = rare.join(model.words.withColumnRenamed("score", "s"), "word", "left")
    rare = stage(spark, rare.withColumn("word", F.when(F.col("s").isNull(), F.col("word"))), "rare")
    at_hand = spark.sparkContext.broadcast(_at_hand(model.table, math.inf))
    new = _word_scores(rare.where("s is null").select("word").distinct(), model.table, at_hand, _new_runs(model))
    rare = rare.where("s is not null").unionByName(rare.where("s is null").drop("s").join(new.withColumnRenamed("score", "s"), "word"))
    adapts = F.when(F.col("own") == 0, F.col("s") + F.log10("share")).otherwise(F.log10(F.col("share") * F.pow(F.lit(10.0), "s") + F.col("own")))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_base"), F.sum(adapts).alias("rare_score")
    )
    none = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + none("rare_known")).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + none("rare_base")).alias("base_score"), (F.col("score") + none("rare_score")).alias("score"),
    )
