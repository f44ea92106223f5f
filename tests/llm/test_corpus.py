"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import math
import os
import re
import zlib
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tipoff.llm import decontaminate, html_text, jobs, language_id, line_dedup, lm_score, ngram_join, packing, quality, token_count, url_filter

WORDS = "river stone light amber quiet field seven cloud paper north gentle signal copper winter garden market".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] + str((seed * i) % 11) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blanks, repeated rows and ids, copies, near copies, long and odd texts, and columns whose names clash."""
    base = prose(1, 60)
    texts = [(1, base), (2, base), (3, base.replace("river", "lake", 1)), (4, prose(2, 80)), (4, prose(3, 80)), (5, None), (6, ""), (7, " \n\t"),
             (8, "two words"), (9, "two  words"), (10, "<|endoftext|> x  y\n\n z "), (None, prose(4, 30)), (11, prose(5, 9000)), (11, prose(5, 9000)), (12, "ÄÖ 漢字 😀 ½")]
    return spark.createDataFrame([(i, t, "en", 0, 0, "s") for i, t in texts], "doc_id long, text string, lang string, n int, row int, h string")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(jobs.vocabulary())


def test_token_counts_match_the_library(docs, library):
    rows = token_count.count_tokens(docs, jobs.vocabulary()).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids)
        assert r["n_bytes"] == len((r["text"] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 512)


def test_packing_round_trip(docs, library):
    texts = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(texts, jobs.vocabulary()).toPandas()
    for r in texts.collect():
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        own, at = pieces[pieces.doc_id == r["doc_id"]].sort_values("start"), 0
        for p in own.itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(s.offset) == [0, *s.length.cumsum()[:-1]]
        total = int(s.length.sum())
        assert total <= 2048 and total & (total - 1) == 0  # a power of two needs no padding


def test_url_rules(spark):
    urls = ["http://A.Example.com/en/x?y", "https://www.example.com/en/", "http://example.com", "http://x.net/es/1#a", "http://net/fr/", "http://xnet/fr/", None, "", "no scheme", "http://com/", "http://b.org/en/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect():
        m = re.search(r"://([^/?#]*)([^?#]*)", r["url"] or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [x for x in jobs.URL_RULES if ("." + host).endswith("." + x.host) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.key), default=None)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best and best.key, best.action if best else "allow")


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("key like '%77%'")
    levels = url_filter.cascade(spark, listed, universe)
    assert len(levels) > 1
    assert universe.where(url_filter.is_listed(levels, F.col("key")) != F.col("key").like("%77%")).count() == 0


def test_page_text(spark):
    html = "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>A  &amp; B</h1><p>one<br>two <b>th</b>ree four five six<div class='ad'>buy</div><p>seven eight nine ten</article><footer>foot</footer>"
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<p></p>")], "page_id long, html string")
    rows = html_text.extract_text(pages, html_text.learn_weights(pages)).orderBy("page_id").collect()
    assert [r["text"] for r in rows] == ["A & B\none two three four five six\nseven eight nine ten", "", "", ""]


@pytest.mark.parametrize("around", [
    "<div class='content with-sidebar'>{}</div>", "<form action='/page' id=aspnetForm>{}</form>", "<form><div class='widget area'>{}</div></form>",
    "{}<div class=comments><article class=comment><p>a reader says so</article></div>", "<header><h1>The site</h1></header>{}",
])
def test_names_of_page_wrappers_are_ignored(around):
    # a page made up for the test
    body = "<nav><a href=/>Home</a></nav><h1>River news</h1><p>The river runs <a href='x' title=\"5\" tall\">past</a> the copper garden.</p><p>It is winter and the market is quiet.</p><div class=sidebar>More</div>"
    wanted = "River news\nThe river runs past the copper garden.\nIt is winter and the market is quiet."
    for inner in (body, f"<article>{body}</article>"):
        assert html_text.main_text(f"<html><body>{around.format(inner)}</body></html>", {"<h1>": 0.99, "<p>": 0.99}) == wanted


def test_unclosed_tags_take_time_in_proportion():
    from time import perf_counter

    def seconds(n):
        page, start = "".join(f"<x{i}>w</y>" for i in range(n)) + "<b " * n, perf_counter()
        html_text.main_text(page, {})
        return perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 40 * seconds(8000)


def test_language_model_counts_and_normalisation(docs):
    model = lm_score.train(docs)
    tokens = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    counts = {}
    for r in docs.collect():
        for w in tokens(r["text"]):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in lm_score.score(docs, model, F.lit(False)).where("doc_id = 1").collect():
        own = tokens(docs.where("doc_id = 1").first()["text"])
        assert r["n_tokens"] == r["n_known"] == len(own) and r["train_tokens"] == total
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
    trie = lm_score.ByteTrie(model.runs, model.tokens, model.symbols)
    assert sum(10 ** trie._byte(b" ri" + bytes([b])) for b in range(256)) == pytest.approx(1, abs=0.01)


def test_rare_runs_count_in_the_language_model(docs):
    """Every text has the score of a trie of all runs, whatever is kept at hand."""
    learned = docs.where("doc_id < 9")
    runs, tokens, symbols = {}, 0, 0
    for r in learned.collect():
        for w in [*lm_score.text_words(r["text"]), b"\n"]:
            run = b" " + w + (b"" if w == b"\n" else b" ")
            tokens, symbols = tokens + 1, symbols + len(run) - 1
            for end in range(1, len(run)):
                for start in range(max(0, end - lm_score.ORDER), end + 1):
                    runs[run[start : end + 1]] = runs.get(run[start : end + 1], 0) + 1
    trie = lm_score.ByteTrie(runs, tokens, symbols)

    def word(w):
        run = b" " + w + (b"" if w == b"\n" else b" ")
        return sum(trie._byte(run[max(0, i - lm_score.ORDER) : i + 1]) for i in range(1, len(run)))

    wanted = []
    for r in docs.collect():
        words = [*lm_score.text_words(r["text"]), b"\n"]
        wanted.append((r["doc_id"] or 0, lm_score.adapted(words, {w: word(w) for w in words})[0]))
    for least in (1e-9, 0.01, 1.1):  # all at hand, some, none
        model = lm_score.train(learned, least_word=least, least_run=least)
        found = [(r["doc_id"] or 0, r["score"]) for r in lm_score.score(docs, model, F.lit(False)).collect()]
        assert [i for i, _ in sorted(found)] == [i for i, _ in sorted(wanted)]
        assert [s for _, s in sorted(found)] == pytest.approx([s for _, s in sorted(wanted)])


def test_similar_documents_match_brute_force(docs, monkeypatch):
    def sets(text):
        w = tuple((text or "").lower().split())
        return {w[i : i + 5] for i in range(len(w) - 4)} if len(w) > 4 else {w} - {()}

    rows = [(r["doc_id"], sets(r["text"])) for r in docs.where("doc_id is not null").collect()]
    names = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            x, y = rows[a][1], rows[b][1]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                names = [min(names[a], names[b]) if n in (names[a], names[b]) else n for n in names]
    wanted = sorted((i, len(s), min(rows[k][0] for k in range(len(rows)) if names[k] == names[j])) for j, (i, s) in enumerate(rows))
    for crowded in (64, 1):  # also with lists that propose no pairs
        monkeypatch.setattr(ngram_join, "CROWDED", crowded)
        assert sorted(map(tuple, ngram_join.similar_documents(docs).where("doc_id is not null").collect())) == wanted


def test_a_shared_notice_proposes_few_pairs(spark, monkeypatch):
    # made up for the test: texts of their own words that end in one notice, and two near copies
    notice = prose(9, 44)
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(60)) + " " + notice) for i in range(600)]
    texts.append((600, texts[5][1].replace("w5x30", "other")))
    verified, verify = [], ngram_join._verify

    def counting(docs, nodes, pairs, *rest):
        verified.append(pairs.distinct().count())
        return verify(docs, nodes, pairs, *rest)

    monkeypatch.setattr(ngram_join, "_verify", counting)
    rows = ngram_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id != component_id").collect()
    assert [(r["doc_id"], r["component_id"]) for r in rows] == [(600, 5)] and sum(verified) < 600


def test_groups_are_expanded(spark, monkeypatch):
    # prefixes are told apart by their length alone, so that all texts fall in one group, and few resemble its first member
    monkeypatch.setattr(ngram_join, "_key", lambda s, key=ngram_join._key: key(s[-1:] if len(s) < 60 else s))
    texts = [(10 * k + i, " ".join(f"w{k}x{j}" for j in range(70)) + f" end{i}") for k in range(4) for i in range(5)]
    rows = ngram_join.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] // 10 * 10 for r in rows)


def test_repeated_lines(spark):
    line = "the gentle river runs past seven copper gardens in the winter light of the north"
    texts = [(1, f"first\n{line}\n{line}"), (2, f"{line.replace('seven', 'eight')}\nsecond has its own words that nobody else wrote"), (3, None), (4, ""), (5, "first")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in rows] == [1, 1, 0, 0, 1]
    assert rows[0]["text"] == f"first\n{line}" and rows[1]["text"].startswith("second") and rows[2]["text"] is None


def test_short_lines_repeat_only_if_equal(spark):
    texts = [(1, "All rights reserved.\n\nriver"), (2, "stone\n\nAll rights reserved."), (3, "All rights reserved!\n\n")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0][1], "stone\n", texts[2][1]]


def test_lines_without_blanks_are_compared_whole(spark):
    # addresses and sentences made up for the test
    address = "https://example.org/{}/of/the/long/winter/season.html"
    chinese = "北方的河流在冬天的阳光下缓缓流过七座铜色的花园和安静的市场然后进入大海"
    texts = [(1, address.format("gardens")), (2, "https://example.org/98127364501928374655"), (3, chinese), (4, "那" + chinese[1:]), (5, chinese[:8] + "完全不同的句子讲述山里的老人每天早晨喝茶读书写字")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in rows] == [0, 0, 0, 1, 0]


@pytest.mark.parametrize("crowded", [512, 8])  # also with buckets that are split
def test_near_copies_in_large_buckets(spark, monkeypatch, crowded):
    # all lines share their only bucket, and only lines of one number resemble each other
    monkeypatch.setattr(line_dedup, "_CROWDED", crowded)
    signatures = line_dedup._signatures
    monkeypatch.setattr(line_dedup, "_signatures", lambda lines: signatures(lines).withColumn("keys", F.array(F.lit(0).cast("long"))))
    texts = [(100 * k + i, f"{k} {' '.join(WORDS[(k * 5 + j * (k + 1)) % 16] + str(k) for j in range(12))} {i}") for k in range(1, 8) for i in range(3)]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).where("n_removed = 0").collect()
    assert sorted(r["doc_id"] for r in rows) == [100 * k for k in range(1, 8)]


def test_shared_buckets_take_one_shuffle(spark):
    buckets = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (2, 11), (2, 11), (3, 12)], "key long, h long")
    shared = line_dedup._shared(buckets)
    assert sorted(map(tuple, shared.collect())) == [(2, 10), (2, 11)]
    assert shared._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_only_needed_lines_are_read_for_verification(spark):
    lines = spark.createDataFrame([(h, f"line {h}") for h in (-7, 5, 5, 6, 5 + line_dedup._FILTER_BITS)], "h long, line string")
    needed = spark.createDataFrame([(-7,), (5,)], "h long")
    assert sorted(map(tuple, line_dedup._texts(needed, lines).collect())) == [(-7, "line -7"), (5, "line 5")]


def test_similar_lines_are_found(spark):
    # made up for the test: lines and copies with some words changed, most of them little above the threshold
    random = Random(5)
    shingles = lambda line: {line[i : i + 5] for i in range(len(line) - 4)}
    word = lambda: "".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(3, 9)))
    texts, similar = [], set()
    for i in range(600):
        words = [word() for _ in range(random.randint(12, 60))]
        copy = [word() if random.random() < 0.09 else w for w in words]
        a, b = " ".join(words), " ".join(copy)
        texts += [(2 * i, a), (2 * i + 1, b)]
        if len(shingles(a) & shingles(b)) >= 0.75 * len(shingles(a) | shingles(b)):
            similar.add(2 * i + 1)
    removed = {r["doc_id"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).where("n_removed > 0").collect()}
    assert len(similar) > 200 and removed <= similar and len(removed) >= 0.97 * len(similar)


def test_quality_counts(docs):
    for r in quality.judge_quality(docs, quality.learn_references(docs)).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        twice = {x for x in runs if runs.count(x) > 1} if len(runs) < 500 else None
        assert r["n_words"] == len(w) and r["word_chars"] == sum(map(len, w))
        if twice is not None:
            assert r["n_repeat_words"] == len({k for i, x in enumerate(runs) if x in twice for k in range(i, i + 8)})


def test_every_document_shapes_the_references(spark):
    docs = spark.range(40_000).selectExpr("concat(if(id % 2 = 0, 'the ', 'x '), id) as text", "'en' as lang")
    [words] = quality.learn_references(docs).words
    assert abs(words[quality.COMMON_WORDS.index("the")] - 0.25) < 1e-9


def test_reworded_benchmark_items(spark):
    items = spark.createDataFrame([(1, "A train from London travels 120 km in 3 hours. How far does it travel in 5 hours at the same speed?"), (2, None)], "item_id long, text string")
    texts = [(1, "Intro. A train from Paris travels 300 miles in 4 hours. How far does it travel in 7 hours at the same speed? Bye"), (2, prose(1, 50)), (3, None), (4, "")]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [(r["doc_id"], r["item_id"], r["reworded"]) for r in found] == [(1, 1, True)]


# questions made up for the test, with a text that holds each
QUESTIONS = {
    "parallel sentences": ("Store 1 sold 12 apples on the first day. Store 2 sold 15 apples on the first day. Store 3 sold 18 apples on the first day. Store 4 sold 21 apples on the first day.",) * 2 + (False,),
    "formula": ("What is 12 * 7 + 3?",) * 2 + (False,),
    "names at the start": ("Tom has 5 apples. Tom gives 2 of them to his sister. How many apples are left?", "Ben has 7 apples. Ben gives 3 of them to his sister. How many apples are left?", True),
    "name of two words": ("The train to Paris leaves in the morning with 40 people on board.", "The train to New York leaves in the morning with 55 people on board.", True),
    "a word put in": ("the old man walks along the river to the town and buys bread for his whole family there before the shop closes and the evening train leaves again", "the old man walks along the river to the small town and buys bread for his whole family there before the shop closes and the evening train leaves again", False),
    "capitals": ("Every morning Anna reads two pages of her book to the children.", "EVERY MORNING ANNA READS TWO PAGES OF HER BOOK TO THE CHILDREN.", False),
}


def test_forms_of_leaked_questions(spark):
    forms = list(QUESTIONS.values())
    items = spark.createDataFrame([(i, f[0]) for i, f in enumerate(forms)], "item_id long, text string")
    texts = [(i, f"{prose(i, 40)}. {f[1]} {prose(i + 1, 40)}") for i, f in enumerate(forms)]
    others = [(100, "What is 12 * 7 + 4?"), (101, "What is 12 + 7 * 3?"), (102, "The train to the sea leaves late."), (None, forms[1][0])]
    found = decontaminate.find_leaks(spark.createDataFrame(texts + others, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["reworded"]) for r in found) == [(i, i, f[2]) for i, f in enumerate(forms)]


def test_held_out_languages(spark, sf001):
    rows = jobs.languages(spark, sf001).where("held_out").join(spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    assert rows.where("lang = lang_pred").count() >= 0.97 * rows.count()


def test_a_language_of_copies_is_learned(spark):
    # sentences made up for the test: nine of ten English rows are one text
    english = [f"{prose(i, 12)} and the other one was there with them" for i in range(60)]
    german = [f"{prose(i, 12)} und der andere war nicht mehr bei ihnen" for i in range(60)]
    rows = [(t, "en") for t in english + english[:1] * 540] + [(t, "de") for t in german]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), sample=60)
    assert [model.predict(t)[0] for t in ("the other was there with them", "der andere war nicht bei ihnen")] == ["en", "de"]


def test_texts_without_letters(spark, docs):
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert found[5] == found[6] == found[7] == "und" and found[1] == "en"


@pytest.mark.parametrize("name", ["token_counts", "packed_sequences", "near_duplicates", "deduplicated_lines", "quality_verdicts", "language_model_scores", "languages", "benchmark_leaks", "phrase_collocations", "quality_scores", "whitened_embeddings"])
def test_empty_tables(spark, tmp_path, name):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert getattr(jobs, name)(spark, str(tmp_path)).count() == 0
