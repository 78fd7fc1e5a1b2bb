"""Toxicity, token counts, fingerprints and URL rules."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from forgepulse.llm.fingerprints import fingerprint_documents, likeness, with_next
from forgepulse.llm.token_counts import START, PrefixTrie, token_count
from forgepulse.llm.toxicity import fit_toxicity, toxicity
from forgepulse.llm.url_rules import address, judge_pages, link_target


def test_toxicity_tells_held_out_texts_apart(spark, documents):
    pick = random.Random(4)
    syllables = ["ta", "re", "mi", "so", "lun", "ker", "dop", "vin", "gar", "esh"]
    word = lambda: "".join(pick.choice(syllables) for _ in range(pick.randint(1, 4)))
    insults = ["blarghead", "snotwit", "dungface"]  # made up for the test
    texts, toxic = [], []
    for k in range(500):
        words = [word() for _ in range(80)]
        if k % 4 == 0:
            for _ in range(5):
                words[pick.randrange(80)] = pick.choice(insults)
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic[:400])] + [(None, 1), (7777, 0)], "doc_id long, toxic int")
    docs = documents([*texts, None, ""])
    scored = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(F.col("text"), fit_toxicity(docs, labels)).alias("score")).collect()}
    right = sum((scored[k] >= 0.3) == bool(toxic[k]) for k in range(400, 500))
    assert right >= 90
    assert all(0 <= s <= 1 for s in scored.values()) and scored[500] == scored[501] < 0.3


def test_toxicity_knows_words_by_their_start(spark, documents):
    pick = random.Random(7)
    tongues = [["ta", "re", "mi", "so", "lun", "ker", "dop", "vin"], ["ach", "lich", "keit", "ung", "sch", "heit", "au", "zu"]]
    insults = ["blarghead", "snotwit", "dungface"]  # made up for the test, as are the starts below
    texts, toxic = [], []
    for k in range(900):
        parts, bad = tongues[k % 3 == 0], k % 5 == 0
        word = lambda: "".join(pick.choice(parts) for _ in range(pick.randint(1, 4)))
        words = [word() for _ in range(80)]
        for _ in range(4 if bad else k % 7 == 0):
            start = pick.choice(["achlich", "heitsch"])
            words[pick.randrange(80)] = start + word() if k % 3 == 0 else pick.choice(insults) if bad else word()
        if k % 3 == 0 and not bad:
            words = [w for w in words if not w.startswith(("achlich", "heitsch")) or pick.random() < 0.2]
        texts.append(" ".join(words))
        toxic.append(int(bad))
    labels = spark.createDataFrame(list(enumerate(toxic[:600])), "doc_id long, toxic int")
    docs = documents(texts)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(F.col("text"), fit_toxicity(docs, labels)).alias("score")).collect()}
    by_start = [k for k in range(600, 900) if k % 3 == 0]
    assert sum(scored[k] >= 0.3 for k in by_start if toxic[k]) >= 0.8 * sum(toxic[k] for k in by_start)
    assert sum(scored[k] >= 0.3 for k in range(600, 900) if not toxic[k]) <= 12


def test_toxicity_without_labels_is_one_score(spark, documents):
    docs = documents(["a b", None])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len({r.score for r in docs.select(toxicity(F.col("text"), model).alias("score")).collect()}) == 1


def test_counts_match_every_segmentation(documents):
    scores = {START: -3.0, START + "a": -2.0, "a": -2.5, "b": -2.6, "ab": -3.1, "ba": -4.0, START + "ab": -5.5, "bab": -4.2, "c": -9.0}
    trie = PrefixTrie(scores)

    def brute(word):
        text, best = START + word, None
        for n in range(len(text)):
            for cuts in combinations(range(1, len(text)), n):
                parts = [text[i:j] for i, j in zip((0, *cuts), (*cuts, len(text)))]
                if all(p in scores or len(p) == 1 for p in parts):
                    size = [1 if p in scores else len(p.encode()) for p in parts]
                    score = sum(scores.get(p, trie.unknown * s) for p, s in zip(parts, size))
                    if best is None or score > best[0] + 1e-9:
                        best = (score, sum(size))
        return best[1]

    words = ["a", "ab", "abab", "babab", "abc", "é", "aéb", "bbb", "cab"]
    rows = documents([" ".join(words), None, "", "ab ab"]).select(token_count(F.col("text"), scores).alias("n")).collect()
    assert [r.n for r in rows] == [sum(map(brute, words)), 0, 0, 2 * brute("ab")]


def test_fingerprints_follow_shared_text(documents):
    pick = random.Random(2)
    one, two = (" ".join(str(pick.randrange(10_000)) for _ in range(300)) for _ in range(2))
    half = " ".join(one.split()[:150] + two.split()[:150])
    texts = [one, one, half, two, None, "", "word", "two words", "  "]
    prints = fingerprint_documents(documents(texts)).select("doc_id", "fingerprint")
    other = prints.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("f"))
    near = {(r[0], r[1]): r[2] for r in prints.join(other, F.lit(True)).select("doc_id", "other", likeness(F.col("fingerprint"), F.col("f"))).collect()}
    assert near[0, 1] == 1 and near[0, 3] == 0 and near[4, 5] == 1 and near[6, 7] == 0
    assert 0.15 < near[0, 2] < 0.55 and 0.15 < near[3, 2] < 0.55
    assert all(near[k, k] == 1 for k in range(len(texts)))


def test_fingerprints_keep_every_anchor_in_text_order(documents):
    pick = random.Random(5)
    one, two, shared = (" ".join(str(pick.randrange(10**6)) for _ in range(n)) for n in (2000, 2000, 30))
    rows = fingerprint_documents(documents([one, f"{one} {shared}", f"{shared} {two}"])).select("doc_id", "fingerprint")
    prints = {r.doc_id: r.fingerprint for r in rows.collect()}
    assert len(prints[0]) > 10_000 and prints[1].startswith(prints[0])
    pair = rows.where("doc_id = 1").crossJoin(rows.where("doc_id = 2").select(F.col("fingerprint").alias("other")))
    parts = [{prints[k][i : i + 10] for i in range(0, len(prints[k]), 10)} for k in (1, 2)]
    near = pair.select(likeness(F.col("fingerprint"), F.col("other"))).first()[0]
    assert near == len(parts[0] & parts[1]) / len(parts[0] | parts[1]) > 0


def test_next_rows_go_round(spark):
    keys = [5, 900, -3, 17, None, 40, 41, 42]
    docs = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string")
    for ranges in (2, 4, 100):
        rows = with_next(docs, "doc_id", ["text"], lambda rows: rows, ranges=ranges).select("doc_id", "next_text").collect()
        assert {tuple(r) for r in rows} == {
            (-3, "t5"), (5, "t17"), (17, "t40"), (40, "t41"), (41, "t42"), (42, "t900"), (900, "t-3"), (None, None)
        }
    assert with_next(docs.limit(0), "doc_id", ["text"], lambda rows: rows).collect() == []


def test_rules_and_aliases(spark):
    canonical = '<link href="{}" rel="canonical">'
    pages = [
        (1, "http://WWW.example.com/en/1", None),
        (2, "https://m.example.com/en/2?x=/fr/", ""),
        (3, "https://shop.net/es/x#y", ""),
        (4, "https://shop.org/a", canonical.format("https://shop.net/es/x")),
        (5, "https://other.org/b", '<meta http-equiv="refresh" content="0; url=https://shop.org/a">'),
        (6, "https://free.org/c", canonical.format("https://shop.net/fr/z")),
        (7, "https://free.org/d", canonical.format("/c")),
        (8, "https://free.org/d", canonical.format("//good.com/")),
        (9, "no scheme", canonical.format("https://shop.net/es/x")),
        (10, None, None),
        (11, "https://com", ""),
        (12, "https://notexample.com/en/", ""),
    ]
    rows = {r.page_id: (r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows == {
        1: ("www.example.com/en/", "allow"),
        2: ("example.com/en/", "block"),
        3: ("net/es/", "block"),
        4: (None, "block"),
        5: (None, "block"),
        6: (None, "allow"),  # its group holds good.com, which a rule allows
        7: (None, "allow"),
        8: (None, "allow"),
        9: (None, "allow"),
        10: (None, "allow"),
        11: (None, "allow"),
        12: ("com/", "allow"),
    }
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_pages(empty).collect() == []


def test_relative_links_and_queries(spark):
    links = [
        ("https://a.org/x/y/z?q=1", "w", "a.org/x/y/w"), ("https://a.org/x/y/z", "../w?p=2#top", "a.org/x/w?p=2"),
        ("https://a.org/x/y/z", "./", "a.org/x/y/"), ("https://a.org/x/y/z", "..", "a.org/x/"), ("https://a.org", "w", "a.org/w"),
        ("https://a.org/x", "../../w", "a.org/w"), ("https://a.org/x?q=1", "?q=2", "a.org/x?q=2"), ("https://a.org/x", "//B.org/w", "b.org/w"),
        ("https://a.org/x", "mailto:me", ""), ("https://a.org/x", "https://b.org?q", "b.org?q"), ("https://a.org/x/y", "/w/./v", "a.org/w/v"),
    ]
    made = spark.createDataFrame(links, "url string, link string, want string")
    assert [r for r in made.select("*", address(link_target(F.col("url"), F.col("link"))).alias("got")).collect() if r.got != r.want] == []
    to = '<link rel="canonical" href="{}">'
    pages = [(1, "https://free.org/view?id=1", to.format("https://shop.net/es/x")), (2, "https://free.org/view?id=2", ""),
             (3, "https://free.org/other", to.format("view?id=1"))]
    rows = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "block", 2: "allow", 3: "block"}
