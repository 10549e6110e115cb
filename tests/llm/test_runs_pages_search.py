"""Periodic runs, page text and ranked search against plain versions, on texts
and pages made up for the tests."""

import json
import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import jobs, lexical_search, page_text, repetition

LONG = " ".join(f"w{i % 7}" for i in range(50_000))
TEXTS = [
    None, "", " \t\n", "one", "na " * 5 + "na", "a b " * 4, "x y x y x y x y x y x y",
    "to be " * 3 + "or not", "a a b a a b a a b a a b c a a b a a b a a b a a b", LONG, "na " * 5 + "na",
]


def _docs(spark, texts=TEXTS):
    rows = [(i, t, "clash", [1], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, runs array<int>, score int").repartition(3)


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_a_plain_search():
    import numpy as np

    pick = random.Random(3)
    for _ in range(500):
        texts = []
        for _ in range(pick.randint(1, 4)):
            words = [pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(pick.randint(1, 60))]
            a = pick.randrange(len(words))
            p = 1 + (len(words) - a) // pick.randint(3, 10)
            texts.append(words[:a] + [words[a + (i - a) % p] for i in range(a, len(words))] if pick.random() < 0.5 else words)
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        want = sorted((s + at, n, q) for at, t in zip(starts.tolist(), texts) for s, n, q in _plain_runs(t))
        assert sorted(map(tuple, repetition.find_runs(np.array(sum(texts, [])), starts).tolist())) == want


def test_periodic_runs_of_odd_texts(spark):
    rows = {r.doc_id: r for r in repetition.periodic_runs(_docs(spark)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [(0, 50_000, 7)] if text is LONG else _plain_runs(words)
        repeats = {x for start, length, q in runs for x in range(start + q, start + length)}
        assert sorted(map(tuple, rows[i].runs)) == runs
        assert rows[i].collapsed == " ".join(w for x, w in enumerate(words) if x not in repeats)
    report = {r.doc_id: r for r in jobs.repetition_report(_docs(spark)).collect()}
    assert report[8][1:6] == (2, 0, 12, 3, 4000) and report[1][1:6] == (0, None, None, None, None)
    assert repetition.periodic_runs(_docs(spark).limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><nav><ul><li><a href="/">Home{0}</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Title {0}</h1></header><p>First&nbsp;&amp; <b>bold</b>
 text {0}.<p>Second <a href="x>y">link</a><br>line.<div class="share-buttons">Share</div><aside>More</aside>
<form><p>Mail?</p></form><ul><li>One<li>Two</ul><!-- <p>hidden</p> --><section id="comments"><p>Nice!</p></section></article>
<footer>&copy; Host</footer></body></html>"""

PLAIN_PAGE = """<html><body><div class="top"><a href="/">Home</a> <a href="/b">Blog</a></div><div>Daily News of the Town</div>
<h1>Story {0}</h1><div class="c{0}"><p>It was day {0} and much had happened since the day before.</p><p>Then came {0} more.</p></div>
<ul><li><a href="/1">Other {0}</a></li><li><a href="/2">Another {0}</a></li></ul></body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame([(i, *r, "clash", "clash") for i, r in enumerate(rows)],
                                 "page_id long, url string, html string, host string, rule string").repartition(3)


def test_main_text_of_labelled_and_plain_templates(spark):
    rows = [("https://a.example/%d" % i, PAGE.format(i)) for i in range(5)]
    rows += [("http://B.example:80/%d" % i, PLAIN_PAGE.format(i)) for i in range(5)]
    rows += [(None, PAGE.format(9)), ("https://a.example/", None), ("https://c.example", ""), rows[0],
             ("https://d.example", "<body><article><p>cut &am"), ("no address", "plain words"),
             ("https://e.example", "<b>" * 30_000 + "<article><p>" + "deep " * 30_000)]
    got = {r.page_id: r for r in page_text.main_text(_pages(spark, rows)).collect()}
    article = "Title {0}\nFirst & bold text {0}.\nSecond link line.\nOne\nTwo"
    for i in range(5):
        assert got[i].text == article.format(i)
        assert got[5 + i].text == f"Story {i}\nIt was day {i} and much had happened since the day before.\nThen came {i} more."
    assert [got[i].text for i in range(10, 16)] == [article.format(9), "", "", article.format(0), "cut &am", "plain words"]
    assert got[16].text == " ".join(["deep"] * 30_000)
    assert got[0].host == "clash" and got[0].html == rows[0][1]
    assert page_text.main_text(_pages(spark, rows).limit(0)).count() == 0


def test_wrapper_has_optional_repeated_and_slot_parts():
    whole, parts = page_text.Wrapper(), [page_text.Wrapper() for _ in range(2)]
    pages = ["<div><p>Hello<p>1</div><i>same</i>", "<div><p>2</div><hr><i>same</i>"]
    for part, page in zip(parts, pages):
        whole.align(page)
        part.align(page)
    assert whole.expression() == '<div><p>#</>+</><i>"..."</><hr></>?'
    parts[0].merge(page_text.Wrapper(json.loads(json.dumps(parts[1].elements))))
    assert parts[0].elements == whole.elements


QUERIES = ["Red apple, red APPLE", "the cat", None, "", "zzz", "ñandú 42", "the cat", "w1 w2 w3 the"]


@pytest.mark.parametrize("places", [4096, 2])
def test_search_equals_scoring_every_document(spark, monkeypatch, places):
    monkeypatch.setattr(lexical_search, "PLACES", places)
    pick = random.Random(5)
    vocabulary = "red apple the cat dog ñandú 42 sat on a mat Ñandú".split()
    texts = [None, "", "...", "the cat", "the cat", "THE-cat!", LONG]
    texts += [" ".join(pick.choice(vocabulary) for _ in range(pick.randint(1, 40))) for _ in range(200)]
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    terms = lambda t: Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in term.findall(t or ""))
    docs = [terms(t) for t in texts]
    n_docs, n_terms = sum(bool(d) for d in docs), sum(sum(d.values()) for d in docs)
    holding = Counter(t for d in docs for t in d)
    want = []
    for q, query in enumerate(QUERIES):
        scored = []
        for i, d in enumerate(docs):
            against = 25 + 75 * sum(d.values()) * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(c * weight(t) * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * against)) for t, c in terms(query).items() if t in d)
            if score > 0:
                scored.append((-score, i))
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:10])]
    queries = spark.createDataFrame(list(enumerate(QUERIES)), "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search(_docs(spark, texts), queries).collect())) == want


def test_search_of_empty_tables(spark):
    queries = spark.createDataFrame([(1, "the cat")], "item_id long, text string")
    assert lexical_search.search(_docs(spark).limit(0), queries).count() == 0
    assert lexical_search.search(_docs(spark), queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
