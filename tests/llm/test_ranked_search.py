"""Ranked search against a plain scoring of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from strata.llm import ranked_search
from strata.llm.ranked_search import ranked_search as search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, asked, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in asked:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in TERM.findall((text or "").translate(LOWER)) if w in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up(rng, n):
    words = [f"w{i}" for i in range(60)] + ["Übung", "ÜBUNG", "no-break space", "x_y", "漢字"]
    return " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))


@pytest.mark.parametrize("first_read, at_once, partitions", [(256, 2000, 2), (1, 3, 1), (2, 5, 7)])
def test_equals_plain_scoring(spark, monkeypatch, first_read, at_once, partitions):
    monkeypatch.setattr(ranked_search, "ASKED_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "_FIRST_READ", first_read)
    rng = random.Random(5)
    docs = [(i, made_up(rng, rng.choice([1, 5, 40, 400]))) for i in range(300)]
    docs += [(1000 + i, "tie tie w7") for i in range(30)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, "w1 " * 200_000)]
    docs += [(5, "twice w3 w9")] * 2
    asked = [(i, made_up(rng, 12)) for i in range(6)] + [(10, "tie"), (11, None), (12, "absent"), (13, "w1 w1 W1 tie")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(partitions).selectExpr("*", "1 AS n", "2 AS rank", "3 AS item")
    got = search(df, spark.createDataFrame(asked, "item_id long, text string"), k=10)
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, asked, 10)


def test_reading_stops_early_without_a_chance(spark):
    import numpy as np
    lists = ranked_search.ImpactLists.__new__(ranked_search.ImpactLists)
    lists.size, lists.ids = 5000, np.arange(5000)
    lists.term, lists.doc = np.zeros(5000, np.int64), np.arange(5000)
    lists.impact = np.arange(5000, 0, -1)
    assert ranked_search.best_of_block(lists, {0: 2}, 3, floor=20_000) == []
    assert ranked_search.best_of_block(lists, {0: 2}, 3) == [(10000, 0), (9998, 1), (9996, 2)]


def test_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b"), (None, "a")]))
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(none, item).count() == 0
    assert search(some, item.limit(0)).count() == 0
    assert [r["doc_id"] for r in search(some, item).collect()] in ([1], [])
