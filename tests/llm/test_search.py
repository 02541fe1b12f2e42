"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from lakeward.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _brute_force(docs, items, top=10):
    counted = [(i, Counter(own), len(own)) for i, own in ((i, _terms(t)) for i, t in docs) if own]
    n, length = len(counted), sum(size for _, _, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(_terms(text))
    out = []
    for item, own in asked.items():
        found = []
        for i, c, size in counted:
            m = 10 + 90 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, k + 1, None if gone else i, -s) for k, (s, gone, i) in enumerate(sorted(found)[:top])]
    return Counter(out)


def _rows(spark, docs, items):
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    return Counter((r.item_id, r.rank, r.doc_id, r.score) for r in search.search(table.repartition(5), asked).collect())


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "_BLOCK", 40)
    rng = random.Random(4)
    # Made-up words: few common ones, many rare ones, odd white space and letters beyond ASCII.
    words = [f"Wörd{int(rng.paretovariate(0.6))}" for _ in range(3000)] + ["É", "x\x1cy", "日本", "a-b", "50%"]
    text = lambda n: rng.choice([" ", "\n", "_"]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " -- "), (503, "wörd1 " * 20_000), (None, docs[0][1]), (0, docs[0][1]), (504, docs[1][1]), (505, docs[1][1])]
    items = [(i, text(rng.randint(1, 90))) for i in range(12)]
    items += [(20, docs[3][1]), (20, docs[4][1]), (21, None), (22, "?"), (23, "nowhere"), (None, docs[5][1]), (24, " ".join(f"wörd{i}" for i in range(300)))]
    assert _rows(spark, docs, items) == _brute_force(docs, items)


def test_items_beyond_one_pass_are_all_answered(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEM_TERMS", 2)
    docs = [(i, f"a{i % 3} b{i % 5} c") for i in range(30)]
    items = [(i, f"a{i % 3} b{i}") for i in range(5)]
    assert _rows(spark, docs, items) == _brute_force(docs, items)


def test_empty_tables_are_searched(spark):
    assert _rows(spark, [], [(1, "a")]) == Counter()
    assert _rows(spark, [(1, "a")], []) == Counter()
