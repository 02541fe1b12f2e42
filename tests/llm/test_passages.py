"""Removal of repeated passages against a comparison of every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeward.llm import passages


def _brute_force(docs, length):
    """Documents with keys of their own, in any order."""
    seen, out = set(), {}
    for key, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            if window in seen:
                gone[at : at + length] = [True] * length
            seen.add(window)
        out[key] = (b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode(), len(words), sum(gone))
    return out


def _corpus():
    """Made-up texts that share passages, with edits, copies and loops."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    fresh = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [fresh(n) for n in (19, 20, 21, 35, 60, 200)]
    docs = []
    for i in range(120):
        text = fresh(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = f"edit{i}"
            text += passage[rng.randint(0, 5) :] + fresh(rng.randint(0, 12))
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(text)))
    docs += [(200 + i, docs[40 + i % 3][1]) for i in range(9)]
    docs += [(300, None), (301, ""), (302, " \n "), (303, "a b " * 5000), (304, "a b " * 30), (305, "A b " * 30), (306, "é\x1c\xa0x " * 25), (None, docs[5][1])]
    return docs


@pytest.mark.parametrize(("length", "seed"), [(20, 8), (6, 3)])
def test_repeats_match_brute_force(spark, monkeypatch, length, seed):
    monkeypatch.setattr(passages, "_WORDS", 2000)
    docs = _corpus()
    table = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, n_words int").repartition(5)
    rows = passages.without_repeats(table, length=length, seed=seed).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == _brute_force(docs, length)
    assert all(sum(p["size"] for p in r.repeats) == r.n_removed and all(p["size"] >= length for p in r.repeats) for r in rows)


def test_rows_that_share_a_key(spark):
    # Made-up texts.
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    rows = [(1, a), (1, a), (1, f"new words first {a}"), (2, f"{b} {a}"), (None, b), (None, b)]
    got = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.text) for r in got) == [(1, a), (1, a), (1, "new words first"), (2, b), (9, ""), (9, "")]


def test_every_window_has_an_anchor_of_its_own_words():
    rng = np.random.default_rng(1)
    doc = np.repeat([0, 1, 2], [50, 10, 80])
    found, start, end = passages.anchored(passages.Runs(rng.integers(0, 5, 140).astype(np.uint64)), doc, 20, 8)
    covered = [w for a, b in zip(start, end, strict=True) for w in range(a, b - 19)]
    assert len(found) == len(start)
    assert covered == [*range(0, 31), *range(60, 121)]


def test_no_documents(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
