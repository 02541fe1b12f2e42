"""Neighbour rows in key order, including a key holding most of the rows."""

from __future__ import annotations

import random

from lakeward.operators.sequence import hot_keys, with_neighbour


def _brute(rows, descending=False):
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    out = {}
    for k, items in by_key.items():
        items.sort(reverse=descending)
        for i, (t, v) in enumerate(items):
            out[(k, t)] = items[i - 1] if i else (None, None)
    return out


def _frame(spark):
    rng = random.Random(7)
    rows = [(1, t, f"v{rng.randint(0, 3)}") for t in range(3000)]
    rows += [(k, t, f"v{rng.randint(0, 3)}") for k in range(2, 200) for t in range(rng.randint(1, 6))]
    return rows, spark.createDataFrame(rows, "k long, t long, v string")


def test_hot_key_detection(spark):
    _, df = _frame(spark)
    assert hot_keys(df, "k", 1 / 8) == ([1], False)


def test_previous_and_next_match_brute_force(spark):
    rows, df = _frame(spark)
    for descending in (False, True):
        got = with_neighbour(df, "k", ["t"], ["t", "v"], prefix="n_", descending=descending).collect()
        expected = _brute(rows, descending)
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_t, r.n_v) == expected[(r.k, r.t)]
            assert r.n_exists == (expected[(r.k, r.t)][0] is not None)


def test_rows_without_a_key_have_no_neighbours(spark):
    rows = [(None, t, "v") for t in range(40)] + [(k, t, "v") for k in range(30) for t in range(2)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    for hot in (([], False), ([], True), ([3], True)):
        got = with_neighbour(df, "k", ["t"], ["t"], prefix="n_", hot=hot).collect()
        assert len(got) == len(rows)
        assert all((r.n_exists, r.n_t) == ((True, 0) if r.k is not None and r.t == 1 else (False, None)) for r in got)
