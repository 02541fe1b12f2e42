"""Large groups of documents are split, and no link is lost."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.llm import shingle_join


def _texts():
    """Made-up texts: all quote one passage, and every tenth is nearly the one before it."""
    rng = np.random.default_rng(4)
    passage = [f"p{i}" for i in range(40)]
    rows = []
    for i in range(150):
        own = [f"w{x}" for x in rng.integers(0, 1 << 30, 160)] if i % 10 != 1 else [*own[:-2], "x", "y"]
        rows.append((i, " ".join(passage + own)))
    return rows


@pytest.mark.parametrize("percent", [80, 90])
def test_a_common_passage_keeps_no_large_group_together(spark, percent):
    texts = spark.createDataFrame(_texts(), "id long, text string")
    groups = texts.select(F.col("id").alias("node"), F.lit(0).cast("long").alias("component"))
    got = shingle_join._split_large(groups, texts, 3, percent).collect()
    assert {(r.node, r.component) for r in got} == {(i + k, i) for i in range(0, 150, 10) for k in (0, 1)}


def test_sketches_lose_no_linked_set():
    rng = np.random.default_rng(6)
    for percent in (80, 90):
        for _ in range(200):
            union = np.unique(rng.integers(0, 1 << 63, int(rng.integers(1, 900))).astype(np.uint64))
            gone = rng.permutation(len(union))[: len(union) * (100 - percent) // 100]
            cut = rng.integers(0, len(gone) + 1)
            sets = [np.delete(union, gone[:cut]), np.delete(union, gone[cut:])]
            a, b = shingle_join.maybe_linked([shingle_join.sketch(s) for s in sets], np.array([len(s) for s in sets]), percent)
            assert len(a) == len(b) == 1
