"""Tasks hold few texts at a time; what they send does not grow when texts come in smaller batches."""

from __future__ import annotations

import numpy as np
import pandas as pd

from lakeward.llm import quality, shingle_join
from lakeward.llm.words import BATCH_ROWS, small_batches

# Made-up texts: neighbours share most of their words.
TEXTS = pd.DataFrame({"id": range(60), "text": [" ".join(f"w{i // 2 * 100 + k}" for k in range(i % 2, 40)) for i in range(60)]})


def _in_batches(rows):
    return (TEXTS.iloc[at : at + rows].reset_index(drop=True) for at in range(0, len(TEXTS), rows))


def _same(a, b):
    pd.testing.assert_frame_equal(pd.concat(a, ignore_index=True), pd.concat(b, ignore_index=True))


def test_texts_are_sent_in_small_batches(spark):
    before = spark.conf.get(BATCH_ROWS, None)
    spark.conf.unset(BATCH_ROWS)
    try:
        small_batches(spark)
        assert int(spark.conf.get(BATCH_ROWS)) <= 500
    finally:
        if before is not None:
            spark.conf.set(BATCH_ROWS, before)


def test_shingles_are_counted_across_batches():
    _same(shingle_join._measure(5)(_in_batches(60)), shingle_join._measure(5)(_in_batches(7)))


def test_lists_are_merged_across_batches():
    ranks, shared = np.zeros(1 << shingle_join._RANKS, np.uint8), np.zeros(1 << shingle_join._MARKS - 3, np.uint8)
    lists = shingle_join._lists(5, 80, ranks, shared)
    _same(lists(_in_batches(60)), lists(_in_batches(7)))


def test_pairs_of_words_are_counted_across_batches():
    groups = list(quality._groups(_in_batches(7)))
    assert len(groups) == 1
    rows, words = groups[0]
    assert rows["id"].tolist() == TEXTS["id"].tolist()
    assert [len(w) for w in words] == [len(t.split()) + 2 for t in TEXTS["text"]]
